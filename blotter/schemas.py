"""Declared schemas of the feed, the raw table and the models.

The feed is read with an explicit all-text schema, so an absent key reads as
NULL and no inference pass is needed.  From the raw table on, every model has a
fixed column list.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one feed record, in the order the feed delivers them.
FEED_RECORD_FIELDS = [
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude",
]

# Nested location value of a feed record; no model reads it.
LOCATION_TYPE = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("human_address", T.StringType()),
])

# Noise fields of the feed that are dropped at ingest: the location value and
# eight computed-region codes.
DROPPED_REGION_FIELDS = [
    "computed_region_6mkv_f3dw", "computed_region_vrxf_vc4k", "computed_region_bdys_3d7i",
    "computed_region_43wa_7qmu", "computed_region_rpca_8um6", "computed_region_d9mm_jgwp",
    "computed_region_d3ds_rm58", "computed_region_8hcu_yrd4",
]

# Columns the loader attaches to each received record.
LOADER_FIELDS = ["run_id", "page_offset", "fetched_at"]

# A received feed record as stored by the loader: every field text.
FEED_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in FEED_RECORD_FIELDS]
    + [T.StructField("location", LOCATION_TYPE)]
    + [T.StructField(name, T.StringType()) for name in [
        "computed_region_6mkv_f3dw", "computed_region_vrxf_vc4k",
        "computed_region_bdys_3d7i", "computed_region_awaf_s7ux"]]
    + [
        T.StructField("run_id", T.LongType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# A feed record as the feed sends it (no loader fields).
FEED_RECORD_SCHEMA = T.StructType([f for f in FEED_SCHEMA.fields if f.name not in LOADER_FIELDS])

_TEXT = T.StringType()
_TS = T.TimestampNTZType()

# The raw table: latest state of each loaded record.
RAW_SCHEMA = T.StructType([
    T.StructField("id", _TEXT),
    T.StructField("case_number", _TEXT),
    T.StructField("date", _TS),
    T.StructField("block", _TEXT),
    T.StructField("iucr", _TEXT),
    T.StructField("primary_type", _TEXT),
    T.StructField("description", _TEXT),
    T.StructField("location_description", _TEXT),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("beat", _TEXT),
    T.StructField("district", _TEXT),
    T.StructField("ward", _TEXT),
    T.StructField("community_area", _TEXT),
    T.StructField("fbi_code", _TEXT),
    T.StructField("x_coordinate", _TEXT),
    T.StructField("y_coordinate", _TEXT),
    T.StructField("year", _TEXT),
    T.StructField("updated_on", _TS),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("computed_region_awaf_s7ux", _TEXT),
])

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# A prepared feed record: raw columns, flags still text.
PREPARED_SCHEMA = T.StructType([
    T.StructField(f.name, _TEXT) if f.name in ("arrest", "domestic") else f
    for f in RAW_SCHEMA.fields
])
