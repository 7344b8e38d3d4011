"""Staging view and row-level fact table.

``stage_incidents`` is the single cleaned, typed view every report reads;
``incident_facts`` adds calendar parts for dashboards.  Both are narrow
projections, so Spark fuses them into the Parquet scan's code-generated stage
and prunes unread columns from the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import calendar_date, weekday_sunday0
from blotter.functions.numbers import nan_to_null
from blotter.functions.parse import true_flag

STAGED_COLUMNS = [
    "crime_id", "case_number", "crime_date", "incident_occured_block", "iucr", "crime_type",
    "crime_description", "location_type", "is_arrest", "is_domestic", "beat",
    "police_district", "ward", "community_area", "fbi_code", "crime_year", "updated_on",
    "latitude", "longitude", "loaded_at",
]

FACT_COLUMNS = [
    "crime_id", "case_number", "crime_date", "crime_year", "crime_month", "crime_day_of_week",
    "incident_occured_block", "police_district", "ward", "community_area", "location_type",
    "latitude", "longitude", "iucr", "crime_type", "crime_description", "fbi_code",
    "is_arrest", "is_domestic", "updated_on",
]


def _col_ci(raw: DataFrame, name: str) -> tuple[Column, object]:
    """Column of the raw table by case-insensitive name, with its type."""
    for field in raw.schema.fields:
        if field.name.lower() == name:
            return F.col(f"`{field.name}`"), field.dataType
    raise KeyError(f"raw table has no column {name!r}")


def stage_incidents(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Clean, rename and type the raw table.

    Rows without an ID are dropped; repeated IDs are kept.  Text is copied as
    stored.  Dates are calendar dates of the zone-less timestamps, flags are
    true only for a true raw flag, the year comes from the ``year`` field (not
    from the date), NaN coordinates become NULL.  ``loaded_at`` is the query
    time unless a fixed value is passed.
    """
    c = {name: _col_ci(raw, name) for name in (
        "id", "case_number", "date", "block", "iucr", "primary_type", "description",
        "location_description", "arrest", "domestic", "beat", "district", "ward",
        "community_area", "fbi_code", "year", "updated_on", "latitude", "longitude")}
    col = {k: v[0] for k, v in c.items()}
    typ = {k: v[1] for k, v in c.items()}
    return raw.where(col["id"].isNotNull()).select(
        col["id"].alias("crime_id"),
        col["case_number"].alias("case_number"),
        calendar_date(col["date"], typ["date"]).alias("crime_date"),
        col["block"].alias("incident_occured_block"),
        col["iucr"].alias("iucr"),
        col["primary_type"].alias("crime_type"),
        col["description"].alias("crime_description"),
        col["location_description"].alias("location_type"),
        true_flag(col["arrest"], typ["arrest"]).alias("is_arrest"),
        true_flag(col["domestic"], typ["domestic"]).alias("is_domestic"),
        col["beat"].alias("beat"),
        col["district"].alias("police_district"),
        col["ward"].alias("ward"),
        col["community_area"].alias("community_area"),
        col["fbi_code"].alias("fbi_code"),
        col["year"].cast("int").alias("crime_year"),
        calendar_date(col["updated_on"], typ["updated_on"]).alias("updated_on"),
        nan_to_null(col["latitude"].cast("double")).alias("latitude"),
        nan_to_null(col["longitude"].cast("double")).alias("longitude"),
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"),
    )


def incident_facts(staged: DataFrame) -> DataFrame:
    """One row per staged incident with month (1-12) and weekday (Sunday 0) added."""
    return staged.select(
        "crime_id", "case_number", "crime_date", "crime_year",
        F.month("crime_date").alias("crime_month"),
        weekday_sunday0(F.col("crime_date")).alias("crime_day_of_week"),
        "incident_occured_block", "police_district", "ward", "community_area",
        "location_type", "latitude", "longitude", "iucr", "crime_type",
        "crime_description", "fbi_code", "is_arrest", "is_domestic", "updated_on",
    )
