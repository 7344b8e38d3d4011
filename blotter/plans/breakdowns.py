"""Further reports on staged incidents and the raw table: breakdowns by place,
code, beat and ward, reference-table enrichment, normalised spellings and
data-quality listings.

Joins with the reference tables (77 community areas, a few dozen offence codes)
happen after aggregating the incidents to the join key, so the join sees one
row per key instead of one per incident and Spark can broadcast whichever side
its size statistics show to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import seconds_between, weekday_sunday0
from blotter.functions.numbers import exact_pct
from blotter.functions.text import normalize_text
from blotter.operators.aggregates import count_by, sort_nulls_largest, with_rate
from blotter.operators.ranking import percent_rank_within, top_k


def _arrests():
    return F.col("is_arrest")


def _domestic():
    return F.col("is_domestic")


# ------------------------------------------------------------ reference tables


def community_area_enriched(staged: DataFrame, areas: DataFrame) -> DataFrame:
    """Every community area with its incident and arrest totals and incidents per km2."""
    per_area = count_by(staged, ["community_area"], {"total_arrests": _arrests()})
    joined = areas.join(per_area, areas["area_number"] == per_area["community_area"], "left")
    return joined.select(
        "area_number", "area_name", "side",
        F.coalesce("total_crimes", F.lit(0)).alias("total_crimes"),
        F.coalesce("total_arrests", F.lit(0)).alias("total_arrests"),
        F.try_divide(F.coalesce("total_crimes", F.lit(0)).cast("double"),
                     F.col("land_area_sq_km")).alias("crimes_per_sq_km"),
    )


def side_level_summary(staged: DataFrame, areas: DataFrame) -> DataFrame:
    """Yearly incidents and arrests per side of the city; unmatched areas get a NULL side."""
    per_area = count_by(staged, ["community_area", "crime_year"], {"total_arrests": _arrests()})
    sides = areas.select("area_number", "side")
    joined = per_area.join(sides, per_area["community_area"] == sides["area_number"], "left")
    return joined.groupBy("side", "crime_year").agg(
        F.sum("total_crimes").cast("long").alias("total_crimes"),
        F.sum("total_arrests").cast("long").alias("total_arrests"),
    )


def index_crime_counts(staged: DataFrame, codes: DataFrame) -> DataFrame:
    """Yearly index ('I'), non-index ('N') and unknown-code incidents."""
    per_code = count_by(staged, ["crime_year", "iucr"])
    classes = codes.select(F.col("iucr").alias("code"), "index_code")
    joined = per_code.join(classes, per_code["iucr"] == classes["code"], "left")
    n = F.col("total_crimes")
    return joined.groupBy("crime_year").agg(
        F.sum(F.when(F.col("index_code") == "I", n).otherwise(0)).cast("long").alias("index_crimes"),
        F.sum(F.when(F.col("index_code") == "N", n).otherwise(0)).cast("long").alias("non_index_crimes"),
        F.sum(F.when(F.col("code").isNull(), n).otherwise(0)).cast("long").alias("unknown_code"),
    )


def unknown_iucr_codes(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Offence codes of the raw table absent from the code list, with their span and types."""
    used = raw.where(F.col("iucr").isNotNull()).join(codes.select("iucr"), "iucr", "left_anti")
    return used.groupBy("iucr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.array_sort(F.collect_set("primary_type")).alias("crime_types"),
    )


def iucr_code_consistency(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Raw (code, type, description) triples that disagree with the code list."""
    per_triple = raw.groupBy("iucr", "primary_type", "description").agg(
        F.count(F.lit(1)).alias("rows"))
    expected = codes.select(
        F.col("iucr").alias("code"), F.col("primary_type").alias("expected_type"),
        F.col("description").alias("expected_description"))
    joined = per_triple.join(expected, per_triple["iucr"] == expected["code"], "inner")
    disagree = (~F.col("primary_type").eqNullSafe(F.col("expected_type"))) | (
        ~F.col("description").eqNullSafe(F.col("expected_description")))
    return joined.where(disagree).select(
        "iucr", F.col("primary_type").alias("crime_type"),
        F.col("description").alias("crime_description"), "rows", "expected_type",
        "expected_description",
    )


# ------------------------------------------------------------ codes and types


def type_description_top_k(staged: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent descriptions within each crime type, ties included."""
    per_pair = count_by(
        staged.where(F.col("crime_type").isNotNull()), ["crime_type", "crime_description"])
    return top_k(per_pair, ["crime_type"], "total_crimes", k, "rank")


def fbi_code_summary(staged: DataFrame) -> DataFrame:
    """Volume, arrests, distinct types and span of years per national category code."""
    return staged.groupBy("fbi_code").agg(
        F.count(F.lit(1)).alias("total_crimes"),
        F.count_if(_arrests()).alias("total_arrests"),
        F.count_distinct("crime_type").alias("crime_types"),
        F.min("crime_year").alias("first_year"),
        F.max("crime_year").alias("last_year"),
    )


# ------------------------------------------------------------ reporting lag


def _lag_days(raw: DataFrame) -> DataFrame:
    """Raw rows with id, date and update time, and the lag between them in days."""
    dated = raw.where(
        F.col("id").isNotNull() & F.col("date").isNotNull() & F.col("updated_on").isNotNull())
    seconds = seconds_between(F.col("date"), F.col("updated_on"))
    return dated.select(F.col("primary_type").alias("crime_type"), (seconds / 86400.0).alias("lag"))


def reporting_lag_stats(raw: DataFrame) -> DataFrame:
    """Mean, least and greatest days from incident to last update, per crime type."""
    return _lag_days(raw).groupBy("crime_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("lag").alias("avg_lag_days"),
        F.min("lag").alias("min_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


def reporting_lag_percentiles_approx(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of the reporting lag per crime type.

    ``percentile_approx`` keeps a bounded quantile sketch per group (merged
    across tasks), so its memory does not grow with the group; with accuracy
    10,000 the rank error is at most 1/10,000 of the group's rows.
    """
    pct = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    out = _lag_days(raw).groupBy("crime_type").agg(
        F.count(F.lit(1)).alias("rows"), pct.alias("p"))
    return out.select(
        "crime_type", "rows", F.col("p")[0].alias("p50_days"), F.col("p")[1].alias("p90_days"),
        F.col("p")[2].alias("p99_days"),
    )


# ------------------------------------------------------------ places


def geo_grid_counts(staged: DataFrame, cell: float = 0.01) -> DataFrame:
    """Incidents and arrests per map cell of ``cell`` degrees and year."""
    located = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return count_by(
        located,
        [
            "crime_year",
            F.floor(F.col("latitude") / F.lit(cell)).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") / F.lit(cell)).cast("int").alias("cell_lon"),
        ],
        {"total_arrests": _arrests()},
    )


def significant_hotspots(staged: DataFrame, cell: float = 0.01) -> DataFrame:
    """Per year and map cell: how far the incidents around it exceed what chance explains (Getis-Ord Gi*).

    A cell adds its count to its eight neighbours, so nothing is compared but counts.
    """
    counts = geo_grid_counts(staged.where(F.col("crime_year").isNotNull()), cell).select(
        "crime_year", "cell_lat", "cell_lon", "total_crimes")
    cells = counts.select("cell_lat", "cell_lon").distinct()
    every = cells.crossJoin(counts.select("crime_year").distinct())  # cells of the map by years
    filled = every.join(counts, ["crime_year", "cell_lat", "cell_lon"], "left").withColumn(
        "total_crimes", F.coalesce("total_crimes", F.lit(0)))
    yearly = filled.groupBy("crime_year").agg(
        F.count("*").alias("n"), F.sum("total_crimes").alias("total"),
        F.sum(F.col("total_crimes") * F.col("total_crimes")).alias("squares"))
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    around = (filled.withColumn("step", F.explode(steps))
              .groupBy("crime_year", (F.col("cell_lat") + F.col("step.a")).alias("cell_lat"),
                       (F.col("cell_lon") + F.col("step.b")).alias("cell_lon"))
              .agg(F.count("*").alias("k"), F.sum("total_crimes").alias("t")))
    joined = filled.join(around, ["crime_year", "cell_lat", "cell_lon"]).join(yearly, "crime_year")
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    mean = F.col("total") / n
    # Whole numbers up to the root: a year without any spread has exactly none.
    spread = F.sqrt((F.col("n") * F.col("squares") - F.col("total") * F.col("total")).cast("double")) / n
    expected = spread * F.sqrt((n * k - k * k) / F.nullif(n - 1, F.lit(0.0)))
    return joined.select("crime_year", "cell_lat", "cell_lon", "total_crimes",
                         ((F.col("t") - k * mean) / F.nullif(expected, F.lit(0.0))).alias("gi_z"))


def block_normalized_counts(staged: DataFrame) -> DataFrame:
    """Incidents per street block with case and spacing differences merged."""
    return staged.groupBy(normalize_text(F.col("incident_occured_block")).alias("block")).agg(
        F.count(F.lit(1)).alias("total_crimes"),
        F.count_if(_arrests()).alias("total_arrests"),
        F.count_distinct("incident_occured_block").alias("spellings"),
    )


def location_type_normalized_counts(staged: DataFrame) -> DataFrame:
    """Counts per kind of place with case and spacing differences merged."""
    return staged.groupBy(normalize_text(F.col("location_type")).alias("location_type")).agg(
        F.count(F.lit(1)).alias("total_crimes"),
        F.count_if(_arrests()).alias("total_arrests"),
        F.count_if(_domestic()).alias("total_domestic_cases"),
        F.count_distinct("location_type").alias("spellings"),
    )


def top_blocks_by_year(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k blocks (normalised) with most incidents in each year, ties included."""
    blocks = staged.select("crime_year", normalize_text(F.col("incident_occured_block")).alias("block"))
    per_block = count_by(blocks.where(F.col("block").isNotNull()), ["crime_year", "block"])
    return top_k(per_block, ["crime_year"], "total_crimes", k, "rank")


def distinct_blocks_approx(staged: DataFrame) -> DataFrame:
    """Incidents and estimated distinct normalised blocks per police district.

    One sketch of 2^16 registers per district: a standard error of 0.4 %, and
    exact for small districts.
    """
    block = normalize_text(F.col("incident_occured_block"))
    return staged.groupBy("police_district").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(block, 16)), F.lit(0)).alias("distinct_blocks"))


def heavy_hitter_blocks_approx(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Normalised blocks holding at least ``share`` of all incidents with a block.

    One pass with a frequent-items sketch.  Tracking 100 / share items keeps the
    error of a count below 4 % of the smallest count reported.
    """
    tracked = int(100 / share)
    blocks = staged.select(normalize_text(F.col("incident_occured_block")).alias("block")).where(
        F.col("block").isNotNull())
    found = blocks.agg(
        F.count(F.lit(1)).alias("total"),
        F.call_function("approx_top_k", "block", F.lit(int(2 / share)), F.lit(tracked)).alias("top"))
    return found.select("total", F.inline("top")).where(
        F.col("count") >= F.col("total") * F.lit(share)).select(
        F.col("item").alias("block"), F.col("count").alias("estimated_count"))


# ------------------------------------------------------------ time of day


def crimes_by_hour_weekday(raw: DataFrame) -> DataFrame:
    """Incidents and arrests by weekday (Sunday 0) and hour of the stored incident time."""
    dated = raw.where(F.col("id").isNotNull() & F.col("date").isNotNull())
    return count_by(
        dated,
        [weekday_sunday0(F.col("date")).alias("day_of_week"), F.hour("date").alias("hour")],
        {"total_arrests": F.col("arrest")},
    )


# ------------------------------------------------------------ rates


def coordinate_quality_report(staged: DataFrame) -> DataFrame:
    """Share of staged incidents without usable coordinates, per year."""
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    out = count_by(staged, ["crime_year"], {"missing_location": missing})
    return with_rate(out, "missing_pct", "missing_location", "total_crimes")


def arrest_rate_by_district_year(staged: DataFrame) -> DataFrame:
    """Incidents and arrest rate of every district in every year."""
    out = count_by(staged, ["police_district", "crime_year"], {"total_arrests": _arrests()})
    return with_rate(out, "arrests_rate_pct", "total_arrests", "total_crimes")


def district_arrest_percentile(staged: DataFrame) -> DataFrame:
    """Percent rank of each district's arrest rate among the districts of its year."""
    known = staged.where(F.col("crime_year").isNotNull() & F.col("police_district").isNotNull())
    out = count_by(known, ["crime_year", "police_district"], {"total_arrests": _arrests()})
    out = out.withColumn("_rate", F.col("total_arrests") / F.col("total_crimes"))
    out = percent_rank_within(out, ["crime_year"], "_rate", "percent_rank")
    return out.select(
        "crime_year", "police_district", "total_crimes", "total_arrests",
        exact_pct(F.col("total_arrests"), F.col("total_crimes")).alias("arrests_rate_pct"),
        "percent_rank",
    )


def ward_year_summary(staged: DataFrame) -> DataFrame:
    """Per ward and year: incidents, arrests, domestic cases and distinct crime types."""
    return staged.groupBy("ward", "crime_year").agg(
        F.count(F.lit(1)).alias("total_crimes"),
        F.count_if(_arrests()).alias("total_arrests"),
        F.count_if(_domestic()).alias("total_domestic_cases"),
        F.count_distinct("crime_type").alias("crime_types"),
    )


def beat_year_summary(staged: DataFrame) -> DataFrame:
    """Per beat and year: incidents, arrests and distinct block texts."""
    return staged.groupBy("beat", "crime_year").agg(
        F.count(F.lit(1)).alias("total_crimes"),
        F.count_if(_arrests()).alias("total_arrests"),
        F.count_distinct("incident_occured_block").alias("blocks"),
    )


def domestic_share_by_area(staged: DataFrame) -> DataFrame:
    """Domestic share of incidents per community area over all years."""
    out = count_by(staged, ["community_area"], {"total_domestic_cases": _domestic()})
    return with_rate(out, "domestic_pct", "total_domestic_cases", "total_crimes")


# ------------------------------------------------------------ record listings


def year_mismatch_report(staged: DataFrame) -> DataFrame:
    """Staged incidents whose recorded year differs from the year of their date."""
    date_year = F.year("crime_date")
    return staged.where(
        F.col("crime_year").isNotNull() & F.col("crime_date").isNotNull()
        & (F.col("crime_year") != date_year)
    ).select("crime_id", "case_number", "crime_date", "crime_year", date_year.alias("date_year"))


def duplicate_id_report(raw: DataFrame) -> DataFrame:
    """Record IDs found in more than one raw row."""
    return (
        raw.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("crime_id"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("case_number").alias("case_numbers"),
            F.max("updated_on").alias("newest_updated_on"),
        )
        .where(F.col("copies") > 1)
    )


def case_number_conflicts(raw: DataFrame) -> DataFrame:
    """Case numbers that carry more than one record ID, with those IDs.

    The (case number, id) pairs are de-duplicated first, so only distinct IDs
    of the conflicting case numbers are gathered into the output arrays.
    """
    keyed = raw.where(F.col("case_number").isNotNull())
    rows = keyed.groupBy("case_number").agg(F.count(F.lit(1)).alias("rows"))
    pairs = keyed.where(F.col("id").isNotNull()).select("case_number", "id").distinct()
    ids = (
        pairs.groupBy("case_number")
        .agg(F.count(F.lit(1)).alias("id_count"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("id_count") > 1)
    )
    return ids.join(rows, "case_number").select("case_number", "id_count", "ids", "rows")


def district_type_pivot(staged: DataFrame) -> DataFrame:
    """Cross-tab: one row per district, one column of incident counts per crime type.

    The incidents are counted per district and type first; the types found there
    (as many as the offence code list has) become the columns.  A column has the
    name of its type, and ``unknown`` counts incidents without one.  A name that
    is taken already, ignoring case, gets a number.
    """
    counts = staged.groupBy("police_district", "crime_type").agg(F.count(F.lit(1)).alias("n"))
    types = sorted((r[0] for r in counts.select("crime_type").distinct().collect()),
                   key=lambda t: (t is None, t or ""))
    taken, columns = {"police_district"}, []
    for crime_type in types:
        name = wanted = "unknown" if crime_type is None else crime_type
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{wanted}_{number}"
        taken.add(name.lower())
        of_type = F.when(F.col("crime_type").eqNullSafe(F.lit(crime_type)), F.col("n")).otherwise(0)
        columns.append(F.sum(of_type).alias(name))
    if not columns:
        return counts.select("police_district")
    return sort_nulls_largest(counts.groupBy("police_district").agg(*columns), ("police_district", False))
