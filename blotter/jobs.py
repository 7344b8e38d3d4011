"""Named jobs: each takes a SparkSession and the folder holding the input tables.

A data folder holds one Parquet table per name (``crime_info.parquet``,
``crime_feed.parquet``, ``feed_fetches.parquet``, ``check_rules.parquet``,
``community_areas.parquet``, ``iucr_codes.parquet``).  Every job reads what it
needs from there, builds its plan from the library's operators and returns the
result as a DataFrame.  Jobs that publish a table write it under the shared
folder of the session (see ``blotter.config``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.config import new_run_dir, table_root
from blotter.operators import merge, quality
from blotter.plans import (
    area_backfill,
    breakdowns,
    change_points,
    column_drift,
    dependencies,
    duplicates,
    feed_audit,
    history,
    ingest,
    learning,
    near_repeats,
    quality_history,
    refresh,
    repair,
    reports,
    staging,
    timeseries,
)
from blotter.schemas import FEED_SCHEMA, LOADER_FIELDS, RAW_SCHEMA
from blotter.sources import paging
from blotter.sources.run_table import RunTable
from blotter.sources.tables import SnapshotTable, path_exists, publish_view, read_table
from blotter.streaming import chunked_load, district_counts, quarantine, type_counts


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def staged_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view over the folder's raw table, published as ``stage_incidents``."""
    raw = read_input(spark, data_dir, "crime_info")
    return publish_view(staging.stage_incidents(raw), "stage_incidents")


def _publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write a model in full as the newest snapshot of its table; return it read back."""
    return SnapshotTable(spark, table_root(spark, data_dir, name)).write(df)


def _raw_table(spark: SparkSession, data_dir: str) -> SnapshotTable:
    """Where new raw snapshots loaded from this folder's feed are committed."""
    return SnapshotTable(spark, table_root(spark, data_dir, "raw"))


def _loaded_or_previous(spark: SparkSession, data_dir: str, result: ingest.LoadResult) -> DataFrame:
    """The raw table after a load; when an empty feed wrote nothing, the table left in place."""
    if result.table is not None:
        return result.table
    if path_exists(spark, table_path(data_dir, "crime_info")):
        return read_input(spark, data_dir, "crime_info")
    return spark.createDataFrame([], RAW_SCHEMA)


def _report_load(spark: SparkSession, data_dir: str, result: ingest.LoadResult) -> None:
    """Append the run's row counts to the load log, one row per load."""
    row = [(result.mode, result.version, result.rows_read, result.rows_inserted,
            result.rows_updated)]
    spark.createDataFrame(
        row, "mode string, raw_version int, rows_read long, rows_inserted long, rows_updated long",
    ).coalesce(1).write.mode("append").parquet(table_root(spark, data_dir, "load_log"))


# ---------------------------------------------------------------- models


def stage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged incidents, published as a temporary view (no copy)."""
    return staged_view(spark, data_dir)


def incident_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level fact table, written in full."""
    return _publish(spark, data_dir, "incident_facts",
                    staging.incident_facts(staged_view(spark, data_dir)))


def _report(name: str):
    build = reports.REPORTS[name]
    order = reports.REPORT_ORDER[name]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        published = _publish(spark, data_dir, name, build(staged_view(spark, data_dir)))
        return reports.sort_report(published, order)

    job.__name__ = name
    job.__doc__ = f"{build.__doc__}\n\nWritten as a table, replaced in full."
    return job


crimes_by_type = _report("crimes_by_type")
crimes_by_location = _report("crimes_by_location")
crimes_by_location_type = _report("crimes_by_location_type")
monthly_trend = _report("monthly_trend")
top_districts = _report("top_districts")
hotspots = _report("hotspots")
year_over_year = _report("year_over_year")


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and arrests with all subtotals by year, area, district and type, written in full."""
    return _publish(spark, data_dir, "incident_cube", reports.incident_cube(staged_view(spark, data_dir)))


# ---------------------------------------------------------------- ingest


def read_feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The received feed records with the feed's declared schema; absent fields read as NULL."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "crime_feed"))


def _prepared_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.prepare_feed(read_feed_table(spark, data_dir))


def feed_json_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records with noise fields dropped and timestamps and coordinates parsed."""
    return _prepared_feed(spark, data_dir)


def _feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's own fields, without what the loader adds."""
    fields = [name for name in FEED_SCHEMA.fieldNames() if name not in ("location", *LOADER_FIELDS)]
    return read_feed_table(spark, data_dir).select(*fields, "location")


def feed_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed record with the offset of its 20,000-record page, by case number and id."""
    return paging.number_pages(_feed_records(spark, data_dir))


def feed_key_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed record with its page, when the newest run arrives while the pages are being read.

    The pages are bounded by the keys of the records that were there before.
    """
    feed = read_feed_table(spark, data_dir)
    newest = feed.agg(F.max("run_id")).scalar()
    starts = paging.page_starts(feed.where(F.col("run_id") < newest))
    return paging.key_pages(_feed_records(spark, data_dir), starts)


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new raw table holding every prepared feed record."""
    result = ingest.full_load(_prepared_feed(spark, data_dir), _raw_table(spark, data_dir))
    _report_load(spark, data_dir, result)
    return _loaded_or_previous(spark, data_dir, result)


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cursor of the next incremental fetch and the filter text sent to the feed."""
    return ingest.high_watermark(read_input(spark, data_dir, "crime_info"))


def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared feed records updated at or after the raw table's watermark."""
    raw = read_input(spark, data_dir, "crime_info")
    return ingest.changed_since(_prepared_feed(spark, data_dir), ingest.watermark_value(raw))


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after merging every prepared feed record into it (no cursor)."""
    raw = read_input(spark, data_dir, "crime_info")
    return merge.upsert(raw, ingest.to_raw(_prepared_feed(spark, data_dir)))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new raw snapshot: the records changed since the watermark upserted into the table."""
    raw = read_input(spark, data_dir, "crime_info")
    result = ingest.incremental_load(raw, _prepared_feed(spark, data_dir), _raw_table(spark, data_dir))
    _report_load(spark, data_dir, result)
    return result.table


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load: full when the raw table is missing or empty, else incremental."""
    result = ingest.load_feed(
        spark, table_path(data_dir, "crime_info"), _prepared_feed(spark, data_dir),
        _raw_table(spark, data_dir), resume=False,
    )
    _report_load(spark, data_dir, result)
    return _loaded_or_previous(spark, data_dir, result)


def _daily_loads(spark: SparkSession, data_dir: str) -> RunTable:
    """The table that all feed runs have been loaded into, one after the other."""
    root = table_root(spark, data_dir, "daily_loads")
    table = RunTable(spark, root, lambda: read_input(spark, data_dir, "crime_info"))
    ingest.load_runs(read_feed_table(spark, data_dir), table, SnapshotTable(spark, f"{root}/log"))
    return table


def consecutive_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after loading every feed run in order, each from where the last one ended."""
    return _daily_loads(spark, data_dir).read()


def raw_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table with what the daily loads missed restored, and what was done to each row."""
    return repair.repair_table(
        consecutive_daily_loads(spark, data_dir), latest_version_per_incident(spark, data_dir),
        table_root(spark, data_dir, "repair"))


def raw_snapshot_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshots left after all daily loads, when the newest seven are kept and one is being read."""
    feed, root = read_feed_table(spark, data_dir), new_run_dir(spark, "expiring_loads")
    table = RunTable(spark, root, lambda: read_input(spark, data_dir, "crime_info"))
    log = SnapshotTable(spark, f"{root}/log")
    first = feed.agg(F.min("run_id")).first()[0]
    if first is None:
        return ingest.snapshot_summary(table)
    ingest.load_runs(feed.where(F.col("run_id") == first), table, log, keep=7)
    with table.hold(first):
        ingest.load_runs(feed, table, log, keep=7)
        return ingest.snapshot_summary(table)


def raw_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents missing, outdated or repeated in the raw table after all daily loads."""
    return ingest.reconcile(
        consecutive_daily_loads(spark, data_dir), latest_update_per_incident(spark, data_dir))


def rows_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, inserted and updated by a full and by an incremental load."""
    raw = read_input(spark, data_dir, "crime_info")
    return ingest.rows_processed_report(spark, raw, _prepared_feed(spark, data_dir))


# ---------------------------------------------------------------- checks and refresh


def _model_plans(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw table and every model, as plans (nothing written)."""
    raw = read_input(spark, data_dir, "crime_info")
    staged = staged_view(spark, data_dir)
    tables = {"crime_info": raw, "stage_incidents": staged,
              "incident_facts": staging.incident_facts(staged)}
    for name, build in reports.REPORTS.items():
        tables[name] = build(staged)
    return tables


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of the raw table."""
    return quality.column_null_counts(read_input(spark, data_dir, "crime_info"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw table, the distinct values found in more than one row."""
    return quality.column_repeat_counts(read_input(spark, data_dir, "crime_info"))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared accepted-value rules evaluated on the models."""
    rules_df = read_input(spark, data_dir, "check_rules").where(
        F.col("check_name") == "accepted_values")
    rules = quality.rules_from_table(rules_df)
    failures = quality.evaluate(_model_plans(spark, data_dir), rules)
    return (
        rules_df.select("rule_id", "table_name", "column_name")
        .join(failures, "rule_id", "left")
        .orderBy("rule_id")
    )


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared rule on the raw table and the models; the report is written as a table."""
    rules_df = read_input(spark, data_dir, "check_rules")
    rules = quality.rules_from_table(rules_df)
    report = quality.quality_report(_model_plans(spark, data_dir), rules, rules_df)
    return _publish(spark, data_dir, "quality_report", report).orderBy("rule_id")


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and the eight model tables; one row per model with its row count."""
    raw = read_input(spark, data_dir, "crime_info")
    models = refresh.build_models(raw, table_root(spark, data_dir, "models"))
    return refresh.model_inventory(models)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, rebuild all models, check them; returns the published quality report."""
    result = refresh.refresh(
        spark,
        table_path(data_dir, "crime_info"),
        read_feed_table(spark, data_dir),
        read_input(spark, data_dir, "check_rules"),
        table_root(spark, data_dir, "refresh"),
        resume=False,
    )
    return result.report


def quality_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report after every daily load, and since which run each rule fails."""
    table = _daily_loads(spark, data_dir)
    history = quality_history.ReportHistory(spark, table_root(spark, data_dir, "quality_history"))
    reported = set(history.runs())
    quality_history.report_runs(
        history, [run for run in table.versions() if run not in reported],
        lambda run: refresh.model_plans(table.read(run)), read_input(spark, data_dir, "check_rules"))
    return quality_history.with_failing_since(history.read())


# ---------------------------------------------------------------- further reports


def _on_staged(build):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return build(staged_view(spark, data_dir))

    job.__name__ = build.__name__
    job.__doc__ = build.__doc__
    return job


def _on_raw(build):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return build(read_input(spark, data_dir, "crime_info"))

    job.__name__ = build.__name__
    job.__doc__ = build.__doc__
    return job


def _on_staged_with(build, reference: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return build(staged_view(spark, data_dir), read_input(spark, data_dir, reference))

    job.__name__ = build.__name__
    job.__doc__ = build.__doc__
    return job


def _on_raw_with(build, reference: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return build(read_input(spark, data_dir, "crime_info"), read_input(spark, data_dir, reference))

    job.__name__ = build.__name__
    job.__doc__ = build.__doc__
    return job


community_area_enriched = _on_staged_with(breakdowns.community_area_enriched, "community_areas")
side_level_summary = _on_staged_with(breakdowns.side_level_summary, "community_areas")
index_crime_counts = _on_staged_with(breakdowns.index_crime_counts, "iucr_codes")
unknown_iucr_codes = _on_raw_with(breakdowns.unknown_iucr_codes, "iucr_codes")
iucr_code_consistency = _on_raw_with(breakdowns.iucr_code_consistency, "iucr_codes")
type_description_top_k = _on_staged(breakdowns.type_description_top_k)
fbi_code_summary = _on_staged(breakdowns.fbi_code_summary)
reporting_lag_stats = _on_raw(breakdowns.reporting_lag_stats)
reporting_lag_percentiles_approx = _on_raw(breakdowns.reporting_lag_percentiles_approx)
geo_grid_counts = _on_staged(breakdowns.geo_grid_counts)
block_normalized_counts = _on_staged(breakdowns.block_normalized_counts)
location_type_normalized_counts = _on_staged(breakdowns.location_type_normalized_counts)
top_blocks_by_year = _on_staged(breakdowns.top_blocks_by_year)
distinct_blocks_approx = _on_staged(breakdowns.distinct_blocks_approx)
heavy_hitter_blocks_approx = _on_staged(breakdowns.heavy_hitter_blocks_approx)
crimes_by_hour_weekday = _on_raw(breakdowns.crimes_by_hour_weekday)
coordinate_quality_report = _on_staged(breakdowns.coordinate_quality_report)
arrest_rate_by_district_year = _on_staged(breakdowns.arrest_rate_by_district_year)
district_arrest_percentile = _on_staged(breakdowns.district_arrest_percentile)
ward_year_summary = _on_staged(breakdowns.ward_year_summary)
beat_year_summary = _on_staged(breakdowns.beat_year_summary)
domestic_share_by_area = _on_staged(breakdowns.domestic_share_by_area)
year_mismatch_report = _on_staged(breakdowns.year_mismatch_report)
duplicate_id_report = _on_raw(breakdowns.duplicate_id_report)
case_number_conflicts = _on_raw(breakdowns.case_number_conflicts)
near_repeat_decay = _on_raw(near_repeats.near_repeat_decay)
district_type_pivot = _on_staged(breakdowns.district_type_pivot)

daily_counts_gap_filled = _on_staged(timeseries.daily_counts_gap_filled)
rolling_28day_district_counts = _on_staged(timeseries.rolling_28day_district_counts)
anomalous_district_days = _on_staged(timeseries.anomalous_district_days)
moving_average_7day_citywide = _on_staged(timeseries.moving_average_7day_citywide)
cumulative_monthly_ytd = _on_staged(timeseries.cumulative_monthly_ytd)
trailing_12_month_by_type = _on_staged(timeseries.trailing_12_month_by_type)
monthly_seasonality_share = _on_staged(timeseries.monthly_seasonality_share)
year_to_date_comparison = _on_staged(timeseries.year_to_date_comparison)
type_change_points = _on_staged(change_points.type_change_points)
significant_hotspots = _on_staged(breakdowns.significant_hotspots)
yoy_by_type = _on_staged(timeseries.yoy_by_type)
yoy_by_district = _on_staged(timeseries.yoy_by_district)
repeat_location_blocks = _on_staged(timeseries.repeat_location_blocks)


# ---------------------------------------------------------------- history and merge audits


def _on_raw_and_feed(build):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return build(read_input(spark, data_dir, "crime_info"), read_feed_table(spark, data_dir))

    job.__name__ = build.__name__
    job.__doc__ = build.__doc__
    return job


latest_version_per_incident = _on_raw_and_feed(history.latest_version_per_incident)
latest_update_per_incident = _on_raw_and_feed(history.latest_update_per_incident)
incident_version_history = _on_raw_and_feed(history.incident_version_history)
incidents_as_of = _on_raw_and_feed(history.incidents_as_of)
arrest_status_changes = _on_raw_and_feed(history.arrest_status_changes)
correction_frequency = _on_raw_and_feed(history.correction_frequency)
upsert_change_log = _on_raw_and_feed(history.upsert_change_log)
field_change_frequency = _on_raw_and_feed(history.field_change_frequency)
monthly_count_revisions = _on_raw_and_feed(history.monthly_count_revisions)
late_records_missed = _on_raw_and_feed(feed_audit.late_records_missed)
new_incidents_per_run = _on_raw_and_feed(feed_audit.new_incidents_per_run)
recent_count_nowcast = _on_raw_and_feed(feed_audit.recent_count_nowcast)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table before and after an incremental load, compared as multisets."""
    raw = read_input(spark, data_dir, "crime_info")
    new = ingest.incremental_load(raw, _prepared_feed(spark, data_dir), _raw_table(spark, data_dir))
    return history.snapshot_diff(raw, new.table)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-by-year report after an incremental load, rewriting only touched years.

    The report over the current raw table is published first (as the daily
    refresh would have left it); the refreshed report is published as a new
    snapshot of the same table, so readers switch to it atomically.
    """
    raw = read_input(spark, data_dir, "crime_info")
    table = SnapshotTable(spark, table_root(spark, data_dir, "crimes_by_type"))
    published = table.write(reports.crimes_by_type(staging.stage_incidents(raw)))
    delta = ingest.to_raw(ingest.changed_since(
        _prepared_feed(spark, data_dir), ingest.watermark_value(raw)))
    refreshed = table.write(history.refresh_type_report(published, raw, delta))
    return reports.sort_report(refreshed, reports.REPORT_ORDER["crimes_by_type"])


def feed_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed run: records, distinct incidents, pages, requests, failures, newest update."""
    return feed_audit.feed_run_summary(
        read_feed_table(spark, data_dir), read_input(spark, data_dir, "feed_fetches"))


def incomplete_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed runs that stopped on an error instead of an empty page."""
    return feed_audit.incomplete_feed_runs(
        read_input(spark, data_dir, "feed_fetches"), read_feed_table(spark, data_dir))


def fetch_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested feed page: attempts, errors, final outcome and time spent retrying."""
    return feed_audit.fetch_retry_summary(read_input(spark, data_dir, "feed_fetches"))


def short_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short pages answered in the middle of a feed run, while later pages still had records."""
    return feed_audit.short_feed_pages(read_input(spark, data_dir, "feed_fetches"))


def feed_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed run: how long after their update records were received."""
    return feed_audit.feed_arrival_latency(read_feed_table(spark, data_dir))


def feed_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad feed records with the rules they break; good records go on, bad ones to quarantine.

    The clean records and the quarantined ones are published as two tables; the
    quarantine table is returned.
    """
    root = table_root(spark, data_dir, "validated_feed")
    checked = feed_audit.record_problems(read_feed_table(spark, data_dir))
    SnapshotTable(spark, f"{root}/clean").write(
        checked.where(F.size("problems") == 0).drop("problems"))
    bad = checked.where(F.size("problems") > 0).select(
        "id", "case_number", "run_id", "page_offset", "problems")
    return SnapshotTable(spark, f"{root}/quarantine").write(bad)


def near_duplicate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct IDs at the same block, of the same type, within ten minutes."""
    return duplicates.near_duplicate_incidents(read_input(spark, data_dir, "crime_info"))


def duplicate_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record ID with the group of IDs that probably describe the same incident."""
    return duplicates.duplicate_incident_groups(read_input(spark, data_dir, "crime_info"))


def missing_area_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents without a valid community area, with that of the nearest incident that has one."""
    return area_backfill.missing_area_backfill(staged_view(spark, data_dir), read_input(spark, data_dir, "community_areas"))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns that one or two others determine, with the rows that disagree, as proposals for rules."""
    return dependencies.column_dependencies(read_input(spark, data_dir, "crime_info"))


def feed_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of every feed column shifted in each run from those of all earlier runs."""
    profiles = SnapshotTable(spark, table_root(spark, data_dir, "column_profiles"))
    return column_drift.drift(column_drift.save(profiles, column_drift.profile(read_feed_table(spark, data_dir))))


# ---------------------------------------------------------------- streams


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after applying every feed run as its own chunk, as a stream."""
    root = table_root(spark, data_dir, "stream_load")
    table = chunked_load.stream_load(
        spark, table_path(data_dir, "crime_feed"),
        lambda: read_input(spark, data_dir, "crime_info"),
        f"{root}/raw", f"{root}/_checkpoint",
    )
    return table.read()


def stream_district_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per district and incident day, kept current by a stream of corrections."""
    root = table_root(spark, data_dir, "district_counts")
    table = district_counts.stream_district_daily_counts(
        spark, table_path(data_dir, "crime_feed"), f"{root}/counts", f"{root}/_checkpoint")
    return district_counts.latest_counts(spark, table)


def stream_type_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and arrests per year and crime type, kept current by a stream of corrections."""
    root = table_root(spark, data_dir, "type_year_counts")
    table = type_counts.stream_type_year_counts(
        spark, table_path(data_dir, "crime_feed"), table_path(data_dir, "crime_info"),
        f"{root}/counts", f"{root}/_checkpoint")
    return type_counts.latest_report(spark, table)


def stream_quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records failing validation, as landed in the quarantine sink by a stream."""
    root = table_root(spark, data_dir, "stream_quarantine")
    _, bad = quarantine.stream_quarantine(
        spark, table_path(data_dir, "crime_feed"), root)
    return quarantine.read_sink(
        spark, bad, "id string, case_number string, run_id long, page_offset long, problems array<string>")


# ---------------------------------------------------------------- models learned from the data


def arrest_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the arrest classifier; the fitted pipeline is saved with the run."""
    return learning.arrest_likelihood_model(
        read_input(spark, data_dir, "crime_info"), f"{new_run_dir(spark, 'arrest_model')}/pipeline")


def arrest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident with its arrest probability; the model's held-out error is published too."""
    raw = read_input(spark, data_dir, "crime_info")
    model_path = f"{new_run_dir(spark, 'arrest_model')}/pipeline"
    _publish(spark, data_dir, "arrest_model_error", learning.arrest_likelihood_model(raw, model_path))
    return learning.score_incidents(raw, model_path)


daily_count_forecast = _on_staged(learning.daily_count_forecast)
spatial_hotspot_clusters = _on_staged(learning.spatial_hotspot_clusters)
