"""Audits of the feed and of the loader's page requests.

Per-run summaries, incomplete runs, retry behaviour, records a cursor-based
load would miss, first sightings of incidents, arrival latency and record
validation.  Per-run tables have one row per daily run, so joining or
windowing over them is cheap; the large feed is only ever scanned and
aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import calendar_date, seconds_between, whole_seconds
from blotter.functions.parse import parse_coordinate, parse_feed_timestamp, valid_flag_text
from blotter.plans.ingest import prepare_feed


def feed_run_summary(feed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per run: records, distinct ids, pages, requests, failed requests, newest update."""
    received = feed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("page_offset").alias("pages"),
        F.max(parse_feed_timestamp(F.col("updated_on"))).alias("max_updated_on"),
    )
    requested = fetches.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("failed_requests"),
    )
    joined = received.join(requested, "run_id", "full_outer")
    return joined.select(
        "run_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("records", "distinct_ids", "pages", "requests", "failed_requests")],
        "max_updated_on",
    )


def incomplete_feed_runs(fetches: DataFrame, feed: DataFrame) -> DataFrame:
    """Runs whose last request did not return an empty page with status 200."""
    last = fetches.groupBy("run_id").agg(F.max(F.struct(
        "page_offset", "attempt", "status_code", "error", "rows_returned")).alias("_l"))
    complete = F.coalesce(
        (F.col("_l.status_code") == 200) & (F.col("_l.rows_returned") == 0), F.lit(False))
    incomplete = last.where(~complete).select(
        "run_id", F.col("_l.page_offset").alias("last_page_offset"),
        F.col("_l.attempt").alias("last_attempt"), F.col("_l.status_code").alias("last_status"),
        F.col("_l.error").alias("last_error"))
    records = feed.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))
    return incomplete.join(records, "run_id", "left").select(
        "run_id", "last_page_offset", "last_attempt", "last_status", "last_error",
        F.coalesce("records", F.lit(0)).alias("records"))


def fetch_retry_summary(fetches: DataFrame) -> DataFrame:
    """Per requested page: attempts, errors, final status and time spent retrying."""
    out = fetches.groupBy("run_id", "page_offset").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.max(F.struct("attempt", "status_code")).alias("_last"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    return out.select(
        "run_id", "page_offset", "attempts", "errors",
        F.col("_last.status_code").alias("final_status"),
        F.coalesce(F.col("_last.status_code") == 200, F.lit(False)).alias("succeeded"),
        "first_requested_at", "last_requested_at",
        seconds_between(F.col("first_requested_at"), F.col("last_requested_at")).alias(
            "retry_seconds"),
    )


def late_records_missed(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows updated before the cursor in force when their run fetched them.

    The cursor of run r is the newest update time in the raw table and in all
    earlier runs, cut to seconds: a running maximum over the per-run maxima
    (one row per run), joined back to the feed on the run id.  There is one run
    a day, so the cursors are broadcast and the feed is not shuffled.
    """
    parsed = feed.select("id", "case_number", "run_id",
                         parse_feed_timestamp(F.col("updated_on")).alias("updated_on"))
    per_run = parsed.groupBy("run_id").agg(F.max("updated_on").alias("_run_max"))
    raw_max = raw.agg(F.max("updated_on")).scalar()
    earlier = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    cursors = per_run.select(
        "run_id",
        whole_seconds(F.greatest(F.max("_run_max").over(earlier), raw_max)).alias("cursor"))
    return (
        parsed.where(F.col("updated_on").isNotNull())
        .join(F.broadcast(cursors), "run_id")
        .where(F.col("updated_on") < F.col("cursor"))
        .select("id", "case_number", "run_id", "updated_on", "cursor")
    )


def new_incidents_per_run(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Per run: records, ids seen for the first time, ids already known, rows without id.

    Known ids are those of the raw table or of an earlier run.  Each feed id
    gets its first run with one aggregate; membership in the raw table is a
    semi join of the raw ids with the (much smaller) set of feed ids.
    """
    pairs = feed.where(F.col("id").isNotNull()).select("run_id", "id").distinct()
    first_run = pairs.groupBy("id").agg(F.min("run_id").alias("_first_run"))
    in_raw = raw.select("id").join(first_run.select("id"), "id", "left_semi").distinct().withColumn(
        "_in_raw", F.lit(True))
    tagged = pairs.join(first_run, "id").join(in_raw, "id", "left")
    is_new = (F.col("run_id") == F.col("_first_run")) & F.col("_in_raw").isNull()
    per_run_ids = tagged.groupBy("run_id").agg(
        F.count_if(is_new).alias("new_ids"), F.count_if(~is_new).alias("known_ids"))
    per_run_rows = feed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("id").isNull()).alias("null_ids"))
    return per_run_rows.join(per_run_ids, "run_id", "left").select(
        "run_id", "records", F.coalesce("new_ids", F.lit(0)).alias("new_ids"),
        F.coalesce("known_ids", F.lit(0)).alias("known_ids"), "null_ids")


def feed_arrival_latency(feed: DataFrame) -> DataFrame:
    """Per run: least, mean and greatest seconds from a record's update to its receipt."""
    parsed = feed.select("run_id", "fetched_at",
                         parse_feed_timestamp(F.col("updated_on")).alias("updated_on")).where(
        F.col("updated_on").isNotNull())
    latency = seconds_between(F.col("updated_on"), F.col("fetched_at"))
    return parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(latency).alias("min_latency_s"),
        F.avg(latency).alias("avg_latency_s"),
        F.max(latency).alias("max_latency_s"),
    )


# Names of the validation rules, in alphabetical order (the order problems are listed in).
PROBLEMS = [
    "bad_arrest", "bad_coordinates", "bad_date", "bad_domestic", "bad_updated_on",
    "missing_case_number", "missing_id",
]


def record_problems(feed: DataFrame) -> DataFrame:
    """Feed rows with ``problems``: the sorted names of the validation rules they break."""
    def bad_coordinate(name: str):
        c = F.col(name)
        return c.isNotNull() & parse_coordinate(c).isNull()

    tests = {
        "bad_arrest": ~valid_flag_text(F.col("arrest")),
        "bad_coordinates": bad_coordinate("latitude") | bad_coordinate("longitude"),
        "bad_date": parse_feed_timestamp(F.col("date")).isNull(),
        "bad_domestic": ~valid_flag_text(F.col("domestic")),
        "bad_updated_on": parse_feed_timestamp(F.col("updated_on")).isNull(),
        "missing_case_number": F.col("case_number").isNull(),
        "missing_id": F.col("id").isNull(),
    }
    found = F.filter(
        F.array(*[F.when(tests[name], F.lit(name)) for name in PROBLEMS]), lambda x: x.isNotNull())
    return feed.withColumn("problems", found)


def feed_record_validation(feed: DataFrame) -> DataFrame:
    """Bad feed rows with their problems; good rows are not listed."""
    checked = record_problems(feed)
    return checked.where(F.size("problems") > 0).select(
        "id", "case_number", "run_id", "page_offset", "problems")


def short_feed_pages(fetches: DataFrame) -> DataFrame:
    """Pages answered with fewer records than asked for while a later page of the same
    run still returned records: a sign the feed dropped rows in the middle of a run.

    Each page's outcome is its last attempt; per run, the records of the pages
    after it are summed with a window over that run's pages (one row per page).
    """
    last = fetches.groupBy("run_id", "page_offset").agg(
        F.max(F.struct("attempt", "status_code", "rows_returned", "page_limit")).alias("_l"))
    pages = last.where(F.col("_l.status_code") == 200).select(
        "run_id", "page_offset", F.col("_l.rows_returned").alias("rows_returned"),
        F.col("_l.page_limit").alias("page_limit"))
    after = Window.partitionBy("run_id").orderBy("page_offset").rowsBetween(
        1, Window.unboundedFollowing)
    pages = pages.withColumn(
        "later_rows", F.coalesce(F.sum("rows_returned").over(after), F.lit(0)).cast("long"))
    return pages.where(
        (F.col("rows_returned") < F.col("page_limit")) & (F.col("later_rows") > 0))


def recent_count_nowcast(raw: DataFrame, feed: DataFrame, delays: int = 30) -> DataFrame:
    """New incidents per day as reported so far, and as expected once late reports are in.

    How much a day's count grows from one day after it to the next is learnt from the
    days that are old enough to tell, and applied to those that are not (the chain
    ladder of insurers).
    """
    prepared = prepare_feed(feed, keep_loader_fields=True).where(F.col("id").isNotNull())
    received = F.to_date(F.col("run_id").cast("string"), "yyyyMMdd")
    seen = prepared.groupBy("id").agg(F.min(F.struct("run_id", calendar_date(F.col("date")).isNull().alias("undated"),
                                                     calendar_date(F.col("date")).alias("day"))).alias("first"))
    new = seen.join(raw.select("id").distinct(), "id", "left_anti").select(
        F.to_date(F.col("first.run_id").cast("string"), "yyyyMMdd").alias("received"), "first.day")
    span = feed.select(received.alias("d")).agg(F.min("d").alias("start"), F.max("d").alias("last"))
    days = span.where(F.col("start").isNotNull()).select(F.explode(F.sequence("start", "last")).alias("day"), "last")
    late = new.where(F.col("day").isNotNull()).groupBy("day", F.datediff("received", "day").alias("delay")).agg(F.count("*").alias("n"))
    aged = days.withColumn("age", F.datediff("last", "day")).join(late, "day", "left")

    def by(delay) -> Column:
        return F.sum(F.when(F.col("delay") <= delay, F.col("n")).otherwise(0))

    # One row from here on: for each delay, how much later counts exceed earlier ones.
    factors = aged.agg(F.array(*[
        F.coalesce(F.sum(F.when((F.col("age") > k) & (F.col("delay") <= k + 1), F.col("n")))
                   / F.nullif(F.sum(F.when((F.col("age") > k) & (F.col("delay") <= k), F.col("n"))), F.lit(0)), F.lit(1.0))
        for k in range(delays)]).alias("factors"))
    reported = aged.groupBy("day", "age").agg(by(F.col("age")).alias("reported"))
    growth = F.aggregate(F.slice("factors", F.least("age", F.lit(delays)) + 1, delays), F.lit(1.0), lambda a, f: a * f)
    return reported.crossJoin(F.broadcast(factors)).select("day", "reported", (F.col("reported") * growth).alias("expected"))
