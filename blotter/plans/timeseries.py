"""Daily, monthly and yearly series: gap-filled counts, trailing windows,
anomalies, running totals and period comparisons.

Every series is first reduced to one row per group and period with a grouped
count; the calendar is then generated per group with ``sequence`` + ``explode``
and joined to the counts on (group, period).  Windows run over those small
series only.  Date parameters are arguments with the defaults the reports use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import exact_pct
from blotter.operators.aggregates import count_by
from blotter.operators.periods import (
    day_number,
    expand_days,
    expand_months,
    period_change,
    running_total,
    trailing_range_sum,
)
from blotter.plans import reports

RANGE_START = dt.date(2026, 1, 1)
RANGE_END = dt.date(2026, 11, 30)


def _daily(staged: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Incidents per (district, day) for staged rows dated within [start, end]."""
    in_range = staged.where(F.col("crime_date").between(F.lit(start), F.lit(end)))
    return count_by(
        in_range, ["police_district", F.col("crime_date").alias("day")], total="incidents")


def _district_grid(staged: DataFrame, start: dt.date, end: dt.date,
                   grid_start: dt.date | None = None) -> DataFrame:
    """Every (district, day) from grid_start to end, for the districts active in [start, end]."""
    active = (
        staged.where(F.col("police_district").isNotNull()
                     & F.col("crime_date").between(F.lit(start), F.lit(end)))
        .select("police_district").distinct()
    )
    return expand_days(active, F.lit(grid_start or start), F.lit(end))


def daily_counts_gap_filled(
    staged: DataFrame, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    """Incidents per district and day of [start, end], days without incidents as 0."""
    grid = _district_grid(staged, start, end)
    counts = _daily(staged, start, end)
    return grid.join(counts, ["police_district", "day"], "left").select(
        "police_district", "day", F.coalesce("incidents", F.lit(0)).alias("incidents"))


def rolling_28day_district_counts(
    staged: DataFrame, start: dt.date = RANGE_START, end: dt.date = RANGE_END, width: int = 28
) -> DataFrame:
    """Per district and day: incidents that day and over the trailing ``width`` days."""
    lead_in = start - dt.timedelta(days=width - 1)
    grid = _district_grid(staged, start, end, lead_in)
    counts = _daily(staged, lead_in, end)
    filled = grid.join(counts, ["police_district", "day"], "left").withColumn(
        "incidents", F.coalesce("incidents", F.lit(0)))
    out = trailing_range_sum(
        filled, ["police_district"], day_number(F.col("day")), "incidents", width, "incidents_28d")
    return out.where(F.col("day") >= F.lit(start)).select(
        "police_district", "day", "incidents", F.col("incidents_28d").cast("long"))


def anomalous_district_days(
    staged: DataFrame, start: dt.date = RANGE_START, end: dt.date = RANGE_END,
    baseline_days: int = 28, threshold: float = 3.0,
) -> DataFrame:
    """District-days at least ``threshold`` sample deviations above the previous days' mean."""
    daily = daily_counts_gap_filled(staged, start, end)
    w = Window.partitionBy("police_district").orderBy(day_number(F.col("day"))).rangeBetween(
        -baseline_days, -1)
    # Mean and sample deviation from exact integer sums over the window, each
    # rounded once: (n * sum(x^2) - sum(x)^2) / (n * (n - 1)) is exact in longs.
    n, total, squares = (F.count("incidents").over(w), F.sum("incidents").over(w),
                         F.sum(F.col("incidents") * F.col("incidents")).over(w))
    scored = (
        daily.withColumn("_n", n).withColumn("_s", total).withColumn("_q", squares)
        .where(F.col("day") >= F.lit(start + dt.timedelta(days=baseline_days)))
        .withColumn("baseline_mean", F.col("_s").cast("double") / F.col("_n").cast("double"))
        .withColumn("baseline_std", F.sqrt(
            (F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")).cast("double")
            / (F.col("_n") * (F.col("_n") - 1)).cast("double")))
        .withColumn("z_score", (F.col("incidents") - F.col("baseline_mean")) / F.col("baseline_std"))
    )
    return scored.where((F.col("baseline_std") > 0) & (F.col("z_score") >= threshold)).select(
        "police_district", "day", "incidents", "baseline_mean", "baseline_std", "z_score")


def moving_average_7day_citywide(staged: DataFrame, width: int = 7) -> DataFrame:
    """Citywide incidents per day, every day from first to last date, with a trailing mean.

    The series has one row per calendar day, so its single window partition is
    bounded by the time span, not by the number of incidents.
    """
    dated = staged.where(F.col("crime_date").isNotNull())
    counts = count_by(dated, [F.col("crime_date").alias("day")], total="incidents")
    span = dated.agg(F.min("crime_date").alias("first"), F.max("crime_date").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day"))
    filled = days.join(counts, "day", "left").withColumn(
        "incidents", F.coalesce("incidents", F.lit(0)))
    w = Window.orderBy("day").rowsBetween(-(width - 1), Window.currentRow)
    return filled.withColumn("avg_7d", F.avg("incidents").over(w)).select(
        "day", "incidents", "avg_7d")


def cumulative_monthly_ytd(staged: DataFrame) -> DataFrame:
    """Monthly counts with year-to-date running totals, per year."""
    monthly = reports.monthly_trend(staged).where(F.col("crime_year").isNotNull())
    out = running_total(monthly, ["crime_year"], "crime_month", "total_crimes", "ytd_crimes")
    out = running_total(out, ["crime_year"], "crime_month", "total_arrests", "ytd_arrests")
    return out.select(
        "crime_year", "crime_month", "total_crimes", "total_arrests",
        F.col("ytd_crimes").cast("long"), F.col("ytd_arrests").cast("long"))


def trailing_12_month_by_type(staged: DataFrame, months: int = 12) -> DataFrame:
    """Monthly counts per crime type, months filled with 0, with trailing 12-month sums."""
    dated = staged.where(F.col("crime_date").isNotNull()).select(
        "crime_type", F.trunc("crime_date", "month").alias("month"))
    counts = count_by(dated, ["crime_type", "month"])
    last = dated.agg(F.max("month")).scalar()
    firsts = dated.groupBy("crime_type").agg(F.min("month").alias("first"))
    grid = expand_months(firsts, F.col("first"), last).drop("first")
    filled = grid.join(counts, grid["crime_type"].eqNullSafe(counts["crime_type"])
                       & (grid["month"] == counts["month"]), "left").select(
        grid["crime_type"], grid["month"], F.coalesce(counts["total_crimes"], F.lit(0)).alias(
            "total_crimes"))
    month_index = F.year("month") * 12 + F.month("month")
    out = trailing_range_sum(filled, ["crime_type"], month_index, "total_crimes", months,
                             "trailing_12m")
    return out.select("crime_type", "month", "total_crimes", F.col("trailing_12m").cast("long"))


def monthly_seasonality_share(staged: DataFrame) -> DataFrame:
    """Share of all dated incidents in each calendar month, over all years."""
    dated = staged.where(F.col("crime_date").isNotNull())
    per_month = count_by(dated, [F.month("crime_date").alias("crime_month")])
    everything = Window.partitionBy()
    return per_month.withColumn(
        "share_pct", exact_pct(F.col("total_crimes"), F.sum("total_crimes").over(everything)))


def year_to_date_comparison(staged: DataFrame) -> DataFrame:
    """Year-to-date incidents per type against the same span of the previous year.

    The latest date arrives as a scalar subquery, so the whole report is one plan.
    """
    dated = staged.where(F.col("crime_date").isNotNull())
    latest = dated.agg(F.max("crime_date")).scalar()
    cur_start = F.make_date(F.year(latest), F.lit(1), F.lit(1))
    prev_start = F.make_date(F.year(latest) - 1, F.lit(1), F.lit(1))
    prev_end = F.add_months(latest, -12)
    d = F.col("crime_date")
    in_cur = d.between(cur_start, latest)
    in_prev = d.between(prev_start, prev_end)
    out = dated.where(in_cur | in_prev).groupBy("crime_type").agg(
        F.count_if(in_cur).alias("ytd_current"), F.count_if(in_prev).alias("ytd_previous"))
    out = out.withColumn("change", F.col("ytd_current") - F.col("ytd_previous"))
    return out.withColumn("change_pct", exact_pct(F.col("change"), F.col("ytd_previous")))


def yoy_by_type(staged: DataFrame) -> DataFrame:
    """Year-over-year change of incident counts per crime type."""
    yearly = count_by(staged.where(F.col("crime_year").isNotNull()), ["crime_type", "crime_year"])
    return period_change(yearly, "crime_year", "total_crimes", ["crime_type"])


def yoy_by_district(staged: DataFrame) -> DataFrame:
    """Year-over-year change of incidents (and arrest counts) per police district."""
    yearly = count_by(
        staged.where(F.col("crime_year").isNotNull()), ["police_district", "crime_year"],
        {"total_arrests": F.col("is_arrest")})
    return period_change(yearly, "crime_year", "total_crimes", ["police_district"])


def repeat_location_blocks(staged: DataFrame, days: int = 7, minimum: int = 5) -> DataFrame:
    """Block-days where the (normalised) block had at least ``minimum`` incidents in
    the ``days`` days ending that day."""
    from blotter.functions.text import normalize_text

    located = staged.select(
        normalize_text(F.col("incident_occured_block")).alias("block"), "crime_date"
    ).where(F.col("block").isNotNull() & F.col("crime_date").isNotNull())
    per_day = count_by(located, ["block", F.col("crime_date").alias("window_end")], total="n")
    out = trailing_range_sum(per_day, ["block"], day_number(F.col("window_end")), "n", days,
                             "incidents_7d")
    return out.where(F.col("incidents_7d") >= minimum).select(
        "block", "window_end", F.col("incidents_7d").cast("long"))
