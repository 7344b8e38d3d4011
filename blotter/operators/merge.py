"""Upsert of a delta into a target table on a business key.

Semantics (the loader's MERGE):

* For each key, the delta row with the greatest non-null version wins, ties to
  the greatest ``id`` as text; rows still tied are resolved by the greatest
  values of the remaining columns in column order, NULL lowest, so the choice
  is deterministic.
* A target row whose key has a winner with a strictly newer version than its
  own non-null version takes every column of the winner except the key (NULLs
  and ``id`` included).  Otherwise it stays as it is.  Repeated target keys are
  compared one by one.
* Delta rows whose key matches no target row are all inserted, repeats and
  NULL keys included (a NULL key never matches).
* Nothing is deleted.

Plan: the delta is reduced to one row per key (partial aggregation first, so a
key holding a third of the delta costs one row per map task), and the target is
left-joined to these rows; the same join tells which delta keys the target has.
Spark decides how to join when it plans, so pass a delta that is written already:
a small one is then broadcast and the target is not shuffled.  A large one is
shuffled with the target on the key, and skewed keys are split by the skew-join
handling.  Inserts are an anti join of the delta against the matched keys, a set
no larger than the delta's keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE = "_change"
UPDATED, UNCHANGED, INSERTED = "updated", "unchanged", "inserted"


def _winners(delta: DataFrame, key: str, version: str, tie: str, carried: Sequence[str]) -> DataFrame:
    """One row per non-null delta key with its winning version (NULL when no row has one).

    Keys without any versioned row still appear, so their rows are not inserted
    when the key exists in the target.
    """
    candidate = F.when(
        F.col(version).isNotNull(),
        F.struct(*[F.col(c).alias(c) for c in [version, tie, *carried]]),
    )
    return (
        delta.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(candidate).alias("_winner"))
        .withColumn("_in_delta", F.lit(True))
    )


def _update_columns(target: DataFrame, delta: DataFrame, key: str, update_columns):
    missing = [c for c in delta.columns if c not in target.columns]
    if missing:
        raise ValueError(f"delta has columns the target lacks: {missing}")
    if update_columns is None:
        update_columns = [c for c in delta.columns if c != key]
    return list(update_columns)


def upsert(
    target: DataFrame,
    delta: DataFrame,
    key: str = "case_number",
    version: str = "updated_on",
    tie: str = "id",
    update_columns: Sequence[str] | None = None,
    mark: bool = False,
) -> DataFrame:
    """Merge ``delta`` into ``target``; returns the resulting rows with target's columns.

    ``update_columns`` (default: every column the delta has) are the columns an
    update overwrites; the others keep the target's value, and on insert a
    column the delta lacks is NULL.  With ``mark`` an extra column ``_change``
    tells whether each row was updated, left unchanged or inserted.
    """
    cols = target.columns
    update_columns = _update_columns(target, delta, key, update_columns)
    carried = [c for c in update_columns if c not in (version, tie)]
    per_key = _winners(delta, key, version, tie, carried)

    joined = target.join(per_key, on=key, how="left")
    newer = F.coalesce(F.col(f"_winner.{version}") > F.col(version), F.lit(False))

    def pick(c: str):
        if c == key or c not in update_columns:
            return F.col(c)
        return F.when(newer, F.col(f"_winner.{c}")).otherwise(F.col(c)).alias(c)

    kept = joined.select(
        *[pick(c) for c in cols],
        F.when(newer, F.lit(UPDATED)).otherwise(F.lit(UNCHANGED)).alias(CHANGE),
    )

    matched_keys = joined.where(F.col("_in_delta")).select(key).distinct()
    inserted = (
        delta.join(matched_keys, on=key, how="left_anti")
        .select(*[
            (F.col(c) if c in delta.columns else F.lit(None).cast(target.schema[c].dataType)).alias(c)
            for c in cols
        ])
        .withColumn(CHANGE, F.lit(INSERTED))
    )
    result = kept.unionByName(inserted)
    return result if mark else result.drop(CHANGE)


def upsert_runs(
    target: DataFrame, delta: DataFrame, run: str, key: str = "case_number", version: str = "updated_on", tie: str = "id",
) -> DataFrame:
    """Upsert several runs one after the other, in one pass; returns every row that was ever in force.

    ``run`` is the column of ``delta`` that orders the runs.  ``_from`` is the run that
    brought a row (NULL if the target had it), ``_until`` the run that replaced it (NULL
    if it is still in force), and ``_change`` what the run did.

    A run's best row for a key replaces a row only when strictly newer, so each row needs
    just the best rows of later runs: at most one per key and run, whatever a run repeats.

    The records are dealt by key once, and every step works on the rows as they lie then.
    """
    cols = target.columns
    order = [version, tie, *[c for c in cols if c not in (key, version, tie)]]
    best = F.max(F.when(F.col(version).isNotNull(), F.struct(*order)))
    keyed = delta.select(*cols, run).where(F.col(run).isNotNull() & F.col(key).isNotNull()).repartition(key)
    per_run = keyed.groupBy(key, run).agg(best.alias("row"))
    per_key = per_run.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.col(run).alias("run"), "row"))).alias("_best"))

    # Keys that the target lacks start with all rows of the first run that has them.  No run
    # comes before the first, so "not later" finds its rows; an equality would deal all rows
    # anew, as would an anti join, which Spark moves before the dealing.
    held = target.select(key, F.lit(True).alias("_held"))
    new = per_key.join(held, key, "left").where(F.col("_held").isNull()).select(
        key, "_best", F.get("_best", F.lit(0))["run"].alias("_first"))
    brought = keyed.join(new, key).where(F.col(run) <= F.col("_first"))
    start = F.lit(None).cast(delta.schema[run].dataType)
    none = F.lit(None).cast(per_key.schema["_best"].dataType)
    begun = (
        target.join(per_key, key, "left").select(*cols, "_best", start.alias("_from"), F.lit(UNCHANGED).alias(CHANGE))
        .unionByName(brought.select(*cols, "_best", F.col(run).alias("_from"), F.lit(INSERTED).alias(CHANGE)))
        .unionByName(delta.where(F.col(key).isNull()).select(
            *cols, none.alias("_best"), F.col(run).alias("_from"), F.lit(INSERTED).alias(CHANGE))))

    def step(since: Column, change: Column, row: Column | None = None) -> Column:
        fields = [(F.col(c) if row is None else row[c]).alias(c) for c in order]
        return F.array(F.struct(since.alias("_from"), change.alias(CHANGE), *fields))

    def follow(steps: Column, later: Column) -> Column:
        newer = (later["row"][version] > F.element_at(steps, -1)[version]) & (
            F.col("_from").isNull() | (later["run"] > F.col("_from")))
        return F.when(newer, F.concat(steps, step(later["run"], F.lit(UPDATED), later["row"]))).otherwise(steps)

    first = step(F.col("_from"), F.col(CHANGE))
    steps = F.when(F.col("_best").isNull(), first).otherwise(F.aggregate("_best", first, follow))
    return begun.select(key, steps.alias("_steps")).select(key, "_steps", F.posexplode("_steps").alias("_place", "_step")).select(
        *[F.col(c) if c == key else F.col(f"_step.{c}").alias(c) for c in cols], f"_step.{CHANGE}", "_step._from",
        F.get("_steps", F.col("_place") + 1)["_from"].alias("_until"))


def matched_updates(
    target: DataFrame,
    delta: DataFrame,
    key: str = "case_number",
    version: str = "updated_on",
    tie: str = "id",
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """The target rows an upsert updates: ``key``, ``_old`` (the row before) and
    ``_new`` (the row after), both structs with the target's columns."""
    cols = target.columns
    update_columns = _update_columns(target, delta, key, update_columns)
    carried = [c for c in update_columns if c not in (version, tie)]
    per_key = _winners(delta, key, version, tie, carried)
    joined = target.join(per_key, on=key, how="inner").where(
        F.coalesce(F.col(f"_winner.{version}") > F.col(version), F.lit(False)))
    new = [
        (F.col(f"_winner.{c}") if (c != key and c in update_columns) else F.col(c)).alias(c)
        for c in cols
    ]
    return joined.select(
        key, F.struct(*[F.col(c) for c in cols]).alias("_old"), F.struct(*new).alias("_new"))
