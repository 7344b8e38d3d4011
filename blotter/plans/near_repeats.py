"""Near repeats: how often incidents of a type follow one another nearby.

Pairs are counted, never listed.  Space and time are cut into tiles that hold many
incidents, so thinly spread ones cost little more than being sorted.  A row near a
tile's lower border also visits the tile before, and so both rows of a pair meet in
exactly one tile that at least one of them belongs to in each direction.  There, rows
are compared in the order of their days, only as far as the longest lag.

The rows of a crowded tile are cut into blocks of a limited size, and every two blocks
meet on their own.  The busiest place thus spreads over many tasks, and none of them
grows with it.

Rows that share an id are no pair.  Their pairs are counted in the same way, per
id, and taken off.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.config import ship_package

EARTH_RADIUS = 6_371_000.0
BLOCK_ROWS = 4096
#: Sides of a tile, as multiples of the distance and of the longest lag.
_TILE = 4
#: The distance is taken as this much longer where rows are dealt, against rounding.
_MARGIN = 1.001


def _starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Which rows differ in ``keys`` from the row before."""
    starts = np.zeros(len(rows), bool)
    starts[:1] = True
    for key in keys:
        codes = rows[key].combine_chunks().dictionary_encode().indices.to_numpy()
        starts[1:] |= codes[1:] != codes[:-1]
    return starts


def _count_pairs(rows: pa.Table, starts: np.ndarray, metres: float, weeks: int) -> pa.RecordBatch:
    """Pairs per type and week of lag within groups of rows, each in the order of days."""
    kinds = rows["crime_type"].combine_chunks().dictionary_encode()
    kind = kinds.indices.to_numpy().astype(np.int64)
    x, y, z, day, copies, marks = (rows[c].to_numpy() for c in ("x", "y", "z", "day", "rows", "marks"))
    # The straight line between two places that are ``metres`` apart, on a sphere of radius 1.
    farthest = (2 * math.sin(metres / EARTH_RADIUS / 2)) ** 2
    days = 7 * weeks
    found = np.zeros(len(kinds.dictionary) * days, np.int64)
    alone = marks == 0  # rows at one place on one day meet each other once
    np.add.at(found, kind[alone] * days, copies[alone] * (copies[alone] - 1) // 2)

    order = (np.cumsum(starts) << 32) + day
    too_late = np.searchsorted(order, order + days)
    first, ahead = np.arange(len(rows)), 1
    while len(first := first[too_late[first] > first + ahead]):
        second = first + ahead
        apart = (x[first] - x[second]) ** 2 + (y[first] - y[second]) ** 2 + (z[first] - z[second]) ** 2
        near = (apart <= farthest) & (marks[first] & marks[second] == 0)
        i, j = first[near], second[near]
        np.add.at(found, kind[i] * days + day[j] - day[i], copies[i] * copies[j])
        ahead += 1
    by_week = found.reshape(-1, weeks, 7).sum(axis=2)
    return pa.RecordBatch.from_arrays(
        [kinds.dictionary, pa.array(list(by_week), pa.list_(pa.int64()))], ["crime_type", "counts"])


def _pairs_by_week(rows: DataFrame, group: list[str], metres: float, weeks: int) -> DataFrame:
    """``crime_type``, ``lag_week`` and ``pairs`` among the rows that agree on ``group``."""
    height = math.degrees(metres / EARTH_RADIUS) * _MARGIN
    # Meridians meet at the poles, so the width follows from the row farthest from the equator.
    narrowest = F.cos(F.radians(rows.agg(F.max(F.abs("latitude"))).scalar()))
    width = F.asin(F.least(F.lit(1.0), F.lit(math.sin(metres / EARTH_RADIUS / 2)) / F.abs(narrowest)))
    around = F.greatest(F.lit(3), F.floor(F.lit(math.pi / _MARGIN) / width))
    columns = F.greatest(F.lit(3), F.floor(around / _TILE))

    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = rows.groupBy(*group, "latitude", "longitude", "day").agg(F.count("*").alias("rows")).select(
        *group, (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
        F.col("day").cast("long").alias("day"), "rows",
        (F.col("day") / (_TILE * 7 * weeks)).alias("_period"), (F.col("latitude") / (_TILE * height)).alias("_south"),
        ((F.col("longitude") + 180) / 360 * columns).alias("_west"), (columns / around).alias("_reach"))

    # A row's marks tell in which directions it only visits a tile; rows that share a mark don't meet there.
    reach = {"_period": F.lit(_MARGIN / _TILE), "_south": F.lit(1 / _TILE), "_west": F.col("_reach")}
    visits = {c: F.getbit("marks", F.lit(bit)).cast("long") for bit, c in enumerate(reach)}
    placed = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("marks"))
    for c, near in reach.items():
        placed = placed.where((visits[c] == 0) | (F.col(c) - F.floor(c) <= near))
    tile = [*group, "period", "south", "west"]
    placed = placed.select(
        *group, "x", "y", "z", "day", "rows", "marks", (F.floor("_period") - visits["_period"]).alias("period"),
        (F.floor("_south") - visits["_south"]).alias("south"),
        F.pmod(F.floor("_west") - visits["_west"], columns).alias("west"))
    crowded = placed.groupBy(*tile).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("blocks > 1")
    dealt = (
        placed.join(crowded, tile, "left").na.fill(1, ["blocks"])
        .withColumn("block", F.pmod(F.xxhash64("x", "y", "z", "day"), "blocks"))
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .withColumn("marks", F.expr("marks + CASE WHEN block < other THEN 8 WHEN block > other THEN 16 ELSE 0 END"))
        .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}))
    meeting = ["south", "west", "period", "one", "two", *group]
    ordered = dealt.select(*meeting, "x", "y", "z", "day", "rows", "marks").repartition(*meeting).sortWithinPartitions(
        *meeting, "day")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []  # the last group may go on in the next batch
        for batch in batches:
            held = pa.Table.from_batches([*waiting, batch])
            starts = _starts(held, meeting)
            whole = int(np.flatnonzero(starts)[-1]) if len(held) else 0
            if whole:
                yield _count_pairs(held[:whole], starts[:whole], metres, weeks)
            waiting = held[whole:].to_batches()
        if waiting:
            held = pa.Table.from_batches(waiting)
            yield _count_pairs(held, _starts(held, meeting), metres, weeks)

    counted = ordered.mapInArrow(run, "crime_type string, counts array<long>")
    return counted.select("crime_type", F.posexplode("counts").alias("lag_week", "pairs")).groupBy(
        "crime_type", "lag_week").agg(F.sum("pairs").alias("pairs"))


def near_repeat_decay(raw: DataFrame, metres: float = 200.0, weeks: int = 26) -> DataFrame:
    """Pairs of incidents of a type within 200 metres, by the weeks between them, to see how fast the risk fades."""
    ship_package(raw.sparkSession)
    place = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude")]
    usable = raw.dropna(subset=["id", "date", "primary_type"]).where(place[0] & place[1]).select(
        F.col("primary_type").alias("crime_type"), "id", "latitude", "longitude",
        F.unix_date(F.col("date").cast("date")).alias("day"))
    repeated = usable.groupBy("crime_type", "id").agg(F.count("*").alias("n")).where("n > 1")
    same_id = usable.join(repeated, ["crime_type", "id"], "left_semi")
    pairs = _pairs_by_week(usable, ["crime_type"], metres, weeks).unionByName(
        _pairs_by_week(same_id, ["crime_type", "id"], metres, weeks).withColumn("pairs", -F.col("pairs")))
    total = pairs.groupBy("crime_type", "lag_week").agg(F.sum("pairs").alias("pairs"))
    every = usable.select("crime_type").distinct().withColumn(
        "lag_week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    return every.join(total, ["crime_type", "lag_week"], "left").select(
        "crime_type", "lag_week", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"))
