"""Nearest places on a sphere, however far away they are.

The places lie in cells of space that divide into smaller ones.  Every point goes
down from the largest cells: at each level it keeps only cells whose nearest place may
be as near as the farthest one of another cell, so few cells are left to each point and
no point meets all places.  A dense spot only means more levels with many cells in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.config import new_run_dir

EARTH_RADIUS_M = 6_371_000
#: Cells are 1 / 2^level of the radius wide: from 1,600 km to 10 cm on the earth.
LEVELS = range(2, 27, 3)
#: Allowance for rounding, in radiuses: less than a thousandth of a millimetre on the earth.
_ROUNDING = 1e-13
_AXES = ("x", "y", "z")


def _with_axes(df: DataFrame) -> DataFrame:
    """Adds the position in space: the straight distance grows with that along the sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(level: int) -> list[Column]:
    return [F.floor(F.col(a) * 2 ** level).alias(f"cell_{a}") for a in _AXES]


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance in metres between two places given in degrees."""
    lat, lon = (F.sin(F.radians(b - a) / 2) for a, b in ((lat_a, lat_b), (lon_a, lon_b)))
    half = lat * lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon * lon
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """``latitude`` and ``longitude`` of each point, its ``distance`` in metres and ``place``, a row of ``places``.

    Both inputs have finite ``latitude`` and ``longitude`` in degrees; points are
    distinct.  All places that are equally near are returned.
    """
    path = new_run_dir(places.sparkSession, "places")
    _with_axes(places.select("latitude", "longitude", F.struct("*").alias("place"))).write.parquet(path)
    places = places.sparkSession.read.parquet(path)
    point, cell = Window.partitionBy("latitude", "longitude"), [f"cell_{a}" for a in _AXES]
    left = _with_axes(points.select("latitude", "longitude"))
    for above, level in zip([None, *LEVELS], LEVELS):
        extent = [bound(a).alias(f"{name}_{a}") for a in _AXES for name, bound in (("low", F.min), ("high", F.max))]
        cells = places.groupBy(*_cell(level)).agg(*extent)
        if above is None:
            left = left.crossJoin(F.broadcast(cells))  # some 300 cells cover a sphere
        else:
            inside = [F.shiftright(c, level - above).alias(f"in_{c}") for c in cell]
            left = (left.withColumnsRenamed({c: f"in_{c}" for c in cell})
                    .join(cells.select("*", *inside), [f"in_{c}" for c in cell]))
        below, beyond = ([F.col(f"low_{a}") - F.col(a) for a in _AXES], [F.col(a) - F.col(f"high_{a}") for a in _AXES])
        least = _length([F.greatest(b, c, F.lit(0.0)) for b, c in zip(below, beyond)])
        most = _length([F.greatest(F.abs(b), F.abs(c)) for b, c in zip(below, beyond)])
        left = (left.withColumn("least", least).withColumn("most", F.min(most).over(point))
                .where(F.col("least") <= F.col("most") + _ROUNDING)
                .select("latitude", "longitude", *_AXES, *cell))
    stored = places.select("place", *_cell(LEVELS[-1]))
    distance = great_circle(F.col("latitude"), F.col("longitude"), F.col("place.latitude"), F.col("place.longitude"))
    return (left.join(stored, cell).select("latitude", "longitude", distance.alias("distance"), "place")
            .withColumn("nearest", F.min("distance").over(point)).where("distance = nearest").drop("nearest"))
