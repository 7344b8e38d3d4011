"""Community areas for incidents recorded without a valid one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.nearest import nearest_places


def missing_area_backfill(staged: DataFrame, areas: DataFrame) -> DataFrame:
    """Each staged incident without a valid area, with the area of the nearest incident that has one.

    An area is valid if the reference table ``areas`` lists it.  Of several equally near
    incidents the area most of them have counts, then the smallest as text.  Without
    coordinates, or if no incident qualifies, ``filled_area`` and ``distance_m`` are null.
    """
    valid = areas.select(F.col("area_number").alias("community_area")).dropna().distinct().withColumn("valid", F.lit(True))
    rows = (staged.select("crime_id", "community_area", "latitude", "longitude")
            .join(valid, "community_area", "left"))
    located = rows.where("abs(latitude) < double('infinity') AND abs(longitude) < double('infinity')")
    places = (located.where("valid").groupBy("latitude", "longitude", "community_area")
              .agg(F.count("*").alias("incidents")))
    points = located.where("valid IS NULL").select("latitude", "longitude").distinct()
    votes = (nearest_places(points, places).groupBy("latitude", "longitude", "distance", "place.community_area")
             .agg(F.sum("place.incidents").alias("incidents")))
    filled = votes.groupBy("latitude", "longitude").agg(
        F.min(F.struct(-F.col("incidents"), "community_area", "distance")).alias("best"))
    return rows.where("valid IS NULL").join(filled, ["latitude", "longitude"], "left").select(
        "crime_id", F.col("community_area").alias("recorded_area"), F.col("best.community_area").alias("filled_area"),
        F.round("best.distance").cast("long").alias("distance_m"))
