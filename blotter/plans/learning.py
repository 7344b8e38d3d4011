"""Models learned from the incidents: an arrest classifier (Spark MLlib), a
per-district daily forecast and the dense spots of the incident map.

Training runs on the executors (MLlib aggregates gradients across partitions); only model coefficients and a few metrics reach the
driver.  Inputs that are iterated over are persisted for the duration of the
fit and released afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import weekday_sunday0
from blotter.functions.text import normalize_text
from blotter.operators.aggregates import count_by
from blotter.operators.periods import expand_days

CATEGORICAL = ["crime_type", "place", "police_district", "hour", "day_of_week", "month"]


def arrest_features(raw: DataFrame) -> DataFrame:
    """One row per incident with an id: what the classifier may look at, and its label.

    Type, place, time and domestic flag are the inputs; a missing value is a
    category of its own, so every incident can be scored.
    """
    def known(value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit("UNKNOWN"))

    return raw.where(F.col("id").isNotNull()).select(
        F.col("id").alias("crime_id"),
        F.col("primary_type"), F.col("district"),
        known(F.col("primary_type")).alias("crime_type"),
        known(normalize_text(F.col("location_description"))).alias("place"),
        known(F.col("district")).alias("police_district"),
        known(F.hour("date")).alias("hour"),
        known(weekday_sunday0(F.col("date"))).alias("day_of_week"),
        known(F.month("date")).alias("month"),
        F.coalesce("domestic", F.lit(False)).cast("double").alias("domestic"),
        F.coalesce("arrest", F.lit(False)).cast("double").alias("label"),
    )


def held_out(df: DataFrame, test_share: int = 20) -> tuple[DataFrame, DataFrame]:
    """Split by a hash of the record id: stable across runs and partitionings."""
    bucket = F.pmod(F.xxhash64("crime_id"), F.lit(100))
    return df.where(bucket >= test_share), df.where(bucket < test_share)


def arrest_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["domestic"],
        outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def arrest_likelihood_model(raw: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train the arrest classifier on 80% of incidents, evaluate on the held-out 20%.

    Returns one row of metrics: rows used, area under the ROC curve, mean squared
    error of the probability, accuracy at 0.5 and the accuracy of always
    predicting the majority class.
    """
    features = arrest_features(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = held_out(features)
        fitted = arrest_pipeline().fit(train)
        if model_path:
            fitted.write().overwrite().save(model_path)
        scored = fitted.transform(test)
        summary = scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((arrest_probability() - F.col("label")) ** 2).alias("squared_error"),
            F.avg("label").alias("_positive"),
        )
        train_rows = train.agg(F.count(F.lit(1))).scalar()
        out = summary.select(
            F.lit("logistic_regression").alias("model"),
            train_rows.alias("train_rows"),
            "test_rows",
            area_under_roc(scored).alias("area_under_roc"),
            "squared_error",
            "accuracy",
            F.greatest(F.col("_positive"), 1 - F.col("_positive")).alias("majority_accuracy"),
        )
        return _materialize(out)
    finally:
        features.unpersist()


def arrest_probability() -> Column:
    """The fitted pipeline's probability of an arrest."""
    return vector_to_array(F.col("probability"))[1]


def score_incidents(raw: DataFrame, model_path: str) -> DataFrame:
    """Every incident with the arrest probability a saved pipeline gives it."""
    scored = PipelineModel.load(model_path).transform(arrest_features(raw))
    return scored.select(
        "crime_id", F.col("primary_type").alias("crime_type"), F.col("district").alias("police_district"),
        (F.col("label") == 1).alias("is_arrest"), arrest_probability().alias("arrest_probability"))


def area_under_roc(scored: DataFrame, bins: int = 10_000) -> Column:
    """Area under the ROC curve from a histogram of scores, as a scalar subquery.

    Positive and negative labels are counted per score bin (a grouped
    aggregate, so the test set is never sorted globally); the curve is then
    integrated over at most ``bins`` rows with trapezoids, which also scores
    ties within a bin as half.
    """
    binned = scored.select(
        F.least(F.floor(arrest_probability() * bins), F.lit(bins - 1)).cast("int").alias("bin"),
        F.col("label"),
    ).groupBy("bin").agg(
        F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    above = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    curve = binned.select(
        "pos", "neg",
        F.coalesce(F.sum("pos").over(above), F.lit(0.0)).alias("tp_before"),
    )
    totals = curve.agg(
        F.sum(F.col("neg") * (F.col("tp_before") + F.col("pos") / 2)).alias("area"),
        F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return totals.select(F.col("area") / (F.col("p") * F.col("n"))).scalar()


def _materialize(df: DataFrame) -> DataFrame:
    """Compute a result now, before its persisted inputs are released.

    A reliable checkpoint in the shared checkpoint folder, so the result does
    not depend on the released cache or on any one executor.
    """
    return df.checkpoint(eager=True)


def daily_count_forecast(staged: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast of daily incidents per district for the ``horizon`` days after the history.

    A district's level is its daily mean over the last 52 weeks.  The forecast is
    that level times the district's weekday factor, from its whole history, times
    the month's factor, from all complete years of the whole city.  Days without
    incidents count as 0, and a district that fell silent is forecast as 0.
    """
    dated = staged.where(F.col("police_district").isNotNull() & F.col("crime_date").isNotNull())
    counts = count_by(dated, ["police_district", F.col("crime_date").alias("day")],
                      total="incidents")
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    districts = counts.select("police_district").distinct()
    history = expand_days(districts, first, last).join(
        counts, ["police_district", "day"], "left").fillna(0, ["incidents"])

    level = history.where(F.col("day") > F.date_sub(last, 364)).groupBy("police_district").agg(
        F.avg("incidents").alias("level"))
    by_weekday = history.groupBy("police_district", weekday_sunday0(F.col("day")).alias("dow")).agg(
        F.avg("incidents").alias("weekday_mean"))
    weekday = by_weekday.withColumn(
        "weekday_factor",
        F.col("weekday_mean") / F.avg("weekday_mean").over(Window.partitionBy("police_district")))

    year = F.year("day")
    complete = (F.make_date(year, F.lit(1), F.lit(1)) >= first) & (
        F.make_date(year, F.lit(12), F.lit(31)) <= last)
    city = history.where(complete).groupBy(year.alias("year"), F.month("day").alias("month")).agg(
        F.avg("incidents").alias("month_mean"))
    season = city.withColumn(
        "share", F.col("month_mean") / F.avg("month_mean").over(Window.partitionBy("year"))
    ).groupBy("month").agg(F.avg("share").alias("month_factor"))

    future = expand_days(districts, F.date_add(last, 1), F.date_add(last, horizon)).select(
        "*", weekday_sunday0(F.col("day")).alias("dow"), F.month("day").alias("month"))
    return future.join(level, "police_district").join(weekday, ["police_district", "dow"], "left").join(
        season, "month", "left").select(
        "police_district", "day",
        (F.col("level") * F.coalesce("weekday_factor", F.lit(1.0))
         * F.coalesce("month_factor", F.lit(1.0))).alias("forecast_incidents"))


def spatial_hotspot_clusters(staged: DataFrame, cell_m: float = 250.0, times: float = 3.0) -> DataFrame:
    """Places with far more incidents around them than usual: the dense spots of the map.

    Incidents are counted in square cells of ``cell_m`` metres.  A hotspot is a cell
    whose 3 x 3 neighbourhood holds at least ``times`` the average over all cells with
    incidents, and more than every neighbourhood up to two cells away (ties go to the
    south-western cell), so no incident belongs to two hotspots.  One row per hotspot,
    the busiest first: mean position, incidents and arrests of its neighbourhood, share
    of all located incidents, and density against the average.
    """
    metres = 111_195.0  # one degree of latitude
    located = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    # One width of a degree of longitude for the whole city, so that cells line up.
    width = located.agg(F.cos(F.radians(F.avg("latitude"))) * metres).scalar()
    cells = located.groupBy(
        F.floor(F.col("latitude") * metres / cell_m).alias("y"),
        F.floor(F.col("longitude") * width / cell_m).alias("x"),
    ).agg(F.count("*").alias("incidents"), F.count_if("is_arrest").alias("arrests"),
          F.sum("latitude").alias("lat"), F.sum("longitude").alias("lon"))

    def spread(df: DataFrame, reach: int) -> DataFrame:
        """Each cell's row once for every cell up to ``reach`` away."""
        steps = F.array(*[F.lit(i) for i in range(-reach, reach + 1)])
        return df.withColumn("dy", F.explode(steps)).withColumn("dx", F.explode(steps)).withColumn(
            "to_y", F.col("y") + F.col("dy")).withColumn("to_x", F.col("x") + F.col("dx"))

    around = spread(cells, 1).groupBy(F.col("to_y").alias("y"), F.col("to_x").alias("x")).agg(
        *[F.sum(c).alias(c) for c in ("incidents", "arrests", "lat", "lon")],
        F.max((F.col("dy") == 0) & (F.col("dx") == 0)).alias("occupied")).where("occupied")
    rank = F.struct("incidents", (-F.col("y")).alias("south"), (-F.col("x")).alias("west"))
    densest = spread(around.select("y", "x", rank.alias("rank")), 2).groupBy(
        F.col("to_y").alias("y"), F.col("to_x").alias("x")).agg(F.max("rank").alias("densest"))
    usual = around.agg(F.avg("incidents")).scalar()
    total = cells.agg(F.sum("incidents")).scalar()
    return around.join(densest, ["y", "x"]).where(
        (rank == F.col("densest")) & (F.col("incidents") >= times * usual)).select(
        F.concat_ws(":", "y", "x").alias("cluster_id"),
        (F.col("lat") / F.col("incidents")).alias("center_latitude"),
        (F.col("lon") / F.col("incidents")).alias("center_longitude"),
        "incidents", "arrests",
        F.round(F.col("incidents") * 100.0 / total, 2).alias("share_pct"),
        F.round(F.col("incidents") / usual, 2).alias("density"),
    ).orderBy(F.col("incidents").desc(), "cluster_id")
