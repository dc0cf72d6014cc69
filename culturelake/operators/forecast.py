"""Predictions: next TPU-day density and each reactor's harvest date.

Density: a gradient-boosted (or random-forest) regression on TPU-day features
of the day before (the TPU's recent densities, its daily sensor means by kind, the
farm's daily weather and the logged growth rate), trained on the days before a
cut-off and scored on the days after it.  Every input is a small daily aggregate, so the training
table has one row per TPU and day however large the raw feeds grow.

Harvest time: for each reactor, the least-squares trend of its daily density
over the last days of its series, projected forward to the harvest threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SENSOR_KINDS = ("temp", "ph", "level", "do", "cooltemp", "co2valve", "fertvalve", "harvvalve", "irigvalve")
HARVEST_THRESHOLD = 1.5  # the High band of the daily density fact


def clean_daily_density(clean: DataFrame) -> DataFrame:
    """Per (measurement_date, tpu_id, reactor_id): the mean of the day's valid readings."""
    return clean.groupBy(
        F.col("date").alias("measurement_date"), F.col("tpu").alias("tpu_id"), F.col("reactor").alias("reactor_id")
    ).agg(F.avg("algae_density").alias("avg_algae_density"))


def clean_tpu_density(clean: DataFrame) -> DataFrame:
    """Per (measurement_date, tpu_id): the mean of the day's valid readings."""
    return clean.groupBy(F.col("date").alias("measurement_date"), F.col("tpu").alias("tpu_id")).agg(
        F.avg("algae_density").alias("avg_density_tpu")
    )


def sensor_features(sensor_fact: DataFrame, kinds: Sequence[str] = SENSOR_KINDS) -> DataFrame:
    """Per (date, TPU): the mean daily value of each sensor kind (by name suffix)."""
    kind = F.regexp_extract("parameter_name", r"_([A-Za-z0-9]+)$", 1)
    tagged = sensor_fact.withColumn("_kind", F.lower(kind)).where(F.col("_kind").isin(*kinds))
    return (
        tagged.groupBy(F.col("measurement_date").cast("date").alias("measurement_date"), "tpu_id")
        .pivot("_kind", list(kinds))
        .agg(F.avg("avg_value"))
        .select("measurement_date", "tpu_id", *[F.col(k).alias(f"sensor_{k}") for k in kinds])
    )


def density_features(
    tpu_density: DataFrame, sensor_fact: DataFrame, weather_fact: DataFrame, growth_fact: DataFrame
) -> DataFrame:
    """Training table: what was known of a TPU on each measured day, with the density that came next.

    ``measurement_date`` is the TPU's next measured day and ``density`` its label.  Features
    are the TPU's densities up to the day before (``last_``, ``mean_``) and that day's
    ``sensor_``, ``weather_`` and ``growth_`` values, so nothing of the predicted day is
    used.  The last row of each TPU asks for the day after its newest one; its density is NULL.
    """
    w = Window.partitionBy("tpu_id").orderBy("measurement_date")
    known = tpu_density.where(F.col("avg_density_tpu").isNotNull())
    base = known.select(
        "measurement_date",
        "tpu_id",
        F.coalesce(F.lead("measurement_date").over(w), F.date_add("measurement_date", 1)).alias("_next_date"),
        F.lead("avg_density_tpu").over(w).alias("density"),
        F.col("avg_density_tpu").alias("last_density"),
        F.lag("avg_density_tpu").over(w).alias("last2_density"),
        F.avg("avg_density_tpu").over(w.rowsBetween(-2, 0)).alias("mean_3"),
        F.avg("avg_density_tpu").over(w.rowsBetween(-6, 0)).alias("mean_7"),
    )
    weather = weather_fact.select(
        F.col("weather_date").alias("measurement_date"),
        F.col("temperature_celsius").alias("weather_temperature"),
        F.col("humidity_percentage").alias("weather_humidity"),
        F.col("solar_radiation").alias("weather_solar"),
    )
    growth = growth_fact.groupBy("measurement_date", "tpu_id").agg(
        F.avg("daily_growth_rate").alias("growth_rate"), F.avg("biomass_density").alias("growth_count")
    )
    joined = (
        base.join(sensor_features(sensor_fact), ["measurement_date", "tpu_id"], "left")
        .join(weather, "measurement_date", "left")
        .join(growth, ["measurement_date", "tpu_id"], "left")
    )
    return joined.withColumns(
        {"gap_days": F.datediff("_next_date", "measurement_date"), "day_of_year": F.dayofyear("_next_date"), "measurement_date": F.col("_next_date")}
    ).drop("_next_date")


def predict_density(
    features: DataFrame,
    cutoff: Column,
    model: str = "gbt",
    num_trees: int = 60,
    max_depth: int = 3,
    seed: int = 7,
) -> DataFrame:
    """Fit on rows with a density before ``cutoff``, predict every row.

    ``model`` is ``gbt`` (gradient-boosted trees, ``num_trees`` rounds) or
    ``forest`` (a random forest of ``num_trees`` trees).  Returns
    measurement_date, tpu_id, density (actual), predicted_density and split
    ('train', 'test', or 'next' for days without a density yet).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

    feature_cols = [c for c in features.columns if c not in ("measurement_date", "density")]
    typed = features.select(
        "measurement_date", "density", *[F.col(c).cast("double").alias(c) for c in feature_cols]
    ).withColumn("split", F.when(F.col("density").isNull(), "next").when(F.col("measurement_date") < cutoff, "train").otherwise("test"))
    # Missing features take the training median; a feature with no training value takes 0.
    train = typed.where(F.col("split") == "train")
    medians = train.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in feature_cols]).first()
    filled = typed.fillna({c: float(medians[c]) if medians[c] is not None else 0.0 for c in feature_cols})
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="_features", handleInvalid="keep"),
            GBTRegressor(
                featuresCol="_features", labelCol="density", predictionCol="predicted_density",
                maxIter=num_trees, maxDepth=max_depth, stepSize=0.1, seed=seed,
            )
            if model == "gbt"
            else RandomForestRegressor(
                featuresCol="_features", labelCol="density", predictionCol="predicted_density",
                numTrees=num_trees, maxDepth=max_depth, seed=seed,
            ),
        ]
    )
    model = pipeline.fit(filled.where(F.col("split") == "train"))
    scored = model.transform(filled)
    return scored.select(
        "measurement_date", F.col("tpu_id").cast("int").alias("tpu_id"), "density", "predicted_density", "split"
    )


def r2_score(predictions: DataFrame, split: str = "test") -> DataFrame:
    """One row: n, r2 and rmse of the predictions of one split."""
    rows = predictions.where(F.col("split") == split)
    mean = F.avg("density").over(Window.partitionBy())
    with_mean = rows.withColumn("_mean", mean)
    return with_mean.agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(1.0) - F.sum((F.col("density") - F.col("predicted_density")) ** 2)
         / F.sum((F.col("density") - F.col("_mean")) ** 2)).alias("r2"),
        F.sqrt(F.avg((F.col("density") - F.col("predicted_density")) ** 2)).alias("rmse"),
    )


def harvest_time(
    density_fact: DataFrame, as_of: Column, days: int = 14, threshold: float = HARVEST_THRESHOLD, min_points: int = 3
) -> DataFrame:
    """Per reactor: the density trend over the ``days`` days up to ``as_of`` and the
    predicted day it reaches ``threshold``.

    predicted_harvest_date is the last measured day when the last density is
    already at the threshold, the day the fitted line first reaches it when the
    trend rises, and NULL otherwise (or with fewer than ``min_points`` days).
    """
    end = as_of.cast("date")
    recent = density_fact.where(
        F.col("avg_algae_density").isNotNull()
        & (F.col("measurement_date") > F.date_sub(end, days))
        & (F.col("measurement_date") <= end)
    ).withColumn("_x", F.datediff("measurement_date", F.lit("1970-01-01").cast("date")).cast("double"))
    trend = recent.groupBy("tpu_id", "reactor_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max("measurement_date").alias("last_date"),
        F.max_by("avg_algae_density", "measurement_date").alias("last_density"),
        F.regr_slope("avg_algae_density", "_x").alias("slope_per_day"),
        F.regr_intercept("avg_algae_density", "_x").alias("_b"),
    )
    last_x = F.datediff("last_date", F.lit("1970-01-01").cast("date"))
    days_needed = F.ceil((F.lit(threshold) - F.col("_b")) / F.col("slope_per_day") - last_x)
    predicted = (
        F.when(F.col("n_days") < min_points, F.lit(None).cast("date"))
        .when(F.col("last_density") >= threshold, F.col("last_date"))
        .when(F.col("slope_per_day") > 0, F.date_add("last_date", F.greatest(days_needed, F.lit(1)).cast("int")))
    )
    return trend.select(
        "tpu_id", "reactor_id", "n_days", "last_date", "last_density", "slope_per_day",
        predicted.alias("predicted_harvest_date"),
    )
