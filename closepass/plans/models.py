"""Models over the asteroid data: a hazard classifier, the diameter-magnitude relation and
encounter clusters. Features are per-asteroid or per-approach aggregates computed with
ordinary (map-side combined) aggregations; training is distributed MLlib, and only the
fitted coefficients reach the Spark driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.session import new_run_folder
from closepass.sources import read_table
from closepass.sources.feed import APPROACH_KEY, feed_approaches, read_pages

# Ids whose value modulo HOLDOUT_MODULUS is 0 are held out from training.
HOLDOUT_MODULUS = 5
SEED = 7
CLUSTERS = 4


def hazard_examples(approaches: DataFrame) -> DataFrame:
    """One example per asteroid with a known hazard flag: its magnitude, largest km
    diameter, smallest miss distance, largest speed, and whether any approach is flagged
    hazardous."""
    rows = approaches.filter(F.col("is_potentially_hazardous_asteroid").isNotNull() & F.col("id").isNotNull())
    return rows.groupBy("id").agg(
        F.max("absolute_magnitude").alias("absolute_magnitude"),
        F.max("estimated_diameter_max_km").alias("diameter_km"),
        F.min("miss_distance_kilometers").alias("miss_km"),
        F.max("relative_velocity_km_per_sec").alias("speed_km_s"),
        F.max(F.col("is_potentially_hazardous_asteroid").cast("int")).cast("boolean").alias("label"),
    )


def _log10_positive(c: str):
    return F.when(F.col(c) > 0, F.log10(c))


HAZARD_FEATURES = ["absolute_magnitude", "log_diameter", "log_miss", "speed_km_s"]


# Feature sets compared on the validation split: magnitude alone, and all four features.
FEATURE_SETS = [["absolute_magnitude_i"], [f"{c}_i" for c in HAZARD_FEATURES]]


def hazard_probabilities(examples: DataFrame) -> DataFrame:
    """Train a logistic regression on the non-held-out asteroids and score the held-out
    ones: id, label and the predicted probability of being hazardous.

    The feature set is chosen on a validation split of the training asteroids only (area
    under the ROC curve), so features that carry no signal are left out instead of adding
    noise to the ranking."""
    feats = examples.select(
        "id",
        "label",
        "absolute_magnitude",
        _log10_positive("diameter_km").alias("log_diameter"),
        _log10_positive("miss_km").alias("log_miss"),
        "speed_km_s",
    )
    held = (F.col("id") % HOLDOUT_MODULUS) == 0
    train = feats.filter(~held).withColumn("y", F.col("label").cast("double"))
    test = feats.filter(held)
    # One row per asteroid; kept while the candidates are fitted so the feed is decoded once.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    assembler = VectorAssembler(inputCols=FEATURE_SETS[-1], outputCol="raw")
    regression = LogisticRegression(
        featuresCol="features", labelCol="y", maxIter=50, tol=1e-5, regParam=0.01
    )
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=HAZARD_FEATURES, outputCols=[f"{c}_i" for c in HAZARD_FEATURES]),
            assembler,
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            regression,
        ]
    )
    grid = ParamGridBuilder().addGrid(assembler.inputCols, FEATURE_SETS).build()
    search = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(labelCol="y", metricName="areaUnderROC"),
        trainRatio=0.75,
        seed=SEED,
        parallelism=len(FEATURE_SETS),
    )
    try:
        model = search.fit(train).bestModel
    finally:
        train.unpersist()
    scored = model.transform(test)
    return scored.select(
        F.col("id").cast("int").alias("id"),
        "label",
        vector_to_array("probability")[1].alias("probability"),
    )


def diameter_magnitude_line(space_objects: DataFrame, estimated_size: DataFrame) -> DataFrame:
    """Least-squares line log10(max diameter km) = intercept + slope * magnitude over the
    distinct (id, magnitude, diameter) points. Each side is made distinct before the join,
    so repeated loads never weigh a point twice; the fit is one pass of numerically
    stable covariance aggregates."""
    mags = space_objects.select("id", "absolute_magnitude").filter(
        F.col("absolute_magnitude").isNotNull()
    ).distinct()
    sizes = estimated_size.select("id", "estimated_diameter_max_km").filter(
        F.col("estimated_diameter_max_km") > 0
    ).distinct()
    points = mags.join(sizes, "id").select(
        F.col("absolute_magnitude").alias("x"), F.log10("estimated_diameter_max_km").alias("y")
    )
    fit = points.agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    slope = F.col("cxy") / F.col("vx")
    return fit.select(
        F.col("points").cast("bigint").alias("points"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        (F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


CLUSTER_FEATURES = ["log_speed", "log_miss", "log_diameter"]


def encounter_clusters(approaches: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Group approaches into k encounter types by log speed, log miss distance and log
    size (standardised k-means). Approaches lacking one of the three have a null cluster."""
    rows = approaches.select(
        *APPROACH_KEY,
        "id",
        "relative_velocity_km_per_sec",
        "miss_distance_kilometers",
        "estimated_diameter_max_km",
        _log10_positive("relative_velocity_km_per_sec").alias("log_speed"),
        _log10_positive("miss_distance_kilometers").alias("log_miss"),
        _log10_positive("estimated_diameter_max_km").alias("log_diameter"),
    )
    feats = rows.dropna(subset=CLUSTER_FEATURES)
    incomplete = rows.filter(" or ".join(f"{c} is null or isnan({c})" for c in CLUSTER_FEATURES))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(feats)
    typed = model.transform(feats).unionByName(incomplete, allowMissingColumns=True)
    return typed.select(
        *APPROACH_KEY,
        "id",
        F.col("cluster").cast("int").alias("cluster"),
        "relative_velocity_km_per_sec",
        "miss_distance_kilometers",
        "estimated_diameter_max_km",
    )


# ---------------------------------------------------------------- runners on a folder

_EXAMPLE_COLUMNS = [
    "id",
    "absolute_magnitude",
    "estimated_diameter_max_km",
    "miss_distance_kilometers",
    "relative_velocity_km_per_sec",
    "is_potentially_hazardous_asteroid",
]


def hazard_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out asteroids with their hazard label and predicted probability."""
    pages = read_pages(spark, folder)
    return hazard_probabilities(hazard_examples(feed_approaches(pages, _EXAMPLE_COLUMNS)))


def diameter_magnitude_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The least-squares line of log diameter on magnitude."""
    return diameter_magnitude_line(
        read_table(spark, folder, "space_objects"), read_table(spark, folder, "estimated_size")
    )


def approach_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed approach with its encounter type from k-means. The measures are written once, as
    scaling, fitting and scoring all read them."""
    pages = read_pages(spark, folder)
    rows = feed_approaches(
        pages,
        ["id", "relative_velocity_km_per_sec", "miss_distance_kilometers", "estimated_diameter_max_km"],
    )
    measures = new_run_folder(spark, "encounters")
    rows.write.parquet(measures)
    return encounter_clusters(spark.read.schema(rows.schema).parquet(measures))


DIAMETER_MAGNITUDE_FIT_SQL = """
WITH m AS (SELECT DISTINCT id, absolute_magnitude FROM space_objects WHERE absolute_magnitude IS NOT NULL),
s AS (SELECT DISTINCT id, estimated_diameter_max_km FROM estimated_size WHERE estimated_diameter_max_km > 0),
p AS (SELECT m.absolute_magnitude AS x, log10(s.estimated_diameter_max_km) AS y FROM m JOIN s ON m.id = s.id)
SELECT count(*) AS points, avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS intercept,
       covar_pop(x, y) / var_pop(x) AS slope,
       covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) AS r2
FROM p
"""
