"""Client segments of similar profile, found by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.plans.clients import KEY, client_store, typed_clients
from forecourt.plans.schemas import MARKETING
from forecourt.session import job, work_dir

SEGMENTS = 5
NUMBERS = ["age", "taux", "nb_enfants_a_charge"]
PROFILE = [*NUMBERS, "second_car"]
STARTS = 3


def client_profiles(clients: DataFrame) -> DataFrame:
    """Clients within the marketing table's limits, with the numbers of their profile."""
    within = F.lit(True)
    for name in NUMBERS:
        column = MARKETING.column(name)
        low, high = column.lo, column.hi if column.hi is not None else 10**column.precision - 1
        within = within & (F.abs(name) <= high) & (F.lit(low is None) | (F.col(name) >= F.lit(low)))
    second_car = F.coalesce((F.col("deuxieme_voiture") == "TRUE").cast("int"), F.lit(0))
    return clients.where(within).select(KEY, *NUMBERS, second_car.alias("second_car"))


def segment(profiles: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """``profiles`` with ``segment``, 1 to ``k``: clients near the same centre, in standard deviations.

    K-means runs on the distinct profiles, weighted by their clients, so that its cost does not grow
    with how many clients share one. It starts several times and keeps the tightest
    result. With ``k`` profiles or fewer, each is a segment.
    """
    counted = profiles.groupBy(*PROFILE).agg(F.count(F.lit(1)).cast("double").alias("n"))
    stats = profiles.agg(*[f(c).alias(f"{name}_{c}") for c in PROFILE for name, f in (("mean", F.mean), ("sd", F.stddev_pop))]).first()
    if stats[0] is None:
        return profiles.withColumn("segment", F.lit(1))
    scaled = [((F.col(c) - stats[f"mean_{c}"]) / (stats[f"sd_{c}"] or 1.0)).alias(f"_{c}") for c in PROFILE]
    path = work_dir(profiles.sparkSession, "profiles")
    VectorAssembler(inputCols=[f"_{c}" for c in PROFILE], outputCol="features").transform(counted.select("*", *scaled)).write.parquet(path)
    points = profiles.sparkSession.read.parquet(path)
    if points.count() <= k:
        each = points.withColumn("segment", F.row_number().over(Window.orderBy(*PROFILE)))
        return profiles.join(each.select(*PROFILE, "segment"), PROFILE)
    models = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, weightCol="n").fit(points) for seed in range(1, STARTS + 1)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    found = best.transform(points).select(*PROFILE, (F.col("prediction") + 1).alias("segment"))
    return profiles.join(found, PROFILE)


def segment_sizes(segmented: DataFrame) -> DataFrame:
    """Per segment its clients and their mean age, rate and children, and the share with a second car."""
    means = [F.avg(c).alias(f"avg_{c}") for c in NUMBERS]
    return segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("n_clients"), *means, F.avg("second_car").alias("second_car_share"))


@job
def segment_clients(spark: SparkSession, base: str) -> DataFrame:
    """Typed clients in five segments of similar age, rate, children and second car."""
    return segment(client_profiles(typed_clients(client_store(spark, base)))).select(KEY, "segment")
