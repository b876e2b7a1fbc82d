"""K-means clustering of census sections by age distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    least,
    lit,
    sqrt,
    transform,
    when,
)

from tallyworks.concurrency import run_concurrently
from tallyworks.operators.placement import cached
from tallyworks.plans.census.terms import AGE, SECTION, has_plausible_age, people
from tallyworks.sources.tables import CENSUS
from tallyworks.sources.workspace import materialize

# Ages 0-9, 10-19 and so on; the last is 90 and over.
DECADES = range(10)
# k-means often converges to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
N_RESTARTS = 6


def age_profiles(census: DataFrame) -> DataFrame:
    """Return each populated section's population (``people``) and its share in each age decade (``profile``)."""
    binned = census.filter(has_plausible_age()).select(
        SECTION,
        people().alias("residents"),
        least(floor(col(AGE) / 10), lit(DECADES[-1])).alias("decade"),
    )
    decade_totals = [
        F.sum(when(col("decade") == d, col("residents")).otherwise(0)) for d in DECADES
    ]
    return (
        binned.groupBy(SECTION)
        .agg(F.sum("residents").alias("people"), array(*decade_totals).alias("profile"))
        .filter(col("people") > 0)
        .withColumn(
            "profile", transform("profile", lambda residents: residents / col("people"))
        )
    )


def section_age_clusters(census: DataFrame, k: int = 5) -> DataFrame:
    """Assign each populated section a zero-based ``cluster``, with its Euclidean ``distance`` to the centroid."""
    profiles = materialize(age_profiles(census), "age-profiles")
    clustered = _with_clusters(profiles, k)
    mean_profile = array(*(avg(col("profile")[decade]) for decade in DECADES))
    centroids = clustered.groupBy("cluster").agg(mean_profile.alias("mean"))
    distance = sqrt(
        sum((col("profile")[decade] - col("mean")[decade]) ** 2 for decade in DECADES)
    )
    # There are at most k centroids, so they are safe to broadcast.
    return clustered.join(broadcast(centroids), "cluster").select(
        SECTION, "people", "cluster", distance.alias("distance")
    )


def _with_clusters(profiles: DataFrame, k: int) -> DataFrame:
    # MLlib fails if it finds fewer initial centroids than requested. Deduplicate the profiles, weight them
    # by count, and allow enough initialization steps to find them all.
    distinct_profiles = materialize(
        profiles.groupBy("profile").count(), "distinct-profiles"
    )
    n_clusters = min(distinct_profiles.count(), k)
    if n_clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    features = array_to_vector(col("profile"))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters,
            weightCol="count",
            predictionCol="cluster",
            initSteps=k,
            maxIter=100,
            seed=seed,
        )
        return kmeans.fit(training_df)

    # Cache the training data once; otherwise every restart would cache its own copy.
    with cached(
        distinct_profiles.select(features.alias("features"), "count")
    ) as training_df:
        models = run_concurrently(profiles.sparkSession, fit, range(N_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles.withColumn("features", features))


def learn_section_age_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group census sections into five clusters by age distribution."""
    return section_age_clusters(CENSUS.load(spark, data_dir))
