"""Crawler detection from request patterns, trained on operator-assigned labels."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, hour, lit, log, sqrt

from tallyworks.functions.clock import to_date
from tallyworks.operators.placement import cached
from tallyworks.plans.weblog.parsing import accepted_requests
from tallyworks.plans.weblog.terms import file_extension, is_not_found, is_page
from tallyworks.sources.tables import ACCESS_LOG, HOST_LABELS
from tallyworks.sources.workspace import materialize

# Labels from this date onward are held out for model evaluation.
HOLDOUT_START_DATE = datetime.date(2024, 4, 21)
# Extensions of static assets that a browser fetches automatically to render a page.
ASSET_EXTENSIONS = ("css", "gif", "ico", "jpeg", "jpg", "js", "png", "svg")
# Added to the denominator of each share, shrinking it toward zero for hosts with few requests.
SHARE_SMOOTHING = 2
RIDGE_PENALTY = 0.01


def host_features(requests: DataFrame) -> DataFrame:
    """Compute each host's request count and ``features`` array. The hostname is not used as a feature."""
    indicators = _request_features()
    counts = requests.groupBy("host").agg(
        count("*").alias("requests"),
        *(count_if(condition).alias(name) for name, condition in indicators.items())
    )
    # The square root spreads out small shares: the first HEAD request is more informative than the tenth.
    shares = [
        sqrt(col(name) / (col("requests") + SHARE_SMOOTHING)) for name in indicators
    ]
    return counts.select(
        "host", "requests", array(log("requests"), *shares).alias("features")
    )


def robot_scores(
    requests: DataFrame,
    host_labels: DataFrame,
    train_before: datetime.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Return each host's request count and ``robot_score``, its probability of being a crawler.

    Fits a logistic regression to the non-null labels assigned before ``train_before``. Labels are
    deduplicated, and a host with conflicting labels is a training example for both classes.
    If either class has no training examples, all hosts score 0.5.
    """
    hosts = materialize(host_features(requests), "host-features")
    hosts = hosts.withColumn("features", array_to_vector(col("features")))
    training_labels = (
        host_labels.filter(
            col("is_robot").isNotNull() & (to_date("labelled_at") < train_before)
        )
        .select("host", col("is_robot").cast("double").alias("label"))
        .distinct()
    )
    with cached(
        hosts.join(training_labels, "host").select("features", "label")
    ) as training_df:
        if training_df.select("label").distinct().count() < 2:
            return hosts.select("host", "requests", lit(0.5).alias("robot_score"))
        model = LogisticRegression(regParam=RIDGE_PENALTY).fit(training_df)
    robot_score = vector_to_array(col("probability"))[1]
    return model.transform(hosts).select(
        "host", "requests", robot_score.alias("robot_score")
    )


def _request_features() -> dict[str, Column]:
    """Return boolean indicators for request types whose frequency differs between crawlers and humans."""
    return {
        "page": is_page(),
        "embedded": file_extension().isin(*ASSET_EXTENSIONS),
        "robots_txt": col("resource") == "/robots.txt",
        "with_query": col("resource").contains("?"),
        "head": col("method") == "HEAD",
        "post": col("method") == "POST",
        "not_found": is_not_found(),
        "not_modified": col("status") == 304,
        "at_night": hour("timestamp") < 6,
    }


def learn_robot_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each host in the access log is a crawler."""
    return robot_scores(
        accepted_requests(ACCESS_LOG.load(spark, data_dir)),
        HOST_LABELS.load(spark, data_dir),
    )
