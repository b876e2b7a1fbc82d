"""Corpus table definitions and helpers for splitting and sampling training data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from tallyworks.operators.ranking import top_k_per_group
from tallyworks.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", "page_id bigint, url string, html string")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")

# Spark also applies a per-group limit before the shuffle when the limit is at most this many rows.
_ROWS_PER_SAMPLE_BUCKET = 1000


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in ``fold``. Fold assignment depends only on ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def sample_per_label(labelled: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct (``doc_id``, ``label``) rows per label.

    Each label is split into hash buckets, so a skewed label does not overload a single task.
    """
    n_buckets = math.ceil(limit / _ROWS_PER_SAMPLE_BUCKET)
    bucketed = labelled.select(
        "doc_id", "label", pmod(F.hash("doc_id"), lit(n_buckets)).alias("draw")
    ).dropna()
    sampled = top_k_per_group(
        bucketed, ["label", "draw"], [xxhash64("doc_id")], limit // n_buckets
    )
    return sampled.select("doc_id", "label", "draw").distinct().drop("draw")
