"""Joins that avoid shuffling most documents and mitigate skew from large groups of duplicates.

To join documents with a subset of their ids, the ids are first hashed into a fixed-size bitmap, which
is broadcast as a prefilter. Only rows that match it are shuffled for the exact join. An id list large
enough to saturate the bitmap makes the join more expensive but does not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tallyworks.operators.totals import salted_join

# Maximum bitmap size in 64-bit words. The bitmap stays selective up to about 30 million ids.
BITMAP_WORDS = 1 << 20


def join_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Inner join on ``doc_id``, prefiltering ``docs`` with a broadcast bitmap."""
    return docs.join(*_build_bitmap_join(ids), "left_semi").join(ids, "doc_id")


def anti_join_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is null or not in ``ids``."""
    bitmap, is_hit = _build_bitmap_join(ids)
    candidates = docs.join(bitmap, is_hit, "left_semi")
    excluded_ids = ids.select(col("doc_id").alias("listed_id"))
    false_positives = candidates.join(
        excluded_ids, col("doc_id") == excluded_ids["listed_id"], "left_anti"
    )
    return docs.join(bitmap, is_hit, "left_anti").union(false_positives)


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join materialized rows to a lookup table with unique keys, using row counts to salt hot keys."""
    key_counts = rows.groupBy(*join_keys).agg(count("*").alias("_rows"))
    return salted_join(
        rows, key_counts.join(lookup, list(join_keys), "left"), join_keys, "_rows"
    )


def _build_bitmap_join(ids: DataFrame) -> tuple[DataFrame, Column]:
    word_idx = pmod(xxhash64(col("doc_id").cast("bigint")), lit(BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, hash(CAST(doc_id AS bigint)))")
    bitmap = ids.groupBy(word_idx.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    return broadcast(bitmap), (bitmap["word"] == word_idx) & (
        bitmap["bits"].bitwiseAND(bit_mask) != 0
    )
