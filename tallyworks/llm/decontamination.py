"""Find short benchmark items in long documents using size-partitioned MinHash (based on Zhu et al. 2016).

The Jaccard similarity between a document and an item it contains decreases as the document grows, so
no single signature length suits all sizes. Items and documents are therefore partitioned by size, and
each pair of partitions is searched with its worst-case signature length. Signatures use
one-permutation MinHash: the hash range is split into bins, and each set keeps its minimum hash per bin.
Candidates that share a MinHash with a document are then verified by exact shingle containment.
"""

import math
import re
import string
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, length, struct, zeroifnull

from tallyworks.llm.arrays import (
    select_id_and_text,
    split_batches,
    concat_ranges,
    rank_in_run,
    offsets_to_row_indices,
    sorted_distinct,
    encode_utf8,
)
from tallyworks.llm.joins import anti_join_by_id
from tallyworks.llm.shingles import (
    ShingleSets,
    threshold_to_fraction,
    build_shingle_sets,
)
from tallyworks.llm.tables import BENCHMARK, DOCUMENTS
from tallyworks.operators.ranking import with_running_totals
from tallyworks.sources.workspace import materialize, new_scratch_path

CONTAINMENT_THRESHOLD = 0.75
# False negative rate: the probability that an item right at the threshold shares no MinHash with its document.
MISS_RATE = 1e-6
# Bytes of benchmark text per block. This bounds the broadcast size; the corpus is scanned once per block.
BLOCK_BYTES = 32 << 20

_MATCHES_SCHEMA = (
    "doc_id bigint, item_id bigint, shared_shingles bigint, item_shingles bigint"
)
_ITEM_OVERHEAD_BYTES = 16
_FILTER_BITS = 22
_TEMPLATE_ITEMS = 8
_ASCII_PUNCTUATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Whitespace and punctuation from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION_RE = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u3003]")

# Reference DuckDB query that finds contaminated documents by counting shared shingles per document-item pair.
CONTAMINATED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(replace(text, 'ß', 'ss')), '[\pL\pM\pN]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
),
sets AS (SELECT DISTINCT is_item, id, unnest([words[i + 1 : i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS run
         FROM texts WHERE len(words) > 0),
items AS (SELECT id AS item_id, run, count(*) OVER (PARTITION BY id) AS n FROM sets WHERE is_item),
found AS (SELECT id AS doc_id, item_id, count(*) / n AS share FROM sets JOIN items USING (run)
          WHERE NOT is_item GROUP BY id, item_id, n HAVING 4 * count(*) >= 3 * n)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       first(item_id ORDER BY share DESC, item_id) AS item_id, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""


class _SizePartition(NamedTuple):
    """Sorted ``hashes`` and their ``items`` for one size class. A match shares at least ``least_shared`` hashes."""

    least_shared: int
    hashes: np.ndarray
    items: np.ndarray


class ContainmentIndex:
    """Size-partitioned index over one block of items. Hashes are stored unbinned to support any signature length.

    Template shingles shared by many items would make all of those items candidates for any document that
    contains them. They are excluded as long as a match must still share at least one other shingle, and
    longer signatures compensate for the exclusion.
    """

    def __init__(self, items: ShingleSets, threshold: Fraction):
        self._items = items
        self._needed = -(-items.sizes() * threshold.numerator // threshold.denominator)
        self._is_used = np.zeros(1 << _FILTER_BITS, bool)
        self._is_used[_filter_slots(items.hashes)] = True
        item_indices = offsets_to_row_indices(items.offsets)
        is_template = _flag_template_shingles(
            items.hashes, item_indices, most=self._needed - 1
        )
        min_overlap = self._needed - np.bincount(
            item_indices[is_template], minlength=len(self._needed)
        )
        sort_order = np.flatnonzero(~is_template)[
            np.argsort(items.hashes[~is_template])
        ]
        hashes, item_indices = items.hashes[sort_order], item_indices[sort_order]
        size_classes = _size_class(items.sizes())[item_indices]
        masks = (
            size_classes == size_class for size_class in sorted_distinct(size_classes)
        )
        self._partitions = [
            _SizePartition(
                min_overlap[item_indices[m]].min(), hashes[m], item_indices[m]
            )
            for m in masks
        ]

    def search(self, docs: ShingleSets) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document index, item index, shared shingle count, item shingle count) for each match."""
        for doc_idx, item_idx in zip(
            *np.divmod(self._candidates(docs), len(self._needed))
        ):
            doc_hashes = docs.of(doc_idx)
            item_hashes = self._items.of(item_idx)
            overlap = np.count_nonzero(
                doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
                == item_hashes
            )
            if overlap >= self._needed[item_idx]:
                yield doc_idx, item_idx, overlap, len(item_hashes)

    def _candidates(self, docs: ShingleSets) -> np.ndarray:
        """Return pairs where the item has one of the document's MinHashes, as ``doc_idx * n_items + item_idx``."""
        positions = np.flatnonzero(self._is_used[_filter_slots(docs.hashes)])
        doc_indices = np.searchsorted(docs.offsets, positions, "right") - 1
        hashes = docs.hashes[positions]
        is_doc_min = positions == docs.offsets[doc_indices]
        changed_bits = hashes ^ docs.hashes[positions - 1]
        size_classes = _size_class(docs.sizes())[doc_indices]
        pairs = [np.empty(0, np.int64)]
        for partition in self._partitions:
            bin_bits = signature_bits(size_classes, partition.least_shared)
            # Each set is sorted, so a hash is its bin's minimum if the previous hash is in a different bin.
            signature = np.flatnonzero(
                is_doc_min | (changed_bits >> (64 - bin_bits).astype(np.uint64) > 0)
            )
            starts, ends = (
                np.searchsorted(partition.hashes, hashes[signature], side)
                for side in ("left", "right")
            )
            item_indices = partition.items[concat_ranges(starts, ends - starts)]
            pairs.append(
                np.repeat(doc_indices[signature], ends - starts) * len(self._needed)
                + item_indices
            )
        return sorted_distinct(np.concatenate(pairs))


def signature_bits(size_class: np.ndarray, least_shared: int) -> np.ndarray:
    """Return log2 of the bin count needed to meet ``MISS_RATE`` for documents with under 2^``size_class`` shingles.

    With n shingles in k bins, the probability that a given shingle is not its bin's minimum is below
    1 - exp(-n / k). A match is missed only if none of its shared shingles is a bin minimum.
    """
    load_factor = -math.log(1 - MISS_RATE ** (1 / least_shared))
    return np.clip(size_class - math.floor(math.log2(load_factor)), 1, 64)


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (``doc_id``, ``item_id``) pairs where the document has at least ``threshold`` of the item's shingles.

    The result also includes ``shared_shingles``, ``item_shingles`` and their ratio, ``containment``.
    Shingles are word 5-grams that ignore case and punctuation, and texts can be any length. Null texts
    and texts without words match nothing. An item with fewer than five words matches only a document
    consisting of exactly those words. Items are deduplicated but documents are not. Null IDs are passed
    through, and other columns are ignored.
    """
    spark = docs_df.sparkSession
    min_containment = threshold_to_fraction(threshold)
    items_df = benchmark_df.select(
        col("item_id").cast("bigint"), encode_utf8()
    ).distinct()
    items_df = with_running_totals(
        items_df, ["item_id", "text"], {"end": length("text") + _ITEM_OVERHEAD_BYTES}
    )
    items_df = materialize(
        items_df.select(
            "item_id", "text", floor(col("end") / block_bytes).alias("block")
        ),
        "items",
    )
    texts_df = select_id_and_text(docs_df)
    matches_dir = new_scratch_path(spark, "matches")
    for block in range(items_df.agg(zeroifnull(F.max("block"))).first()[0] + 1):
        _search_block(
            texts_df, items_df.filter(col("block") == block).toArrow(), min_containment
        ).write.parquet(f"{matches_dir}/{block}")
    matches_df = (
        spark.read.schema(_MATCHES_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(matches_dir)
    )
    return matches_df.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the other rows unchanged."""
    return anti_join_by_id(
        docs_df, find_benchmark_items(docs_df, benchmark_df, threshold)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best match by containment."""
    docs_df = DOCUMENTS.load(spark, data_dir)
    matches_by_doc = find_benchmark_items(
        docs_df, BENCHMARK.load(spark, data_dir)
    ).groupBy("doc_id")
    best_match = F.min(struct(-col("containment"), "item_id", "containment"))
    matches_by_doc = matches_by_doc.agg(count("*").alias("n"), best_match.alias("best"))
    return (
        docs_df.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "best.item_id AS item_id",
            "coalesce(best.containment, 0) AS containment",
        )
    )


def _search_block(
    texts_df: DataFrame, items: pa.Table, threshold: Fraction
) -> DataFrame:
    item_ids = items["item_id"].combine_chunks()
    index = ContainmentIndex(_build_normalized_shingles(items["text"]), threshold)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            if matches := list(index.search(_build_normalized_shingles(batch["text"]))):
                doc_indices, item_indices, *counts = np.array(matches, np.int64).T
                columns = [
                    batch["doc_id"].take(doc_indices),
                    item_ids.take(item_indices),
                    *counts,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "item_id", "shared_shingles", "item_shingles"]
                )

    return texts_df.mapInArrow(search_batches, _MATCHES_SCHEMA)


def _flag_template_shingles(
    hashes: np.ndarray, item_indices: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Flag shingles shared by many items, in descending order of frequency, up to the per-item limit in ``most``."""
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    rank = np.empty(len(hashes), np.int64)
    rank[np.lexsort((-counts[inverse], item_indices))] = rank_in_run(item_indices)
    return (counts[inverse] >= _TEMPLATE_ITEMS) & (rank < most[item_indices])


def _build_normalized_shingles(texts: pa.Array | pa.ChunkedArray) -> ShingleSets:
    return build_shingle_sets(
        pa.array(
            [_normalize_text(text) for text in texts.to_pylist()], pa.large_binary()
        )
    )


def _normalize_text(text: bytes) -> bytes:
    if not text.isascii():
        text = _UNICODE_PUNCTUATION_RE.sub(
            " ", text.decode(errors="replace").casefold()
        ).encode()
    return text.translate(_ASCII_PUNCTUATION_TABLE)


def _size_class(sizes: np.ndarray) -> np.ndarray:
    """Return the bit length of each size."""
    return np.frexp(sizes)[1].astype(np.int64)


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & ((1 << _FILTER_BITS) - 1)
