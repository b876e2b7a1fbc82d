"""Partition ordered groups of documents into contiguous shards, minimizing the maximum shard size.

Groups occupy consecutive byte ranges, and split points must fall on group boundaries. The minimum
shard capacity is found by binary search with a greedy feasibility check. The search only needs the
boundaries near the split points: it treats unloaded ranges as splittable anywhere, fetches the pages
of boundaries containing its split points, and repeats. Once all split points are on actual boundaries
the result is optimal, since even the relaxed problem has no solution with a smaller capacity.
"""

import bisect
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    crc32,
    exists,
    floor,
    from_json,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from tallyworks.llm.arrays import encode_utf8
from tallyworks.llm.tables import DOCUMENTS
from tallyworks.operators.ranking import with_running_totals
from tallyworks.sources.files import write_parquet
from tallyworks.sources.workspace import materialize

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
ROWS_PER_PAGE = 1024


class Boundaries:
    """A partial index of the valid split points in a dataset of ``total`` bytes."""

    def __init__(self, total: int):
        self.total = total
        self.rows_before: dict[int, int] = {0: 0}
        self._end_of: dict[int, int] = {}
        self._starts: list[int] = []

    def learn(self, groups: Iterable[tuple[int, int, int, int]]) -> None:
        """Index groups, each given as its start and end byte offsets and the corresponding row offsets."""
        for start, end, rows_before_start, rows_before_end in groups:
            self._end_of[start] = end
            self.rows_before[start], self.rows_before[end] = (
                rows_before_start,
                rows_before_end,
            )
        self._starts = sorted(self._end_of)

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest candidate split points at or before and at or after ``offset``."""
        offset = min(max(offset, 0), self.total)
        index = bisect.bisect_left(self._starts, offset) - 1
        if index >= 0 and offset < self._end_of[self._starts[index]]:
            return self._starts[index], self._end_of[self._starts[index]]
        return offset, offset

    def smallest_capacity(self, n_shards: int) -> int:
        """Return the minimum capacity at which greedily filled shards hold all the data."""

        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(n_shards):
                offset = self.around(offset + capacity)[0]
            return offset == self.total

        return bisect.bisect_left(range(self.total + 1), True, key=is_feasible)

    def shard_starts(self, n_shards: int) -> list[int]:
        """Return each shard's start offset, balancing shard sizes within the minimum capacity."""
        capacity = self.smallest_capacity(n_shards)
        min_starts = [self.total]
        for _ in range(n_shards - 1):
            min_starts.append(self.around(min_starts[-1] - capacity)[1])
        starts = [0]
        for n_remaining in range(n_shards, 1, -1):
            start = starts[-1]
            target = start - (start - self.total) // n_remaining
            lower, upper = self.around(target)
            nearest = (
                lower if start < lower and target - lower <= upper - target else upper
            )
            starts.append(
                min(
                    max(nearest, min_starts[n_remaining - 1]),
                    self.around(start + capacity)[0],
                )
            )
        return starts


def assign_shards(
    docs: DataFrame,
    n_shards: int = SHARDS,
    group: Column | None = None,
    rows_per_page: int = ROWS_PER_PAGE,
) -> DataFrame:
    """Assign rows to shards, returning ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards are numbered from 0, and ``slot`` is a consecutive, zero-based row index within the shard.
    A row's size is its UTF-8 byte length plus 16. Rows are ordered by ``group``, then ``doc_id``, and a
    group is never split across shards. The default group key is the SHA-256 of the text, which
    co-locates duplicates and shuffles the corpus deterministically.

    Null text is treated as empty, a null group or ``doc_id`` sorts first, and duplicate rows each get a
    slot. Other columns are ignored. Too few groups leave some shards empty; empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sizes_df = docs.select(
        "doc_id",
        (unhex(sha2(encode_utf8(), 256)) if group is None else group).alias("group"),
        (octet_length(encode_utf8()).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(encode_utf8()).alias("text_crc32"),
    )
    # Sorting by document within each group spreads a skewed group across tasks.
    sort_keys = ["group", "doc_id", "text_crc32", "size"]
    offsets_df = with_running_totals(
        materialize(sizes_df, "sizes"),
        sort_keys,
        {"end": col("size"), "number": lit(1)},
    )
    offsets_df = materialize(offsets_df.drop("end_overall", "number_overall"), "line")
    starts, row_offsets = _find_shard_boundaries(offsets_df, n_shards, rows_per_page)

    @arrow_udf("shard int, slot bigint")
    def assign_slot(end_offset: pa.Array, row_number: pa.Array) -> pa.Array:
        shard = np.searchsorted(starts, end_offset.to_numpy()) - 1
        slot = row_number.to_numpy() - 1 - row_offsets[shard]
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    return offsets_df.withColumn("place", assign_slot("end", "number")).select(
        "doc_id", "size", "text_crc32", "place.*"
    )


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write documents with their ``slot`` to a new directory, partitioned by ``shard``. Ids must be unique."""
    sharded_docs = docs.drop("shard", "slot").join(
        assignments.select("doc_id", "shard", "slot"), "doc_id"
    )
    write_parquet(sharded_docs, output_dir, ["shard"])


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of similar byte size, keeping duplicate texts in the same shard."""
    return assign_shards(DOCUMENTS.load(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def _find_shard_boundaries(
    offsets_df: DataFrame, n_shards: int, rows_per_page: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting byte offset and row offset of each shard."""
    groups = offsets_df.groupBy("group").agg(
        F.min(col("end") - col("size")).alias("start"),
        F.max("end").alias("end"),
        (F.min("number") - 1).alias("rows_before_start"),
        F.max("number").alias("rows_before_end"),
    )
    pages = groups.groupBy(
        floor(col("rows_before_start") / rows_per_page).alias("page")
    ).agg(
        F.min("start").alias("first"),
        F.max("end").alias("last"),
        collect_list(
            struct("start", "end", "rows_before_start", "rows_before_end")
        ).alias("groups"),
    )
    pages = materialize(pages, "boundaries")
    boundaries = Boundaries(pages.agg(zeroifnull(F.max("last"))).first()[0])
    while unresolved := sorted(
        set(starts := boundaries.shard_starts(n_shards)) - boundaries.rows_before.keys()
    ):
        split_points = from_json(lit(str(unresolved)), "array<bigint>")
        matching_pages = pages.filter(
            exists(
                split_points, lambda offset: offset.between(col("first"), col("last"))
            )
        )
        boundaries.learn(
            zip(*matching_pages.select(inline("groups")).toArrow().to_pydict().values())
        )
    return np.array(starts), np.array(
        [boundaries.rows_before[start] for start in starts]
    )
