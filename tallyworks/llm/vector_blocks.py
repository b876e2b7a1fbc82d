"""Block-partitioned vectors, and cogrouping of packed messages by destination block.

Each step of a graph algorithm shuffles tens of small records per vector. One row per record would
cost far more than the arithmetic, so all records of one kind from one block to another are packed into
a single message row. A node id encodes the node's block and its slot in that block, and a vector is
sent to a block only once, however many of the block's nodes need it.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    size,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm.arrays import (
    limit_arrow_batch_size,
    is_run_start,
    rank_in_run,
    run_bounds,
    unflatten,
)
from tallyworks.operators.totals import MAX_SPLIT_KEYS

NO_NODE = -1
SLOT_BITS = 16
MESSAGE_SCHEMA = "block int, sender int, kind string, n_records bigint, records binary"
# A block that receives more probe-side bytes than this is split across several tasks.
VISITOR_BYTES = 64 << 20
# Records are ranked and sent in batches of about this size, which bounds the intermediate arrays.
BATCH_RECORDS = 1 << 17

_MAX_BLOCK_VECTORS = 8192
_BLOCK_COMPONENTS = 1 << 19
# Small tables still use several blocks, with enough vectors per block that hashing leaves none empty.
_MIN_BLOCKS, _MIN_BLOCK_VECTORS = 6, 64
_MAX_REGION_BLOCKS = 8
_NODE_BITS = 42

Receive = Callable[[str, np.typing.DTypeLike], np.ndarray]
Step = Callable[[int, Receive], Iterable[pa.RecordBatch]]


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite, nonzero ``embedding``."""
    vectors = rows.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    return vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda component: component != 0)
    )


def resize_vector(dimensions: int) -> Column:
    """Truncate or zero-pad the ``vector`` column to ``dimensions`` components."""
    return F.slice(
        concat("vector", array_repeat(lit(0.0), dimensions - size("vector"))),
        1,
        dimensions,
    )


def required_block_count(n_vectors: int, dimensions: int) -> int:
    """Return the number of blocks needed for one block and all its neighbours' vectors to fit in a task."""
    capacity = min(
        max(_BLOCK_COMPONENTS // dimensions, _MIN_BLOCK_VECTORS), _MAX_BLOCK_VECTORS
    )
    return max(
        math.ceil(n_vectors / capacity),
        min(n_vectors // _MIN_BLOCK_VECTORS, _MIN_BLOCKS),
        1,
    )


def blocks_per_region(n_blocks: int) -> int:
    """Return how many blocks to group so that their vectors and incoming edges fit in a task."""
    return min(max(n_blocks // _MIN_BLOCKS, 1), _MAX_REGION_BLOCKS)


def assign_node_ids(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each ``vector`` a hash-based ``block`` and a ``node`` id. The vectors must be distinct."""
    with_block = vectors.withColumn(
        "block", pmod(xxhash64("vector"), lit(n_blocks)).cast("int")
    )
    slot = row_number().over(Window.partitionBy("block").orderBy("vector")) - 1
    return with_block.withColumn(
        "node", shiftleft(col("block").cast("bigint"), SLOT_BITS) + slot
    )


def pack_vector_messages(nodes: DataFrame, kind: str) -> DataFrame:
    """Pack the vectors from :func:`assign_node_ids` into one message per block, as doubles in slot order."""

    def pack_block(rows: pa.Table) -> pa.Table:
        vectors = (
            rows.sort_by("node")["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
        )
        return pa.Table.from_batches(
            [pack_messages(kind, rows["block"][0].as_py(), vectors)]
        )

    return nodes.groupBy("block").applyInArrow(pack_block, MESSAGE_SCHEMA)


def pack_messages(
    kind: str, blocks: np.ndarray | int, records: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one message per destination block, preserving their order."""
    keys = np.sort(np.asarray(blocks, np.int64) << 32 | np.arange(len(records)))
    bounds = run_bounds(keys >> 32)
    destinations = (keys[bounds[:-1]] >> 32).astype(np.int32)
    payloads = unflatten(records.take(keys & 0xFFFFFFFF, axis=0), bounds)
    senders = np.full_like(destinations, TaskContext.get().partitionId())
    columns = [
        destinations,
        senders,
        pa.repeat(kind, len(destinations)),
        np.diff(bounds),
        payloads,
    ]
    return pa.record_batch(columns, ["block", "sender", "kind", "n_records", "records"])


def records(dtype: np.typing.DTypeLike, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    return np.rec.fromarrays(fields, dtype=dtype).view(np.ndarray)


def cogroup_by_block(step: Step, n_blocks: int, *tables: DataFrame) -> DataFrame:
    """Cogroup the messages of several tables by block, one block per task, and apply ``step`` to each.

    ``step(block, receive)`` yields new messages; ``receive(kind, dtype)`` consumes and returns all records of a kind.
    """
    return _apply_partitioned(
        step, n_blocks, functools.reduce(DataFrame.union, tables), "block"
    )


def cogroup_with_skew_split(
    step: Step, n_blocks: int, probes: DataFrame, residents: DataFrame
) -> DataFrame:
    """Run :func:`cogroup_by_block` with salting, for a step that handles each sender's ``probes`` independently.

    ``probes`` should be materialized. A block with a hub node can receive most of them, so it is split
    into salt buckets that each get a copy of its ``residents`` (the build side). Blocks without probes
    are skipped. Only the bucket counts of the ``MAX_SPLIT_KEYS`` most skewed blocks are broadcast, since
    any other block has too small a share of the probes to need splitting.
    Instead of the block id, ``step`` receives an id that is unique to the block and salt bucket.
    """
    salt_counts = probes.groupBy("block").agg(
        ceil(F.sum(length("records")) / VISITOR_BYTES).alias("pieces")
    )
    skewed = broadcast(
        salt_counts.filter("pieces > 1")
        .orderBy(desc("pieces"), "block")
        .limit(MAX_SPLIT_KEYS)
    )
    n_buckets = coalesce("pieces", lit(1))
    residents = residents.join(salt_counts, "block", "left_semi").join(
        skewed, "block", "left"
    )
    residents = residents.withColumn("piece", explode(sequence(lit(0), n_buckets - 1)))
    probes = probes.join(skewed, "block", "left").withColumn(
        "piece", pmod(xxhash64("sender"), n_buckets)
    )
    task_id = (col("block") + col("piece") * (n_blocks + 1)).cast("int")
    return _apply_partitioned(
        step, n_blocks, probes.union(residents).withColumn("task", task_id), "task"
    )


def cross_join_blocks(
    step: Step, block_ids: list[int], probes: DataFrame, residents: DataFrame
) -> DataFrame:
    """Apply ``step`` to all materialized ``probes`` paired with the ``residents`` of each block in ``block_ids``.

    The probes are split into chunks of about ``VISITOR_BYTES``, and each task handles one chunk for one block.
    """
    n_bytes, n_messages = probes.agg(
        zeroifnull(F.sum(length("records"))), count("*")
    ).first()
    n_chunks = max(min(math.ceil(n_bytes / VISITOR_BYTES), n_messages), 1)
    probes = probes.withColumn("party", col("block") % n_chunks)
    probes = probes.withColumn("block", explode(lit(block_ids).cast("array<int>")))
    residents = residents.withColumn(
        "party", explode(sequence(lit(0), lit(n_chunks - 1)))
    )
    messages = probes.union(residents).withColumn(
        "task", col("block") * n_chunks + col("party")
    )
    return _apply_partitioned(step, max(len(block_ids), 1) * n_chunks, messages, "task")


def map_messages(step: Step, messages: DataFrame) -> DataFrame:
    """Apply a :func:`cogroup_by_block`-style ``step`` to each message individually, without a shuffle."""

    def apply_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _run(step, [batch[row : row + 1]], "block")

    return messages.mapInArrow(apply_step, MESSAGE_SCHEMA)


def count_records(messages: DataFrame, kind: str) -> int:
    """Count the records in all messages of the given kind."""
    return filter_by_kind(messages, kind).agg(zeroifnull(F.sum("n_records"))).first()[0]


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages of the given kinds."""
    return messages.filter(col("kind").isin(*kinds))


def decode_node_ids(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each node id into its block and slot."""
    return nodes >> SLOT_BITS, nodes & ((1 << SLOT_BITS) - 1)


def encode_pair_keys(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack each pair of task-local row index and node id into one integer key."""
    return rows.astype(np.int64) << _NODE_BITS | nodes


def top_k_per_row(
    rows: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` highest-scoring distinct nodes, and their zero-based ranks."""
    keys = encode_pair_keys(rows, nodes)
    indices = np.argsort(keys)
    indices = indices[is_run_start(keys[indices])]
    indices = indices[np.argsort(-scores[indices])]
    by_row = np.sort(rows[indices].astype(np.int64) << 32 | np.arange(len(indices)))
    ranks = rank_in_run(by_row >> 32)
    return indices[by_row[ranks < k] & 0xFFFFFFFF], ranks[ranks < k]


def chunk_by_row(rows: np.ndarray, n_rows: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield consecutive row ranges with the indices of their records, averaging ``BATCH_RECORDS`` per range."""
    chunk_size = max(
        math.ceil(n_rows * BATCH_RECORDS / max(len(rows), BATCH_RECORDS)), 1
    )
    chunk_ids = (rows // np.int32(chunk_size)).astype(
        np.min_scalar_type(n_rows // chunk_size)
    )
    for chunk_id, start in enumerate(range(0, n_rows, chunk_size)):
        yield slice(start, start + chunk_size), np.flatnonzero(chunk_ids == chunk_id)


def top_k_dtype(k: int) -> np.dtype:
    """Return the dtype of a top-k list: ``nodes``, ``scores``, and a ``fresh`` flag for nodes the last step added."""
    return np.dtype(
        [("nodes", "<i8", (k,)), ("scores", "<f8", (k,)), ("fresh", "?", (k,))]
    )


def empty_top_k_lists(n: int, k: int) -> np.ndarray:
    """Create ``n`` empty top-k lists, with scores of ``-inf`` so that any candidate qualifies."""
    top_k = np.zeros(n, top_k_dtype(k))
    top_k["nodes"], top_k["scores"] = NO_NODE, -np.inf
    return top_k


def update_top_k(top_k: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the top-k lists after merging each candidate's ``node`` and ``score`` into the list at its ``slot``."""
    result = np.empty_like(top_k)
    for slots, indices in chunk_by_row(candidates["slot"], len(top_k)):
        batch = candidates.take(indices)
        batch["slot"] -= slots.start
        result[slots] = _merge_candidates(top_k[slots], batch)
    return result


def _merge_candidates(top_k: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    is_filled = top_k["nodes"] != NO_NODE
    k = top_k["nodes"].shape[1]
    current = (
        np.nonzero(is_filled)[0],
        top_k["nodes"][is_filled],
        top_k["scores"][is_filled],
    )
    rows, nodes, scores = (
        np.concatenate([old, candidates[f]])
        for old, f in zip(current, ("slot", "node", "score"))
    )
    best, ranks = top_k_per_row(rows, nodes, scores, k)
    result = empty_top_k_lists(len(top_k), k)
    indices = (rows[best], ranks)
    result["nodes"][indices], result["scores"][indices] = nodes[best], scores[best]
    result["fresh"][indices] = ~np.isin(
        encode_pair_keys(rows[best], nodes[best]), encode_pair_keys(*current[:2]), True
    )
    return result


def _apply_partitioned(step: Step, n_tasks: int, df: DataFrame, key: str) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _run(step, batches, key)

    return (
        limit_arrow_batch_size(df)
        .repartitionById(n_tasks, key)
        .groupBy(key)
        .applyInArrow(apply, MESSAGE_SCHEMA)
    )


def _run(
    step: Step, batches: Iterable[pa.RecordBatch], key: str
) -> Iterable[pa.RecordBatch]:
    """Run ``step`` on the incoming records, buffering a single copy of them only until they are consumed."""
    buffers = defaultdict(bytearray)
    for batch in batches:
        group_id = batch[key][0].as_py()
        for kind, payload in zip(batch["kind"].to_pylist(), batch["records"]):
            buffers[kind] += memoryview(payload.as_buffer())

    def receive(kind: str, dtype: np.typing.DTypeLike) -> np.ndarray:
        return np.frombuffer(buffers.pop(kind, b""), dtype)

    return step(group_id, receive)
