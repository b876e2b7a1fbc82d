"""Store a corpus as entropy-coded token ids, sorted by ``doc_id``, for parallel and random access.

A token directory contains two Parquet tables. Both use Spark's commit protocol, so writes work on any
storage backend and tolerate executor loss.

    blocks  one row per encoded block of whole documents, with their ids and lengths and its frequency table
    parts   the starting token offset and token count of each range partition

Blocks are grouped into segments of a few million tokens. Each segment shares a frequency table built
from all its ids, which Parquet stores once for consecutive blocks. The corpus is therefore tokenized
only once, and the tables adapt to changes in language or source.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    broadcast,
    col,
    crc32,
    lit,
)

from tallyworks.llm.arrays import (
    select_id_and_text,
    split_batches,
    lengths_to_offsets,
    run_bounds,
    unflatten,
)
from tallyworks.llm.rans import RansCodec, CorruptBlockError, build_frequency_table
from tallyworks.llm.tables import DOCUMENTS
from tallyworks.llm.tokens import make_document_encoder, get_tokenizer_path
from tallyworks.sources.files import read_parquet
from tallyworks.sources.workspace import new_scratch_path

BLOCK_TOKENS = 1 << 20
BLOCKS_PER_SEGMENT = 8
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Each parts row describes one task's output and takes 20 bytes. Above this limit, reads use a shuffle join.
MAX_BROADCAST_PARTS = 1_000_000

_ENCODED_SCHEMA = "part int, start_in_part bigint, doc_ids array<bigint>, lengths array<bigint>, frequencies binary, coded binary"
_BLOCKS_SCHEMA = (
    f"{_ENCODED_SCHEMA}, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
)
_PARTS_SCHEMA = "part int, part_start bigint, part_tokens bigint"
# Entropy-coded data does not compress further, and small row groups let readers skip unneeded blocks.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


class _Block(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int = 0,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each document's ``text``, append ``eos_id`` and write a new token directory.

    A null or empty text yields only ``eos_id``. Documents are never split across blocks, even if longer
    than ``block_tokens``. A null ``doc_id`` sorts first, and rows with a duplicate ``doc_id`` are all
    written, ordered by text. Other columns are ignored. Empty input produces a readable, empty dataset.
    Fails if the output already exists.
    """
    spark = docs.sparkSession
    tokenize = make_document_encoder(spark, tokenizer_path, eos_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            (batch["doc_id"], *tokenize(batch["text"]))
            for batch in split_batches(batches)
        )
        return _encode_blocks(
            block
            for chunk in tokenized
            for block in _split_into_blocks(*chunk, block_tokens)
        )

    texts = select_id_and_text(docs)
    blocks = (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_partition, _ENCODED_SCHEMA)
    )
    block_stats = {
        "n_tokens": aggregate(
            "lengths", lit(0).cast("bigint"), lambda total, length: total + length
        ),
        "first_doc_id": array_min("doc_ids"),
        "last_doc_id": array_max("doc_ids"),
    }
    blocks.withColumns(block_stats).write.options(**_BLOCK_FILE_OPTIONS).parquet(
        f"{output_dir}/blocks"
    )

    part_sizes = (
        read_parquet(spark, f"{output_dir}/blocks", _BLOCKS_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
    part_sizes.select(
        "part", part_start.alias("part_start"), "part_tokens"
    ).write.parquet(f"{output_dir}/parts")


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Decode and verify token files, returning ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Pass an inclusive (first, last) range as ``doc_ids``
    to decode only the blocks that overlap it. A corrupt block fails the job with :class:`CorruptBlockError`.
    """
    blocks = read_parquet(spark, f"{input_dir}/blocks", _BLOCKS_SCHEMA)
    if doc_ids:
        blocks = blocks.filter(
            (col("last_doc_id") >= doc_ids[0]) & (col("first_doc_id") <= doc_ids[1])
        )
    parts = read_parquet(spark, f"{input_dir}/parts", _PARTS_SCHEMA)
    blocks = blocks.join(
        broadcast(parts) if parts.count() <= MAX_BROADCAST_PARTS else parts, "part"
    )
    blocks = blocks.selectExpr(
        "part_start + start_in_part AS start",
        "doc_ids",
        "lengths",
        "frequencies",
        "coded",
    )
    docs = blocks.mapInArrow(
        _decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
    return docs.filter(col("doc_id").between(*doc_ids)) if doc_ids else docs


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset, token count and checksum."""
    token_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        DOCUMENTS.load(spark, data_dir), token_dir, get_tokenizer_path(BYTE_TOKENIZER)
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _split_into_blocks(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, block_tokens: int
) -> Iterator[_Block]:
    """Group consecutive documents into similarly sized blocks to avoid a small trailing block."""
    n_blocks = math.ceil(len(ids) / block_tokens)
    for start, end in itertools.pairwise(
        run_bounds(offsets[:-1] * n_blocks // len(ids))
    ):
        yield _Block(
            doc_ids[start:end],
            np.diff(offsets[start : end + 1]),
            ids[offsets[start] : offsets[end]],
        )


def _encode_blocks(blocks: Iterator[_Block]) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    start = 0
    while segment := list(itertools.islice(blocks, BLOCKS_PER_SEGMENT)):
        alphabet_size = max(int(block.ids.max()) for block in segment) + 1
        codec = RansCodec(
            build_frequency_table(
                sum(
                    np.bincount(block.ids, minlength=alphabet_size) for block in segment
                )
            )
        )
        for block in segment:
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "start_in_part": [start],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block.doc_ids)], block.doc_ids
                    ),
                    "lengths": [block.lengths],
                    "frequencies": [codec.table],
                    "coded": [codec.encode(block.ids)],
                }
            )
            start += len(block.ids)


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = None
    for batch in batches:
        for start, doc_ids, lengths, table, encoded in zip(*batch.columns):
            if codec is None or codec.table != table.as_py():
                codec = RansCodec(table.as_py())
            ids = codec.decode(encoded.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "The lengths of a block's documents do not add up to its ids"
                )
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                np.diff(offsets),
                unflatten(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
