"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from tallyworks.llm.arrays import (
    select_id_and_text,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    unflatten,
)
from tallyworks.llm.packing_plan import Pattern, plan_sequences
from tallyworks.llm.tables import DOCUMENTS
from tallyworks.llm.tokens import (
    compute_checksums,
    make_document_encoder,
    get_tokenizer_path,
)
from tallyworks.operators.ranking import with_running_totals
from tallyworks.sources.workspace import materialize

SEQUENCE_TOKENS = 4096
WORD_TOKENIZER = "word_bpe_49k.json"

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and pack them into sequences of at most ``capacity`` tokens.

    Each document is terminated with ``eos_id``. Only documents longer than a sequence are split, into
    full-length pieces and a remainder. Output columns are ``doc_id``, ``piece`` (0-based), ``start`` (in the
    document), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (in the sequence). ``keep_ids``
    adds ``ids``, as little-endian unsigned 32-bit integers, for :func:`assemble_sequences`.

    Null or empty text produces only the EOS token. Duplicate rows and rows with a null ``doc_id`` are packed
    like any other. Pieces of equal length are assigned in ``doc_id`` order, other columns are
    ignored, and empty input produces empty output.
    """
    pieces = materialize(
        _split_into_pieces(docs, tokenizer_path, capacity, eos_id, keep_ids), "pieces"
    )
    return assign_pieces_to_sequences(pieces, capacity)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` columns.

    Planning uses only the length histogram. The plan assigns a position to the nth piece of each
    length, and pieces look up their positions by row number after a distributed sort.
    """
    if not pieces.filter(
        ~coalesce(col("length").between(1, capacity), lit(False))
    ).isEmpty():
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    first_position, length, first_sequence, pieces_per_sequence, first_offset = (
        _plan_to_runs(plan_sequences(counts))
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_sequence(position: pa.Array) -> pa.Array:
        position = position.to_numpy()
        run = np.searchsorted(first_position, position, "right") - 1
        sequence_index, piece_index = np.divmod(
            position - first_position[run], pieces_per_sequence[run]
        )
        assignments = [
            first_sequence[run] + sequence_index,
            first_offset[run] + piece_index * length[run],
        ]
        return pa.StructArray.from_arrays(assignments, ["sequence_id", "offset"])

    rows = pieces.select(struct("*").alias("row"), "length", "doc_id", "piece")
    numbered = with_running_totals(
        rows, ["length", "doc_id", "piece"], {"number": lit(1)}
    )
    return numbered.select(
        "row", assign_sequence(col("number") - 1).alias("place")
    ).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids``, plus the ``doc_ids`` and ``offsets`` needed for attention masks.

    ``packed`` comes from :func:`pack_documents` with ``keep_ids``. Each group is one sequence, so it is small.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the assignment of each piece."""
    return pack_documents(
        DOCUMENTS.load(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    )


def _split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int, keep_ids: bool
) -> DataFrame:
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, eos_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = encode(batch["text"])
            n_pieces = -(-np.diff(offsets) // capacity)
            row = offsets_to_row_indices(lengths_to_offsets(n_pieces))
            piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            bounds = np.append(offsets[row] + piece * capacity, len(ids))
            columns = {
                "doc_id": batch["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": piece * capacity,
                "length": np.diff(bounds),
                "ids_crc32": compute_checksums(ids, bounds),
            }
            yield pa.record_batch(
                columns | ({"ids": unflatten(ids, bounds)} if keep_ids else {})
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA + (", ids binary" if keep_ids else "")
    )


def _plan_to_runs(plan: list[Pattern]) -> tuple[np.ndarray, ...]:
    """Convert the plan to runs of pieces sorted by length, with one run per pattern and length.

    The returned arrays hold each run's first position, piece length, first sequence id, number of
    pieces per sequence, and the offset of its first piece within each sequence.
    """
    pattern_counts = Counter()
    for pattern in plan:
        pattern_counts[
            tuple(sorted(pattern.pieces.items(), reverse=True))
        ] += pattern.sequences
    runs, first_sequence = [], 0
    for pieces, n_sequences in pattern_counts.items():
        offset = 0
        for length, pieces_per_sequence in pieces:
            runs.append(
                (
                    length,
                    first_sequence,
                    pieces_per_sequence,
                    offset,
                    pieces_per_sequence * n_sequences,
                )
            )
            offset += pieces_per_sequence * length
        first_sequence += n_sequences
    *columns, sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return lengths_to_offsets(sizes)[:-1], *columns
