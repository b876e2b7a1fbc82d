"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are stored bit-sliced: a slot holds one bit per language. The bitwise AND of an n-gram's slots is
therefore the mask of all languages that contain it. The predicted language is the one with the most
hits after correcting for its filter's false positive rate.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, bit_or, broadcast, col, lit

from tallyworks.llm.arrays import (
    split_batches,
    limit_arrow_batch_size,
    mix64,
    lengths_to_offsets,
    iter_batch_slices,
    offsets_to_row_indices,
    run_bounds,
    encode_utf8,
)
from tallyworks.llm.tables import DOCUMENTS, in_fold, sample_per_label
from tallyworks.sources.workspace import materialize

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 4000
MAX_LANGUAGES = 256
NGRAM_LENGTHS = (1, 3, 4, 5)
SLOT_BITS = 21
# An n-gram is typical of a language if its relative frequency there is at least this fraction of its maximum
# across languages. This keeps foreign-language quotations and boilerplate out of the filter.
TYPICAL_SHARE = 0.25
# A document is accepted if at least this fraction of its n-grams is typical of its language.
MIN_SCORE = 0.3

_HASHES = 2
_BATCH_BYTES = 128 << 10
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


class LanguageModel(NamedTuple):
    """Sorted ``languages`` and their Bloom filters as bit ``planes``, with one row of slots per eight languages."""

    languages: tuple[str, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        fill_ratios = [
            np.bincount(plane, minlength=256) @ _BITS_OF_BYTE / len(plane)
            for plane in self.planes
        ]
        return np.ravel(fill_ratios)[: len(self.languages)] ** _HASHES

    def predict(self, text: Column | str) -> Column:
        """Predict the language of ``text``, returning a struct of ``lang_pred`` and ``score``."""
        labels = pa.array([UNDETERMINED, *self.languages])
        fp_rates = self.false_positive_rates()

        @arrow_udf("lang_pred string, score double")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letter_table = _build_letter_table()
            for texts in batches:
                label_indices = np.zeros(len(texts), np.int64)
                best_scores = np.zeros(len(texts))
                for rows in (
                    iter_batch_slices(texts, _BATCH_BYTES) if self.languages else ()
                ):
                    hits, ngram_counts = self._count_hits(texts[rows], letter_table)
                    scores = (
                        hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates
                    ) / np.maximum(1 - fp_rates, 1e-9)
                    scores = scores.clip(0, 1)
                    label_indices[rows], best_scores[rows] = np.where(
                        ngram_counts > 0, scores.argmax(axis=1) + 1, 0
                    ), scores.max(axis=1)
                yield pa.StructArray.from_arrays(
                    [labels.take(label_indices), best_scores], ["lang_pred", "score"]
                )

        return predict_udf(encode_utf8(text))

    def _count_hits(
        self, texts: pa.Array, letter_table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Bloom filter hits per language and its total n-gram count."""
        mask_counts = np.zeros((len(self.planes), len(texts) * 256), np.int64)
        for rows, ngrams in _hash_ngrams(texts, letter_table):
            slots = _get_filter_slots(ngrams, self.planes.shape[1])
            for plane, plane_counts in zip(self.planes, mask_counts):
                hit_masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
                plane_counts += np.bincount(
                    (rows << 8) | hit_masks, minlength=len(plane_counts)
                )
        mask_counts = mask_counts.reshape(len(self.planes), len(texts), 256)
        return np.hstack(mask_counts @ _BITS_OF_BYTE)[
            :, : len(self.languages)
        ], mask_counts[0].sum(axis=1)


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = DOCUMENTS_PER_LANGUAGE,
    slot_bits: int = SLOT_BITS,
) -> LanguageModel:
    """Fit a model on the full ``text`` of up to ``docs_per_language`` documents for each non-null ``lang``.

    The model uses 2^``slot_bits`` bits per language, regardless of corpus size. Rows with no ``doc_id``
    or no letters are ignored. Raises ``ValueError`` if there are more than 256 languages.
    """
    labelled = limit_arrow_batch_size(docs).select(
        "doc_id", col("lang").alias("label"), encode_utf8()
    )
    sample = materialize(
        sample_per_label(labelled, docs_per_language), "language-sample"
    )
    if sample.select("label").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"At most {MAX_LANGUAGES} languages can be learned")
    texts = labelled.join(broadcast(sample), ["doc_id", "label"], "left_semi").select(
        "label", "text"
    )
    counts = texts.mapInArrow(
        _count_ngrams, "label string, gram bigint, n bigint"
    ).groupBy("label", "gram")
    counts = materialize(counts.agg(F.sum("n").alias("n")), "grams")

    totals = sorted(counts.groupBy("label").sum("n").collect())
    planes = np.zeros((-(-len(totals) // 8), 1 << slot_bits), np.uint8)
    if totals:
        for plane, masks in _build_bit_planes(
            _select_typical_ngrams(counts, totals), 1 << slot_bits
        ).toLocalIterator():
            planes[plane] |= np.frombuffer(masks, np.uint8)
    return LanguageModel(tuple(label for label, _ in totals), planes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, based only on the full ``text``.

    The score is the fraction of the text's n-grams typical of that language, corrected for false positives.
    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. All rows are preserved, and existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = model.predict("text")
    return limit_arrow_batch_size(docs).withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` in one of the model's languages.

    If the model has no languages, only texts that are null or have no letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return limit_arrow_batch_size(docs).filter(
        model.predict("text")["score"] >= min_score
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from training."""
    docs = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps each letter's code point to itself and all other code points to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return code_points * np.char.isalpha(code_points.view("<U1"))


def _hash_ngrams(
    texts: pa.Array, letter_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the row indices and hashes of all n-grams that contain a letter.

    Texts are lowercased and padded at both ends, and each run of non-letters collapses to one separator.
    """
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = letter_table[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    keep_mask = code_points > 0
    keep_mask[1:] |= code_points[:-1] > 0
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask].astype(np.uint64)
    rows = offsets_to_row_indices(offsets)[keep_mask]
    ngrams = code_points + np.uint64(1)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        if length in NGRAM_LENGTHS:
            is_valid = (
                code_points > 0
                if length == 1
                else rows[: len(ngrams)] == rows[length - 1 :]
            )
            yield rows[: len(ngrams)][is_valid], mix64(ngrams[is_valid])
        ngrams = ngrams[:-1] * np.uint64(0x9E3779B97F4A7C15) + code_points[length:]


def _get_filter_slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Derive each n-gram's Bloom filter slots from different bit ranges of its hash."""
    return [
        (ngrams.view(np.int64) >> (64 // _HASHES * i)) & (n_slots - 1)
        for i in range(_HASHES)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for batch in split_batches(batches):
        for label in batch["label"].unique():
            for _, ngrams in _hash_ngrams(
                batch["text"].filter(pc.equal(batch["label"], label)), letter_table
            ):
                ngrams = np.sort(ngrams).view(np.int64)
                bounds = run_bounds(ngrams)
                labels = pa.repeat(label, len(bounds) - 1)
                yield pa.record_batch(
                    {"label": labels, "gram": ngrams[bounds[:-1]], "n": np.diff(bounds)}
                )


def _select_typical_ngrams(
    counts: DataFrame, totals: list[tuple[str, int]]
) -> DataFrame:
    """Pair each ``gram`` with the index of every ``language`` it is typical of."""
    language_idx = (
        array_position(lit([label for label, _ in totals]), col("label")) - 1
    ).cast("int")
    frequency = col("n") / lit([float(total) for _, total in totals])[language_idx]
    frequencies = counts.select(
        "gram", language_idx.alias("language"), frequency.alias("rate")
    )
    frequencies = frequencies.withColumn(
        "top_rate", F.max("rate").over(Window.partitionBy("gram"))
    )
    return frequencies.filter(col("rate") >= TYPICAL_SHARE * col("top_rate")).select(
        "gram", "language"
    )


def _build_bit_planes(typical_ngrams: DataFrame, n_slots: int) -> DataFrame:
    """Build the ``masks`` of each ``plane``, first aggregating to at most one row per slot."""

    def emit_slot_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plane, bit = np.divmod(batch["language"].to_numpy(), 8)
            for slot in _get_filter_slots(batch["gram"].to_numpy(), n_slots):
                yield pa.record_batch({"plane": plane, "slot": slot, "mask": 1 << bit})

    def assemble_plane(slots: pa.Table) -> pa.Table:
        masks = np.zeros(n_slots, np.uint8)
        masks[slots["slot"].to_numpy()] = slots["mask"].to_numpy()
        return pa.table({"plane": slots["plane"][:1], "masks": [masks.tobytes()]})

    slot_masks = typical_ngrams.mapInArrow(
        emit_slot_masks, "plane int, slot bigint, mask int"
    )
    slots = slot_masks.groupBy("plane", "slot").agg(bit_or("mask").alias("mask"))
    return slots.groupBy("plane").applyInArrow(
        assemble_plane, "plane int, masks binary"
    )
