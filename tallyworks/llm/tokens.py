"""Tokenize whole texts using a tokenizer file from the ``tokenizers`` library.

Tokenization is the most expensive part of a corpus job. If a tokenizer never merges a word with the
space or punctuation that follows it, each distinct word is encoded only once.
"""

import os
import zlib
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyworks.llm.arrays import flatten, lengths_to_offsets, unflatten

# Each worker process caches words and their token ids until the cache reaches this size.
CACHE_BYTES = 48 << 20

_WORDS_PER_CALL = 1024
_PUNCTUATION = np.frombuffer(b'!"#$%&)*,.:;?', np.uint8)
_PROBE_TEXT = 'It\'s 3.5 km  to the\tcafé, in New York. \n of the — «end» (so) "said" he: why? 1 000 a&b c#; '


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        self.by_word = self._keeps_words_apart()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into one flat array of uint32 token ids and the offsets that delimit each text."""
        if self.by_word:
            return self._encode_by_word(texts)
        ids = [
            self._encode_whole(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, "<u4"), *ids]), lengths_to_offsets(
            [len(row) for row in ids]
        )

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten(texts)
        is_boundary = np.append(_is_word_boundary(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten(
            self._look_up(words.dictionary).take(words.indices), "<u4"
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding any cache misses. The words must be distinct."""
        match_indices = pc.index_in(self._known["word"], words)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._encode_words, batches), pa.binary()
        ).combine_chunks()
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        if self._known.nbytes < CACHE_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(words))
        return ids.take(order).cast(pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(words) + 1)
        )
        return unflatten(np.array(encoding.ids, "<u4"), offsets)

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or len(pre_tokenizer.pre_tokenize_str("of the.")) < 3:
            return False
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + "".join(f"a {token} b " for token in added_tokens)
        return np.array_equal(
            self._encode_by_word(pa.array([probe.encode()]))[0],
            self._encode_whole(probe),
        )


def make_document_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return an executor-side function like :meth:`Encoder.encode` that also appends ``end_id`` to each text.

    The tokenizer file is read on the driver and broadcast; its size scales with the vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        ids, offsets = worker_state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each id sequence delimited by ``offsets``, encoded as little-endian uint32."""
    ids = np.ascontiguousarray(ids, "<u4")
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets[:-1], offsets[1:])],
        np.int64,
    )


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of spaces that follow non-whitespace and punctuation that follows an ASCII letter."""
    is_boundary = data == 0x20
    is_boundary[1:] &= data[:-1] > 0x20
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with E1, E2 or E3.
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    lower_case = data[:-1] | 0x20
    after_letter = (lower_case >= ord("a")) & (lower_case <= ord("z"))
    candidates = (
        np.flatnonzero(
            after_letter & (data[1:] > 0x20) & (data[1:] <= _PUNCTUATION.max())
        )
        + 1
    )
    is_boundary[candidates] = np.isin(data[candidates], _PUNCTUATION)
    return is_boundary
