"""Tests for tokenization and token file storage."""

import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer, pre_tokenizers

from tallyworks.llm import tokens
from tallyworks.llm.rans import RansCodec, CorruptBlockError, build_frequency_table
from tallyworks.llm.token_files import (
    BYTE_TOKENIZER,
    read_token_files,
    stored_token_digests,
    write_token_files,
)
from tallyworks.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,!&#\"1aZéΣ\u0301漢",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return Encoder(tokenizer.to_str()), tokenizer


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == [
        reference_token_ids(tokenizer, t) for t in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert encoders[0].by_word
    assert_matches_tokenizer(*encoders, texts)


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 0)
    assert_matches_tokenizer(*encoders, [random_text(3000, seed=1)] * 2)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.by_word
    assert_matches_tokenizer(encoder, tokenizer, ["so, it goes.", ""])


@pytest.mark.parametrize("n_ids", [0, 1, 255, 256, 257, 50_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 70_000])
def test_codec_round_trips_token_ids(n_ids, vocabulary):
    ids = np.minimum(np.random.default_rng(1).zipf(1.2, n_ids), vocabulary) - 1
    codec = RansCodec(build_frequency_table(np.bincount(ids)))
    assert codec.decode(codec.encode(ids)).tolist() == ids.tolist()


def test_encoded_size_is_close_to_entropy():
    ids = np.minimum(np.random.default_rng(2).zipf(1.2, 200_000), 5000)
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        len(RansCodec(build_frequency_table(counts)).encode(ids)) < 1.05 * entropy_bytes
    )


def test_codec_rejects_corrupt_blocks_mismatched_tables_and_unknown_ids():
    ids = np.arange(1000) % 7
    codec = RansCodec(build_frequency_table(np.bincount(ids)))
    block = codec.encode(ids)
    # Deliberately corrupt blocks: truncated, bit-flipped and empty.
    for corrupt_block in (
        block[:-1],
        block[:40] + bytes([block[40] ^ 1]) + block[41:],
        b"",
    ):
        with pytest.raises(CorruptBlockError):
            codec.decode(corrupt_block)
    with pytest.raises(CorruptBlockError, match="another frequency table"):
        RansCodec(build_frequency_table(np.arange(9))).decode(block)
    with pytest.raises(ValueError, match="missing"):
        codec.encode(np.array([7]))


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path, as_if_large):
    rows = EDGE_CASE_ROWS + [(-i, random_text(i, i)) for i in range(1, 120)]
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    output_dir = str(tmp_path)
    write_token_files(
        documents(spark, rows), output_dir, tokenizer_path, block_tokens=200
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    ):
        ids = np.array([*reference_token_ids(tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected
    filtered_rows = (
        read_token_files(spark, output_dir, doc_ids=(-50, -48))
        .orderBy("start")
        .collect()
    )
    assert filtered_rows == [row for row in expected if row[0] in (-50, -49, -48)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, rows), output_dir, tokenizer_path)


def test_reading_corrupt_file_raises(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "some text")]),
        str(tmp_path / "good"),
        get_tokenizer_path(BYTE_TOKENIZER),
    )
    for name in ("blocks", "parts"):
        table = pq.read_table(tmp_path / "good" / name)
        if name == "blocks":
            # Deliberately corrupt the block by reversing its bytes.
            table = table.drop(["coded"]).append_column(
                "coded", [[table["coded"][0].as_py()[::-1]]]
            )
        pq.write_to_dataset(table, tmp_path / "bad" / name)
    with pytest.raises(PythonException, match="CorruptBlockError"):
        read_token_files(spark, str(tmp_path / "bad")).collect()


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_digests_match_reference(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    texts = (
        pq.read_table(Path(small_dir, "documents.parquet"))
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    digests_df = stored_token_digests(spark, small_dir)
    assert digests_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    expected = [
        zlib.crc32(np.array([*reference_token_ids(tokenizer, text), 0], "<u4"))
        for text in texts
    ]
    assert [row.ids_crc32 for row in digests_df.orderBy("start").collect()] == expected
