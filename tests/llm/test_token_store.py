"""Test lossless round trips and corruption detection for the rANS codec and the token store."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from keyloom.llm import words
from keyloom.llm.rans import (
    CorruptDataError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from keyloom.llm.token_store import read_token_store, write_token_store
from keyloom.llm.tokenizing import DocumentEncoder, tokenizer_file, unpack_token_ids
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import assert_same_rows


def make_encoded_block(size, vocab_size=70_000):
    ids = (np.random.default_rng(size).zipf(1.3, size) % vocab_size).astype(np.uint32)
    table = FrequencyTable.from_counts(np.bincount(ids, minlength=vocab_size))
    return ids, table, encode_block(ids, table)


@pytest.mark.parametrize("size", [1, 2, 511, 512, 513, 1024, 1025, 5000, 1_200_001])
@pytest.mark.parametrize("vocabulary", [1, 3, 70_000])
def test_decodes_full_blocks_and_slices(size, vocabulary):
    ids, table, frame = make_encoded_block(size, vocabulary)
    assert np.array_equal(decode_block(frame, table), ids)
    for start, stop in [
        (size - 1, size),
        (size // 2, size + 9),
        (size // 3, size // 2),
        (size, size),
    ]:
        assert np.array_equal(decode_block(frame, table, start, stop), ids[start:stop])


def test_encoded_size_is_close_to_entropy_bound():
    ids, _, frame = make_encoded_block(500_000)
    entropy_bits = -np.log2(np.bincount(ids)[ids] / len(ids)).sum()
    assert entropy_bits < 8 * len(frame) < 1.03 * entropy_bits


def test_encodes_rare_ids_and_rejects_zero_frequency_ids():
    table = FrequencyTable.from_counts(np.array([10**14, 0, 1]))
    ids = np.array([2, 0, 2, 2, 2, 0])
    assert decode_block(encode_block(ids, table), table).tolist() == ids.tolist()
    with pytest.raises(ValueError, match="lacks an id"):
        encode_block(np.array([1]), table)


def test_detects_corrupt_frames_and_mismatched_frequency_table():
    _, table, frame = make_encoded_block(5000)
    # These frames are deliberately corrupted; the last one has its outer checksum recomputed to match.
    flipped = frame[:-50] + bytes([frame[-50] ^ 1]) + frame[-49:]
    for corrupted in (
        b"",
        frame[:-1],
        flipped,
        flipped[:-4] + zlib.crc32(flipped[:-4]).to_bytes(4, "little"),
    ):
        with pytest.raises(CorruptDataError):
            decode_block(corrupted, table)
    with pytest.raises(CorruptDataError, match="another frequency table"):
        decode_block(frame, make_encoded_block(4000)[1])


@pytest.fixture(scope="module")
def encoders():
    path = tokenizer_file("word_bpe_49k.json")
    return DocumentEncoder(path, 2), Tokenizer.from_file(str(path))


TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\x0b\xa0\x85\x1f\x01\x00́'sΣİ7.", "<|endoftext|>", "the", "😀"]
) | st.text(max_size=3)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    ids, lengths = unpack_token_ids(encoder(pa.array(texts)), encoder.id_type)
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected_ids, []),
        list(map(len, expected_ids)),
    )


def test_word_cache_returns_correct_values_when_full(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 1000)
    cache = words.WordCache(
        lambda distinct_words: list(map(len, distinct_words)), pa.int32()
    )
    for seed in range(5):
        batch = prose(seed, 50).split()
        assert cache.values(pa.array(batch)).to_pylist() == list(map(len, batch))


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 70_000)]
)
def test_store_round_trips_in_doc_id_order_across_blocks_and_shards(
    spark, tmp_path, name, end_id
):
    rows = [
        (500 - i, prose(i, 90), "web") for i in range(150)
    ] + make_edge_case_documents()
    path = tokenizer_file(name)
    store_dir = tmp_path / "store"
    write_token_store(
        documents(spark, rows),
        str(store_dir),
        path,
        end_id,
        block_tokens=1000,
        shard_tokens=20_000,
    )
    stored = sorted(
        read_token_store(spark, str(store_dir)).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(str(path))
    expected_rows = [
        (
            row[0],
            tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [end_id],
        )
        for row in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored], expected_rows)
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=lambda id_: (id_ is None, id_ or 0)
    )
    assert [row.start for row in stored] == [
        0,
        *itertools.accumulate(len(row.ids) for row in stored[:-1]),
    ]

    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, rows[:1]), str(store_dir), path, end_id)
    first_shard, *other_shards = sorted((store_dir / "blocks").glob("*.parquet"))
    first_shard.unlink()
    assert len(other_shards) > 2
    with pytest.raises(CorruptDataError):
        read_token_store(spark, str(store_dir))
