"""Test token alignment against whole-text tokenization and a set intersection of offsets. All texts are synthetic."""

import hashlib
import json
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keyloom.llm import alignment
from keyloom.llm.byte_tokens import load_byte_tokenizer
from keyloom.llm.jobs import ALIGNED_TOKENIZERS, ENCODING_TOKENIZER
from keyloom.llm.tokenizing import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_documents, prose
from tests.support import assert_same_rows

A_FILE, B_FILE = map(tokenizer_file, ALIGNED_TOKENIZERS)
A = Tokenizer.from_file(str(A_FILE))
B = SentencePieceProcessor(model_file=str(B_FILE))
A.encode_special_tokens = True
ALIGNER = alignment.Aligner(load_byte_tokenizer(A_FILE), load_byte_tokenizer(B_FILE))


def piece_bytes(number):
    piece = B.id_to_piece(number)
    return (
        bytes([int(piece[1:-1], 16)])
        if B.is_byte(number)
        else piece.replace("▁", " ").encode()
    )


def plain_groups(text):
    """Return ``(start, end, a_ids, b_ids)`` for each alignment group, tokenizing the whole text at once."""
    if not text:
        return []
    a, b = A.encode(f" {text}", add_special_tokens=False), B.encode(text)
    if b"".join(map(piece_bytes, b)) != f" {text}".encode():
        return []
    a_pos = {
        end: count
        for count, end in enumerate(accumulate(map(len, a.tokens), initial=0))
    }
    b_pos = {
        end: count
        for count, end in enumerate(
            accumulate((len(piece_bytes(b_id)) for b_id in b), initial=0)
        )
    }
    offsets, a = sorted(a_pos.keys() & b_pos.keys()), a.ids
    return [
        (start, end, a[a_pos[start] : a_pos[end]], b[b_pos[start] : b_pos[end]])
        for start, end in pairwise(offsets)
    ]


def extract_alignment_groups(row):
    spans = zip(
        *(pairwise([0, *row[name]]) for name in ("byte_ends", "a_ends", "b_ends"))
    )
    return [
        (*span, row["a_ids"][slice(*a)], row["b_ids"][slice(*b)])
        for span, a, b in spans
    ]


def align_texts(aligner, texts):
    return [
        extract_alignment_groups(row)
        for batch in aligner(pa.array(texts, pa.string()))
        for row in batch.to_pylist()
    ]


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(load_byte_tokenizer(A_FILE), load_byte_tokenizer(B_FILE))


@pytest.mark.parametrize("density", [0.02, 0.3, 0.9])
def test_finds_all_shared_boundaries(density):
    rng = random.Random(density)
    text_ends = list(accumulate(rng.choice([0, 1, 2, 50, 3000]) for _ in range(40)))
    a, b = (
        {
            *text_ends,
            *(offset for offset in range(text_ends[-1]) if rng.random() < density),
        }
        - {0}
        for _ in "ab"
    )
    a_ends = np.array(sorted(a))
    b_ends = np.array(sorted(b))
    counts = np.diff(np.searchsorted(a_ends, text_ends, side="right"), prepend=0)
    a_indices, b_indices = alignment.find_shared_boundaries(a_ends, b_ends, counts)
    assert a_ends[a_indices].tolist() == b_ends[b_indices].tolist() == sorted(a & b)


def test_long_interval_without_shared_boundary_is_one_group():
    a_ends = np.arange(2, 2_000_001, 2)
    b_ends = np.append(np.arange(1, 2_000_000, 2), 2_000_000)
    assert np.ravel(
        alignment.find_shared_boundaries(a_ends, b_ends, np.array([len(a_ends)]))
    ).tolist() == [999_999, 1_000_000]


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, max_size=6))
def test_per_word_alignment_matches_whole_text_alignment(texts):
    assert align_texts(ALIGNER, texts) == list(map(plain_groups, texts))


def test_falls_back_to_whole_text_when_tokenizer_may_cross_word_boundaries(tmp_path):
    config = json.loads(A_FILE.read_text("utf-8")) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(config))
    lowercase_tokenizer = load_byte_tokenizer(tmp_path / "lower.json")
    assert not lowercase_tokenizer.by_spaced_word
    actual = align_texts(
        alignment.Aligner(lowercase_tokenizer, ALIGNER.b),
        ["plain  words", "Not Spelled Back"],
    )
    assert actual == [plain_groups("plain  words"), []]


def test_rejects_tokenizer_that_drops_bytes():
    with pytest.raises(ValueError, match="spell"):
        load_byte_tokenizer(tokenizer_file(ENCODING_TOKENIZER))


def test_groups_links_and_digests_match_reference_on_edge_cases(spark, aligner):
    rows = make_edge_case_documents() + [
        (30 + seed, f"{prose(seed, 50)} <s> <|endoftext|>😀", "a") for seed in range(9)
    ]
    doc_groups = [(doc_id, plain_groups(text)) for doc_id, text, _ in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for *_, a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    assert (
        max(
            Counter(
                b_id for (_, b_id), count in counts.items() if count == max_counts[b_id]
            ).values()
        )
        > 1
    )

    def summarize(groups):
        links = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for *_, a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[2:]) for group in groups
        )
        sizes = (
            sum(len(group[2]) for group in groups),
            sum(len(group[3]) for group in groups),
            len(groups),
            len(links),
        )
        link_stats = sum(count == max_count for count, max_count in links), sum(
            count for count, _ in links
        )
        return (
            *sizes,
            *link_stats,
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )

    aligned_df = alignment.align_tokens(documents(spark, rows), aligner)
    expected_groups = [
        (doc_id, index, *group)
        for doc_id, groups in doc_groups
        for index, group in enumerate(groups)
    ]
    assert_same_rows(alignment.alignment_groups(aligned_df), expected_groups)
    assert_same_rows(
        alignment.link_counts(aligned_df),
        [(*pair, count) for pair, count in counts.items()],
    )
    assert_same_rows(
        alignment.describe_alignments(aligned_df, aligner),
        [(doc_id, *summarize(groups)) for doc_id, groups in doc_groups],
    )


def test_documents_without_tokens_have_empty_alignments(spark, aligner):
    aligned_df = alignment.align_tokens(
        documents(spark, [(1, None, None), (2, "", None), (3, "a▁b", None)]), aligner
    )
    assert_same_rows(
        alignment.describe_alignments(aligned_df, aligner),
        [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3)],
    )
    assert alignment.link_counts(aligned_df).collect() == []
