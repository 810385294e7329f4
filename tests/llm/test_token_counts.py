"""Test token counts against encoding lengths from the tokenizers library."""

import itertools
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from keyloom.llm.token_counts import (
    UnigramCounter,
    count_tokens,
    unigram_from_sentencepiece,
)
from keyloom.llm.tokenizing import tokenizer_file
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import assert_same_rows

PRE_TOKENIZERS = [
    None,
    pre_tokenizers.Metaspace(),
    pre_tokenizers.Metaspace(split=False),
    pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()]
    ),
]


def lengths(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_tie_break_prefers_longer_final_piece():
    def count_with_pieces(*pieces):
        vocabulary = [
            ("<unk>", 0.0),
            *((piece, -float(len(piece))) for piece in pieces),
        ]
        return UnigramCounter(Tokenizer(models.Unigram(vocabulary, 0))).count("abcd")

    assert count_with_pieces("a", "b", "c", "d", "abc") == 2
    assert count_with_pieces("a", "b", "c", "d", "abc", "cd") == 3


@pytest.mark.parametrize("seed", range(24))
def test_counts_match_tokenizer_with_tied_scores_and_missing_pieces(seed):
    rng = random.Random(seed)
    pieces = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in itertools.product("abé▁", repeat=size)
    ]
    vocabulary = [
        ("<unk>", 0.0),
        *(
            (p, -rng.choice([0.1, 0.2, 0.3, 1, 2]))
            for p in pieces
            if rng.random() < 0.6
        ),
    ]
    vocabulary += [(f"<0x{byte:02X}>", -3.0) for byte in range(0xF0)]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=seed % 3 > 0))
    tokenizer.pre_tokenizer = PRE_TOKENIZERS[seed % 4]
    tokenizer.normalizer = normalizers.Lowercase() if seed % 5 == 0 else None
    alphabet = [*"aaabbbé  ▁A?😀\n", "<unk>", "<0x41>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(300)]
    assert UnigramCounter(tokenizer)(pa.array(texts)).to_pylist() == lengths(
        tokenizer, texts
    )


def test_counts_match_tokenizer_on_edge_case_documents(spark):
    tokenizer = unigram_from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    rows = make_edge_case_documents()
    ids, texts, _ = zip(*rows)
    assert_same_rows(
        count_tokens(documents(spark, rows), tokenizer),
        zip(ids, lengths(tokenizer, texts)),
    )


def test_unigram_model_from_merge_ranks_approximates_bpe_count():
    path = tokenizer_file("piece_bpe_32k.model")
    text = prose(0, 2000)
    [count] = UnigramCounter(unigram_from_sentencepiece(path))(
        pa.array([text])
    ).to_pylist()
    assert count == pytest.approx(
        len(SentencePieceProcessor(model_file=str(path)).encode(text)), rel=0.05
    )


def test_rejects_non_unigram_tokenizer():
    with pytest.raises(ValueError, match="unigram"):
        UnigramCounter(Tokenizer(models.BPE()))
