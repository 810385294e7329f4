"""Brute-force reference implementations of text splitting, POS tagging and phrase embeddings."""

import itertools
import math
import re
import unicodedata
from collections import Counter
from functools import cache

import numpy as np

NOUN_PHRASE_PATTERN = r"(?:PUNCT(PROPN|NOUN|NUM|PUNCT)+PUNCT|(PROPN|NOUN|NUM|ADJ|VERB)*(PROPN|NOUN|NUM)+)\Z"


def contexts(text):
    fragments = [
        fragment
        for line in (text or "").splitlines()
        for fragment in re.split(r"\.\s+", line)
    ]
    return [fragment.removesuffix(".") for fragment in fragments if fragment]


def segments(text):
    packed = []
    for context in contexts(text):
        n_words = len(context.split())
        if not packed or packed[-1][1] + n_words > 256:
            packed.append(("", 0))
        packed[-1] = (packed[-1][0] + context + ". ", packed[-1][1] + n_words)
    return packed


def windows(text, max_length=10):
    for context in contexts(text):
        words = re.sub(r"https?://\S+", "", context).split()
        for length in range(1, min(max_length, len(words)) + 1):
            for start in range(len(words) - length + 1):
                yield " ".join(words[start : start + length])


def length(ngram):
    return len(ngram.split())


def is_balanced(phrase):
    for opener, closer in ("()", "[]", "“”"):
        if opener in phrase or closer in phrase:
            depths = list(
                itertools.accumulate(
                    (char == opener) - (char == closer) for char in phrase
                )
            )
            if min(depths) < 0 or depths[-1]:
                return False
    return True


def is_wellformed(phrase):
    for quote in "'\"":
        between_inner_quotes = phrase[1:-1].split(quote)[1:-1]
        if phrase.count(quote) % 2 or any(
            span.isspace() for span in between_inner_quotes
        ):
            return False
    return is_balanced(phrase)


@cache
def around_core(word):
    core_indices = [
        index
        for index, char in enumerate(word)
        if unicodedata.category(char)[0] in "LMN"
    ]
    if not core_indices:
        return word, None, ""
    return (
        word[: core_indices[0]],
        word[core_indices[0] : core_indices[-1] + 1].lower(),
        word[core_indices[-1] + 1 :],
    )


class WordList:
    def __init__(self, rows):
        self.tag_of = {row["word"]: row["pos_tag"] for row in rows}
        self.vector_of = {row["word"]: np.array(row["embedding"]) for row in rows}
        for name in ("word_tags", "vector", "candidates", "contributions"):
            setattr(self, name, cache(getattr(self, name)))

    def word_tags(self, word):
        prefix, core, suffix = around_core(word)
        return (
            "PUNCT" * bool(prefix)
            + (self.tag_of.get(core, "NOUN") if core else "")
            + "PUNCT" * bool(suffix)
        )

    def tags(self, phrase):
        return "".join(map(self.word_tags, phrase.split()))

    def known(self, text):
        return [
            self.vector_of[core]
            for _, core, _ in map(around_core, text.split())
            if core in self.vector_of
        ]

    def vector(self, text):
        total = sum(self.known(text), np.zeros(32))
        return total / (math.sqrt(total @ total) or 1)

    def candidates(self, text, max_length=10, pattern=NOUN_PHRASE_PATTERN):
        matching_ngrams = (
            ngram
            for ngram in windows(text, max_length)
            if re.match(pattern, self.tags(ngram))
        )
        return Counter(filter(is_wellformed, matching_ngrams))

    def contributions(self, text, max_length=10, pattern=NOUN_PHRASE_PATTERN):
        vectors = np.array([self.vector(segment) for segment, _ in segments(text)])
        candidates = self.candidates(text, max_length, pattern)
        return {
            ngram: float((vectors @ self.vector(ngram)).sum()) / len(vectors)
            for ngram in candidates
        }

    def partials(self, texts, *rule_args):
        """Return the partial aggregates ``{ngram: (freq, contrib)}`` for one part. ``texts`` must be in order."""
        freq, weights = Counter(), {}
        for text in texts:
            freq.update(windows(text, 1))
            freq.update(
                {
                    ngram: n
                    for ngram, n in self.candidates(text, *rule_args).items()
                    if length(ngram) > 1
                }
            )
            for ngram, contribution in self.contributions(text, *rule_args).items():
                weights.setdefault(ngram, contribution if contribution > 0 else None)
        return {
            ngram: (n, weights.get(ngram))
            for ngram, n in freq.items()
            if length(ngram) == 1 or weights[ngram]
        }

    def totals(self, parts, *rule_args):
        """Sum the partial aggregates of one corpus into ``{(ngram_len, ngram): (freq, contrib)}``."""
        freq, contrib = Counter(), Counter()
        for texts in parts:
            for ngram, (count, weight) in self.partials(texts, *rule_args).items():
                freq[ngram] += count
                contrib[ngram] += weight or 0
        return {
            (length(ngram), ngram): (freq[ngram], contrib[ngram] or None)
            for ngram in freq
        }
