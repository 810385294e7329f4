"""Porter stemmer, from M. F. Porter, "An algorithm for suffix stripping" (1980)."""

from __future__ import annotations

from functools import lru_cache

# Suffix-to-replacement mappings for steps 1a, 2, 3 and 4 of the paper.
_PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONS = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_ENDINGS = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _cv_pattern(word: str) -> str:
    """Map each vowel to ``v`` and each consonant to ``c``; y counts as a vowel after a consonant."""
    pattern = []
    for letter in word:
        pattern.append(
            "v"
            if letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
            else "c"
        )
    return "".join(pattern)


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _is_short_syllable(word: str) -> bool:
    return (
        _measure(word) == 1
        and _cv_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_longest(word: str, rules: dict[str, str], min_measure: int) -> str:
    suffix = max(filter(word.endswith, rules), key=len, default="")
    base = word.removesuffix(suffix)
    if (
        not suffix
        or _measure(base) < min_measure
        or (suffix == "ion" and not base.endswith(("s", "t")))
    ):
        return word
    return base + rules[suffix]


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return _replace_longest(word, {"eed": "ee"}, 1)
    base = _replace_longest(word, {"ed": "", "ing": ""}, 0)
    if base == word or "v" not in _cv_pattern(base):
        return word
    if base.endswith(base[-1] * 2) and _cv_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return (
        base + "e"
        if base.endswith(("at", "bl", "iz")) or _is_short_syllable(base)
        else base
    )


@lru_cache(maxsize=1 << 18)
def stem(word: str) -> str:
    """Return the stem of a lowercase word."""
    word = _strip_participle(_replace_longest(word, _PLURALS, 0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in ((_DOUBLE_SUFFIXES, 1), (_DERIVATIONS, 1), (_ENDINGS, 2)):
        word = _replace_longest(word, rules, min_measure)
    if (
        word.endswith("e")
        and _measure(word[:-1]) > 0
        and not _is_short_syllable(word[:-1])
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
