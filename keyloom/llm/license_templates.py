"""Confirm that a paragraph grants a licence by fuzzy matching its sentences against the licence's notice templates."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from keyloom.llm.decontamination import edit_distances
from keyloom.llm.license_notices import CC_CONDITIONS, license_titles

_TERM = re.compile(r"[^\W_]+")
_ARTICLES = {
    "a",
    "an",
    "the",
    "der",
    "die",
    "das",
    "den",
    "einer",
    "l",
    "la",
    "le",
    "les",
    "une",
    "el",
    "los",
    "una",
}

# Maps spelling variants to the canonical form used for matching.
_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencia": "license",
    "lizenz": "license",
    "noncommercial": "non commercial",
    "nichtkommerziell": "nicht kommerziell",
    "nocomercial": "no comercial",
    "noderivatives": "no derivative",
    "noderivs": "no derivative",
    "derivatives": "derivative",
    "derivs": "derivative",
    "sinderivadas": "sin derivadas",
    "sharealike": "share alike",
    "compartirigual": "compartir igual",
}

# Terms that distinguish versions of the same licence.
_MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"
_VERSION_TERM = re.compile(rf"version|v?\d+|{_MONTHS}")

# Qualifiers that indicate a different licence, and the lookahead window (in terms) after the licence name.
_QUALIFIERS = {"nc", "nd", "sa", "lesser", "affero"}
_QUALIFIER_REACH = 6

# Terms that negate a grant or attribute it to another work, mapped to their lookbehind window (in terms).
_NEGATIONS = {
    **dict.fromkeys(
        [
            "not",
            "t",
            "cannot",
            "never",
            "no",
            "nor",
            "nicht",
            "nie",
            "pas",
            "jamais",
            "nunca",
        ],
        4,
    ),
    **dict.fromkeys(
        ["unlike", "whereas", "gegensatz", "contrairement", "diferencia"], 10
    ),
}

_SENTENCE_END = re.compile(r"(?<=[.!?;])\s+")


def terms(text: str) -> list[str]:
    """Tokenize text into lowercase alphanumeric terms, dropping articles and normalizing spelling."""
    words = (word for word in _TERM.findall(text.lower()) if word not in _ARTICLES)
    return [term for word in words for term in _SPELLINGS.get(word, word).split()]


_CONDITION_CODES = {
    " ".join(terms(name)): code.lower()
    for code, names in CC_CONDITIONS.items()
    for name in names
}
_CONDITION = re.compile(
    rf"\b(?:{'|'.join(sorted(_CONDITION_CODES, key=len, reverse=True))})\b"
)


def comparable_terms(text: str) -> tuple[str, ...]:
    """Return the terms with versions removed and Creative Commons conditions replaced by their two-letter codes."""
    unversioned = " ".join(
        term for term in terms(text) if not _VERSION_TERM.fullmatch(term)
    )
    return tuple(
        _CONDITION.sub(lambda match: _CONDITION_CODES[match[0]], unversioned).split()
    )


def is_unambiguous_grant(
    words: Sequence[str], start: int, end: int, family_terms: set[str]
) -> bool:
    """Check that ``words[start:end]`` is not negated and no qualifier in or after it indicates a different licence."""
    preceding_terms = reversed(words[max(0, start - max(_NEGATIONS.values())) : start])
    is_negated = any(
        distance <= _NEGATIONS.get(term, 0)
        for distance, term in enumerate(preceding_terms, 1)
    )
    return (
        not is_negated
        and _QUALIFIERS.intersection(words[start : end + _QUALIFIER_REACH])
        <= family_terms
    )


def tokenize_sentences(paragraph: str) -> Iterator[tuple[str, ...]]:
    return map(comparable_terms, _SENTENCE_END.split(paragraph))


class LicenseTemplates:
    """Normalized notice templates for one licence family."""

    def __init__(self, family: str, templates: Sequence[str]):
        self.wordings = sorted(set(filter(None, map(comparable_terms, templates))))
        self.titles = set(map(comparable_terms, license_titles().get(family, ())))
        self.terms = set().union(*self.wordings)

    def similarity(self, paragraph: str) -> float:
        """Return the best edit-distance similarity between a template and an unambiguous grant in the paragraph.

        The score is 1 for an exact match within a sentence, and 0 if at least half of the template's terms need
        edits. A paragraph consisting only of one of the family's titles also scores 1.
        """
        best_score = float(comparable_terms(paragraph) in self.titles)
        for words in tokenize_sentences(paragraph):
            missing_terms = self.terms.difference(words)
            upper_bounds = [
                1 - 2 * sum(map(missing_terms.__contains__, template)) / len(template)
                for template in self.wordings
            ]
            for upper_bound, template in sorted(
                zip(upper_bounds, self.wordings), reverse=True
            ):
                if upper_bound <= best_score:
                    break
                for end, distance in enumerate(edit_distances(template, words), 1):
                    score = 1 - 2 * distance / len(template)
                    if score > best_score and is_unambiguous_grant(
                        words, max(0, end - len(template)), end, self.terms
                    ):
                        best_score = score
        return best_score
