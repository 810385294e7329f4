"""Match POS tag strings against a user-supplied regular expression."""

from __future__ import annotations

from contextlib import suppress
from functools import lru_cache

from keyloom.config import NOUN_PHRASE_PATTERN, is_valid_pattern, to_full_match_pattern
from keyloom.functions.automata import (
    Automaton,
    Backtracking,
    Graph,
    OutOfSteps,
    Verdict,
)

_MATCHES_NOTHING = "(?!)"


class TagPattern:
    """A compiled ``pos_pattern``. An empty pattern matches noun phrases, and an invalid pattern matches nothing.

    Matching follows ``re.match`` semantics. An automaton matches in linear time, including for lookarounds.
    Backreferences, conditionals and atomic groups require backtracking, which raises ``OutOfSteps`` if a tag string
    exceeds the step limit. Using a step limit instead of a timeout keeps the outcome deterministic.
    """

    def __init__(self, pos_pattern: str):
        self._pattern = pos_pattern or to_full_match_pattern(NOUN_PHRASE_PATTERN)
        self._graph = Graph(
            self._pattern if is_valid_pattern(self._pattern) else _MATCHES_NOTHING
        )
        self._automaton = (
            Automaton(self._graph) if self._graph.kinds <= Automaton.KINDS else None
        )
        self._decide = lru_cache(maxsize=1 << 16)(self._decide)

    def _decide(self, tags: str) -> Verdict | None:
        if self._automaton:
            with suppress(OutOfSteps):
                return self._automaton.verdict(tags)
        with suppress(OutOfSteps):
            return Backtracking(self._graph, tags).verdict()
        return None

    def verdict(self, tags: str) -> Verdict:
        """Return whether the tag string matches, and whether it or any extension of it can match."""
        if (result := self._decide(tags)) is None:
            raise OutOfSteps(
                f"the tag pattern {self._pattern!r} takes too many steps to match"
            )
        return result

    def matches(self, tags: str | None) -> bool:
        return tags is not None and self.verdict(tags)[0]


@lru_cache(maxsize=64)
def tag_pattern(pos_pattern: str) -> TagPattern:
    """Return the compiled pattern, cached per Python worker along with its memoized match results."""
    return TagPattern(pos_pattern)
