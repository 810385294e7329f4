"""Validated extraction settings and JSON config parsing."""

from __future__ import annotations

import dataclasses
import hashlib
import json
import math
import re
import time
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# POS tag sequences that form a noun phrase: a bracketed or quoted name, or modifiers followed by nouns.
NOUN_PHRASE_PATTERN = (
    "PUNCT(PROPN|NOUN|NUM|PUNCT)+PUNCT|(PROPN|NOUN|NUM|ADJ|VERB)*(PROPN|NOUN|NUM)+"
)

# Supported distance metrics; l2 is an alias for euclidean and l1 for manhattan.
METRICS = ("cosine", "euclidean", "l1", "l2", "manhattan")

# Timestamps below this threshold are read as epoch seconds, all others as epoch milliseconds.
EPOCH_SECONDS_THRESHOLD = 10**10


class ConfigError(ValueError):
    """Raised when a setting is unknown, of the wrong type or out of range."""


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ConfigError(message)


def select_stages(stages: tuple[str, ...], stage: str | None) -> tuple[str, ...]:
    """Return only the requested stage, or all stages if ``stage`` is None."""
    require(stage in (None, *stages), f"stage must be one of {', '.join(stages)}")
    return stages if stage is None else (stage,)


def is_valid_pattern(pattern: str) -> bool:
    try:
        re.compile(pattern)
    except (re.error, ValueError, OverflowError, RecursionError):
        return False
    return True


def to_full_match_pattern(pattern: str) -> str:
    """Anchor a tag pattern so that it matches the whole tag string rather than a prefix."""
    require(is_valid_pattern(pattern), f"{pattern!r} is not a regular expression")
    return f"(?:{pattern})$"


def _check_types(settings: object, **types: type | tuple[type, ...]) -> None:
    for name, expected in types.items():
        value = getattr(settings, name)
        require(
            isinstance(value, expected) and not isinstance(value, bool),
            f"{name} cannot be {value!r}",
        )


@dataclass(frozen=True)
class Settings:
    """Keyphrase extraction settings for a corpus.

    ``pos_pattern`` is a regular expression that must match at the start of a phrase's tag string; if
    it is empty, the whole tag string must form a noun phrase. ``language_code`` selects the tagger and,
    for table sources, filters the rows.
    """

    max_length: int = 10
    pos_pattern: str = ""
    language_code: str = "en"
    top_k: int = 100
    metric: str = "cosine"
    distance_threshold: float = 0.30

    def __post_init__(self) -> None:
        _check_types(self, max_length=int, pos_pattern=str, language_code=str)
        _check_types(self, top_k=int, metric=str, distance_threshold=(int, float))
        require(self.max_length >= 2, "max_length must be at least 2")
        require(
            is_valid_pattern(self.pos_pattern),
            f"{self.pos_pattern!r} is not a regular expression",
        )
        require(len(self.language_code) == 2, "language_code must have 2 characters")
        require(self.top_k >= 1, "top_k must be at least 1")
        require(self.metric in METRICS, f"metric must be one of {', '.join(METRICS)}")
        require(
            math.isfinite(self.distance_threshold), "distance_threshold must be finite"
        )


def setting_columns(settings: Settings | None, *names: str) -> list[Column]:
    """Return the named settings as literal columns, or as column references if ``settings`` is None."""
    return [
        F.lit(getattr(settings, name)).alias(name) if settings else F.col(name)
        for name in names
    ]


@dataclass(frozen=True)
class RowFilter:
    """Filter that selects the source table rows for a corpus.

    The time range is half-open, in epoch seconds or milliseconds; ``end`` defaults to the current time. An
    empty ``country_code`` selects rows with an empty country, and None disables the country filter.
    """

    start: int = 946684800
    end: int | None = None
    country_code: str | None = ""

    def __post_init__(self) -> None:
        _check_types(
            self, start=int, end=(int, type(None)), country_code=(str, type(None))
        )
        require(self.start_ms < self.end_ms, "start must be before end")
        require(
            len(self.country_code or "") in (0, 2),
            "country_code must have 0 or 2 characters",
        )

    @property
    def start_ms(self) -> int:
        return _to_epoch_millis(self.start)

    @property
    def end_ms(self) -> int:
        return _to_epoch_millis(int(time.time()) if self.end is None else self.end)


def _to_epoch_millis(timestamp: int) -> int:
    return timestamp * 1000 if timestamp < EPOCH_SECONDS_THRESHOLD else timestamp


@dataclass(frozen=True)
class JobConfig:
    """All settings that determine the result of a job that reads objects (by key prefix) or table rows."""

    settings: Settings = Settings()
    rows: RowFilter = RowFilter()
    source_prefix: str = ""

    def __post_init__(self) -> None:
        _check_types(self, source_prefix=str)

    def updated(self, config: str | None) -> JobConfig:
        """Return a copy with overrides from a flat JSON object such as ``{"top_k": 20, "start": 0}``."""
        try:
            overrides = json.loads(config or "{}")
        except json.JSONDecodeError as error:
            raise ConfigError(f"the config is not valid JSON: {error}") from error
        require(isinstance(overrides, dict), "the config must be a JSON object")

        def apply_overrides(section):
            names = [
                field.name
                for field in dataclasses.fields(section)
                if field.name in overrides
            ]
            return dataclasses.replace(
                section, **{name: overrides.pop(name) for name in names}
            )

        prefix = overrides.pop("source_prefix", self.source_prefix)
        result = JobConfig(
            apply_overrides(self.settings), apply_overrides(self.rows), prefix
        )
        require(not overrides, f"unknown settings: {', '.join(sorted(overrides))}")
        return result

    def recipe(self, kind: str, model_fingerprint: str) -> str:
        """Return a short build identifier: the corpus kind plus a hash of this config and the model fingerprint."""
        digest = hashlib.sha256(
            json.dumps(
                [dataclasses.asdict(self), model_fingerprint], sort_keys=True
            ).encode()
        )
        return f"{kind}_{digest.hexdigest()[:16]}"
