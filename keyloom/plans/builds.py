"""Resumable builds of multiple corpora in a single run.

A build registers its corpora as CREATING when it starts and marks them READY or FAILED when it ends. Every write
in between is tagged with the build's label, so a restart skips completed stages and writes no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.config import Settings
from keyloom.functions.common import run_epoch
from keyloom.models import Model
from keyloom.operators import metrics, scoring
from keyloom.operators.groups import join_skewed
from keyloom.plans.counting import CORPUS_KEYS
from keyloom.session import run_in_parallel
from keyloom.sources import layouts
from keyloom.sources.tables import Layout, Output
from keyloom.workspace import materialize

_OPENED, _CLOSED = ".opened", ".closed"
_IMMEDIATE_FAILURE_SQL = "if(state = 'FAILED', struct(state, current_timestamp(), 'its settings can yield nothing'), null)"


@dataclass(frozen=True)
class Build:
    """A single run over the ``corpora`` that were pending when it started."""

    tables: Output
    label: str
    corpora: DataFrame
    covers_all: bool

    def own(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose ``corpus_id`` belongs to this build."""
        return (
            df
            if self.covers_all
            else join_skewed(
                df, self.corpora.select(*CORPUS_KEYS), CORPUS_KEYS, "left_semi"
            )
        )

    def stage(self, layout: Layout, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return this build's rows of a table, computing and writing them unless they are already written."""
        table = self.tables[layout]
        if self.label in table.labels():
            return table.read_batch(self.label)
        return table.write(compute(), self.label, self.corpora)

    def note_errors(self, errors: DataFrame) -> None:
        """Record the ``error`` raised by a model or pattern for each ``corpus_id`` as its failure reason."""
        if not errors.isEmpty():
            self.tables[layouts.BUILD_ERRORS].write(errors, self.label)

    def scores(
        self,
        manifest: DataFrame,
        model: Model,
        settings: Settings | None,
        parts: Sequence[int] | None = None,
    ) -> DataFrame:
        """Publish the frequency, contribution and score tables of a manifest, and return the scores."""
        totals = self.stage(
            layouts.SUMMED_FREQUENCIES,
            lambda: metrics.manifest_totals(
                manifest,
                CORPUS_KEYS,
                model,
                settings,
                parts,
                report_errors=True,
                word_sums=True,
            ),
        )
        scores, *_ = run_in_parallel(
            self.tables.spark,
            lambda: self.stage(
                layouts.SCORES, lambda: scoring.score_ngrams(totals, CORPUS_KEYS)
            ),
            lambda: self.stage(
                layouts.CONTRIBUTIONS, lambda: totals.dropna(subset="ngram_contrib")
            ),
            lambda: self.note_errors(metrics.reported_errors(totals, CORPUS_KEYS)),
        )
        return scores

    def finish(
        self, extract: Callable[[], DataFrame], removed: DataFrame | None = None
    ) -> None:
        """Publish the keyphrases, mark each corpus READY or FAILED, and drop ``removed`` corpora from the registry."""
        keyphrases = self.stage(
            layouts.KEYPHRASES, lambda: extract().select("*", run_epoch())
        )
        registry = self.tables[layouts.REGISTRY]
        errors = self.tables[layouts.BUILD_ERRORS].read_batch(self.label)
        pending = (
            registry.read_batch(self.label + _OPENED)
            .filter("state = 'CREATING'")
            .drop("state")
        )
        ready = keyphrases.filter("phrase_rank = 1").selectExpr(
            "corpus_id", "'READY' AS state"
        )
        finished = (
            pending.join(ready, "corpus_id", "left")
            .fillna("FAILED", "state")
            .join(errors, "corpus_id", "left")
        )
        reason = "if(state = 'FAILED', nvl(error, 'yields no keyphrase'), null)"
        build_result = F.expr(f"struct(state, current_timestamp(), {reason})")
        updates = {"changed_at": F.current_timestamp(), "build": build_result}
        registry.write(finished.withColumns(updates), self.label + _CLOSED, removed)


def start_build(tables: Output, corpora: DataFrame, label: str, recipe: str) -> None:
    """Register corpora (``corpus_id``, ``corpus_name``, ``state``) under a new build."""
    updates = {
        "changed_at": F.current_timestamp(),
        "recipe": F.lit(recipe),
        "build": F.expr(_IMMEDIATE_FAILURE_SQL),
    }
    tables[layouts.REGISTRY].write(corpora.withColumns(updates), label + _OPENED)


def find_unfinished_build(tables: Output) -> str | None:
    """Return the build's label if the latest registry write started a build, otherwise None."""
    label = tables[layouts.REGISTRY].last_label() or ""
    return label.removesuffix(_OPENED) if label.endswith(_OPENED) else None


def build_corpora(
    tables: Output,
    corpora: DataFrame,
    extract: Callable[[Build], DataFrame],
    recipe: str,
    retry_failed: bool = True,
) -> DataFrame:
    """Build the corpora that the registry doesn't list as finished, and return the keyphrases of all ``corpora``.

    ``corpora`` has ``corpus_id``, ``corpus_name`` and an initial ``state``; only those that start as CREATING
    are built. ``extract`` returns a build's keyphrase rows with their ``tag``. Corpora built with
    a different ``recipe`` are rebuilt, but deleted corpora never are.
    """
    registry = tables[layouts.REGISTRY]
    keyphrases = tables[layouts.KEYPHRASES]

    def finish_build(label: str, covers_all: bool) -> None:
        pending = (
            registry.read_batch(label + _OPENED)
            .filter("state = 'CREATING'")
            .select("corpus_id", "corpus_name")
        )
        build = Build(tables, label, pending, covers_all)
        build.finish(lambda: extract(build))

    history = registry.labels()
    started = [
        label.removesuffix(_OPENED) for label in history if label.endswith(_OPENED)
    ]
    if (
        started
        and started[-1].startswith(f"{recipe}-")
        and started[-1] + _CLOSED not in history
    ):
        finish_build(started[-1], covers_all=False)

    pending = corpora
    if history:
        retry_states = ("CREATING", "FAILED") if retry_failed else ("CREATING",)
        is_built = (F.col("recipe") == recipe) & ~F.col("state").isin(*retry_states)
        finished = registry.read().filter(
            is_built | F.col("state").isin("DELETED", "REMOVED")
        )
        pending = materialize(corpora.join(finished, "corpus_id", "left_anti"))
    if not history or not pending.isEmpty():
        label = f"{recipe}-{len(started) + 1}"
        start_build(tables, pending, label, recipe)
        finish_build(label, covers_all=not history)
    return (
        keyphrases.read_matching(corpora.select(*CORPUS_KEYS))
        if history
        else keyphrases.read()
    )


def save_failures(tables: Output, corpora: DataFrame) -> None:
    """Write the failed corpora and their failure reasons to the failures table."""
    failed = tables[layouts.REGISTRY].read().filter("state = 'FAILED'")
    tables[layouts.FAILURES].write(
        failed.select("*", "build.reason"), replacing=corpora
    )
