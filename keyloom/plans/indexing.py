"""Build an inverted index from keyphrases to the documents that mention them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import JobConfig
from keyloom.functions import text
from keyloom.models import Model
from keyloom.operators.best_phrases import BestPhrases
from keyloom.operators.extraction import score_corpora
from keyloom.operators.manifests import OBJECT_PARTS, object_manifest
from keyloom.operators.substrings import find_phrases
from keyloom.plans.evaluation import TAG_KEYS, read_tagged_documents
from keyloom.sources import layouts
from keyloom.sources.inputs import read_model
from keyloom.sources.tables import Output
from keyloom.workspace import materialize_as_table

__all__ = ["index_documents_by_keyphrase"]


def _pad_with_spaces(words: Column | str) -> Column:
    """Join and pad words with single spaces, so that substring search matches only whole words."""
    return F.concat_ws(" ", F.lit(""), words, F.lit(""))


def index_documents_by_keyphrase(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Extract every id folder's keyphrases, and index its documents by the keyphrases they mention.

    Any phrase in a keyphrase's cluster counts as a mention. ``occurrences`` counts only the keyphrase itself, and
    ``first_context_no`` is the first context with a mention. The index supports lookups by tag and keyphrase.
    """
    job = JobConfig().updated(config)
    model = read_model(spark, data_dir, model)
    documents = read_tagged_documents(spark, data_dir, job.source_prefix)
    # Without materialization, each use of a large manifest would shuffle all document text again.
    manifest = materialize_as_table(object_manifest(documents, TAG_KEYS))
    scores = score_corpora(manifest, TAG_KEYS, model, job.settings, OBJECT_PARTS)
    surface_forms = BestPhrases.of(scores, TAG_KEYS, job.settings.top_k).forms(
        model, job.settings
    )

    lines = F.transform(
        text.contexts("text"),
        lambda context: _pad_with_spaces(text.words(text.remove_urls(context))),
    )
    # Emit the text through explode() so it is evaluated once, however many filters reference it.
    texts = manifest.select(
        *TAG_KEYS, "object_key", F.array_join(lines, "\n").alias("lines")
    )
    texts = texts.selectExpr(*TAG_KEYS, "object_key", "explode(array(lines)) AS text")
    keyphrase_columns = ["phrase_rank", "keyphrase"]
    matches = find_phrases(
        texts,
        surface_forms.withColumn("phrase", _pad_with_spaces("form")),
        TAG_KEYS,
        "object_key",
        keyphrase_columns,
        by_line=True,
    )
    entries = matches.groupBy(*TAG_KEYS, *keyphrase_columns, "object_key").agg(
        F.sum(
            F.when(
                F.col("phrase") == _pad_with_spaces("keyphrase"), F.col("occurrences")
            ).otherwise(0)
        ).alias("occurrences"),
        F.expr("sum(occurrences) AS mentions"),
        F.expr("min(first_line) AS first_context_no"),
    )
    return Output(spark, output)[layouts.KEYPHRASE_INDEX].write(
        entries, replacing=documents
    )
