"""Phrase scoring, and integrity checks on the corpus totals it depends on.

For a phrase with n words, frequency f, word frequencies u and contribution c, the score is

    (ln n + 1) * ln f  -  mean(ln u)  +  ln(c / f)

This favors phrases that are long and frequent, whose words rarely occur elsewhere, and that are
semantically similar to the texts that contain them.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions import arrow
from keyloom.functions.common import DECIMALS
from keyloom.functions.text import ONE_WORD, words
from keyloom.operators.groups import by_group_size, has_split_per_core, join_skewed
from keyloom.workspace import materialize_as_table

FREQUENT_WORD_BYTES = 64 << 20

# For corpora with up to this many n-grams, word lookups run in a single task to avoid shuffling a row per word.
MAX_GATHERED_NGRAMS = 200_000

_INTEGRITY_PROBLEM_SQL = """CASE
    WHEN ngram_freq IS NULL THEN 'no_frequency'
    WHEN word IS NOT NULL AND word_freq IS NULL THEN 'word_missing'
    WHEN word_freq < ngram_freq THEN 'word_rarer'
END"""


class IntegrityError(RuntimeError):
    """Raised when a corpus's totals are inconsistent, for example because a partial file was lost."""


def score_sql(n: str, f: str, c: str, sum_log_u: str) -> str:
    """Build SQL for the score rounded to nine decimals, avoiding BigDecimal conversion and negative zero."""
    score = f"(ln({n}) + 1) * ln({f}) - {sum_log_u} / {n} + ln({c} / {f})"
    return f"rint(({score}) * 1e{DECIMALS}) / 1e{DECIMALS} + 0d"


def _frequent_words(vocabulary: DataFrame) -> DataFrame:
    """Broadcast the most frequent vocabulary entries that fit within ``FREQUENT_WORD_BYTES``."""
    freq_bucket = F.expr("floor(4 * log2(word_freq))")
    row_bytes = F.octet_length(F.concat_ws("", *vocabulary.columns)) + 64
    buckets = sorted(
        vocabulary.groupBy(freq_bucket.alias("level"))
        .agg(F.sum(row_bytes))
        .dropna()
        .collect(),
        reverse=True,
    )
    num_selected = bisect_right(
        list(accumulate(bucket_bytes for _, bucket_bytes in buckets)),
        FREQUENT_WORD_BYTES,
    )
    return F.broadcast(
        vocabulary.filter(
            freq_bucket >= buckets[num_selected - 1].level
            if num_selected
            else F.lit(False)
        )
    )


def _join_word_frequencies(
    phrases: DataFrame, totals: DataFrame, keys: list[str], word_freq: str
) -> DataFrame:
    """Explode phrases into words and join their frequencies. A phrase with nothing to look up gets one null word.

    Word frequencies are heavily skewed, so large inputs broadcast the most frequent words and shuffle only the rest.
    """
    vocabulary = totals.filter("ngram_len = 1").selectExpr(
        *keys, "ngram AS word", f"{word_freq} AS word_freq"
    )
    exploded_words = F.posexplode_outer(
        F.when(F.isnotnull("ngram_freq"), words("ngram"))
    ).alias("index", "word")
    phrase_words = phrases.select("*", exploded_words)
    join_keys = [*keys, "word"]
    if has_split_per_core(totals):
        frequent = _frequent_words(vocabulary)
        rare = join_skewed(
            phrase_words.join(frequent, join_keys, "left_anti"),
            vocabulary,
            join_keys,
            "left",
        )
        joined = rare.unionByName(phrase_words.join(frequent, join_keys))
    else:
        joined = join_skewed(phrase_words, vocabulary, join_keys, "left")
    return joined.withColumn("problem", F.expr(_INTEGRITY_PROBLEM_SQL))


def _with_word_sums(
    phrases: DataFrame, totals: DataFrame, keys: list[str], word_freq: str
) -> DataFrame:
    """Add ``log_word_freq``, summed over each phrase's words, and the integrity flag ``sound``.

    For large inputs, an extra pass to assign row IDs pays off: each word then carries only that ID through the join.
    """
    aggregations = F.expr("nvl(sum(ln(word_freq)), 0) AS log_word_freq"), F.expr(
        "count(problem) = 0 AS sound"
    )
    if not has_split_per_core(totals):
        return (
            _join_word_frequencies(phrases, totals, keys, word_freq)
            .groupBy(*phrases.columns)
            .agg(*aggregations)
        )
    # Materialize the row IDs so they stay stable across retries.
    with_ids = materialize_as_table(
        phrases.withColumn("_row", F.monotonically_increasing_id())
    )
    word_sums = (
        _join_word_frequencies(with_ids, totals, keys, word_freq)
        .groupBy("_row")
        .agg(*aggregations)
    )
    return with_ids.join(word_sums, "_row").drop("_row")


def _word_sums_in_task(totals: pa.RecordBatch, corpora: np.ndarray) -> arrow.Batches:
    """Compute ``_with_word_sums`` locally for a batch of complete corpora with ``word_freq`` and ``is_phrase``."""
    is_phrase = totals["is_phrase"].to_numpy(zero_copy_only=False)
    phrases = totals.filter(is_phrase).drop_columns(["word_freq", "is_phrase"])
    phrase_words, sizes = arrow.split_words(phrases["ngram"])
    phrase_indices = np.repeat(np.arange(len(phrases)), sizes)
    word_ids = (
        pc.index_in(totals["ngram"], phrase_words.dictionary).fill_null(-1).to_numpy()
    )
    in_vocab = (word_ids >= 0) & totals["word_freq"].is_valid().to_numpy(
        zero_copy_only=False
    )
    vocab_keys = pa.array(corpora[in_vocab] << 32 | word_ids[in_vocab])
    vocab_indices = pc.index_in(
        corpora[is_phrase][phrase_indices] << 32 | phrase_words.indices.to_numpy(),
        vocab_keys,
    )
    word_freq = totals["word_freq"].filter(in_vocab).take(vocab_indices)
    is_invalid = (
        pc.less(word_freq, phrases["ngram_freq"].take(phrase_indices))
        .fill_null(True)
        .to_numpy(zero_copy_only=False)
    )
    log_freqs = np.log(np.maximum(word_freq.fill_null(1).to_numpy(), 1))
    aggregates = {
        "log_word_freq": np.bincount(phrase_indices, log_freqs, len(phrases)).astype(
            float
        ),
        "sound": pc.and_(
            phrases["ngram_freq"].is_valid(),
            np.bincount(phrase_indices[is_invalid], minlength=len(phrases)) == 0,
        ),
    }
    yield arrow.extend_batch(phrases, phrases.column_names, None, **aggregates)


def integrity_problems(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per integrity violation that prevents a contributing n-gram from being scored."""
    checked = _join_word_frequencies(
        totals.filter("ngram_contrib IS NOT NULL"), totals, keys, "ngram_freq"
    )
    return checked.dropna(subset="problem").selectExpr(
        *keys,
        "ngram_len",
        "ngram",
        "nvl(index + 1, 0) AS word_no",
        "word",
        "problem",
        "ngram_freq",
        "word_freq",
    )


def score_summed(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Score valid totals that already have ``log_word_freq``, skipping the word lookup of ``score_ngrams``."""
    score = score_sql(
        "ngram_len",
        "ngram_freq",
        "ngram_contrib",
        "if(ngram_len = 1, ln(ngram_freq), log_word_freq)",
    )
    contributing = totals.filter("ngram_contrib IS NOT NULL")
    return contributing.selectExpr(
        *keys, "ngram_len", "ngram", "ngram_freq", "ngram_contrib", f"{score} AS score"
    )


def score_ngrams(
    totals: DataFrame, keys: list[str], word_freq: str = "ngram_freq"
) -> DataFrame:
    """Return each contributing n-gram's totals and ``score``, which is null if it fails the integrity checks.

    Word frequencies come from the ``word_freq`` column of the unigram rows. ``totals`` is read more than
    once, so it should be materialized. Corpora with a precomputed ``log_word_freq`` are scored without a shuffle.
    """
    if "log_word_freq" in totals.columns:
        with_sums = totals.dropna(subset="log_word_freq")
        without_sums = totals.filter("log_word_freq IS NULL")
        return score_summed(with_sums, keys).union(
            score_ngrams(without_sums.drop("log_word_freq"), keys, word_freq)
        )
    columns = [*keys, "ngram_len", "ngram", "ngram_freq", "ngram_contrib"]
    contributing = totals.filter("ngram_contrib IS NOT NULL")
    # A unigram row already holds its word frequency, so it skips both shuffles.
    is_unigram = f"ngram_len = 1 AND ngram RLIKE r'{ONE_WORD}'"
    unigrams = contributing.filter(is_unigram)
    unigrams = unigrams.selectExpr(
        *columns, f"ln({word_freq}) AS log_word_freq", "ngram_freq IS NOT NULL AS sound"
    )
    is_phrase = f"ngram_contrib IS NOT NULL AND NOT ({is_unigram})"

    def sum_with_join(df: DataFrame) -> DataFrame:
        return _with_word_sums(
            df.filter(is_phrase).select(*columns), df, keys, word_freq
        )

    def sum_in_task(df: DataFrame) -> DataFrame:
        in_vocab = " AND ".join(
            ["ngram_len = 1", *(f"{name} IS NOT NULL" for name in (*keys, "ngram"))]
        )
        lookup_exprs = (
            f"if({in_vocab}, bigint({word_freq}), null) AS word_freq",
            f"({is_phrase}) IS TRUE AS is_phrase",
        )
        lookup_input = df.selectExpr(*columns, *lookup_exprs).filter(
            "is_phrase OR word_freq IS NOT NULL"
        )
        schema = arrow.extend_schema(df, columns, "log_word_freq double, sound boolean")
        return arrow.map_small_groups(lookup_input, keys, _word_sums_in_task, schema)

    scorable = by_group_size(
        totals, keys, "count(*)", MAX_GATHERED_NGRAMS, sum_in_task, sum_with_join
    ).union(unigrams)
    score = score_sql("ngram_len", "ngram_freq", "ngram_contrib", "log_word_freq")
    return scorable.selectExpr(*columns, f"if(sound, {score}, null) AS score")
