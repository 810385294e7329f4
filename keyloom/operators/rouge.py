"""ROUGE-L evaluation of keyphrases against gold phrases, by the longest common subsequence (LCS) of their tokens.

Each tag is evaluated on its top N keyphrases, where N is its number of references.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions import arrow
from keyloom.functions.common import ColumnOrName, safe_divide
from keyloom.functions.stemming import stem
from keyloom.operators.groups import repartition_for_compute, join_skewed
from keyloom.operators.pairing import PairedPhrases, pair_with_references
from keyloom.session import ship_package
from keyloom.workspace import materialize

# Shorter tokens are compared without stemming.
MIN_STEMMED_LENGTH = 4

# Maximum number of pairs per tag to score in a single task (about one second of work).
MAX_PAIRS = 500_000
TOO_MANY_PAIRS = f"least(count(found), count(gold)) * count(gold) > {MAX_PAIRS}"

# For large tags, phrases are joined on the subsequences of up to this many of their most frequent tokens.
MAX_INDEXED_TOKENS = 10

# Side length of a score matrix tile. For large tags, each row explodes into one tile of pairs.
TILE_SIDE = 256


def tokens(phrase: ColumnOrName) -> Column:
    return F.regexp_extract_all(F.lower(phrase), F.lit("[a-z0-9]+"), 0)


def _stemmed_tokens(phrases: Column) -> Column:
    """Tokenize and stem each phrase in an array. Each distinct token is stemmed once per batch."""

    def stem_batch(lists: pa.Array) -> pa.Array:
        token_lists = lists.flatten()
        encoded = token_lists.flatten().dictionary_encode()
        stems = [
            stem(token) if len(token) >= MIN_STEMMED_LENGTH else token
            for token in encoded.dictionary.to_pylist()
        ]
        stem_lists = arrow.nest(
            pa.array(stems, pa.string()).take(encoded.indices),
            arrow.list_sizes(token_lists),
        )
        return arrow.nest(stem_lists, arrow.list_sizes(lists))

    return F.arrow_udf(stem_batch, "array<array<string>>")(F.transform(phrases, tokens))


def _lcs_length_sql(left: str, right: str) -> str:
    """Build SQL for the LCS length of two token arrays, filling the dynamic programming table row by row."""
    cell = "if(mine = theirs, above[size(line) - 1] + 1, greatest(above[size(line)], element_at(line, -1)))"
    next_row = f"aggregate({right}, array(0), (line, theirs) -> line || array({cell}))"
    last_row = f"aggregate({left}, array_repeat(0, size({right}) + 1), (above, mine) -> {next_row})"
    return f"if(arrays_overlap({left}, {right}), element_at({last_row}, -1), 0)"


def _rouge_columns() -> list[Column]:
    return [
        safe_divide("lcs", "found_size").alias("precision"),
        safe_divide("lcs", "gold_size").alias("recall"),
        safe_divide(F.expr("2 * lcs"), F.expr("found_size + gold_size")).alias(
            "f_measure"
        ),
    ]


def _top_keyphrases(
    keyphrases: DataFrame, references: DataFrame, keys: list[str]
) -> DataFrame:
    counts = references.groupBy(*keys).agg(F.count("*").alias("reference_count"))
    return join_skewed(keyphrases, counts, keys).filter(
        "phrase_rank <= reference_count"
    )


def _truncate_keyphrase_lists(lists: DataFrame) -> DataFrame:
    return lists.withColumn(
        "keyphrases", F.slice("keyphrases", 1, F.size("references"))
    )


def pair_scores(
    keyphrases: DataFrame, references: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute unstemmed ``lcs``, precision, recall and F-measure for each tag's top keyphrases and references.

    Returns the full pairwise score matrix for inspection; ``best_matches`` does not depend on it.
    """
    paired = pair_with_references(keyphrases, references, keys, TOO_MANY_PAIRS)
    tiles = _truncate_keyphrase_lists(paired.lists).selectExpr(
        "*", "1 AS first_rank", "1 AS first_reference"
    )
    if paired.large is not None:
        tiles = tiles.unionByName(
            _tiles(_top_keyphrases(*paired.large, keys), paired.large[1], keys)
        )
    pairs = (
        tiles.withColumn("references", F.transform("references", tokens))
        .select(
            "*", F.posexplode(F.transform("keyphrases", tokens)).alias("row", "found")
        )
        .select("*", F.posexplode_outer("references").alias("column", "gold"))
        .selectExpr("*", "size(found) AS found_size", "size(gold) AS gold_size")
        .withColumn("lcs", F.expr(_lcs_length_sql("found", "gold")))
    )
    index_columns = F.expr("first_rank + `row` AS phrase_rank"), F.expr(
        "first_reference + `column` AS reference_no"
    )
    return pairs.select(*keys, *index_columns, "lcs", *_rouge_columns())


def _tiles(keyphrases: DataFrame, references: DataFrame, keys: list[str]) -> DataFrame:
    """Split the score matrices of large tags into tiles of bounded size, distributed across all tasks."""

    def collect_blocks(
        df: DataFrame,
        order_column: str,
        phrase: str,
        block_column: str,
        start_column: str,
        phrases: str,
    ) -> DataFrame:
        sorted_phrases = F.expr(
            f"sort_array(collect_list(struct({order_column}, {phrase}))).{phrase}"
        )
        by_block = df.groupBy(
            *keys, F.expr(f"({order_column} - 1) div {TILE_SIDE} AS {block_column}")
        )
        return by_block.agg(
            F.min(order_column).alias(start_column), sorted_phrases.alias(phrases)
        )

    def replicate_blocks(
        blocks: DataFrame, other_blocks: DataFrame, block_column: str
    ) -> DataFrame:
        max_block = other_blocks.groupBy(*keys).agg(
            F.max(block_column).alias(block_column)
        )
        return join_skewed(blocks, max_block, keys).withColumn(
            block_column, F.expr(f"explode(sequence(0, {block_column}))")
        )

    row_blocks = collect_blocks(
        keyphrases, "phrase_rank", "keyphrase", "down", "first_rank", "keyphrases"
    )
    column_blocks = collect_blocks(
        references,
        "reference_no",
        "gold_phrase",
        "across",
        "first_reference",
        "references",
    )
    tile_keys = [*keys, "down", "across"]
    left = repartition_for_compute(
        replicate_blocks(row_blocks, column_blocks, "across"), tile_keys
    )
    right = repartition_for_compute(
        replicate_blocks(column_blocks, row_blocks, "down"), tile_keys
    )
    return left.join(right.hint("merge"), tile_keys).drop("down", "across")


def _match_sort_key_sql(gold_size: str, reference_no: str) -> str:
    """Build a SQL struct that sorts the matches of ``found`` from worst to best. Equal fractions tie exactly."""
    half_f = f"lcs / greatest(size(found) + {gold_size}, 1)"
    return f"struct({half_f} AS half_f, -({reference_no}) AS earliness, lcs AS lcs, {gold_size} AS gold_size)"


def best_matches(
    keyphrases: DataFrame,
    references: DataFrame,
    keys: list[str],
    paired: PairedPhrases | None = None,
) -> DataFrame:
    """Match each top keyphrase to the reference of its tag with the highest stemmed F-measure.

    Ties go to the first reference. Pass ``paired`` to reuse an existing pairing of the two inputs.
    """
    ship_package(keyphrases.sparkSession)
    paired = paired or pair_with_references(
        keyphrases, references, keys, TOO_MANY_PAIRS
    )
    lists = _truncate_keyphrase_lists(paired.lists).withColumn(
        "gold", _stemmed_tokens(F.col("references"))
    )
    exploded = lists.select(
        "*", F.posexplode(_stemmed_tokens(F.col("keyphrases"))).alias("index", "found")
    )
    lcs_lengths_sql = f"transform(gold, tokens -> {_lcs_length_sql('found', 'tokens')})"
    best_match_sql = f"array_max(transform({lcs_lengths_sql}, (lcs, at) -> {_match_sort_key_sql('size(gold[at])', 'at + 1')})) AS best"
    matched = exploded.selectExpr("*", best_match_sql).selectExpr(
        *keys,
        "index + 1 AS phrase_rank",
        "keyphrases[index] AS keyphrase",
        "-best.earliness AS reference_no",
        "element_at(`references`, -best.earliness) AS gold_phrase",
        "size(found) AS found_size",
        "best.lcs",
        "best.gold_size",
    )
    if paired.large is not None:
        matched = matched.unionByName(
            _match_by_index(*paired.large, keys).select(*matched.columns)
        )
    return matched.select(
        *keys,
        "phrase_rank",
        "keyphrase",
        "reference_no",
        "gold_phrase",
        *_rouge_columns(),
    )


def _explode_subsequences(column: str) -> Column:
    masks = f"sequence(1, shiftleft(1, size({column})) - 1)"
    subsequence = f"filter({column}, (token, index) -> bit_get(mask, index) = 1)"
    return F.expr(
        f"explode(array_distinct(transform({masks}, mask -> {subsequence}))) AS shared"
    )


def _candidates_by_subsequence(
    predicted: DataFrame, gold: DataFrame, keys: list[str]
) -> DataFrame:
    """Find candidate matches by joining keyphrases to references on shared subsequences.

    Only the shortest reference containing a subsequence (the first, on ties) can be the best match through it,
    so each subsequence of a keyphrase joins to a single reference, however many share its tokens.
    """
    index = gold.select("*", _explode_subsequences("common")).groupBy(*keys, "shared")
    index = index.agg(
        F.expr("min(struct(size(gold) AS gold_size, reference_no)) AS winner")
    )
    candidates = join_skewed(
        predicted.select("*", _explode_subsequences("common")), index, [*keys, "shared"]
    )
    return candidates.selectExpr(*keys, "found", "size(shared) AS lcs", "winner.*")


def _split_tokens_by_frequency(
    phrases: DataFrame, column: str, token_counts: DataFrame, keys: list[str]
) -> DataFrame:
    """Split each phrase's tokens into ``common`` (the most frequent, in original order) and ``rare`` (the rest)."""
    is_long = F.size(column) > MAX_INDEXED_TOKENS
    exploded = phrases.filter(is_long).select(
        "*", F.posexplode(column).alias("place", "token")
    )
    ranked = F.expr(
        "sort_array(collect_list(struct(-count, struct(place, token) AS it))).it AS ranked"
    )
    long_phrases = (
        join_skewed(exploded, token_counts, [*keys, "token"])
        .groupBy(*phrases.columns)
        .agg(ranked)
    )
    common = f"slice(ranked, 1, {MAX_INDEXED_TOKENS})"
    rare = f"slice(ranked, {MAX_INDEXED_TOKENS + 1}, size(ranked))"
    long_phrases = long_phrases.selectExpr(
        *phrases.columns,
        f"sort_array({common}).token AS common",
        f"{rare}.token AS rare",
    )
    return materialize(
        repartition_for_compute(
            long_phrases.union(
                phrases.filter(~is_long).selectExpr("*", column, "array()")
            ),
            [*keys, column],
        )
    )


def _candidates_by_rare_token(
    phrases: DataFrame, other_phrases: DataFrame, column: str, keys: list[str]
) -> DataFrame:
    """Score each phrase against the ``other_phrases`` whose ``column`` has one of its rare tokens, once per pair.

    Any other pair has an LCS within its common tokens, so frequent words are never used as join keys here.
    """
    left = phrases.selectExpr("*", "explode(array_distinct(rare)) AS token")
    right = other_phrases.drop("common", "rare").selectExpr(
        "*", f"explode(array_distinct({column})) AS token"
    )
    pairs = join_skewed(left, right, [*keys, "token"]).filter(
        f"token = array_min(array_intersect(rare, {column}))"
    )
    lcs = _lcs_length_sql("found", "gold")
    return pairs.selectExpr(
        *keys, "found", f"{lcs} AS lcs", "size(gold) AS gold_size", "reference_no"
    )


def _match_by_index(
    keyphrases: DataFrame, references: DataFrame, keys: list[str]
) -> DataFrame:
    """Find the best matches for large tags on deduplicated token lists, avoiding a cross join."""
    top_keyphrases = _top_keyphrases(keyphrases, references, keys)
    top_keyphrases = materialize(
        top_keyphrases.withColumn("found", _stemmed_tokens(F.array("keyphrase"))[0])
    )
    predicted = (
        top_keyphrases.select(*keys, "found").filter("size(found) > 0").distinct()
    )
    gold = references.withColumn(
        "gold", _stemmed_tokens(F.array("gold_phrase"))[0]
    ).groupBy(*keys, "gold")
    gold = materialize(gold.agg(F.min("reference_no").alias("reference_no"))).filter(
        "size(gold) > 0"
    )

    all_tokens = predicted.union(gold.select(*keys, "gold")).select(
        *keys, F.explode("found").alias("token")
    )
    token_counts = all_tokens.groupBy(*keys, "token").count()
    predicted = _split_tokens_by_frequency(predicted, "found", token_counts, keys)
    gold = _split_tokens_by_frequency(gold, "gold", token_counts, keys)
    candidates = (
        _candidates_by_subsequence(predicted, gold, keys)
        .union(_candidates_by_rare_token(predicted, gold, "gold", keys))
        .union(_candidates_by_rare_token(gold, predicted, "found", keys))
    )
    best_candidates = candidates.groupBy(*keys, "found").agg(
        F.expr(f"max({_match_sort_key_sql('gold_size', 'reference_no')}) AS best")
    )
    matched = join_skewed(
        top_keyphrases, best_candidates, [*keys, "found"], "left"
    ).selectExpr(
        "*",
        "nvl(-best.earliness, 1) AS reference_no",
        "size(found) AS found_size",
        "best.lcs",
        "best.gold_size",
    )
    return join_skewed(matched, references, [*keys, "reference_no"])


def macro_metrics(corpora: DataFrame, matches: DataFrame) -> DataFrame:
    """Macro-average the per-corpus mean scores for each ``dataset``. A corpus without matches scores 0."""
    metrics = ("precision", "recall", "f_measure")
    means = matches.groupBy("tag").agg(*(F.avg(name).alias(name) for name in metrics))
    datasets = (
        corpora.join(means, "tag", "left").fillna(0.0, metrics).groupBy("dataset")
    )
    return datasets.agg(
        F.count("*").alias("corpora"), *(F.avg(name).alias(name) for name in metrics)
    )
