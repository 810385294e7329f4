"""Removal of boilerplate lines that appear on many sites, such as cookie notices, license lines and share buttons."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.common import ColumnOrName
from keyloom.llm.batches import repartition_small_input
from keyloom.operators.groups import join_skewed
from keyloom.workspace import materialize_as_table

MIN_SITES = 10

# Each HyperLogLog (HLL) sketch has at most 2 ** SKETCH_BITS registers.
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold are verified with an exact count.
MARGIN_ERRORS = 6

_WHITE_SPACE = " \t\x0b\x0c\r"


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct values of the non-null ``site`` column.

    Sites are pre-aggregated into HLL sketches, so even a line on every page is shuffled only once per task. Only lines
    whose merged estimate is near the threshold are counted exactly, and those have few sites by definition.
    """
    margin = math.ceil(min_sites * MARGIN_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    candidates = materialize_as_table(
        occurrences.groupBy("line")
        .agg(estimate)
        .filter(F.col("sites") >= min_sites - margin)
    )
    is_above_margin = F.col("sites") > min_sites + margin
    borderline = join_skewed(
        occurrences, candidates.filter(~is_above_margin), ["line"], "left_semi"
    )
    exact_counts = borderline.groupBy("line").agg(
        F.count_distinct("site").alias("sites")
    )
    return candidates.filter(is_above_margin).unionByName(
        exact_counts.filter(F.col("sites") >= min_sites)
    )


def remove_boilerplate_lines(
    documents: DataFrame,
    site: ColumnOrName = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, ``n_lines`` and ``n_removed`` for each row of ``doc_id`` and ``text``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace. Lines found on at least ``min_sites`` sites
    are removed from all documents; the rest are kept unchanged and in order. Deduplicate documents first, or a
    document mirrored on that many sites loses all its lines.

    Long texts are not truncated. Blank lines are always kept, and a null text stays null with zero lines. Null sites
    count as one site. Duplicates within a site, including duplicate rows, do not increase a line's site count. Each
    input row produces one output row, even if its ID is null. Other columns are ignored. Empty input returns no rows.
    """
    site = F.col(site) if isinstance(site, str) else site
    join_key = F.struct("doc_id", F.xxhash64("text").alias("content")).alias("key")
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = repartition_small_input(documents).select(
        join_key, F.xxhash64(site).alias("site"), exploded_lines
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE))).filter(
        "line <> ''"
    )
    occurrences = materialize_as_table(
        trimmed.withColumn("line", F.unhex(F.md5("line")))
    )

    boilerplate = materialize_as_table(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits).select("line")
    )
    matches = join_skewed(occurrences, boilerplate, ["line"], "left_semi")
    removals = materialize_as_table(
        matches.groupBy("key").agg(F.collect_set("line_no").alias("removed"))
    )

    joined = join_skewed(
        documents.select(join_key, "text"), removals, ["key"], "left"
    ).select(
        "key.doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    remaining_sql = "transform(array_except(sequence(0, array_size(lines) - 1), removed), line_no -> lines[line_no])"
    return joined.select(
        "doc_id",
        F.array_join(F.expr(remaining_sql), "\n").alias("text"),
        F.expr("bigint(coalesce(array_size(lines), 0)) AS n_lines"),
        F.expr("bigint(size(removed)) AS n_removed"),
    )
