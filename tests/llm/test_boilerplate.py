"""Test boilerplate line removal against exact distinct site counts."""

import random
from collections import defaultdict

from keyloom.llm.boilerplate import remove_boilerplate_lines, find_boilerplate_lines
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_same_rows, collect_rows


def reference_remove_boilerplate(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, source in rows:
        for line in (text or "").encode().split(b"\n"):
            sites_by_line[line.strip()].add(source)
    sites_by_line[b""] = set()
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.encode().strip()]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_removes_exactly_the_lines_that_reach_min_sites(spark):
    rng = random.Random(0)
    sites = ["a", "b", "c", "d", "", None]

    def make_line():
        template = rng.choice(
            ["line {}", "line {}", " line {}\r", "\tline {}", "line {}\xa0", " "]
        )
        return template.format(int(rng.paretovariate(0.4)))

    rows = [
        (doc_id, "\n".join(make_line() for _ in range(9)), rng.choice(sites))
        for doc_id in range(150)
    ]
    rows += [(200 + i, "only here", "a") for i in range(30)]
    rows += (
        [(None, "everywhere", site) for site in sites]
        + rows[:3]
        + make_edge_case_documents()
    )
    expected = list(reference_remove_boilerplate(rows, 4))
    assert expected != list(reference_remove_boilerplate(rows, 3)) and expected != list(
        reference_remove_boilerplate(rows, 5)
    )
    assert_same_rows(
        remove_boilerplate_lines(documents(spark, rows), min_sites=4), expected
    )


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    lines_df = spark.createDataFrame(
        [(n_sites,) for n_sites in (1, 50, *range(490, 510), 5000)], "line bigint"
    )
    line_sites_df = lines_df.selectExpr(
        "line", "explode(sequence(line * 10000 + 1, line * 10001)) AS site"
    )
    site_counts = dict(
        collect_rows(
            find_boilerplate_lines(
                line_sites_df.union(line_sites_df).repartition(4), 500, sketch_bits=7
            )
        )
    )
    assert site_counts.pop(5000) != 5000
    assert site_counts == {n_sites: n_sites for n_sites in range(500, 510)}
