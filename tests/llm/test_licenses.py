"""Tests for classifier accuracy and calibration, and for end-to-end license scans. All notices are synthetic."""

import copy
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm import licenses
from keyloom.llm.license_notices import (
    ALL_RIGHTS_RESERVED,
    notice_templates,
    generate_training_paragraphs,
)
from keyloom.llm.license_templates import (
    LicenseTemplates,
    comparable_terms,
    is_unambiguous_grant,
    tokenize_sentences,
    terms,
)
from keyloom.llm.licenses import (
    LicenseClassifier,
    NgramFeatures,
    scan_licenses,
    split_paragraphs,
)
from tests.llm.corpus import documents, frame, make_edge_case_documents, prose
from tests.llm.test_decontamination import reference_edit_distances
from tests.support import assert_same_rows

NOTICES = {
    "Our widget library is offered under the MIT licence, so enjoy it.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Mill is free software; you may copy it under the terms of the GNU General Public\nLicense, version 2.": "GPL",
    "The parser comes under the GNU Lesser General Public License v2.1.": "LGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos by the club, shared under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0; other terms apply.": "CC-BY-SA",
    "Reused under CC BY 2.0": "CC-BY",
    "© 2031 Mill Press. ALL RIGHTS RESERVED": "all-rights-reserved",
    "Copyright 2031 Mill Press. All rights reserved.\nReleased under the ISC License.": "ISC",
    "      Apache License\n   Version 2.0, January 2004": "Apache",
    "GNU GENERAL PUBLIC LICENSE\n\nLibraries may be released under the GNU Lesser General Public License.": "GPL",
    "BSD 3-Clause License\n\nThe bundled parser is licensed under the terms of the MIT License.": "BSD",
    "Eclipse Public License": "unknown",
    "## License": "unknown",
    "This plug-in is licensed under the Frobnitz Community License 7.": "unknown",
    "My fishing license expired while I was studying at MIT.": "unknown",
    "A talk on why the GPL matters.": "unknown",
    "Wir gehen mit dem Hund.": "unknown",
    "Licensed under Creative Commons Attribution-Non-Commercial 4.0.": "CC-BY-NC",
    "This work is licensed under a Creative Commons Attribution-No Derivative Works 3.0 License.": "CC-BY-ND",
    "This code is not licensed under the MIT License.": "unknown",
    "Unlike Linux, which is released under the GPL, our product is proprietary. All rights reserved.": ALL_RIGHTS_RESERVED,
    "Dieses Werk steht unter der Lizenz CC BY-SA 4.0.": "CC-BY-SA",
    "https://creativecommons.org/licenses/by-nc/4.0/": "CC-BY-NC",
}

# Written by hand, and never used to tune the classifier or the templates.
HELD_OUT = {
    "You may reuse these lecture notes under CC BY 4.0 as long as you name the author.": "CC-BY",
    "Map tiles are offered under a Creative Commons Attribution 3.0 licence.": "CC-BY",
    "Our wiki's articles fall under the Creative Commons Attribution Share-Alike licence.": "CC-BY-SA",
    "Foto: A. Müller, Lizenz: CC BY-SA 3.0 DE": "CC-BY-SA",
    "Les contenus de ce blog sont placés sous licence CC BY-NC-ND 2.0 FR.": "CC-BY-NC",
    "Este artículo se distribuye bajo una Licencia Creative Commons Atribución-NoComercial 4.0.": "CC-BY-NC",
    "Recipes here are shared under Creative Commons Attribution, Non Commercial, Share Alike terms.": "CC-BY-NC",
    "Republish this story for free under CC-BY-ND.": "CC-BY-ND",
    "Alle Beiträge stehen unter Creative Commons Namensnennung - Keine Bearbeitungen 4.0.": "CC-BY-ND",
    "Details: http://creativecommons.org/licenses/by-sa/2.5/deed.en": "CC-BY-SA",
    "The gem is available as open source under the terms of the MIT License.": "MIT",
    "Tiny, fast and MIT licensed.": "MIT",
    "Le code source est diffusé sous licence MIT.": "MIT",
    "Samples on this page are licensed under the Apache 2.0 License.": "Apache",
    "License: Apache-2.0": "Apache",
    "This theme, like its parent, is licensed under the GPL.": "GPL",
    "Das Programm wird unter der GNU General Public License weitergegeben.": "GPL",
    "/* SPDX-License-Identifier: GPL-2.0+ */": "GPL",
    "The bindings may be linked under the LGPL, version 2.1 or newer.": "LGPL",
    "The server is free software under the GNU Affero General Public License.": "AGPL",
    "This package is distributed under the 3-clause BSD license.": "BSD",
    "Copying of this manual is permitted under the GNU Free Documentation License.": "GFDL",
    "The add-on is covered by the Mozilla Public License.": "MPL",
    "I hereby place this snippet in the public domain.": "public-domain",
    "The dataset is published under CC0.": "public-domain",
    "(c) 1999 Millstone Records, all rights reserved worldwide.": ALL_RIGHTS_RESERVED,
    "© Éditions du Moulin. Tous droits réservés pour tous pays.": ALL_RIGHTS_RESERVED,
    "The logo isn't available under CC BY 4.0.": "unknown",
    "Should I choose the MIT License or the GPL for my first project?": "unknown",
    "Fonts are provided under the SIL Open Font License.": "unknown",
    "Shared under a Creative Commons licence.": "unknown",
    "Drivers under 18 need a provisional licence.": "unknown",
    "The court ruled that the GPL is enforceable.": "unknown",
}


@pytest.fixture(scope="module")
def classifier():
    return LicenseClassifier(generate_training_paragraphs())


def test_classifier_is_accurate_and_calibrated_on_unseen_paragraphs(classifier):
    texts, families = zip(
        *sorted(
            set(generate_training_paragraphs(60, seed=1))
            - set(generate_training_paragraphs())
        )
    )
    probabilities = classifier.probabilities(pa.array(texts))
    accuracy = np.mean(
        np.array(classifier.families)[probabilities.argmax(axis=1)] == families
    )
    assert accuracy > 0.97
    assert probabilities.max(axis=1).mean() == pytest.approx(accuracy, abs=0.03)


def test_scan_detects_embedded_notices_and_labels_other_text_unknown(spark, classifier):
    filler = f"{prose(0, 3000)}.\n😀\n\n"
    rows = [
        (100 + i, filler + notice + "\n\n" + filler, "web")
        for i, notice in enumerate(NOTICES)
    ]
    rows.append(
        (
            99,
            f"{prose(1, 20_000)} Released under the MIT License. {prose(2, 20_000)}",
            "web",
        )
    )
    results = scan_licenses(
        documents(spark, rows + make_edge_case_documents()), classifier
    ).collect()
    expected = [
        (99, "MIT"),
        *enumerate(NOTICES.values(), 100),
        *((row[0], "unknown") for row in make_edge_case_documents()),
    ]
    assert_same_rows([row[:2] for row in results], expected)
    by_id = {row.doc_id: row for row in results}
    assert by_id[109].families == ["ISC", "all-rights-reserved"]
    assert [finding[:2] for finding in by_id[102].findings] == [
        (len(filler), len(list(NOTICES)[2]))
    ]


def test_held_out_predictions_are_accurate_and_never_assign_wrong_license(
    spark, classifier
):
    results = scan_licenses(
        frame(spark, [(*row, "") for row in enumerate(HELD_OUT)]), classifier
    ).collect()
    predicted = np.array([row.license for row in sorted(results)])
    families = np.array(list(HELD_OUT.values()))
    assert np.mean(predicted == families) > 0.85 and set(
        predicted[predicted != families]
    ) <= {"unknown"}
    probabilities = classifier.probabilities(pa.array(list(HELD_OUT)))
    accuracy = np.mean(
        np.array(classifier.families)[probabilities.argmax(axis=1)] == families
    )
    assert probabilities.max(axis=1).mean() == pytest.approx(accuracy, abs=0.1)


def reference_license_findings(text, classifier, templates):
    """Yield findings using dense paragraph features and a full edit distance matrix per template-sentence pair."""
    vocab = classifier.features.words
    vocab_size = len(classifier.features.words)
    bigrams = classifier.features.pairs.to_numpy()
    start = 0
    for paragraph in re.split(r"(?<![a-z,])(?<![a-z,]\r)\n", text):
        term_ids = [vocab.get(term) for term in terms(paragraph)]
        paragraph_bigrams = [
            first * vocab_size + second
            for first, second in pairwise(term_ids)
            if None not in (first, second)
        ]
        features = np.array(
            [
                *(term_id in term_ids for term_id in range(vocab_size)),
                *np.isin(bigrams, paragraph_bigrams),
                1,
            ]
        )
        exp_logits = np.exp(features @ classifier.weights)
        for family, probability in list(
            zip(classifier.families, exp_logits / exp_logits.sum())
        )[1:]:
            if probability >= licenses.MIN_PROBABILITY:
                family_templates = LicenseTemplates(family, templates[family])
                scores = [
                    1 - 2 * distance / len(template)
                    for sentence in tokenize_sentences(paragraph)
                    for template in family_templates.wordings
                    for end, distance in enumerate(
                        reference_edit_distances(template, sentence), 1
                    )
                    if is_unambiguous_grant(
                        sentence,
                        max(0, end - len(template)),
                        end,
                        family_templates.terms,
                    )
                ]
                similarity = max(
                    [
                        float(comparable_terms(paragraph) in family_templates.titles),
                        *scores,
                    ]
                )
                yield start, len(paragraph), family, round(
                    float(probability), 4
                ), similarity
        start += len(paragraph) + 1


def test_scan_matches_dense_reference(spark, classifier):
    texts = [
        f"{prose(first, 20)} é.\n{first}\r\n{second}"
        for first, second in pairwise([*NOTICES, *HELD_OUT])
    ]
    result_df = scan_licenses(
        frame(spark, [(*row, "") for row in enumerate(texts)]), classifier
    )
    expected = enumerate(
        reference_license_findings(text, classifier, notice_templates())
        for text in texts
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(findings)"),
        [(doc_id, *finding) for doc_id, findings in expected for finding in findings],
    )


def test_probability_ties_are_broken_by_family_name(spark, classifier):
    uniform_classifier = copy.copy(classifier)
    uniform_classifier.weights = np.zeros_like(classifier.weights)
    docs_df = frame(
        spark, [(1, "Released under the MIT License or under the Apache License.", "")]
    )
    assert scan_licenses(docs_df, uniform_classifier, min_probability=0.01).first()[
        1:3
    ] == ("Apache", ["Apache", "MIT"])


def test_every_repeated_ngram_is_a_feature():
    assert NgramFeatures([" ".join(f"w{i}" for i in range(40_000))] * 2).size == 79_999


def test_prediction_requires_template_match(spark):
    examples = [
        (f"Shared under the Mill Terms {prose(n, 3)}", "mill") for n in range(60)
    ]
    examples += [(prose(n, 9), "unknown") for n in range(60)] + [
        (None, "mill"),
        ("text", None),
    ]
    train_df = spark.createDataFrame(examples, "text string, family string")
    custom_classifier = licenses.train_license_classifier(train_df, max_paragraphs=100)
    docs_df = frame(
        spark,
        [
            (1, "Shared under the Mill Terms.", ""),
            (2, "Mill terms were shared under a tree.", ""),
        ],
    )
    result_df = scan_licenses(
        docs_df, custom_classifier, {"mill": ["shared under the Mill Terms"]}
    )
    expected = [(1, "mill", ["mill"]), (2, "unknown", ["mill"])]
    assert_same_rows(result_df.select("doc_id", "license", "findings.family"), expected)


def test_split_paragraphs_keeps_wrapped_lines_together():
    paragraphs, counts = split_paragraphs(
        pa.array(["One.\ntwo,\r\nthree\nfour.\n", "", "five\n\nsix"])
    )
    assert paragraphs.to_pylist() == [
        "One.",
        "two,\r\nthree\nfour.",
        "",
        "",
        "five\n",
        "six",
    ]
    assert counts.tolist() == [3, 1, 2]
