"""Tests for CRF inference against brute-force enumeration, and main text extraction from unseen synthetic pages."""

import itertools
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm.dom import Forest, parse_page
from keyloom.llm.main_text import (
    CONTENT,
    extract_main_text,
    fit_page_model,
    main_texts,
    load_pretrained_model,
    train_page_model,
)
from keyloom.llm.page_layouts import generate_training_pages
from keyloom.llm.tree_crf import run_belief_propagation
from tests.llm.corpus import frame, prose, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})

# The expected main text of each layout is {title} followed by {first}, {second} and {third}.
LAYOUTS = {
    "semantic": """<header><h1>Mill News</h1><nav>{links}</nav></header><div class="cookie-bar">{other}</div>
        <main><article><header><h1>{title}</h1></header><p>{first}<div class="ad-slot">{other}</div><p>{second}</p>
        <ul><li>{third}</ul></article><section id="comments"><h2>Replies</h2><article><p>{long}</p></article></section>
        </main><aside><p>{other}</p></aside><form><p>{other}</p><input></form><footer>{other}</footer>""",
    "named": """<div id="topMenu">{links}</div><div id="content"><div class="post"><h2>{title}</h2><div>{first}</div>
        <div>{second}</div><div>{third}</div></div><div class="commentList"><div class="comment">{long}</div></div>
        </div><div id="sidebar">{other}{links}</div><div id="footer">{other}</div>""",
    "nameless": """<div class="x1">{links}</div><div class="x2"><div class="x3"><h1>{title}</h1><p>{first}</p>
        <p>{second}</p><p>{third}</p></div><div class="x4"><div><b>Ann</b><p>{other}</p></div><div><b>Bo</b>
        <p>{long}</p></div></div></div><div class="x5"><h3>More</h3>{links}</div><div>&copy; {other}</div>""",
    "table": """<table><tr><td colspan=2>{links}<tr><td>{links}<td><h1>{title}</h1>{first}<br><br>{second}<br>{third}
        <tr><td colspan=2>&copy; {other}</table>""",
    "misleading names": """<div class="page responsive has-sidebar with-ads"><nav>{links}</nav>
        <div class="commentary tag-advertising comments-open"><h1>{title}</h1><p>{first}</p><p>{second}</p>
        <p>{third}</p></div><aside>{other}</aside></div>""",
    "labels only": """<div>{links}</div><div><h1>{title}</h1><p>{first}</p><div>ADVERTISEMENT</div><p>{second}</p>
        <video><source src=a.mp4>{other}</video><p>{third}</p><h3>2 Comments</h3><div><b>Ann</b> {other}</div>
        <div><b>Bo</b> {long}</div></div>""",
    "bare": "<h1>{title}</h1><p>{first}</p><p>{second}</p><p>{third}</p>",
}

SITE_LAYOUTS = {
    "manual": """<div class="wy-grid"><nav class="wy-nav-side">{links}</nav><section class="wy-nav-content-wrap">
        <div role="navigation">{links}</div><div role="main" class="document"><div class="section" id="the-old-mill">
        <h1>{title}</h1><p>{first}</p><div class="highlight"><pre>{second}</pre></div><p>{third}</p></div></div>
        <footer><hr><div role="contentinfo"><p>&copy; {other}</p></div></footer></section></div>""",
    "wiki": """<div id="page-base"></div><div id="content"><div id="siteNotice">{other}</div><h1 id="firstHeading">
        {title}</h1><div id="bodyContent"><div class="parser-output"><p>{first}</p><div id="toc">{links}</div>
        <p>{second}</p><p>{third}</p></div><div id="catlinks">{links}</div></div></div><div id="panel">{links}</div>""",
    "utility classes": """<div class="flex h-16">{links}</div><div class="mx-auto max-w-2xl"><h1 class="text-3xl">
        {title}</h1><div class="mt-4"><p>{first}</p><p>{second}</p><p>{third}</p></div></div>
        <div class="border-t py-8"><p class="text-sm">&copy; {other}</p>{links}</div>""",
    "blog": """<div id="outer"><div class="Header"><h1>Mill Diary</h1><p>{other}</p></div><div class="hentry post">
        <h3 class="post-title">{title}</h3><div class="post-body">{first}<br><br>{second}<br><br>{third}</div>
        <div class="post-footer">Posted by <a href=/me>Ann</a></div></div><div class="comments"><h4>1 comment:</h4>
        <dl><dt>Bo said...</dt><dd><p>{long}</p></dd></dl></div></div>""",
    "newspaper": """<a href="#m">Skip</a><header>{links}</header><main id="m"><article><h1>{title}</h1>
        <div data-block="text"><p>{first}</p></div><div data-block="links"><h2>More on this</h2>{links}</div>
        <div data-block="text"><p>{second}</p></div><div data-block="text"><p>{third}</p></div></article>
        <aside><h2>Most read</h2>{links}</aside></main><div role="dialog"><p>{long}</p><button>OK</button></div>""",
    "letter": """<center><table width=600><tr><td><a href=/web>View in browser</a></td></tr><tr><td><h2>{title}</h2>
        <p>{first}</p><p>{second}</p><p>{third}</p></td></tr><tr><td><font size=1>{other}
        <a href=/stop>Unsubscribe</a></font></td></tr></table></center>""",
    "grid": """<div class="navbar">{links}</div><div class="container"><div class="row"><div class="col-md-8">
        <h1>{title}</h1><p class="lead">{first}</p><hr><p>{second}</p><blockquote>{third}</blockquote></div>
        <div class="col-md-4"><div class="card"><h5>About</h5><p>{other}</p></div><div class="card"><h5>Archive</h5>
        {links}</div></div></div></div>""",
    "custom elements": """<app-root><site-header><nav>{links}</nav></site-header><page-view><main><h1>{title}</h1>
        <rich-text><p>{first}</p><p>{second}</p><p>{third}</p></rich-text></main></page-view>
        <site-footer><p>{other}</p>{links}</site-footer></app-root>""",
}

MARKUP = [
    "<a href=x>",
    "<span class=ad>",
    *'</a> <span> </span> <p> </p> <div> </div> <li> <td> <!-- < > " x'.split(),
]


@pytest.fixture(scope="module")
def model():
    return load_pretrained_model()


def blocks(page):
    return [text for text in Forest([page]).texts if text]


def test_belief_propagation_matches_brute_force_marginals():
    parents = np.array([0, 0, 1, 1, 0, 5])
    levels = [np.array(level) for level in ([0, 5], [1, 4], [2, 3])]
    potentials = np.random.default_rng(0).normal(size=(6, 3, 3))
    expected = np.zeros((6, 3, 3))
    for states in map(np.array, itertools.product(range(3), repeat=6)):
        indices = range(6), np.where(parents == range(6), 0, states[parents]), states
        expected[indices] += np.exp(potentials[indices].sum())
    pairwise_marginals, log_partitions = run_belief_propagation(
        potentials, parents, levels
    )
    assert pairwise_marginals == pytest.approx(expected / expected[0].sum())
    assert log_partitions.sum() == pytest.approx(np.log(expected[0].sum()))


@pytest.mark.parametrize(
    ("page", "wanted"),
    [
        (
            "<P>un<b>bro</b>ken&nbsp; \n a<br/>b<p title='>'>c</P>d",
            ["unbroken a b", "c", "d"],
        ),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; 1 < 2 &nope;",
            ["<p> &amp; é😀 1 < 2 &nope;"],
        ),
        (
            '<!DOCTYPE html><title>t</title><script>"</p><p>x"</script>a<!-- <p>b -->c<style>p{}</STYLE >',
            ["ac"],
        ),
        ("</div>a<svg/>b<script>never closed", ["ab"]),
        ("a<!-->b<!--->c<!-- d --!>e<!-- -> f", ["abce"]),
        ("&#" + "9" * 5000 + "; <p class=", ["�"]),
    ],
)
def test_extracts_blocks_from_edge_case_markup(page, wanted):
    assert blocks(page) == wanted


class ReferenceBlockParser(HTMLParser):
    """Collect each text block and its block-element nesting depth using the standard library parser."""

    def __init__(self, page):
        super().__init__()
        self.found, self.depth = [["", 0]], 0
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attributes, depth_delta=1):
        if tag in BLOCK_TAGS:
            self.depth += depth_delta
            self.found.append(["", self.depth])
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag):
        self.handle_starttag(tag, [], -1)

    def handle_data(self, data):
        self.found[-1][0] += "" if self.cdata_elem else data


BLOCK_TAGS = ["div", "section", "article", "blockquote", "ul", "h2"]
LEAVES = [
    "word",
    " ",
    "\n\t",
    "é",
    "1 < 2",
    "a > b",
    "&amp;",
    "&lt;p&gt;",
    "&#233;",
    "&nbsp;",
    "<br>",
    "<BR/>",
]
LEAVES += [
    "<img alt='a > b'>",
    "<!-- <div>x -->",
    "<script>'<div>' < 1</script>",
    "<style>a>b{}</style>",
    "<?x y?>",
]
ELEMENTS = st.sampled_from([*BLOCK_TAGS, "DIV", "b", "span", "a"])
ATTRIBUTES = st.sampled_from(
    ["", " ", " href=/x", ' title="</div>"', " data-a='\"' lang = en", "\nitemscope"]
)
PAGES = st.recursive(
    st.sampled_from(LEAVES),
    lambda children: st.lists(children).map("".join)
    | st.builds("<{0}{1}>{2}</{0}>".format, ELEMENTS, ATTRIBUTES, children),
)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(PAGES)
def test_parser_matches_standard_library(page):
    nodes, depths = [], [-1]
    parse_page(page, nodes)
    for parent, *_ in nodes[1:]:
        depths.append(depths[parent] + 1)
    expected = [
        (" ".join(text.split()), depth)
        for text, depth in ReferenceBlockParser(page).found
        if text.strip()
    ]
    assert [
        (node[2], depth) for node, depth in zip(nodes, depths) if node[2]
    ] == expected


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    pages=st.lists(
        st.lists(st.sampled_from(MARKUP)).map("".join), min_size=1, max_size=3
    )
)
def test_batch_extraction_matches_per_page_extraction_on_arbitrary_markup(model, pages):
    per_page_texts = [main_texts(pa.array([page]), model)[0].as_py() for page in pages]
    assert main_texts(pa.array(pages), model).to_pylist() == per_page_texts


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("words", [12, 80, 900])
def test_extracts_main_text_from_handwritten_layouts(model, layout, words):
    parts = {
        "title": "The old mill",
        "first": prose(1, words) + ".",
        "second": "Yes.",
        "third": prose(2, words) + ".",
    }
    links = "".join(f'<a href="/{i}">{prose(i, 2)}</a> ' for i in range(5))
    page = LAYOUTS[layout].format(
        **parts, links=links, other=prose(3, 15) + ".", long=prose(4, 120) + "."
    )
    assert main_texts(pa.array([page]), model).to_pylist() == [" ".join(parts.values())]


@pytest.mark.parametrize("layout", ["semantic", "nameless", "bare"])
@pytest.mark.parametrize("count", [30, 400])
def test_extracts_articles_much_longer_than_training_pages(model, layout, count):
    paragraphs = [prose(i, 5 + i % 40) + "." for i in range(count)]
    parts = {
        "title": "The old mill",
        "first": "</p><p>".join(paragraphs),
        "second": "Yes.",
        "third": "The end.",
    }
    page = LAYOUTS[layout].format(
        **parts, links="<a href=/>Home</a>", other="Hello.", long=prose(4, 120) + "."
    )
    assert main_texts(pa.array([page]), model).to_pylist() == [
        " ".join(parts.values()).replace("</p><p>", " ")
    ]


def test_comment_section_ends_at_next_heading(model):
    first = prose(1, 60) + "."
    last = prose(2, 60) + "."
    page = f"<article><h1>Mills</h1><p>{first}<h2>Comments (1)</h2><p>Nice!<h2>Wheels</h2><p>{last}</article>"
    assert main_texts(pa.array([page]), model).to_pylist() == [
        f"Mills {first} Wheels {last}"
    ]


@pytest.mark.parametrize("words", [12, 60])
@pytest.mark.parametrize(
    ("part", "wanted"),
    [
        (
            '<section id="discussion"><h2>Discussion</h2><p>{0}</p></section>',
            "Discussion {0}",
        ),
        (
            '<section id="related-work"><h2>2 Related work</h2><p>{0}</p><p>{0}</p></section>',
            "2 Related work {0} {0}",
        ),
        (
            '<section id="government-response"><h2>Government response</h2><p>{0}</section>',
            "Government response {0}",
        ),
        (
            '<section id="cookie-dough"><h2>The dough</h2><p>{0}</p></section>',
            "The dough {0}",
        ),
        ('<h2 id="social-media">Social media</h2><p>{0}</p>', "Social media {0}"),
        ('<p class="paywall">{0}</p>', "{0}"),
        (
            "<div><h3>What readers say</h3><div><b>Ann</b><p>{0}</p></div><div><b>Bo</b><p>Nice.</p></div></div>",
            "",
        ),
        ('<section id="comments"><h2>Comments</h2><p>{0}</p></section>', ""),
        ('<section id="comments"><h2>Your thoughts</h2><p>{0}</p></section>', ""),
        (
            '<div id="related"><h2>Related</h2><ul><li><a href=/a>A mill</a><li><a href=/b>A wheel</a></ul></div>',
            "",
        ),
    ],
)
def test_sections_are_not_classified_by_id_or_class_alone(model, part, wanted, words):
    intro = prose(1, 50) + "."
    text = prose(2, words) + "."
    page = f"<nav><a href=/>Home</a></nav><article><h1>Mills</h1><p>{intro}</p>{part.format(text)}</article>"
    assert main_texts(pa.array([page]), model).to_pylist() == [
        f"Mills {intro} {wanted.format(text)}".strip()
    ]


def test_probability_threshold_is_exclusive(model):
    forest = Forest([page := "<article><p>Closed</p></article>"])
    probability = model.marginals(forest.features(), forest.parents, forest.levels)[
        -1, CONTENT
    ]
    thresholds = 0.5, np.nextafter(probability, 0), probability
    actual = [
        main_texts(pa.array([page]), model, threshold)[0].as_py()
        for threshold in thresholds
    ]
    assert actual == ["Closed", "Closed", ""]


def test_pretrained_model_matches_retrained_model(model):
    forest = Forest(page for page, _ in generate_training_pages(50, seed=2))
    inputs = forest.features(), forest.parents, forest.levels
    assert (
        np.abs(
            fit_page_model(generate_training_pages()).marginals(*inputs)
            - model.marginals(*inputs)
        ).mean()
        < 0.002
    )


def test_exact_match_rate_on_common_site_layouts(model):
    exact_matches = []
    for layout, word_count in itertools.product(SITE_LAYOUTS.values(), (15, 60, 300)):
        parts = {
            "title": "The old mill",
            **{
                name: prose(name, word_count) + "."
                for name in ("first", "second", "third")
            },
        }
        links = "".join(f'<li><a href="/{i}">{prose(i, 2)}</a></li>' for i in range(4))
        page = layout.format(
            **parts,
            links=f"<ul>{links}</ul>",
            other=prose(3, 14) + ".",
            long=prose(4, 70) + ".",
        )
        exact_matches.append(
            main_texts(pa.array([page]), model)[0].as_py() == " ".join(parts.values())
        )
    assert np.mean(exact_matches) >= 0.75, exact_matches


def test_held_out_bigram_precision_and_recall(model):
    pages, labels = zip(*generate_training_pages(300, seed=1))
    true_positives = n_predicted = n_expected = 0
    for text, label in zip(main_texts(pa.array(pages), model).to_pylist(), labels):
        predicted, expected = (
            set(itertools.pairwise(content.split())) for content in (text, label)
        )
        true_positives = true_positives + len(predicted & expected)
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
    assert min(true_positives / n_predicted, true_positives / n_expected) > 0.97


def test_extracts_main_text_from_edge_case_pages(spark, model):
    sentences = [prose(i, 12) + "." for i in range(5000)]
    expected_by_page = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav><footer>&copy; Mill</footer>": "",
        "<nav><a href=/>Home</a></nav><article><h1>Hi</h1><p>Né 😀</article>": "Hi Né 😀",
        f"<article><p>{'<p>'.join(sentences)}": " ".join(sentences),
        "<div>" * 3000
        + f"<article><h1>Deep</h1><p>{sentences[0]}": f"Deep {sentences[0]}",
    }
    rows = [
        (i or None, "https://example.org/" if i else None, page)
        for i, page in enumerate(expected_by_page)
    ]
    result_df = extract_main_text(
        with_conflicting_columns(frame(spark, rows * 2, SCHEMA)), model
    )
    assert result_df.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert_same_rows(
        result_df,
        [
            (page_id, url, expected_by_page[page], len(expected_by_page[page]))
            for page_id, url, page in rows * 2
        ],
    )


def test_custom_model_learns_content_from_labels(spark):
    examples = [
        (
            f"<article><p>{prose(n, 30)}</article><footer><p>note {n}</footer>",
            f"note {n}",
        )
        for n in range(40)
    ]
    custom_model = train_page_model(
        spark.createDataFrame(examples[1:] + [(None, "")], ["html", "main_text"]),
        max_pages=30,
    )
    assert main_texts(pa.array([examples[0][0]]), custom_model).to_pylist() == [
        "note 0"
    ]
