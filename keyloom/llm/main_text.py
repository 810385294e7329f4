"""Extract the main text of web pages with a conditional random field (CRF) over their DOM trees.

Each node is classified as an article wrapper, article content or boilerplate. A node's state depends on its parent's,
so a one-word paragraph is kept with its article and a long reader comment is dropped with its thread.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from importlib.resources import files
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.arrow import nest, to_strings
from keyloom.llm.batches import map_texts, repartition_small_input
from keyloom.llm.dom import Forest
from keyloom.llm.fitting import sample_labelled_rows
from keyloom.llm.tree_crf import TreeCRF, fit_tree_crf

WRAPPER, CONTENT, BOILERPLATE = range(3)

# Fixed log potentials by [parent state, child state]; NaN means learned. Descendants of boilerplate are boilerplate.
_FIXED_POTENTIALS = np.array(
    [[np.nan, np.nan, np.nan], [-np.inf, np.nan, np.nan], [-np.inf, -np.inf, 0]]
)

MAX_TRAINING_PAGES = 1000

_SLICE_BYTES = 1 << 20


def _labelled_states(forest: Forest, target_texts: Sequence[str]) -> np.ndarray:
    """Derive each node's training state from the labelled main texts.

    The article is the smallest subtree containing all labelled blocks; a subtree containing none is boilerplate.
    """
    labelled_blocks = [
        {" ".join(line.split()) for line in text.splitlines()} for text in target_texts
    ]
    is_labelled = np.array(
        [
            text in labelled_blocks[page]
            for text, page in zip(forest.texts, forest.pages)
        ]
    )
    subtree_counts = forest.sum_below(forest.is_block & is_labelled)
    contains_article = (
        (subtree_counts > 0)
        & (subtree_counts == subtree_counts[forest.roots][forest.pages])
        & ~forest.is_block
    )
    contains_article[forest.roots] = False
    states = np.where(subtree_counts > 0, CONTENT, BOILERPLATE)
    states[forest.parents[contains_article]] = WRAPPER
    return states


def fit_page_model(examples: Sequence[tuple[str, str]]) -> TreeCRF:
    """Train on ``(html, main_text)`` pairs, which must fit in memory. The main text has one page block per line."""
    if not examples:
        raise ValueError("training needs at least one labelled page")
    pages, target_texts = zip(*examples)
    forest = Forest(pages)
    states = _labelled_states(forest, target_texts)
    return fit_tree_crf(
        forest.features(), forest.parents, forest.levels, states, _FIXED_POTENTIALS
    )


def train_page_model(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeCRF:
    """Train on at most ``max_pages`` rows with ``html`` and ``main_text`` columns."""
    return fit_page_model(
        sample_labelled_rows(labelled_df, ["html", "main_text"], max_pages)
    )


def page_model_to_json(model: TreeCRF) -> str:
    """Serialize the model weights to JSON, with one line per feature."""
    return (
        "[\n" + ",\n".join(map(json.dumps, model.weights.round(4).tolist())) + "\n]\n"
    )


def page_model_from_json(json_text: str) -> TreeCRF:
    return TreeCRF(np.array(json.loads(json_text)), _FIXED_POTENTIALS)


def load_pretrained_model() -> TreeCRF:
    """Load the result of ``fit_page_model(generate_training_pages())``, bundled so that jobs don't retrain it."""
    return page_model_from_json(
        files(__package__).joinpath("page_model.json").read_text("utf-8")
    )


def main_texts(
    pages: pa.StringArray, model: TreeCRF, min_probability: float = 0.5
) -> pa.Array:
    """Concatenate each page's blocks whose marginal probability of being content exceeds ``min_probability``."""
    forest = Forest(to_strings(pages))
    marginals = model.marginals(forest.features(), forest.parents, forest.levels)
    is_content = forest.is_block & (marginals[:, CONTENT] > min_probability)
    blocks = pa.array(list(compress(forest.texts, is_content)), pa.string())
    return pc.binary_join(
        nest(blocks, np.bincount(forest.pages[is_content], minlength=len(pages))), " "
    )


def extract_main_text(
    pages: DataFrame, model: TreeCRF, min_probability: float = 0.5
) -> DataFrame:
    """Parse each row's ``html`` and return ``page_id``, ``url``, ``text`` and ``n_chars``, without a shuffle.

    ``text`` contains the article and its title, excluding menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with a single space in page order. ``n_chars`` is the text length in code points.

    Pages are parsed in full regardless of length, depth or malformed markup. A null or empty page, or one without an
    article, produces an empty string. A block exactly at ``min_probability`` is excluded. Duplicate rows, null ids and
    null URLs are preserved. Other columns are ignored, and empty input produces empty output.
    """
    extract_batch = partial(main_texts, model=model, min_probability=min_probability)
    text_col = map_texts(
        pages.sparkSession, "html", extract_batch, "string", _SLICE_BYTES
    ).alias("text")
    extracted_df = repartition_small_input(pages).select("page_id", "url", text_col)
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))
