"""Extract the main text of web pages with a graphical model over the DOM tree.

Every block element and text run is classified as content or boilerplate. Potentials link each node to its parent,
and sum-product message passing up and down the tree gives its probability of being content. As a result, a one-word
paragraph is kept with its article, while a long reader comment is dropped with its enclosing section.
"""

from difflib import SequenceMatcher
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.page_features import PageBatch
from riskloom.llm.page_tree import Node, parse_page
from riskloom.llm.tasks import apply_sliced
from riskloom.llm.text import null_to_empty, deterministic_uniform
from riskloom.llm.tree_crf import NUM_EDGE_TYPES, TreeModel, fit_tree_model


def _parse_pages(htmls: pa.Array) -> PageBatch:
    return PageBatch([parse_page(html) for html in htmls.to_pylist()])


def _join_text_nodes(batch: PageBatch, node_mask: np.ndarray) -> list[str]:
    pages = (
        compress(batch.nodes[start:stop], node_mask[start:stop])
        for start, stop in pairwise(batch.page_starts)
    )
    return ["\n".join(node.text for node in nodes if node.text) for nodes in pages]


def sample_pages(pages: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` pages of any length, deterministically by their ``html`` content."""
    sample_key = deterministic_uniform("html")
    # Pre-filter so that only about twice the limit reaches the task that makes the final selection.
    candidates = pages.filter(sample_key * pages.count() < 2 * limit + 50)
    return candidates.orderBy(sample_key).limit(limit)


def extract_article_text(html: Column | str) -> Column:
    """Extract the main text of a page with exactly one ``article`` element; return null for any other page.

    Articles inside page boilerplate are ignored. Such pages provide training data without manual labelling.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        batch = _parse_pages(htmls)
        is_content = ~batch.within(batch.is_chrome())
        is_article = batch.has_role("article") & is_content
        texts = _join_text_nodes(batch, batch.within(is_article) & is_content)
        return pa.array(
            texts, pa.string(), mask=np.bincount(batch.page, is_article) != 1
        )

    return apply_sliced(extract_batch, F.make_valid_utf8(null_to_empty(html)), "string")


def sample_article_pages(pages: DataFrame, limit: int) -> list[dict[str, str]]:
    """Return ``html`` and ``main_text`` for up to ``limit`` pages that :func:`extract_article_text` can label.

    This is equivalent to labelling every page and then sampling the labelled ones, regardless of length. Pages
    are labelled in growing ranges of the sample key, so those that can no longer be sampled are never parsed.
    Empty articles do not count as labels.
    """
    sample_key, sampled_rows = deterministic_uniform("html"), []
    low = 0.0
    high = (2 * limit + 50) / max(1, pages.count())
    while len(sampled_rows) < limit and low < 1:
        candidates = pages.filter((sample_key >= low) & (sample_key < high)).select(
            "html", extract_article_text("html").alias("main_text")
        )
        sampled_rows += (
            candidates.filter(F.col("main_text") != "")
            .orderBy(sample_key)
            .limit(limit - len(sampled_rows))
            .collect()
        )
        low, high = high, 8 * high
    return [row.asDict() for row in sampled_rows]


def _label_content_nodes(nodes: list[Node], main_text: str) -> np.ndarray:
    """Return a mask of the text nodes that match the lines of ``main_text``."""
    text_indices = [index for index, node in enumerate(nodes) if node.text]
    labels = np.zeros(len(nodes), bool)
    matcher = SequenceMatcher(
        None, [nodes[index].text for index in text_indices], main_text.split("\n")
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[text_indices[start : start + size]] = True
    return labels


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 1000) -> TreeModel:
    """Fit the potentials on at most ``max_pages`` rows of ``html`` and ``main_text``, chosen by :func:`sample_pages`.

    A text run is content if it is a line of the main text, and an element is content if it contains such a run. Rows
    with a null in either column are skipped, duplicates are kept, and other columns are ignored. The model learns only
    the layouts in its training data; with no labelled pages every probability is 0.5, so all text is kept.
    """
    rows = sample_pages(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    ).collect()
    if not rows:
        return TreeModel(
            np.zeros(len(PageBatch([parse_page("")]).features()) + 2 * NUM_EDGE_TYPES)
        )
    pages = [parse_page(html) for html, _ in rows]
    batch = PageBatch(pages)
    content_mask = np.concatenate(
        [
            _label_content_nodes(nodes, main_text)
            for nodes, (_, main_text) in zip(pages, rows)
        ]
    )
    return fit_tree_model(batch.forest(), batch.below(content_mask) > 0)


def main_text(html: Column | str, model: TreeModel, threshold: float = 0.5) -> Column:
    """Extract the text runs whose content probability is at least ``threshold``, one per line.

    Pages of any length or depth are parsed in full, with no shuffle. A null, empty or textless page gives an
    empty string.
    """

    def extract_main_text(htmls: pa.Array) -> pa.Array:
        batch = _parse_pages(htmls)
        content_probabilities, _ = model.marginals(batch.forest())
        return pa.array(
            _join_text_nodes(batch, content_probabilities >= threshold), pa.string()
        )

    return apply_sliced(
        extract_main_text, F.make_valid_utf8(null_to_empty(html)), "string"
    )
