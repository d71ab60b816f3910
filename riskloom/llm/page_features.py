"""Node features for the content extraction model, vectorized over a batch of pages.

Nodes are in document order, so each subtree is a contiguous range and descendant or ancestor sums use prefix sums.
"""

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd

from riskloom.llm.page_tree import ROLES, Node
from riskloom.llm.tasks import enumerate_runs, sizes_to_offsets
from riskloom.llm.tree_crf import Forest

ROLE_IDS = {role: role_id for role_id, role in enumerate(["text", *ROLES])}
SENTENCE_ENDS = (".", "!", "?", "。")
# Common boilerplate phrases, matched only in text nodes of up to MAX_NOTICE_LENGTH characters.
BOILERPLATE_PATTERN = re.compile(
    r"©|\b(copyright|rights reserved|cookies|privacy|subscribe|newsletter|log in|sign up|advertisement|sponsored"
    r"|comments|reply|related|read more|share)\b"
)
MAX_NOTICE_LENGTH = 200
# A text node up to this length could be an author name or a date.
MAX_BYLINE_LENGTH = 40


def _is_boilerplate(text: str) -> bool:
    return 0 < len(text) <= MAX_NOTICE_LENGTH and bool(
        BOILERPLATE_PATTERN.search(text.lower())
    )


class PageBatch:
    """Columnar representation of the nodes in a batch of pages."""

    def __init__(self, pages: Sequence[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        self.page_starts = sizes_to_offsets([len(page) for page in pages])
        self.page, _ = enumerate_runs(np.diff(self.page_starts))
        self.root, self.number = self.page_starts[self.page], np.arange(len(self.nodes))
        markup = [
            (node.parent, node.end, node.depth, ROLE_IDS[node.role], node.hint)
            for node in self.nodes
        ]
        parent, end, self.depth, self.role, self.hint = np.array(markup).T
        text_stats = [
            (len(node.text), node.link_length, node.text.endswith(SENTENCE_ENDS))
            for node in self.nodes
        ]
        self.length, self.link_length, self.ends_sentence = np.array(text_stats).T
        # Treat each root as its own parent.
        self.parent, self.end = self.root + np.maximum(parent, 0), self.root + end

    def has_role(self, *roles: str) -> np.ndarray:
        """Return a mask of the nodes that have any of the given roles."""
        return np.isin(self.role, [ROLE_IDS[role] for role in roles])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node's subtree, including the node itself."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes selected by ``mask`` on the path from each node to its root, inclusive."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Extend ``mask`` to all descendants of the selected nodes."""
        return self.above(mask) > 0

    def is_chrome(self) -> np.ndarray:
        """Return a mask of the nodes marked up as boilerplate, including headers outside content elements."""
        page_header = self.has_role("header") & ~self.within(
            self.has_role("article", "main") | (self.hint > 0)
        )
        return self.has_role("chrome") | (self.hint < 0) | page_header

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-scoring node on its page. Ties go to the first."""
        return np.lexsort((-scores, self.page))[self.root]

    def _holds(self, indices: np.ndarray) -> np.ndarray:
        return (self.number <= indices) & (indices < self.end)

    def _lies_in(self, indices: np.ndarray) -> np.ndarray:
        return (indices <= self.number) & (self.number < self.end[indices])

    def _landmarks(self, n_blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the reference nodes for features: the core (the main paragraph container) and the headline."""
        weight = 0.02 ** np.minimum(
            self.above(self.is_chrome()), 4
        ) * 1.5 ** np.minimum(self.above(self.hint > 0), 2)
        weight *= 4.0 ** (
            self.above(self.has_role("article")) == 1
        ) * 2.0 ** self.within(self.has_role("main"))
        prose_length = self.length - self.link_length
        headline_scores = (
            weight
            * self.has_role("headline")
            * np.minimum(self.below(prose_length), 80)
        )
        headline = self._best(headline_scores)

        is_container = (n_blocks > 1) & ~self.has_role("paragraph", "list")
        is_container |= self.has_role("article", "main") | (self.hint > 0)
        container = np.where(is_container, self.number, self.parent)
        while not np.array_equal(next_container := container[container], container):
            container = next_container
        content_scores = np.bincount(
            container, weight * np.sqrt(prose_length), len(prose_length)
        )
        near_headline = (self.parent == self.parent[headline]) & (
            self.number > headline
        )
        near_headline |= self.number == self.parent[headline]
        core = self._best(
            content_scores
            * np.where(near_headline & (headline_scores[headline] > 0), 3, 1)
        )
        return core, np.where(headline_scores[headline] > 0, headline, core)

    def _text_features(
        self, n_blocks: np.ndarray, contains_core: np.ndarray
    ) -> dict[str, np.ndarray]:
        length = self.below(self.length)
        link_density = self.below(self.link_length) / np.maximum(length, 1)
        return {
            "is_empty": length == 0,
            "run_length": np.minimum(np.log1p(length / np.maximum(n_blocks, 1)), 6) / 3,
            "share_of_page": length / np.maximum(length[self.root], 1),
            "sentence_share": self.below(self.ends_sentence) / np.maximum(n_blocks, 1),
            "link_share": link_density,
            "is_link": link_density > 0.8,
            "parent_link_share": link_density[self.parent],
            "in_link_list": self.within(
                (link_density > 0.5) & (n_blocks > 1) & ~contains_core
            ),
        }

    def _position_features(
        self, core: np.ndarray, headline: np.ndarray
    ) -> dict[str, np.ndarray]:
        contains_core = self._holds(core)
        contains_headline = self._holds(headline)
        in_core = self._lies_in(core)
        return {
            "holds_core": contains_core,
            "in_core": in_core,
            "box_in_core": in_core & self.has_role("box") & (self.number != core),
            "paragraph_of_core": self.has_role("paragraph") & (self.parent == core),
            "with_headline_and_core": self._lies_in(
                self._best(self.depth * (contains_core & contains_headline))
            ),
            "holds_headline": contains_headline
            | (self.parent == headline) & (headline != core),
            "before_core": (self.number >= headline) & (self.number < core),
            "after_core": self.number >= self.end[core],
        }

    def _markup_features(
        self, core: np.ndarray, link_density: np.ndarray
    ) -> dict[str, np.ndarray]:
        is_chrome = self.is_chrome()
        contains_core = self._holds(core)
        in_chrome = self.within(is_chrome & ~contains_core)
        features = {
            f"is_{role}": self.role == role_id for role, role_id in ROLE_IDS.items()
        } | {
            "named_content": self.hint > 0,
            "is_furniture": is_chrome,
            "furniture_around_core": is_chrome & contains_core,
            "in_furniture": in_chrome,
            "furniture_in_core": in_chrome & self._lies_in(core),
            "in_nested_article": self.above(self.has_role("article")) > 1,
        }
        regions = {
            "article": self.has_role("article"),
            "main": self.has_role("main"),
            "content": self.hint > 0,
        }
        for name, region in regions.items():
            in_region = self.within(region & contains_core)
            features[f"in_{name}"] = in_region
            features[f"prose_in_{name}"] = in_region & ~in_chrome & (link_density < 0.5)
            features[f"outside_{name}"] = in_region[core] & ~in_region & ~contains_core
        return features

    def _template_features(
        self, n_blocks: np.ndarray, core: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute features that distinguish additional article sections from comments and teasers, which also repeat."""
        style_ids = pd.factorize(np.array([node.style for node in self.nodes], object))[
            0
        ]
        sibling_group = pd.factorize(self.parent * (style_ids.max() + 1) + style_ids)[0]
        matches_core = (
            (style_ids == style_ids[core])
            & (self.depth == self.depth[core])
            & (self.number != core)
        )
        is_section = (
            (n_blocks > 1)
            & self.has_role("box", "item", "article")
            & ~self._holds(core)
        )

        next_text = np.minimum.accumulate(
            np.where(self.has_role("text"), self.number, len(n_blocks))[::-1]
        )[::-1]
        first_text = np.minimum(next_text, self.end - 1)
        has_heading = self.has_role("heading", "headline")[self.parent[first_text]]
        has_byline = (
            (self.length[first_text] <= MAX_BYLINE_LENGTH)
            & (self.ends_sentence[first_text] == 0)
            & ~has_heading
        )
        is_boilerplate = np.array([_is_boilerplate(node.text) for node in self.nodes])
        return {
            "in_headed_twin": self.within(
                matches_core & has_heading & has_heading[core]
            ),
            "in_named_twin": self.within(
                matches_core & [" " in node.style.strip() for node in self.nodes]
            ),
            "in_repeated_part": self.within(
                is_section
                & (np.bincount(sibling_group)[sibling_group] > 1)
                & ~has_heading
            ),
            "in_signed_part": self.within(is_section & has_byline),
            "under_stock_phrase": self.within(
                is_boilerplate[first_text] & ~self._holds(core)
            ),
        }

    def features(self) -> dict[str, np.ndarray]:
        """Compute all node features, in the same order as the model weights."""
        n_blocks = self.below(self.has_role("text"))
        core, headline = self._landmarks(n_blocks)
        features = self._text_features(
            n_blocks, self._holds(core)
        ) | self._position_features(core, headline)
        return (
            features
            | self._markup_features(core, features["link_share"])
            | self._template_features(n_blocks, core)
        )

    def forest(self) -> Forest:
        """Build the page trees with their features. Edges are typed by child: element, text node or only child."""
        is_only_child = (
            self.end[self.parent] - self.parent == self.end - self.number + 1
        )
        edge_kinds = np.where(is_only_child, 2, self.has_role("text"))
        parents = np.where(self.depth > 0, self.parent, -1)
        return Forest(
            parents,
            self.depth,
            edge_kinds,
            np.array(list(self.features().values()), np.float32).T,
        )
