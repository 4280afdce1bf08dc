"""Flat array representation of a batch of DOM trees, with node features for content extraction."""

import numpy as np

from reelrank.kernels.arrays import sizes_to_offsets
from reelrank.llm.kernels.dom import (
    NAMED_ARTICLE,
    NAMED_BOTH,
    NAMED_FURNITURE,
    TEXT_NODE,
    Page,
)
from reelrank.llm.kernels.tree_field import ARTICLE, FRAME, FURNITURE, Trees

# Tags grouped by role; unlisted tags are generic containers. The first four groups are body text.
TAG_GROUPS = [
    TEXT_NODE,
    "p pre blockquote figure figcaption address",
    "h1 h2 h3 h4 h5 h6",
    "ul ol dl li dd dt",
    "table thead tbody tfoot tr td th caption",
    "section",
    "article",
    "main",
    "nav aside header footer menu dialog",
    "form",
    "html",
]
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(TAG_GROUPS) for tag in tags.split()
}
_RUNNING_TEXT = 4
_CONTAINER = len(TAG_GROUPS)
_TEXT_BOX = len(TAG_GROUPS) + 1
# A node's position relative to a page landmark. The core has two extra positions: RUNNING (in its
# own body text) and SHUNNED (under a boilerplate-named element that does not wrap the core).
ABSENT, IT, ABOVE, INSIDE, BEFORE, AFTER, RUNNING, SHUNNED = range(8)
# Log weight that an element applies to descendant text during landmark detection, by name hint.
_LOG_TRUST_WEIGHTS = np.log([1, 1, 0.002, 0.1])
# Each of the 12 feature groups crosses a value in [0, 16) with a value in [0, 8).
NUM_FEATURES = 12 * 16 * 8
# A page has no article if all of its text nodes have marginals well below this value.
MIN_ARTICLE_STRENGTH = 0.1


class PageBatch(Trees):
    """Parsed pages. `texts` has the text of each node in `leaves`; `page` maps nodes to pages."""

    def __init__(self, sources: list[str]):
        pages = [Page(html) for html in sources]
        self.starts = sizes_to_offsets([len(page.tags) for page in pages])
        self.page = np.repeat(np.arange(len(pages)), np.diff(self.starts))
        parents = (
            np.concatenate([page.parents for page in pages]) + self.starts[self.page]
        )
        super().__init__(parents, np.concatenate([page.depths for page in pages]))
        tags = [tag for page in pages for tag in page.tags]
        self.kinds = np.array([_TAG_TO_GROUP.get(tag, _CONTAINER) for tag in tags])
        self.is_headline = np.array([tag == "h1" for tag in tags])
        self.names = np.concatenate([page.names for page in pages])
        self.leaves = np.flatnonzero(self.kinds == _TAG_TO_GROUP[TEXT_NODE])
        self.texts = [
            "".join(fragments) for page in pages for fragments in page.texts.values()
        ]
        self.characters, self.linked = np.zeros((2, len(tags)))
        self.characters[self.leaves] = [len(text.strip()) for text in self.texts]
        self.linked[self.leaves] = [
            page.linked[leaf] for page in pages for leaf in page.texts
        ]

    def features(self) -> np.ndarray:
        """Return the active feature indices, one row per node."""
        has_one_child = self.sum_up(np.ones(len(self.page))) == 2
        tag_groups = np.where(
            (self.kinds == _CONTAINER) & has_one_child, _TEXT_BOX, self.kinds
        )
        semantic_pos, headline_pos, core_pos, ancestor_pos = self._landmarks(tag_groups)
        is_container = tag_groups >= _RUNNING_TEXT
        contains_core = np.isin(core_pos, [IT, ABOVE])
        # A layout wrapper may be named after boilerplate it contains, e.g. `page sidebar-right`.
        is_wrapper = contains_core & (
            (self.names == NAMED_BOTH) | (self.sum_up(is_container) > 1)
        )
        is_boilerplate = (
            self.sum_down((self.names >= NAMED_FURNITURE) & ~is_wrapper) > 0
        )
        is_body_text = (core_pos == INSIDE) & (
            self.sum_down(is_container & (core_pos == INSIDE)) == 0
        )
        regions = np.where(is_body_text, RUNNING, core_pos)

        char_counts = np.maximum(self.sum_up(self.characters), 0.5)
        link_bins = np.digitize(
            self.sum_up(self.linked) / char_counts, [0, 0.05, 0.4, 0.75]
        )
        share_bins = np.digitize(
            char_counts / char_counts[self.starts[self.page]], [0, 0.05, 0.2, 0.6, 1]
        )
        length_bins = np.digitize(char_counts, [1, 30, 100, 250])
        similarity, distance, (branch_length, branch_links) = self._branches(
            core_pos, is_container, length_bins, link_bins
        )
        distance = np.where(is_body_text, RUNNING, distance)

        node_features = (
            tag_groups,
            self.names,
            semantic_pos,
            headline_pos,
            ancestor_pos,
            link_bins,
            length_bins,
            share_bins * is_container,
        )
        crosses = [(feature, regions) for feature in node_features] + [
            (tag_groups, link_bins)
        ]
        crosses += [
            (feature, distance)
            for feature in (
                similarity * 2 + (branch_links > 2),
                branch_length,
                semantic_pos,
            )
        ]
        # Give all boilerplate nodes the same features, so a spurious weight cannot accumulate
        # over thousands of them.
        values = np.where(
            is_boilerplate, SHUNNED, [first * 8 + second for first, second in crosses]
        )
        return values.T + np.arange(len(crosses)) * 16 * 8

    def _branches(
        self, core_pos: np.ndarray, is_container: np.ndarray, *features: np.ndarray
    ) -> tuple:
        """Compute features of each node's branch: its subtree off the root-to-core path.

        An article may continue in nearby branches that are structured like the core. Returns a
        code for the branch's structure and whether it matches the core's, the branch's distance
        from the core, and the `features` of the branch root.
        """
        on_path = np.isin(core_pos, [IT, ABOVE])
        is_branch_root = ~on_path & on_path[self.parents]
        is_bare_text = (self.kinds == _TAG_TO_GROUP[TEXT_NODE]) & is_container[
            self.parents
        ]
        structures = (self.sum_up(is_bare_text) > 0) + 2 * (
            self.sum_up(is_container) > 1
        )
        core_idx = self.sum_up((core_pos == IT) * np.arange(len(core_pos)))[
            self.starts[self.page]
        ]
        core_idx = core_idx.astype(np.int64)
        similarity = 2 * structures + (structures == structures[core_idx])
        distance = np.clip(self.depths[core_idx] - self.depths + 2, 1, 4)
        similarity, distance, *features = (
            self.sum_down(feature * is_branch_root).astype(np.int64)
            for feature in (similarity, distance, *features)
        )
        return similarity, distance, features

    def _landmarks(self, tag_groups: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each node's position relative to four heuristic landmarks, as model inputs.

        The landmarks are the `article` or `main` element with the most text, the headline, the core
        (the container with the highest text score), and the lowest common ancestor of the last two.
        """
        text_weights = np.exp(
            np.maximum(self.sum_down(_LOG_TRUST_WEIGHTS[self.names]), -100)
        )
        text_scores = (self.characters - self.linked) * text_weights
        tag_weights = (tag_groups == _TAG_TO_GROUP["article"]) + 0.1 * (
            tag_groups == _TAG_TO_GROUP["main"]
        )
        semantic_pos = self._place(self.sum_up(text_scores) * tag_weights)
        boost = (
            1
            + 9 * (semantic_pos == INSIDE)
            + 2 * (self.sum_down(self.names == NAMED_ARTICLE) > 0)
        )
        is_text_block = np.isin(tag_groups, [_TEXT_BOX, _TAG_TO_GROUP["section"]])
        decay = np.select([tag_groups < _RUNNING_TEXT, is_text_block], [1, 0.7], 0.4)
        subtree_scores = self.sum_up(text_scores * boost, decay)
        headline_pos = self._place(self.is_headline * subtree_scores[self.parents])
        core_pos = self._place(
            subtree_scores
            * (tag_groups >= _RUNNING_TEXT)
            * (1 + (headline_pos == ABOVE))
        )
        is_common_ancestor = np.isin(core_pos, [IT, ABOVE]) & (headline_pos == ABOVE)
        return (
            semantic_pos,
            headline_pos,
            core_pos,
            self._place(is_common_ancestor * (1 + self.depths)),
        )

    def _place(self, scores: np.ndarray) -> np.ndarray:
        """Return each node's position relative to the highest-scoring node of its page.

        Ties go to the first node. Pages with no positive score get `ABSENT`.
        """
        best = np.lexsort((-scores, self.page))[self.starts[:-1]][self.page]
        nodes = np.arange(len(scores))
        is_best = nodes == best
        conditions = [
            scores[best] <= 0,
            is_best,
            self.sum_up(is_best) > 0,
            self.sum_down(is_best) > 0,
        ]
        return np.select(
            [*conditions, nodes < best], [ABSENT, IT, ABOVE, INSIDE, BEFORE], AFTER
        )

    def states(self, main_texts: list[str]) -> np.ndarray:
        """Derive each node's state label from the main text of its page.

        A leaf is content if it equals the main text or appears in it next to an adjacent leaf.
        """
        targets = ["".join(text.split()) for text in main_texts]
        fragments = ["\0", *("".join(text.split()) for text in self.texts), "\0"]
        is_content = np.zeros(len(self.page))
        windows = zip(self.page[self.leaves], fragments, fragments[1:], fragments[2:])
        is_content[self.leaves] = [
            current == targets[page]
            or before + current in targets[page]
            or current + after in targets[page]
            for page, before, current, after in windows
        ]
        content_counts = self.sum_up(is_content)
        has_all_content = (content_counts > 0) & (
            content_counts == content_counts[self.starts[self.page]]
        )
        is_frame = self._place(has_all_content * (1 + self.depths)) == ABOVE
        return np.select([content_counts == 0, is_frame], [FURNITURE, FRAME], ARTICLE)


def label(sources: list[str], main_texts: list[str | None]) -> list[tuple]:
    """Build one training example per page: node parents, depths, features and states."""
    pages = PageBatch(sources)
    states = pages.states([text or "" for text in main_texts])
    columns = (
        pages.parents - pages.starts[pages.page],
        pages.depths,
        pages.features(),
        states,
    )
    bounds = zip(pages.starts, pages.starts[1:])
    return [
        tuple(column[start:stop].ravel().tolist() for column in columns)
        for start, stop in bounds
    ]


def extract(sources: list[str], weights: np.ndarray, threshold: float) -> list[tuple]:
    """Return each page's main text and confidence (the character-weighted mean marginal)."""
    pages = PageBatch(sources)
    marginals = pages.marginals(pages.features(), weights)[0][pages.leaves, ARTICLE]
    page_ids = pages.page[pages.leaves]
    max_marginals = np.full(len(sources), MIN_ARTICLE_STRENGTH)
    np.maximum.at(max_marginals, page_ids, marginals)
    is_content = marginals >= threshold * max_marginals[page_ids]
    page_fragments: list[list[str]] = [[] for _ in sources]
    for leaf in np.flatnonzero(is_content):
        page_fragments[page_ids[leaf]].append(pages.texts[leaf])
    char_counts = pages.characters[pages.leaves] * is_content
    weighted_sums, total_chars = (
        np.bincount(page_ids, values, len(sources))
        for values in (char_counts * marginals, char_counts)
    )
    confidences = (weighted_sums / np.maximum(total_chars, 1)).tolist()
    return [
        (" ".join("".join(fragments).split()), confidence)
        for fragments, confidence in zip(page_fragments, confidences)
    ]
