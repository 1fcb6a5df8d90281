"""Vectorized DOM node features for a batch of pages.

Nodes are in document order, so each subtree is a contiguous index range, and sums over subtrees or
ancestors can be computed as differences of prefix sums.
"""

from __future__ import annotations

import numpy as np

from tableferry.llm.extraction.dom import Forest
from tableferry.llm.extraction.roles import Role


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to an array with one value per node."""
    parents, roles, texts, link_chars, _ = zip(*forest.nodes)
    parent, roles, ends = np.array(parents), np.array(roles), np.array(forest.ends)
    index = np.arange(len(parent))
    root = np.repeat(forest.roots, np.diff([*forest.roots, len(index)]))

    def has_role(role: Role) -> np.ndarray:
        return roles & role.value != 0

    def sum_subtree(values: np.ndarray) -> np.ndarray:
        """Sum values over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[ends] - prefix_sums[:-1]

    def sum_ancestors(values: np.ndarray) -> np.ndarray:
        """Sum values over each node and its ancestors."""
        return np.cumsum(values - np.bincount(ends, values, len(index) + 1)[:-1])

    def sum_siblings(values: np.ndarray) -> np.ndarray:
        """Sum values over each node and its siblings."""
        return np.bincount(parent, values * (index != root), len(index))[parent]

    def find_closest_ancestor(mask: np.ndarray) -> np.ndarray:
        """Return each node's closest ancestor-or-self in `mask`, falling back to the root."""
        ancestor = np.where(mask, index, parent)
        while (ancestor != ancestor[ancestor]).any():
            ancestor = ancestor[ancestor]
        return ancestor

    ones = np.ones(len(index))
    own_chars = np.array([len(text.strip()) for text in texts])
    non_link_chars = np.maximum(own_chars - link_chars, 0)
    chars = sum_subtree(own_chars)
    depth = sum_ancestors(ones)
    link_density = _safe_ratio(sum_subtree(np.array(link_chars)), chars)
    page_share = _safe_ratio(chars, chars[root])

    # Text nodes take their element-level features from their parent.
    element = np.where(has_role(Role.TEXT), parent, index)
    container = parent[element]
    boilerplate_ancestor = find_closest_ancestor(has_role(Role.FURNITURE))
    content_ancestor = find_closest_ancestor(has_role(Role.STORY))
    headlines = sum_subtree(has_role(Role.HEADLINE))
    landmarks = sum_subtree(has_role(Role.ARTICLE | Role.MAIN))
    headline_container = find_closest_ancestor(
        (headlines > 0) & (sum_subtree(has_role(Role.TEXT)) > 1)
    )
    paragraph_chars = sum_subtree(
        non_link_chars * (sum_ancestors(has_role(Role.PARAGRAPH)) > 0)
    )
    # Class names such as "sidebar-layout" also appear on wrappers around the whole page.
    wraps_content = (headlines > 0) & (paragraph_chars > 0) | (
        sum_subtree(has_role(Role.MAIN)) > 0
    )
    is_boilerplate = has_role(Role.FURNITURE & ~Role.HEADER) & ~wraps_content
    # Comments and teasers are often marked up as articles too, but are nested in boilerplate.
    is_content_article = has_role(Role.ARTICLE) & (sum_ancestors(is_boilerplate) == 0)
    n_siblings = sum_siblings(ones)

    return {
        **{
            f"is_{role.name.lower()}": has_role(role)[element]
            for role in Role
            if role != Role.TEXT
        },
        **{f"in_{role.name.lower()}": sum_ancestors(has_role(role)) for role in Role},
        "in_story": sum_ancestors(has_role(Role.STORY)),
        "in_furniture": sum_ancestors(has_role(Role.FURNITURE)),
        "in_sure_furniture": sum_ancestors(is_boilerplate),
        "story_below_furniture": depth[content_ancestor] - depth[boilerplate_ancestor],
        "furniture_page_share": page_share[boilerplate_ancestor],
        "furniture_headlines": headlines[boilerplate_ancestor],
        "story_page_share": page_share[content_ancestor],
        "story_headlines": headlines[content_ancestor],
        "outside_landmarks": (landmarks[root] > 0)
        & (landmarks + sum_ancestors(has_role(Role.ARTICLE | Role.MAIN)) == 0),
        "outside_stories": (sum_subtree(has_role(Role.STORY))[root] > 0)
        & (
            sum_subtree(has_role(Role.STORY)) + sum_ancestors(has_role(Role.STORY)) == 0
        ),
        "outside_free_articles": (sum_subtree(is_content_article)[root] > 0)
        & (sum_subtree(is_content_article) + sum_ancestors(is_content_article) == 0),
        "depth": depth[element],
        "headed_depth": depth[headline_container],
        "depth_below_headed": depth[element] - depth[headline_container],
        "headlines_so_far": _cumsum_by_page(has_role(Role.HEADLINE), root),
        "position": _safe_ratio(
            _cumsum_by_page(own_chars, root) - own_chars, chars[root]
        ),
        "chars": chars,
        "page_share": page_share,
        "text_density": _safe_ratio(chars, ends - index),
        "link_density": link_density,
        "punctuation_density": _safe_ratio(
            sum_subtree(
                np.array([text.count(".") + text.count(",") for text in texts])
            ),
            chars,
        ),
        "prose_share": _safe_ratio(paragraph_chars, chars),
        "unmarked_share": _safe_ratio(
            sum_subtree(own_chars * (sum_ancestors(is_boilerplate) == 0)), chars
        ),
        "headlines": headlines,
        "landmarks": landmarks,
        "page_headlines": headlines[root],
        "n_siblings": n_siblings[element],
        "sibling_mean_chars": _safe_ratio(sum_siblings(chars), n_siblings)[element],
        "sibling_paragraph_share": _safe_ratio(
            sum_siblings(has_role(Role.PARAGRAPH)), n_siblings
        )[element],
        "share_of_siblings": _safe_ratio(chars, chars[container]),
        "container_link_density": link_density[container],
        "container_prose_share": _safe_ratio(paragraph_chars, paragraph_chars[root])[
            container
        ],
        "container_headlines": headlines[container],
    }


def feature_matrix(forest: Forest) -> np.ndarray:
    """Return the features as a matrix of shape (n_features, n_nodes)."""
    return np.array(list(node_features(forest).values()), np.float32)


def _cumsum_by_page(values: np.ndarray, root: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumsum(values)
    return prefix_sums - prefix_sums[root]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
