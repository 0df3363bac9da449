"""DOM node features for the main-text model: text density, attribute tokens, depth, siblings and page context."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence

import numpy as np
import pyarrow as pa

from roadgrade.llm.dom import HEADING_TAGS, TEXT, DomForest

TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Tokens found in class names, ids and roles, grouped by the page section they usually indicate.
TOKEN_GROUPS = {
    "content": "article body content entry main post story text".split(),
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toolbar topbar".split(),
    "frame": "banner colophon contentinfo copyright foot footer header legal masthead".split(),
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget".split(),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup".split(),
    "advert": "ad ads adsbygoogle advert advertisement adverts promo promoted sponsor sponsored".split(),
    "form": "form login newsletter search share sharing signup social subscribe".split(),
    "comments": "comment comments discussion disqus replies reply respond responses".split(),
}
BOILERPLATE_TAGS = (
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
    "search",
)
PARAGRAPH_TAGS = ("p", "pre", "blockquote")
CONTAINER_TAGS = (
    "#page",
    "article",
    "center",
    "div",
    "main",
    "section",
    "td",
    *BOILERPLATE_TAGS,
)


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return one feature row per node. Text shares use the node's container, so they generalize across page lengths."""
    parents = forest.parents
    root = forest.roots[forest.pages]
    nodes = np.arange(len(forest.parents))
    has_tag = _build_membership_test(forest.tags, lambda tag: {tag})
    has_token = _build_membership_test(forest.names, _tokenize_names)
    is_text = has_tag([TEXT])
    is_title = has_tag(["h1"])
    has_main_tag = has_tag(["article", "main"])
    token_masks = {group: has_token(tokens) for group, tokens in TOKEN_GROUPS.items()}
    has_content_token = token_masks.pop("content")
    is_boilerplate = has_tag(BOILERPLATE_TAGS) | np.any(
        list(token_masks.values()), axis=0
    )

    chars = forest.below(forest.chars)
    n_text_nodes = forest.below(is_text)
    link_density = _safe_divide(forest.below(forest.link_chars), chars)
    page_share = _safe_divide(chars, chars[root])
    has_title = forest.below(is_title) > 0
    n_controls = forest.below(forest.n_controls)
    boilerplate = forest.nearest(is_boilerplate)
    container = forest.nearest(has_tag(CONTAINER_TAGS))
    in_boilerplate = is_boilerplate[boilerplate]

    # A page's core is the container that directly holds the most non-link text, with boilerplate down-weighted.
    prose_chars = np.bincount(container, forest.chars - forest.link_chars, len(nodes))
    is_page_wrapper = has_title & (page_share > 0.5) & (n_text_nodes > 2)
    prose_chars *= np.where(in_boilerplate & ~is_page_wrapper[boilerplate], 0.01, 1)
    prose_share = _safe_divide(
        prose_chars, np.maximum.reduceat(prose_chars, forest.roots)[forest.pages]
    )
    is_core = prose_share == 1
    contains_core = forest.below(is_core) > 0
    is_main = has_main_tag & (~in_boilerplate | contains_core[boilerplate])
    contains_main = forest.below(is_main) > 0
    common_ancestor = forest.nearest(contains_core)
    n_children = np.bincount(parents, minlength=len(nodes))
    follows_title, follows_core = (
        np.cumsum(mask) > np.cumsum(mask)[root] for mask in (is_title, is_core)
    )

    node_type = [
        is_text,
        *(
            has_tag(tags)[np.where(is_text, parents, nodes)]
            for tags in (["h1"], HEADING_TAGS, PARAGRAPH_TAGS)
        ),
    ]
    density = [
        np.log1p(chars),
        link_density,
        _safe_divide(chars, n_text_nodes),
        _safe_divide(chars, forest.ends - nodes),
    ]
    attributes = [
        *token_masks.values(),
        has_content_token,
        has_content_token[container],
        is_boilerplate,
        n_controls[container] > 0,
    ]
    depth = [forest.depths, forest.depths[container] - forest.depths[common_ancestor]]
    siblings = [
        n_children[parents],
        page_share[container],
        _safe_divide(
            np.bincount(parents, has_tag(PARAGRAPH_TAGS), len(nodes)), n_children
        )[container],
        link_density[parents],
        link_density[container],
        prose_share[container],
    ]
    context = [
        in_boilerplate,
        in_boilerplate & ~contains_core[boilerplate],
        in_boilerplate & has_title[boilerplate],
        np.where(in_boilerplate, page_share[boilerplate], 1),
        is_main[forest.nearest(is_main)],
        contains_main,
        contains_main[root],
        is_core[forest.nearest(is_core)],
        contains_core,
        has_title,
        follows_title,
        follows_core,
        common_ancestor == root,
    ]
    return np.column_stack(
        [*node_type, *density, *attributes, *depth, *siblings, *context]
    ).astype(float)


def _tokenize_names(names: str) -> set[str]:
    return {token.lower() for token in TOKEN_PATTERN.findall(names)}


def _build_membership_test(
    values: Sequence[str], tokenize: Callable[[str], set[str]]
) -> Callable[[Collection[str]], np.ndarray]:
    """Return a function that maps a collection of words to a mask of the values with a token in that collection."""
    encoded = pa.array(values, pa.string()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    token_sets = [tokenize(value) for value in encoded.dictionary.to_pylist()]
    return lambda words: np.array(
        [not tokens.isdisjoint(words) for tokens in token_sets]
    )[codes]


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)
