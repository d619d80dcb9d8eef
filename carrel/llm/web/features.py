"""Categorical features of DOM nodes, all independent of the language of the text."""

from __future__ import annotations

import re

import numpy as np

from carrel.llm.web.dom import ROOT, TEXT, Forest

# Tags grouped by role. Unlisted tags are treated as generic containers. The first five kinds contain prose.
_TAG_KINDS = (
    TEXT,
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "blockquote pre figcaption caption address",
    "ul ol dl",
    "li dd dt",
    "table thead tbody tfoot tr figure",
    "td th",
    "article",
    "main",
    "header",
    "footer",
    "nav menu",
    "aside dialog",
    "form fieldset label",
    "input",
    ROOT,
)
# Keywords that identify page components in class, id and role attributes.
_NAME_KINDS = (
    "article articlebody body content entry main post prose story text",
    """breadcrumb breadcrumbs complementary contentinfo copyright foot footer masthead menu nav navbar navigation pager
    pagination rail recommended related share sharing side sidebar social tags toolbar topbar widget""",
    """ad ads adsbygoogle advert advertisement advertising alert banner consent cookie cookies gdpr modal newsletter
    notice popup promo signup sponsor sponsored subscribe""",
    "comment comments discussion feedback replies reply responses thread",
    "head header heading headline title",
    "container has layout page with wrap wrapper",
)
# Words that carry no signal on their own but form compounds with the keywords, as in "adslot".
_NEUTRAL_NAMES = """area bar block bottom box inner item left links list outer panel reader right section site slot sub
    top unit user"""
_TAG_KIND = {tag: kind for kind, tags in enumerate(_TAG_KINDS) for tag in tags.split()}
_NAME_BIT = {
    word: 1 << kind for kind, words in enumerate(_NAME_KINDS) for word in words.split()
}
_NAME_BIT |= dict.fromkeys(_NEUTRAL_NAMES.split(), 0)
_MAX_NAME_LENGTH = max(map(len, _NAME_BIT))
_ASIDE_KINDS = [_TAG_KIND[tag] for tag in ("header", "footer", "nav", "aside", "form")]
_ASIDE_BITS = _NAME_BIT["menu"] | _NAME_BIT["ad"] | _NAME_BIT["comments"]
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

VALUES_PER_FEATURE = 64


def _split_compound_word(word: str) -> tuple[str, ...]:
    """Split a word into one or two known words, or return an empty tuple if there is no such split."""
    candidates = [
        (word,),
        *((word[:i], word[i:]) for i in range(2, _MAX_NAME_LENGTH + 1)),
    ]
    return next(
        (parts for parts in candidates if all(part in _NAME_BIT for part in parts)), ()
    )


def _encode_name_bitmask(names: str) -> int:
    return sum(
        {
            _NAME_BIT[part]
            for word in _NAME_WORD_PATTERN.findall(names)
            for part in _split_compound_word(word.lower())
        }
    )


def encode_tag_kinds(forest: Forest) -> np.ndarray:
    return np.array([_TAG_KIND.get(tag, len(_TAG_KINDS)) for tag in forest.tags])


def is_prose_tag(kinds: np.ndarray) -> np.ndarray:
    return kinds <= _TAG_KIND["blockquote"]


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return one row per node of feature indices into the model's weight matrix."""
    kind = encode_tag_kinds(forest)
    bitmask_by_names = {
        names: _encode_name_bitmask(names) for names in set(forest.names)
    }
    name_bits = np.array([bitmask_by_names[names] for names in forest.names])
    is_title = kind == _TAG_KIND["h1"]
    is_prose = is_prose_tag(kind)
    is_main_tag = (kind == _TAG_KIND["article"]) | (kind == _TAG_KIND["main"])
    node_stats = [
        list(map(len, forest.texts)),
        forest.linked,
        kind == 0,
        is_title,
        kind == _TAG_KIND["input"],
        is_main_tag,
    ]
    chars, link_chars, blocks, titles, inputs, main_tags = forest.subtree_sums(
        np.column_stack(node_stats)
    ).T
    plain_chars = chars - link_chars
    root = forest.root
    parent = forest.parent

    prose_chars = forest.child_sums(plain_chars * is_prose)
    has_most_prose = (prose_chars > 0) & (
        prose_chars == np.maximum.reduceat(prose_chars, forest.levels[0])[forest.page]
    )
    contains_most_prose = forest.subtree_sums(has_most_prose) > 0
    titles_before = np.cumsum(is_title) - np.cumsum(is_title)[root]
    title_conditions = [
        titles[root] == 0,
        titles > 0,
        titles_before == 0,
        forest.child_sums(is_title)[parent] > 0,
    ]

    # Page-level wrappers can have aside-like names too, so exclude nodes containing the title and most of the prose.
    is_aside = np.isin(kind, _ASIDE_KINDS) | (name_bits & _ASIDE_BITS > 0) & (
        name_bits & _NAME_BIT["wrap"] == 0
    )
    is_aside &= (titles == 0) | ~contains_most_prose
    non_aside_chars = forest.subtree_sums(
        plain_chars * (kind == 0) * ~forest.within(is_aside)
    )
    non_aside_bin = np.digitize(
        non_aside_chars / np.maximum(non_aside_chars[root], 1),
        [1e-9, 0.05, 0.2, 0.5, 0.9],
    )

    after_most_prose = (
        np.cumsum(has_most_prose) > (np.cumsum(has_most_prose) - has_most_prose)[root]
    )
    prose_position = [
        has_most_prose,
        contains_most_prose,
        forest.within(has_most_prose),
        after_most_prose,
    ]
    prose_position = np.select(prose_position, range(4), 4)
    title_position = np.select([*title_conditions, titles[parent] > 0], range(5), 5)
    blocks_before = np.cumsum(kind == 0) - (kind == 0) - np.cumsum(kind == 0)[root]
    starts_page = blocks_before == 0
    ends_page = blocks_before + blocks == blocks[root]
    # Author names and dates between paragraphs lower this ratio, which indicates a comment thread.
    paragraph_ratio = forest.subtree_sums(
        blocks * (kind == _TAG_KIND["p"])
    ) / np.maximum(blocks, 1)
    first_child_kind = np.append(
        np.where(parent[1:] == np.arange(len(kind) - 1), kind[1:], 0), 0
    )

    def cross_with_role(values: np.ndarray) -> np.ndarray:
        return 3 * values + is_prose + (kind == 0)

    features = [
        2 * kind + (titles > 0),
        kind,
        *((name_bits >> bit) & 1 for bit in range(len(_NAME_KINDS))),
        cross_with_role(np.digitize(chars, [1, 15, 50, 150, 500, 1500])),
        cross_with_role(np.digitize(chars / np.maximum(blocks, 1), [15, 40, 100, 250])),
        cross_with_role(
            np.digitize(link_chars / np.maximum(chars, 1), [0.01, 0.15, 0.4, 0.8])
        ),
        cross_with_role(
            np.digitize(
                plain_chars / np.maximum(plain_chars[root], 1),
                [0.03, 0.1, 0.3, 0.6, 0.9],
            )
        ),
        cross_with_role(
            np.digitize(prose_chars / np.maximum(plain_chars, 1), [0.01, 0.3, 0.7])
        ),
        cross_with_role(np.digitize(forest.child_sums(is_prose), [1, 2, 3, 5, 9])),
        cross_with_role(title_position),
        cross_with_role(prose_position),
        2 * (5 * title_position + prose_position) + is_prose,
        cross_with_role(
            np.select(
                [main_tags[root] == 0, main_tags > is_main_tag, is_main_tag],
                range(3),
                3,
            )
        ),
        cross_with_role(4 * prose_position + 2 * starts_page + ends_page),
        cross_with_role(
            4 * prose_position + np.digitize(paragraph_ratio, [0.01, 0.6, 0.99])
        ),
        2 * first_child_kind + contains_most_prose,
        2 * kind[np.maximum(parent, root)] + is_prose,
        cross_with_role(non_aside_bin + (non_aside_chars[root] > 0)),
        inputs > 0,
    ]
    return np.column_stack(features) + VALUES_PER_FEATURE * np.arange(len(features))
