"""Derive feature vectors and weak labels for the block labeller from a page's markup."""

import re
import zlib
from dataclasses import dataclass

import numpy as np

from aislewise.llm.html_blocks import BLOCK_TAGS, HEADINGS, Page
from aislewise.llm.words import HashedWords

# Bit flags for element roles. CHROME marks boilerplate such as navigation, ads and footers.
CHROME, HEADER, ARTICLE, MAIN, CONTENT, HEADING, TITLE = (
    1 << position for position in range(7)
)

# Roles implied by tag names and by words in class, id or role attributes.
_TAG_ROLES = {
    **dict.fromkeys(
        "aside button dialog footer form menu nav select textarea".split(), CHROME
    ),
    **dict.fromkeys(HEADINGS, HEADING),
    "h1": HEADING | TITLE,
    "header": HEADER,
    "article": ARTICLE,
    "main": MAIN,
}
_WORD_ROLES = {
    **dict.fromkeys(
        """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment
        commentlist comments complementary consent contentinfo cookie cookies copyright dialog
        disqus foot footer gdpr legal login menu menubar modal nav navbar navigation newsletter
        notice pager pagination popup promo recommended related replies reply respond search share
        sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar
        widget""".split(),
        CHROME,
    ),
    **dict.fromkeys("head header masthead".split(), HEADER),
    **dict.fromkeys("article content entry main post story".split(), CONTENT),
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as `has-sidebar` describe a state or a topic, not the element's role.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_PATH_SLOTS, _OWN_SLOTS, _WORD_SLOTS = 96, 32, 64

# Column ranges of a block's feature vector.
ROLES = slice(0, 8)
NAMES = slice(ROLES.stop, ROLES.stop + _PATH_SLOTS + _OWN_SLOTS)
MEASURES = slice(NAMES.stop, NAMES.stop + 6)
WORDS = slice(MEASURES.stop, MEASURES.stop + _WORD_SLOTS)
WIDTH = WORDS.stop

# On pages without article markup, the first block at least this long after the title is treated as
# the opening paragraph, and the scores of its ancestors are multiplied by this weight.
_OPENING_CHARS = 50
_OPENING_WEIGHT = 4

# An element and a sibling with the same tag path are treated as sections of one article if the
# sibling's text length exceeds this fraction of the element's.
_SECTION_SHARE = 0.2
_MENU_LINK_SHARE = 0.6


@dataclass
class Layout:
    """Structural features of a page's elements and blocks.

    Per element, `roles` holds its own role flags, `above` adds those of its ancestors, and `within`
    adds those of its descendants. `paths` is a bitset of the hashed tag, class, id and role words
    from the root to the element. `plain` counts the characters in its subtree outside links and
    boilerplate, and `direct` counts only those in blocks that have it as their container.

    Per block, `containers` holds its container element and `sizes` the same character count.
    """

    page: Page
    roles: list[int]
    above: list[int]
    within: list[int]
    paths: list[int]
    plain: list[float]
    direct: list[float]
    containers: list[int]
    sizes: list[float]


def analyse_layout(page: Page) -> Layout:
    """Compute the roles, tag paths and text lengths of a page's elements."""
    roles, name_bits = map(
        list, zip(*map(_element_features, page.tags, page.attributes))
    )
    subtree_roles = list(roles)
    for element in range(len(roles) - 1, 0, -1):
        subtree_roles[page.parents[element]] |= subtree_roles[element]
    non_link_chars = [
        len(text) * (1 - link_density)
        for text, link_density in zip(page.texts, page.link_shares)
    ]
    subtree_chars = _subtree_totals(page, non_link_chars)

    path_roles, paths = list(roles), list(name_bits)
    for element, parent in enumerate(page.parents):
        flags = subtree_roles[element]
        has_most_text = 2 * subtree_chars[element] > subtree_chars[0]
        if flags & MAIN or flags & TITLE and (flags & ARTICLE or has_most_text):
            # An element that wraps the article is not boilerplate, regardless of its name.
            roles[element] &= ~CHROME
        path_roles[element] = roles[element] | path_roles[parent]
        paths[element] |= paths[parent]

    sizes = [
        0 if path_roles[i] & (CHROME | HEADER) else n
        for i, n in zip(page.holders, non_link_chars)
    ]
    containers = _block_containers(page)
    direct_chars = [0] * len(roles)
    for container, size in zip(containers, sizes):
        direct_chars[container] += size
    content_chars = _subtree_totals(page, sizes)
    return Layout(
        page,
        roles,
        path_roles,
        subtree_roles,
        paths,
        content_chars,
        direct_chars,
        containers,
        sizes,
    )


def block_vectors(layouts: list[Layout]) -> np.ndarray:
    """Return one row per block of each page: its tag path, numeric features and hashed words."""
    packed_bits, numeric_features, texts = [], [], []
    for layout in layouts:
        page = layout.page
        total_chars = layout.plain[0] or 1
        max_direct_chars = max(layout.direct) or 1
        prev_container = None
        blocks = zip(page.texts, page.holders, layout.containers, page.link_shares)
        for text, element, container, link_density in blocks:
            tag_bit = 1 << zlib.crc32(page.tags[element].encode()) % _OWN_SLOTS
            path_bits = (
                layout.above[element]
                | (layout.paths[element] | tag_bit << _PATH_SLOTS) << NAMES.start
            )
            packed_bits.append(path_bits.to_bytes(NAMES.stop // 8, "little"))
            numeric_features.append(
                (
                    len(text) / (len(text) + _OPENING_CHARS),
                    link_density,
                    layout.direct[container] / max_direct_chars,
                    layout.plain[page.parents[container]] / total_chars,
                    bool(layout.within[container] & TITLE),
                    container != prev_container,
                )
            )
            prev_container = container
            texts.append(text.encode())

    vectors = np.empty((len(texts), WIDTH), np.float32)
    unpacked = np.unpackbits(
        np.frombuffer(b"".join(packed_bits), np.uint8), bitorder="little"
    )
    vectors[:, : NAMES.stop] = unpacked.reshape(-1, NAMES.stop)
    vectors[:, MEASURES] = np.reshape(
        numeric_features, (-1, MEASURES.stop - MEASURES.start)
    )
    words = HashedWords.of(texts)
    flat_indices = words.owners * _WORD_SLOTS + words.slots(_WORD_SLOTS)
    counts = np.bincount(flat_indices, minlength=len(texts) * _WORD_SLOTS).reshape(
        -1, _WORD_SLOTS
    )
    vectors[:, WORDS] = counts / np.maximum(words.counts, 1)[:, None]
    return vectors


def weak_labels(layout: Layout) -> list[bool]:
    """Return whether each block belongs to the main text, according to markup heuristics."""
    page = layout.page
    container = _find_main_container(layout)
    in_container = [False] * len(page.tags)
    for element, parent in enumerate(page.parents):
        in_container[element] = element == container or in_container[parent]
    has_content_role = layout.roles[container] & (ARTICLE | MAIN | CONTENT)

    def is_main(enclosing_element: int, link_density: float) -> bool:
        roles = layout.above[enclosing_element]
        if roles & CHROME:
            return False
        if roles & HEADER:
            return bool(
                in_container[enclosing_element] and has_content_role and roles & HEADING
            )
        if not in_container[enclosing_element]:
            return bool(roles & TITLE and not layout.within[container] & TITLE)
        return bool(roles & ARTICLE) or link_density < _MENU_LINK_SHARE

    return list(map(is_main, page.holders, page.link_shares))


def _find_main_container(layout: Layout) -> int:
    """Return the primary article or main element, or else the top-scoring paragraph container."""
    candidates = [
        element for element, roles in enumerate(layout.above) if not roles & CHROME
    ]
    for role in (ARTICLE, MAIN):
        if matches := [
            element for element in candidates if layout.roles[element] & role
        ]:
            return max(
                matches, key=lambda i: (layout.within[i] & TITLE, layout.plain[i])
            )

    page, direct_chars = layout.page, layout.direct
    scores = list(direct_chars)
    for element in range(1, len(scores)):
        scores[page.parents[element]] += direct_chars[element] / 2
    ancestor = _find_opening_container(layout)
    while ancestor:
        scores[ancestor] *= _OPENING_WEIGHT
        ancestor = page.parents[ancestor]
    best = max(candidates, key=scores.__getitem__)

    sibling_key = page.parents[best], layout.paths[best]
    siblings = (
        i
        for i in candidates
        if i != best and (page.parents[i], layout.paths[i]) == sibling_key
    )
    is_section = any(
        direct_chars[i] > _SECTION_SHARE * direct_chars[best] for i in siblings
    )
    return (
        page.parents[best] if is_section and not layout.within[best] & TITLE else best
    )


def _find_opening_container(layout: Layout) -> int:
    """Return the container of the first long enough block after the title, or the root if none."""
    elements = layout.page.holders
    titles = [
        i
        for i, element in enumerate(elements)
        if layout.above[element] & TITLE and layout.sizes[i]
    ]
    after_title = range(titles[-1] + 1, len(elements)) if titles else ()
    return next(
        (
            layout.containers[i]
            for i in after_title
            if layout.sizes[i] >= _OPENING_CHARS
        ),
        0,
    )


def _block_containers(page: Page) -> list[int]:
    """Return, for each block, the element that contains it as one of its paragraphs."""
    nearest_block = [0] * len(page.tags)
    for element, (tag, parent) in enumerate(zip(page.tags, page.parents)):
        nearest_block[element] = element if tag in BLOCK_TAGS else nearest_block[parent]
    block_counts = _subtree_totals(page, [1] * len(page.texts))
    elements = (nearest_block[i] for i in page.holders)
    return [
        page.parents[element] if block_counts[element] == 1 else element
        for element in elements
    ]


def _element_features(
    tag: str, attributes: list[tuple[str, str | None]]
) -> tuple[int, int]:
    """Return an element's role flags and a bitset of its hashed names."""
    roles, words = _TAG_ROLES.get(tag, 0), [tag]
    for name, value in attributes if tag not in ("html", "body") else ():
        value = value or ""
        if name in ("class", "id", "role"):
            for word in map(
                str.lower, _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", value))
            ):
                roles |= _WORD_ROLES.get(word, 0)
                words.append(f".{word}")
        if name == "role":
            roles |= _TAG_ROLES.get(value, 0)
        if name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            roles |= CHROME
    return roles, sum({1 << zlib.crc32(word.encode()) % _PATH_SLOTS for word in words})


def _subtree_totals(page: Page, block_values: list[float]) -> list[float]:
    """Sum the per-block values over each element's subtree."""
    totals = [0] * len(page.tags)
    for enclosing_element, value in zip(page.holders, block_values):
        totals[enclosing_element] += value
    for element in range(len(totals) - 1, 0, -1):
        totals[page.parents[element]] += totals[element]
    return totals
