"""Parse the product cards from the HTML of one list page.

Cards can be nested and their elements may be left unclosed, so parsing needs a stack, which Spark
expressions lack. Scanning the tags is sufficient, and is faster than building a DOM tree.

This module imports nothing from the rest of the package, so that it can be pickled by value and
shipped to the executors with the task.
"""

import re
from collections import defaultdict
from functools import cache
from html import unescape

CARD_FIELDS = (
    "item_id",
    "title",
    "image_alt",
    "price_text",
    "reviews_text",
    "rating_text",
    "href",
)

# Site-specific selectors: the CSS classes of a card's div, and for each tag the fields it supplies
# as (field, attribute to match, pattern to search for, attribute to extract or None for the text).
_CARD_CLASS = re.compile("zg-grid-general-faceout|p13n-sc-uncoverable-faceout")
_FIELD_MARKERS = {
    "div": [
        ("item_id", "data-asin", re.compile(""), "data-asin"),
        (
            "title",
            "class",
            re.compile("p13n-sc-truncate|_cDEzb_p13n-sc-css-line-clamp-3"),
            None,
        ),
    ],
    "img": [("image_alt", "alt", re.compile(""), "alt")],
    "span": [
        ("price_text", "class", re.compile("p13n-sc-price|a-price-whole"), None),
        ("rating_text", "class", re.compile("a-icon-alt"), None),
    ],
    "a": [
        ("reviews_text", "class", re.compile("a-size-small|a-link-normal"), None),
        ("href", "class", re.compile("a-link-normal"), "href"),
    ],
}

# HTML void elements, which have no content, and the suffixes that mark other tags as self-closing.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SELF_CLOSING_ENDS = frozenset({"/", " /", '"/', "'/"})

_TOKEN = re.compile(
    r"""
      ((?:[^<]++|<(?![a-z/!?]))++)                              # text
    | <(script|style)(?=[\s/>]).*?(?:</\2(?=[\s/>])[^>]*+>|\Z)  # code, skipped whole
    | <(/?)([a-z][^\s/>]*+)                                     # start or end tag ...
      ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(>?)         # ... attributes and bracket
    | <!--.*?(?:-->|\Z) | <[^>]*+>?                             # comment or declaration
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_NUMERIC_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


def find_cards(html: str) -> list[dict[str, str | None]]:
    """Return the cards in document order, taking each field from the first matching descendant."""
    state = _PageState()
    for text, _, end_slash, tag, attributes, closing_bracket in _TOKEN.findall(html):
        if text:
            state.texts.append(text)
        elif end_slash:
            state.close(tag.lower())
        elif closing_bracket:
            state.open(tag.lower(), attributes)
    state.close_from(0)
    return state.cards


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating overlong numeric references that break `unescape`."""
    return unescape(_NUMERIC_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _roles(tag: str, markup: str) -> tuple[bool, list[tuple[str, str | None, bool]]]:
    """Return whether a start tag opens a card, and its fields as (field, value, uses_text)."""
    attributes = {
        name.lower(): _decode_entities(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(markup)
    }
    fields = [
        (field, attributes.get(value_attr), value_attr is None)
        for field, match_attr, pattern, value_attr in _FIELD_MARKERS[tag]
        if match_attr in attributes and pattern.search(attributes[match_attr])
    ]
    return (
        tag == "div" and bool(_CARD_CLASS.search(attributes.get("class", ""))),
        fields,
    )


class _PageState:
    """Parser state for one page: the cards found so far and the stack of open elements."""

    def __init__(self):
        self.cards = []
        self.texts = []
        self._open_cards = []
        self._open_elements = []
        self._depths_by_tag = defaultdict(list)
        # Memoise tag parsing, since a page repeats the same few tags for every card.
        self._roles = cache(_roles)

    def open(self, tag: str, markup: str) -> None:
        """Handle a start tag, which may supply fields to enclosing cards or start a new card."""
        is_card, fields = (
            self._roles(tag, markup) if tag in _FIELD_MARKERS else (False, ())
        )
        pending_text_fields = []
        for field, value, uses_text in fields:
            for card in reversed(self._open_cards):
                if field in card:
                    break
                card[field] = value
                if uses_text:
                    pending_text_fields.append((card, field))
        if is_card:
            self.cards.append({})
            self._open_cards.append(self.cards[-1])
        if tag not in _VOID_TAGS:
            self._depths_by_tag[tag].append(len(self._open_elements))
            self._open_elements.append(
                (tag, is_card, pending_text_fields, len(self.texts))
            )
            if markup[-2:] in _SELF_CLOSING_ENDS:
                self.close(tag)

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag. Unmatched end tags are ignored."""
        if depths := self._depths_by_tag[tag]:
            self.close_from(depths[-1])

    def close_from(self, depth: int) -> None:
        """Close the element at `depth` and any descendants that are still open."""
        while len(self._open_elements) > depth:
            tag, is_card, pending_text_fields, text_start = self._open_elements.pop()
            self._depths_by_tag[tag].pop()
            for card, field in pending_text_fields:
                card[field] = "".join(
                    [_decode_entities(text).strip() for text in self.texts[text_start:]]
                )
            if is_card:
                self._open_cards.pop()
