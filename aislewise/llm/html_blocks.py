"""Parse HTML into a sequence of leaf blocks: runs of text uninterrupted by block-level elements."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, void elements (no end tag), and elements with no visible text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form head header hgroup hr html legend li main menu nav ol
    option p pre section select summary table tbody td textarea tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset("iframe noscript script style svg template title".split())

# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    "body": {"head"},
}

_TRUNCATED_MARKUP = re.compile("<[a-zA-Z/!?]")


@dataclass
class Page:
    """A parsed page: a synthetic root, elements in start-tag order, and blocks in reading order.

    `holders` gives, for each block, the index of the innermost element enclosing all of its text.
    """

    tags: list[str]
    attributes: list[list[tuple[str, str | None]]]
    parents: list[int]
    texts: list[str]
    holders: list[int]
    link_shares: list[float]


def parse_page(html: str) -> Page:
    """Parse any text as HTML, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    if not _TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([""], [[]], [0], [], [], [])
        self._open = [0]
        self._block_depths = [0]
        self._depths = defaultdict(list)
        self._unseen = 0
        self._pieces, self._linked = [], 0
        self._holder = 0
        self._holder_depth = 0
        self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._unseen:
            self.end_block()
            while self._innermost_block() in ("p", *_IMPLICITLY_CLOSED_BY.get(tag, ())):
                self._close(self._block_depths[-1])
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        self.page.tags.append(tag)
        self.page.attributes.append(attrs)
        self.page.parents.append(self._open[-1])
        self._depths[tag].append(len(self._open))
        if tag in BLOCK_TAGS and not self._unseen:
            self._block_depths.append(len(self._open))
        self._unseen += tag in _NON_CONTENT_TAGS
        self._open.append(len(self.page.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (tag in BLOCK_TAGS or depths[-1] > self._block_depths[-1]):
            self._close(depths[-1])

    def handle_data(self, data: str) -> None:
        if self._unseen or not (self._pieces or data.strip()):
            return
        if not data.isspace():
            depth = len(self._open) - 1
            common_depth = (
                min(self._holder_depth, self._least_depth) if self._pieces else depth
            )
            self._holder, self._holder_depth, self._least_depth = (
                self._open[common_depth],
                common_depth,
                depth,
            )
            self._linked += len(data.strip()) if self._depths["a"] else 0
        self._pieces.append(data)

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            self.page.texts.append(text)
            self.page.holders.append(self._holder)
            self.page.link_shares.append(min(self._linked / len(text), 1.0))
            self._pieces, self._linked = [], 0

    def _innermost_block(self) -> str:
        return self.page.tags[self._open[self._block_depths[-1]]]

    def _close(self, depth: int) -> None:
        """Close the open element at `depth` and all of its descendants."""
        while len(self._open) > depth:
            tag = self.page.tags[self._open.pop()]
            self._depths[tag].pop()
            self._unseen -= tag in _NON_CONTENT_TAGS
        while self._block_depths[-1] >= depth:
            self._block_depths.pop()
            self.end_block()
        self._least_depth = min(self._least_depth, depth - 1)
