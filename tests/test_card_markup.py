"""Tests for the product card scanner against a reference DOM parser and on malformed HTML."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.operators.card_markup import CARD_FIELDS, find_cards
from tests.support.by_hand import parse_cards

CARD = '<div class="zg-grid-general-faceout">'
TITLE = '<div class="p13n-sc-truncate">'

# Synthetic, deliberately irregular HTML.
HTML_FRAGMENTS = [
    *(
        CARD,
        CARD,
        "<DIV CLASS='cell p13n-sc-uncoverable-faceout' data-asin=OWN>",
        CARD.upper(),
    ),
    *(
        TITLE,
        '<div class="_cDEzb_p13n-sc-css-line-clamp-3_k7">',
        "<div>",
        "<div/>",
        "<div\n>",
    ),
    *('<div data-asin="A&amp;1">', "<div data-asin>", '<div title="data-asin=no">'),
    *('<img alt=" a > b ">', "<img alt='say \"hi\"'/>", "<img src=x>", "<br>", "</br>"),
    *(
        '<span class="a-price-whole">',
        "<span class = a-icon-alt>",
        "<span>",
        "<b>",
        "<li>",
    ),
    *('<a class="a-size-small" href="/r">', "<a class=a-link-normal href=/p/>"),
    *('<a class="a-link-normal">', '<a class="a-link-normal" href=""/>'),
    *("</div>", "</div>", "</DIV >", "</span>", "</a>", "</b>", "</li>", "</p>"),
    *(
        f"<!-- {CARD} -->",
        "<!-- </div> -->",
        f"<script>'{CARD}'</script>",
        "<STYLE>a{}</STYLE>",
    ),
    *("Kettle", " 4.5 ", "&nbsp;x&#233;", "&lt;b&gt;", " 1 < 2 ", "\n", "​"),
]


def fill_missing_fields(cards):
    return [dict.fromkeys(CARD_FIELDS) | card for card in cards]


@settings(max_examples=1_500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=8, max_size=40))
def test_scanner_matches_reference_parser(fragments):
    html = CARD + "".join(fragments)
    assert fill_missing_fields(find_cards(html)) == parse_cards(html)


def test_outer_card_includes_fields_from_nested_card():
    html = f'{CARD}<div class="zg-grid-general-faceout" data-asin="IN">{TITLE}Pan</div></div></div>'
    assert find_cards(html) == [{"item_id": "IN", "title": "Pan"}, {"title": "Pan"}]


def test_text_nodes_are_stripped_and_joined():
    html = f"{CARD}{TITLE}&nbsp;Big <b> &amp; </b> <!-- x --> tall pan\n</div></div>"
    assert find_cards(html) == [{"title": "Big&tall pan"}]


def test_overlong_character_references_do_not_raise():
    html = f"{CARD}{TITLE}&#{'9' * 5_000};&#{'0' * 5_000}65;&#0;"
    assert find_cards(html) == [{"title": "\ufffdA\ufffd"}]


@pytest.mark.parametrize(
    "ending", ["", '<img alt="cut', "<span cla", "<!-- cut", "<script>cut"]
)
def test_truncated_page_keeps_already_parsed_fields(ending):
    assert find_cards(f"{CARD}{TITLE}Pan{ending}") == [{"title": "Pan"}]


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script ", "<b></i>", "< ", CARD]
)
def test_malformed_html_is_scanned_in_linear_time(piece):
    start_time = time.monotonic()
    find_cards(CARD + piece * 100_000)
    assert time.monotonic() - start_time < 10
