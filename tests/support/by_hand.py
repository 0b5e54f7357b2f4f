"""Slow, row-by-row reference implementations used to verify the Spark expressions."""

import json
import math
import re
import unicodedata
from decimal import Decimal
from fractions import Fraction
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from aislewise.schemas import RECORD_FIELDS

_VOID_TAGS = "area base br col embed hr img input link meta source track wbr".split()
_TEXT = "#text"


def normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).lower()


def parse_price(text: str | None) -> tuple[Decimal | None, str]:
    cleaned = "".join(char for char in text or "" if char not in "$€£,")
    match [
        _parse_first_number(part) for part in cleaned.split("-")
    ], _parse_first_number(cleaned):
        case [Fraction() as low, Fraction() as high], _:
            midpoint = _round_to_two_places((low + high) / 2)
            return (midpoint, "range") if midpoint < 10**8 else (None, "overflow")
        case _, Fraction() as price if 0 < price < 10**6:
            return _round_to_two_places(price), "single"
    return None, _classify_unparsed(text)


def parse_reviews(text: str | None) -> tuple[int | None, str]:
    cleaned = (text or "").replace(",", "")
    multiplier = (
        1e3 if set(cleaned) & set("kK") else 1e6 if set(cleaned) & set("mM") else None
    )
    number = _parse_first_number(cleaned if multiplier else cleaned.replace(".", " "))
    if number is None:
        return 0, _classify_unparsed(text)
    count = int(float(min(number, 2**40)) * (multiplier or 1))
    return (count, "parsed") if count < 2**31 else (None, "overflow")


def parse_rating(text: str | None) -> tuple[Decimal | None, str]:
    rating = _parse_first_number(text or "")
    return (
        (None, _classify_unparsed(text))
        if rating is None or rating > 5
        else (_round_to_two_places(rating), "parsed")
    )


FIELD_PARSERS = {
    "price": parse_price,
    "reviews_count": parse_reviews,
    "avg_rating": parse_rating,
}


def validate_listing(raw: dict) -> tuple[str, dict]:
    """Return the status ('accepted' or the rejection reason) and the cleaned fields."""
    fields = {name: " ".join((raw[name] or "").split()) for name in RECORD_FIELDS}
    parse_statuses = {}
    for name, parser in FIELD_PARSERS.items():
        fields[name], parse_statuses[name] = parser(raw[name])
    max_lengths = {"product_id": 100, "name": 500, "url": 1000}
    status_conditions = {
        **{f"missing_{name}": not fields[name] for name in max_lengths},
        **{
            f"long_{name}": len(fields[name]) > limit
            for name, limit in max_lengths.items()
        },
        "price_overflow": parse_statuses["price"] == "overflow",
        "reviews_overflow": parse_statuses["reviews_count"] == "overflow",
        "accepted": True,
    }
    return (
        next(status for status, applies in status_conditions.items() if applies),
        fields,
    )


def parse_json_line(payload: str | None) -> dict | None:
    """Parse a JSON line into a raw record, or return None if it is malformed."""
    defaults = {"name": "Unknown", "company": "Unknown", "category": "Uncategorized"}
    try:
        parsed = defaults | json.loads(payload, parse_constant=int)
    except (TypeError, ValueError):
        return None
    record = {name: parsed.get(name) for name in RECORD_FIELDS}
    return (
        record
        if all(isinstance(value, str | None) for value in record.values())
        else None
    )


def validate_json_line(payload: str | None) -> dict:
    record = parse_json_line(payload)
    status, fields = validate_listing(record) if record else ("malformed", None)
    return (fields if status == "accepted" else dict.fromkeys(RECORD_FIELDS)) | {
        "status": status
    }


def parse_cards(html: str) -> list[dict]:
    """Build the full DOM tree with the standard library parser, then extract the product cards."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    classes = ("zg-grid-general-faceout", "p13n-sc-uncoverable-faceout")
    return [
        _extract_card_fields(card)
        for card in _find_by_class(builder.path[0], "div", *classes)
    ]


def extract_page_cards(page: dict) -> list[dict] | None:
    failed = (
        page["html"] is None
        or page["http_status"] is None
        or page["http_status"] >= 400
    )
    return None if failed else parse_cards(page["html"])


def extract_page_records(page: dict) -> list[dict]:
    records = []
    for index, card in enumerate(extract_page_cards(page) or []):
        alt_text = card["image_alt"] and card["image_alt"].strip()
        name = _first_non_null([card["title"], alt_text, "Unknown Product"])
        product_id = _first_non_null(
            [card["item_id"], f"UNKNOWN_{page['category']}_{index}"]
        )
        link = re.sub("^(?!http|$)", "https://shop.example", card["href"] or "")
        records.append(
            {
                **{key: page[key] for key in ("page_id", "fetched_at", "category")},
                "card_index": index,
                "product_id": product_id,
                "name": name,
                "company": " ".join(re.match("[^-,]*", name)[0].split()[:3])
                or "Unknown",
                "description": name[:200],
                "price": card["price_text"],
                "url": link or f"{page['base_url']}#{product_id}",
                "reviews_count": _first_non_null([card["reviews_text"], "0"]),
                "avg_rating": card["rating_text"],
            }
        )
    return records


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("#page")]
        self.piece = None

    def handle_starttag(self, tag, attrs):
        self.piece = None
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in _VOID_TAGS:
            self.path.append(element)

    def handle_endtag(self, tag):
        self.piece = None
        if depths := [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.piece = None

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            if self.piece is None:
                self.piece = SubElement(self.path[-1], _TEXT)
            self.piece.text = (self.piece.text or "") + data


def _extract_card_fields(card: Element) -> dict:
    def extract_text(tag, *classes):
        text_nodes = (
            element.iter(_TEXT) for element in _find_by_class(card, tag, *classes)
        )
        return _first_non_null(
            "".join(node.text.strip() for node in nodes) for nodes in text_nodes
        )

    links = _find_by_class(card, "a", "a-link-normal")
    return {
        "item_id": _first_non_null(
            div.get("data-asin") for div in card.iterfind(".//div")
        ),
        "title": extract_text(
            "div", "p13n-sc-truncate", "_cDEzb_p13n-sc-css-line-clamp-3"
        ),
        "image_alt": _first_non_null(
            image.get("alt") for image in card.iterfind(".//img")
        ),
        "price_text": extract_text("span", "p13n-sc-price", "a-price-whole"),
        "reviews_text": extract_text("a", "a-size-small", "a-link-normal"),
        "rating_text": extract_text("span", "a-icon-alt"),
        "href": links[0].get("href") if links else None,
    }


def _find_by_class(root: Element, tag: str, *classes: str) -> list[Element]:
    elements = root.iterfind(f".//{tag}")
    return [
        elem
        for elem in elements
        if any(name in elem.get("class", "") for name in classes)
    ]


def _first_non_null(values):
    return next((value for value in values if value is not None), None)


def _parse_first_number(text: str) -> Fraction | None:
    integer_part, _, fractional_part = re.search(r"[0-9.]+|\Z", text)[0].partition(".")
    digits = integer_part + fractional_part
    return (
        Fraction(int(digits), 10 ** len(fractional_part)) if digits.isdigit() else None
    )


def _round_to_two_places(value: Fraction) -> Decimal:
    return Decimal(math.floor(value * 100 + Fraction(1, 2))).scaleb(-2)


def _classify_unparsed(text: str | None) -> str:
    return "invalid" if text else "missing"
