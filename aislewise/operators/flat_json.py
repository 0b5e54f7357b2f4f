"""Strictly parse the top level of a JSON object, with no limit on nesting depth or number size."""

import json
import re
from collections.abc import Collection

# Matches a string, possibly unterminated, or a bracket.
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)

# Numbers are validated but not converted, and `int` rejects the literals NaN and Infinity.
_STRICT_DECODER_OPTIONS = {
    "parse_int": bool,
    "parse_float": bool,
    "parse_constant": int,
}


def project_json_keys(text: str, keys: Collection[str]) -> str | None:
    """Return a JSON object with only the given keys, or None if `text` is not one JSON object.

    Strings and nulls are preserved; other values are only guaranteed to stay non-string and
    non-null. Nested containers are validated innermost first and replaced with empty arrays, which
    avoids recursion.
    """
    container_stack = [[]]
    try:
        for token in _STRING_OR_BRACKET.split(text):
            if token in ("[", "{"):
                container_stack.append([])
            container_stack[-1].append(token)
            if token in ("]", "}") and len(container_stack) > 2:
                json.loads("".join(container_stack.pop()), **_STRICT_DECODER_OPTIONS)
                container_stack[-1].append("[]")
        parsed = json.loads(
            "".join(map("".join, container_stack[:2])), **_STRICT_DECODER_OPTIONS
        )
    except ValueError:
        return None
    if len(container_stack) > 2 or not isinstance(parsed, dict):
        return None
    return json.dumps({key: parsed[key] for key in keys if key in parsed})
