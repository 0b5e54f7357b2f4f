"""Pure-Python reference implementations of the operators, intended for small inputs."""

import hashlib
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import xxhash

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def sort_distinct_documents(rows):
    """Return the distinct documents sorted by id, with null ids last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if max_edits < abs(len(a) - len(b)):
        return False
    pos = next((pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), None)
    steps = ((1, 1), (1, 0), (0, 1))
    return pos is None or any(
        is_within_edit_distance(a[pos + i :], b[pos + j :], max_edits - 1)
        for i, j in steps
    )


def reference_line_dedup(rows, max_edits: int, min_chars: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        retained_lines = []
        for line in (text or "").split("\n"):
            candidates = (
                other for other in seen if min(len(other), len(line)) >= min_chars
            )
            is_duplicate = line in seen or any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            )
            if not (is_duplicate and _WORD.search(line)):
                retained_lines.append(line)
            if _WORD.search(line):
                seen.add(line)
        results[doc_id, text] = text and "\n".join(retained_lines)
    return [(row[0], results[row]) for row in rows]


def simhash(text: str | None) -> int:
    words = _WORD.findall((text or "").translate(_LOWER))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(fingerprints, max_distance: int) -> set[frozenset]:
    unvisited, groups = set(fingerprints), set()
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            group += neighbours
            unvisited -= neighbours
        groups.add(frozenset(group))
    return groups


def reference_contamination(rows, items, ngram_size: int = 10) -> list[tuple]:
    """Return (id, word count, matched word count, sorted matching item ids) for each row."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = _PLAIN_WORD.findall((text or "").translate(_LOWER))
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    results = []
    for doc_id, text in rows:
        words = _PLAIN_WORD.findall((text or "").translate(_LOWER))
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(matched_ids - {None})),
            )
        )
    return results


def reference_text_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams.

    The last element of the result is whether the text fails the fixed quality rules.
    """
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def reference_substring_dedup(rows, window_size: int = 100) -> list[tuple]:
    """Return (id, size in bytes, removed span count, retained bytes) for each row."""
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            len(data),
            len(re.findall(b"\1+", removal_mask)),
            retained_bytes,
        )
    return [(row[0], *results[row]) for row in rows]
