"""A lower-casing BPE vocabulary with end-of-word suffixes, loaded from `tokenizers` JSON."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from aislewise.llm.batches import (
    interleave_by_mask,
    to_list_array,
    lengths_to_offsets,
    pack_texts,
)
from aislewise.llm.merges import MergeRules

# The only supported normaliser sequence: apply NFC, collapse whitespace, then lower-case.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Latin text is already in NFC, and its character classes are stable across Unicode versions. Any
# other character falls back to the Unicode tables of the `tokenizers` library.
_NON_LATIN_PATTERN = "[^\x00-\u024f]"


class Vocabulary:
    """Pre-tokenizes text into words, encodes words as BPE token ids and decodes ids to tokens."""

    def __init__(self, tokenizer_file: str):
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        model = spec["model"]
        self._word_or_space = regex.compile(f" |{_word_pattern(spec)}")
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_patterns = list(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._unusual = "|".join([_NON_LATIN_PATTERN, *special_patterns])
        empty_vocab_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._unicode = Tokenizer.from_str(json.dumps(empty_vocab_spec))

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._inner = np.array([vocab[symbol] for symbol in _byte_symbols()])
        self._final = np.array([vocab[symbol + suffix] for symbol in _byte_symbols()])
        self._merges = MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._specials).items()
        }
        self._tokens = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split chunks that have no ASCII whitespace into normalised words and special tokens."""
        needs_fallback = np.asarray(pc.match_substring_regex(chunks, self._unusual))
        latin_chunks = chunks.filter(~needs_fallback).cast(pa.string())
        packed_bytes, _ = pack_texts(pc.binary_join_element_wise(latin_chunks, "", " "))
        text = packed_bytes.tobytes().decode().lower()
        matches = pa.array(self._word_or_space.findall(text), pa.string())
        is_word = np.asarray(pc.not_equal(matches, " "))
        end_offsets = np.flatnonzero(~is_word) - np.arange(len(latin_chunks))
        latin_words = to_list_array(np.append(0, end_offsets), matches.filter(is_word))
        fallback_words = map(
            self._unusual_words, chunks.filter(needs_fallback).to_pylist()
        )
        return interleave_by_mask(
            needs_fallback, pa.array(fallback_words, latin_words.type), latin_words
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word or special token as a list of token ids."""
        special_indices = pc.index_in(words, pa.array(self._specials, words.type))
        data, lengths = pack_texts(words.filter(special_indices.is_null()))
        symbols = self._inner[data]
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_indices] = self._final[data[last_indices]]
        ids = self._merges.apply(symbols, lengths)
        special_ids = pa.array(zip(self._specials.values()), ids.type).take(
            special_indices.drop_null()
        )
        return interleave_by_mask(
            np.asarray(special_indices.is_valid()), special_ids, ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to space-separated tokens. Nulls are preserved; unknown ids raise."""
        tokens = self._tokens.take(ids.flatten())
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), " "
        )

    def _unusual_words(self, chunk: str) -> list[str]:
        words = []
        for part in self._special.split(chunk):
            if part in self._specials:
                words.append(part)
            else:
                normalised = self._unicode.normalizer.normalize_str(part)
                spans = self._unicode.pre_tokenizer.pre_tokenize_str(normalised)
                words += [normalised[start:end] for _, (start, end) in spans]
        return words


def _word_pattern(spec: dict) -> str:
    match spec:
        case {
            "normalizer": {"normalizers": normalisers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {"type": "BPE", "end_of_word_suffix": str(), "dropout": None},
            "decoder": None,
        } if (
            normalisers == _NORMALISERS
        ):
            return pattern
    raise ValueError(
        "only lower-casing byte-level BPE with word ends and no decoder is supported"
    )


def _byte_symbols() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]
