"""Test BPE encoding and decoding against `tokenizers`, and transducer lookups against a dict."""

import random
from collections import Counter
from itertools import compress, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aislewise.llm.bpe import compile_lexicon, decode, encode
from aislewise.llm.tables import tokenizer_file
from aislewise.llm.transducer import Transducer, compile_transducer
from aislewise.llm.vocabulary import Vocabulary
from aislewise.sources.readers import create_small_df
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    tally,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def test_memory_mapped_transducer_matches_lexicon_exactly(tmp_path):
    rng = random.Random(1)
    words = list(
        {bytes(rng.choices(b"ab\0\xc3", k=rng.randint(1, 7))) for _ in range(3000)}
    )
    lexicon = {word: rng.choices(range(3), k=rng.randint(1, 4)) for word in words[::2]}
    np.save(tmp_path / "lexicon.npy", compile_transducer(lexicon))
    found_mask, ids = Transducer.memory_map(str(tmp_path / "lexicon.npy")).look_up(
        pa.array(words)
    )
    assert (
        dict(zip(compress(words, found_mask), ids.to_pylist(), strict=True)) == lexicon
    )


def test_transducer_shares_suffix_states():
    lexicon = {
        b"walking": [1, 9],
        b"talking": [2, 9],
        b"walked": [1, 8],
        b"talked": [2, 8],
    }
    # One start state, four for the stem, two inside "ing", one inside "ed", and two final states.
    assert Transducer(compile_transducer(lexicon)).states == 10


def test_normalisation_and_splitting_match_reference_tokenizer(library):
    vocabulary = Vocabulary(tokenizer_file())
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 17),
        *range(0xE000, 0x110000, 257),
    ]
    characters = [c for c in map(chr, code_points) if c not in " \t\n\r\x0b\x0c"]
    chunks = [f"A{c}'S{c}{c}1{c}.{last}{c}" for c in characters for last in "Σe"]
    words = vocabulary.words(pa.array(chunks))
    word_ids = iter(vocabulary.merge(words.flatten()).to_pylist())
    for chunk, count in zip(chunks, words.value_lengths().to_pylist()):
        ids = [token for word in islice(word_ids, count) for token in word]
        assert ids == library.encode(chunk, add_special_tokens=False).ids, ascii(chunk)


@pytest.mark.parametrize("lexicon_words", [0, 300])
def test_encode_and_decode_match_reference_tokenizer(spark, library, lexicon_words):
    rows = [
        (1, "It's 3.14, WE'LL see... <|startoftext|>a<|endoftext|><|ENDOFTEXT|> ́x"),
        (2, generate_text(3000, seed=2).replace(" ", "")),
        (3, "a" * 5001 + " \x1c\x85 　 " + "!" * 777),
        *make_edge_case_documents(),
    ]
    docs_df = make_documents_df(spark, rows)
    lexicon = compile_lexicon(docs_df, tokenizer_file(), lexicon_words)
    encoded_df = encode(docs_df, lexicon, with_decoded=True)
    expected_ids = [
        (n, library.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    ]
    expected = [
        (n, (*ids,), library.decode(ids, skip_special_tokens=False))
        for n, ids in expected_ids
    ]
    assert Counter(
        (n, (*ids,), text) for n, ids, text in encoded_df.collect()
    ) == Counter(expected)
    assert tally(decode(encoded_df, tokenizer_file())) == Counter(
        (n, text) for n, _, text in expected
    )


def test_null_ids_decode_to_null(spark):
    df = create_small_df(
        spark, [(1, None), (2, []), (3, [49407])], "doc_id long, ids array<int>"
    )
    assert set(tally(decode(df, tokenizer_file()))) == {
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
    }


def test_rejects_unsupported_tokenizer():
    unsupported_path = Path(tokenizer_file()).with_name("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(str(unsupported_path))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_no_token_ids(spark, rows):
    docs_df = make_documents_df(spark, rows)
    encoded_df = encode(docs_df, compile_lexicon(docs_df, tokenizer_file()))
    assert sorted(map(tuple, encoded_df.collect())) == [
        (doc_id, []) for doc_id, _ in rows
    ]
