"""Encode a corpus with byte-pair encoding (BPE), using a compiled lexicon of its frequent words.

Words are counted across the corpus. The most frequent are encoded once and compiled into a minimal
transducer, which every executor memory-maps. All other words go through the BPE merges on the fly,
so the lexicon affects only performance, never the token ids.
"""

import io
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, make_valid_utf8, octet_length

from aislewise.llm.batches import (
    Batches,
    interleave_by_mask,
    slice_batches,
    to_utf8_bytes,
)
from aislewise.llm.documents import text_or_empty
from aislewise.llm.transducer import Transducer, compile_transducer
from aislewise.llm.vocabulary import Vocabulary
from aislewise.sources.files import SharedPath
from aislewise.sources.scratch import Scratch, create_temp_location

# Each distinct word is looked up once per slice, so larger slices need fewer lookups overall.
_ENCODE_BATCH_BYTES = 8 << 20
_COUNT_BATCH_BYTES = 32 << 20

# Longer words are excluded from the lexicon to bound its size.
_MAX_LEXICON_WORD_LENGTH = 48

_BANDS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Lexicon:
    """A `vocabulary` and the name of the transducer `file` distributed to the executors."""

    vocabulary: Vocabulary
    file: str


def compile_lexicon(
    docs: DataFrame, tokenizer_file: str, max_words: int = 200_000
) -> Lexicon:
    """Compile up to `max_words` of the most frequent words and ship the lexicon to executors."""
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer_file)
    frequent_words = _frequent_words(docs, vocabulary, max_words)
    entries = dict(
        zip(to_utf8_bytes(frequent_words), vocabulary.merge(frequent_words).to_pylist())
    )
    buffer = io.BytesIO()
    np.save(buffer, compile_transducer(entries))
    filename = f"lexicon-{uuid4().hex}.npy"
    location = create_temp_location(spark, filename)
    SharedPath(spark, location).create([buffer.getvalue()])
    spark.sparkContext.addFile(location)
    return Lexicon(vocabulary, filename)


def encode(docs: DataFrame, lexicon: Lexicon, with_decoded: bool = False) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, plus the `decoded` text if requested.

    The ids match the `tokenizers` library without added special tokens, truncation or padding;
    special tokens that appear in the text map to their ids. Null and blank texts produce no ids,
    long texts are encoded in full, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are
    preserved, other columns are ignored, and empty input gives an empty result.
    """
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    texts = docs.select(col("doc_id").cast("long"), _valid_text())
    return texts.mapInArrow(partial(_encode_batches, lexicon, with_decoded), schema)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's `ids` to space-separated tokens, returning `doc_id` and `decoded`.

    Special tokens and end-of-word markers are preserved. Null ids decode to null, and unknown ids
    raise an error.
    """
    vocabulary = Vocabulary(tokenizer_file)
    rows = encoded.select(col("doc_id").cast("long"), "ids")
    return rows.mapInArrow(
        partial(_decode_batches, vocabulary), "doc_id long, decoded string"
    )


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int
) -> pa.Array:
    """Return the words in the highest frequency bands that together fit within `max_words`.

    Uses a histogram because a top-k would send `max_words` rows from every partition to one task.
    """
    band = floor(log2(F.sum("count")) * _BANDS_PER_DOUBLING).alias("band")
    with Scratch(docs.sparkSession) as scratch:
        word_bands = scratch.stage(
            docs.select(_valid_text())
            .mapInArrow(partial(_count_words, vocabulary), "word string, count long")
            .filter(octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
            .groupBy("word")
            .agg(band)
        )
        band_sizes = dict(
            sorted(word_bands.groupBy("band").count().collect(), reverse=True)
        )
        top_bands = [
            band_id
            for band_id, total in zip(band_sizes, accumulate(band_sizes.values()))
            if total <= max_words
        ]
        return (
            word_bands.filter(col("band").isin(top_bands))
            .toArrow()["word"]
            .combine_chunks()
        )


def _count_words(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for docs in slice_batches(batches, "text", _COUNT_BATCH_BYTES):
        chunks, counts = (
            pc.ascii_split_whitespace(docs["text"]).flatten().value_counts().flatten()
        )
        words = vocabulary.words(chunks)
        distinct_words = words.flatten().dictionary_encode()
        totals = np.bincount(
            distinct_words.indices, counts.take(words.value_parent_indices())
        )
        yield pa.record_batch(
            {"word": distinct_words.dictionary, "count": totals.astype(np.int64)}
        )


def _encode_batches(lexicon: Lexicon, with_decoded: bool, batches: Batches) -> Batches:
    vocabulary = lexicon.vocabulary
    transducer = Transducer.memory_map(SparkFiles.get(lexicon.file))
    for docs in slice_batches(batches, "text", _ENCODE_BATCH_BYTES):
        chunks = pc.ascii_split_whitespace(docs["text"])
        distinct_chunks = chunks.flatten().dictionary_encode()
        words = vocabulary.words(distinct_chunks.dictionary)
        distinct_words = words.flatten().dictionary_encode()

        in_lexicon, lexicon_ids = transducer.look_up(distinct_words.dictionary)
        merged_ids = vocabulary.merge(distinct_words.dictionary.filter(~in_lexicon))
        word_ids = interleave_by_mask(in_lexicon, lexicon_ids, merged_ids)

        chunk_ids = _concat_by_group(word_ids.take(distinct_words.indices), words)
        ids = _concat_by_group(chunk_ids.take(distinct_chunks.indices), chunks)
        decoded = {"decoded": vocabulary.decode(ids)} if with_decoded else {}
        yield pa.record_batch({"doc_id": docs["doc_id"], "ids": ids, **decoded})


def _concat_by_group(sublists: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate `sublists`, one per flattened element of `groups`, into one list per group."""
    return pa.ListArray.from_arrays(
        sublists.offsets.take(groups.offsets), sublists.values
    )


def _decode_batches(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "decoded": vocabulary.decode(batch["ids"])}
        )
