"""Extract the main text of web pages with a recurrent block labeller.

A bidirectional LSTM reads the tag-path and hashed-word vectors of a page's leaf blocks and labels
each in the context of all others. See Leonhardt, Anand and Khosla, "Boilerplate removal using a
neural sequence labeling model", 2020. Crawls are unlabelled, so the model is trained on weak labels
derived from a sample's markup. Some markup features are masked so that it also learns from context.
"""

from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    lit,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from aislewise.llm import bilstm
from aislewise.llm.batches import (
    Batches,
    lengths_to_offsets,
    slice_batches,
    to_utf8_bytes,
)
from aislewise.llm.html_blocks import parse_page
from aislewise.llm.html_layout import (
    NAMES,
    ROLES,
    WIDTH,
    WORDS,
    Layout,
    block_vectors,
    analyse_layout,
    weak_labels,
)
from aislewise.llm.learning import Adam, Parameters
from aislewise.rows import top_n_per_group

# A training example: one page's block vectors and their labels.
_Example = tuple[np.ndarray, np.ndarray]

_HIDDEN_SIZE = 16
_PAGES_PER_STEP = 16
_MARKUP_NAME = r"""<[a-zA-Z]+|\s(?:class|id|role)=["']?[a-zA-Z _-]+"""


@dataclass(frozen=True)
class TrainingConfig:
    """Labeller training settings: `steps` optimiser steps on a sample of at most `pages` pages.

    Pages are not truncated, since the article may appear anywhere. Memory usage scales with the
    total number of blocks.
    """

    pages: int = 400
    steps: int = 600


def fit_block_labeller(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Parameters:
    """Train the labeller on a sample of the `html` column of `pages`, stratified by layout."""
    rng = np.random.default_rng(0)
    parameters = bilstm.init_parameters(WIDTH, _HIDDEN_SIZE, rng)
    examples = sorted(
        _sample_training_examples(pages, config), key=lambda example: len(example[1])
    )
    optimiser = Adam(parameters, rate=0.02)
    for step in range(config.steps if examples else 0):
        # Adjacent examples have similar lengths, so the sequences in a batch finish together.
        start = rng.integers(len(examples))
        batch = [examples[(start + i) % len(examples)] for i in range(_PAGES_PER_STEP)]
        inputs = np.vstack([_augment_features(vectors, rng) for vectors, _ in batch])
        targets = [labels for _, labels in batch]
        offsets = lengths_to_offsets([len(labels) for labels in targets])
        gradients = bilstm.compute_gradients(
            parameters, inputs, offsets, np.concatenate(targets)
        )
        optimiser.step(gradients, pace=1 - step / config.steps)
    return parameters


def extract_main_text(pages: DataFrame, labeller: Parameters) -> DataFrame:
    """Return `page_id`, `url` and `text` for each row, with one main-text block per line.

    Null, empty and textless pages produce an empty string. Malformed markup is parsed on a
    best-effort basis, and long or deeply nested pages are parsed in full. Duplicate rows are kept,
    null ids and URLs pass through, and other columns are ignored. Empty input produces empty output.
    """
    return pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    ).mapInArrow(
        partial(_extract_batches, labeller), "page_id long, url string, text string"
    )


def _extract_batches(labeller: Parameters, batches: Batches) -> Batches:
    for pages in slice_batches(batches, "html", 2 << 20):
        layouts = _parse_layouts(pages["html"])
        offsets = lengths_to_offsets([len(layout.page.texts) for layout in layouts])
        is_main = (
            bilstm.logits(labeller, block_vectors(layouts), offsets) > 0
        ).tolist()
        texts = [
            "\n".join(compress(layout.page.texts, is_main[start:end]))
            for layout, (start, end) in zip(layouts, pairwise(offsets))
        ]
        yield pages.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )


def _parse_layouts(html: pa.Array) -> list[Layout]:
    return [
        analyse_layout(parse_page(page.decode(errors="replace")))
        for page in to_utf8_bytes(html)
    ]


def _sample_training_examples(
    pages: DataFrame, config: TrainingConfig
) -> list[_Example]:
    """Sample round-robin across layouts (sets of tag and class names) so rare ones are covered."""
    html = pages.select(
        col("html").cast("string"), xxhash64("html").alias("draw")
    ).dropna()
    markup_names = sort_array(
        array_distinct(regexp_extract_all("html", lit(_MARKUP_NAME), 0))
    )
    layouts = html.select("draw", xxhash64(markup_names).alias("layout")).distinct()
    sampled_hashes = (
        top_n_per_group(layouts, "layout", config.pages, "draw")
        .orderBy("place", "draw")
        .limit(config.pages)
    )
    labelled = (
        html.join(broadcast(sampled_hashes), "draw", "left_semi")
        .distinct()
        .mapInArrow(_label_batches, "draw long, vectors binary, labels binary")
    )
    return [
        (
            np.frombuffer(vectors, np.float32).reshape(-1, WIDTH),
            np.frombuffer(labels, bool),
        )
        for _, vectors, labels in sorted(labelled.collect())
        if labels
    ]


def _label_batches(batches: Batches) -> Batches:
    for pages in slice_batches(batches, "html"):
        layouts = _parse_layouts(pages["html"])
        yield pa.record_batch(
            {
                "draw": pages["draw"],
                "vectors": [block_vectors([layout]).tobytes() for layout in layouts],
                "labels": [
                    np.array(weak_labels(layout), bool).tobytes() for layout in layouts
                ],
            }
        )


def _augment_features(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a randomly augmented copy of a page's block vectors.

    May permute the name columns or zero the roles, and may also shuffle words between blocks.
    """
    vectors = vectors.copy()
    random_value = rng.random()
    if random_value < 0.3:
        vectors[:, NAMES] = rng.permutation(vectors[:, NAMES], axis=1)
    elif random_value < 0.4:
        vectors[:, ROLES] = 0
    if rng.random() < 0.5:
        vectors[:, WORDS] = rng.permutation(vectors[:, WORDS])
    return vectors
