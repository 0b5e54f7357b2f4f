"""CLI entry points that run a corpus operator, a saved model or a pipeline on a data folder."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewise.llm import queries
from aislewise.llm.main_text import extract_main_text, fit_block_labeller
from aislewise.llm.model_files import get_model_kind, load_model, save_model
from aislewise.llm.quality_classifier import fit_quality, score_quality
from aislewise.llm.resumable import Stage, publish_stages
from aislewise.llm.tables import read_corpus_table
from aislewise.llm.toxicity import fit_toxicity, score_toxicity
from aislewise.session import build_session

_COMMANDS = {
    "filter-urls": queries.url_verdicts,
    "extract-text": queries.main_texts,
    "judge-quality": queries.quality_verdicts,
    "score-quality": queries.quality_scores,
    "score-toxicity": queries.toxicity_scores,
    "dedup-lines": queries.deduplicated_lines,
    "dedup-passages": queries.deduplicated_passages,
    "group-duplicates": queries.near_duplicates,
    "find-contamination": queries.benchmark_contamination,
    "count-tokens": queries.token_digests,
}

# Training function for each model kind. Each takes a callable that reads a table by name.
_TRAINERS = {
    "main-text": lambda read: fit_block_labeller(read("pages")),
    "quality": lambda read: fit_quality(
        read("documents"), read("labels").filter("quality = 1")
    ),
    "toxicity": lambda read: fit_toxicity(read("documents"), read("labels")),
}

# Input table and inference operator for each model kind.
_MODEL_APPLIERS = {
    "main-text": ("pages", extract_main_text),
    "quality": ("documents", score_quality),
    "toxicity": ("documents", score_toxicity),
}


def run_operator(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand that writes a Parquet result or a model file. Fails if the output exists."""
    parser = argparse.ArgumentParser(
        prog="python -m aislewise.llm",
        description="Apply a corpus operator to a data folder.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(action=action)
        _add_options(subparser)
        return subparser

    for name, query in _COMMANDS.items():
        add_command(name, partial(_write_result, query), inspect.getdoc(query))
    add_command("train", _train_model, _train_model.__doc__).add_argument(
        "kind", choices=_TRAINERS
    )
    add_command("apply", _apply_model, _apply_model.__doc__).add_argument(
        "model", help="file of the model"
    )
    options = parser.parse_args(argv)
    options.action(build_session(options.master), options)


def run_stages(stages: Sequence[Stage], argv: Sequence[str] | None = None) -> None:
    """Publish any unfinished stages, then print each stage's row count and output path."""
    names = [name for name, _ in stages]
    parser = argparse.ArgumentParser(
        description=f"Take documents through {', '.join(names)}. Run it again to resume."
    )
    _add_options(parser)
    options = parser.parse_args(argv)
    published = publish_stages(
        build_session(options.master), stages, options.data, options.output
    )
    for name in names:
        print(name, published.read(name).count(), *published.paths(name), sep="\t")


def _write_result(
    query: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    options: argparse.Namespace,
) -> None:
    query(spark, options.data).write.parquet(options.output)


def _train_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit a model on a data folder, and save it as a file."""
    model = _TRAINERS[options.kind](partial(read_corpus_table, spark, options.data))
    save_model(spark, model, options.output)


def _apply_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a saved model to a data folder, which needs no labels."""
    model = load_model(spark, options.model)
    table, operator = _MODEL_APPLIERS[get_model_kind(model)]
    operator(read_corpus_table(spark, options.data, table), model).write.parquet(
        options.output
    )


def _add_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of the corpus's Parquet tables"
    )
    parser.add_argument("--output", required=True, help="where to write the results")
    parser.add_argument("--master", help="Spark master, if spark-submit names none")
