"""Helpers that build small tables for the corpus tests. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from aislewise.sources.readers import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """row line words place removed counts signals stratum kept score label fingerprint
    bucket host path template verdict doc_order doc_hash draw ids spans token""".split()
)


def generate_text(n_words: int, seed: int) -> str:
    """Generate random pseudo-words, varied enough to avoid accidental duplicate passages."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra ti vo pe du ñé ßa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, duplicate rows and ids, Unicode and a very long text."""
    duplicate_text = generate_text(60, seed=901)
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\r\x0b\x0c "),
        (None, generate_text(40, seed=904)),
        (None, None),
        (905, duplicate_text),
        (905, duplicate_text),
        (906, generate_text(30, seed=906)),
        (906, generate_text(30, seed=907)),
        (-908, "ÀB Straße İstanbul ΟΔΟΣ 漢字 x y 😀 é \x00 <|endoftext|> and so on"),
        (909, "One"),
        (910, "\n".join(generate_text(400, seed=910 + line) for line in range(60))),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows) -> DataFrame:
    """Build a DataFrame from (id, text) rows, adding a null `lang` and `CONFLICTING_COLUMNS`."""
    df = create_small_df(spark, rows, "doc_id long, text string")
    return with_conflicting_columns(df.withColumn("lang", lit(None).cast("string")))


def tally(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
