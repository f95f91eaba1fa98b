"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeward.session import create_report_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "blob_id block bucket cell count digest end host ids path rank row salt start tags total "
    "version"
).split()


def table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    df = create_report_df(spark, rows, schema).repartition(3)
    extra_columns = {
        name: lit("x") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(extra_columns)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    syllables = "an be cho dé en für ga hi jo ka li mo nu or pe ra su ti ul ve".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))
