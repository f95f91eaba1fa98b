"""Optimiser barrier that blocks Catalyst predicate pushdown where it would hurt performance."""

from pyspark.sql import DataFrame


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator expression that blocks predicate pushdown.

    A pushed-down filter would re-evaluate the full cast expression of each column it references,
    or evaluate a path predicate once per line instead of once per file.
    """
    return df.selectExpr("inline(array(struct(*)))")
