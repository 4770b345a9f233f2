"""Examples that a model is trained on, in parts of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 500_000


def in_even_parts(examples: DataFrame, *keys: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Deal many examples by ``keys`` into parts of about ``rows_per_part`` rows; few stay as they are.

    Tree learners hold the examples in memory, unpacked, and a task goes through a
    whole part in each round. Stored examples are packed so well that one file
    block would otherwise unpack to more than a gigabyte.
    """
    parts = -(-examples.count() // rows_per_part)
    return examples.repartition(parts, *keys) if parts > 1 else examples
