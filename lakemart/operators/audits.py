"""Data-quality audits over raw and cleaned tables.

Each audit is a small aggregate per table or column; results of several
tables are stacked with ``unionByName`` (never joined pairwise), so each
audit costs one scan per table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import coerce_timestamp


def timestamp_parse_failures(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Per column: recorded (non-NULL) values and those that do not parse.

    One aggregate pass over the table, then one row per column.
    """
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"{c}__non_null"))
        aggs.append(F.count(F.when(F.col(c).isNotNull() & coerce_timestamp(c).isNull(), 1))
                    .alias(f"{c}__unparsed"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__non_null").alias("non_null"),
                     F.col(f"{c}__unparsed").alias("unparsed")) for c in columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name",
        F.col("r.non_null").cast("long").alias("non_null"), F.col("r.unparsed").cast("long").alias("unparsed"))


def duplicate_audit(raw: Mapping[str, DataFrame],
                    recipes: Mapping[str, Callable[..., DataFrame]]) -> DataFrame:
    """Per raw table: rows, rows distinct over all columns, rows after silver cleaning.

    Each table is scanned once: repeated rows are counted and merged, then
    cleaned, and merged again where cleaning has made them equal.
    """
    count = F.count(F.lit(1))
    parts = []
    for name, table in raw.items():
        distinct = table.groupBy(*table.columns).agg(count.alias("_rows"))
        cleaned = recipes[name](distinct, drop_repeats=False)
        merged = cleaned.groupBy(*(c for c in cleaned.columns if c != "_rows")).agg(
            F.sum("_rows").alias("_rows"), count.alias("_distinct"))
        parts.append(merged.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("raw_rows"),
                                F.coalesce(F.sum("_distinct"), F.lit(0)).alias("distinct_rows"),
                                count.alias("silver_rows")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str,
                relation: str) -> DataFrame:
    """Child rows and those whose reference is NULL or matches no parent value.

    Child rows are counted per key first (a map-side partial aggregate), so a
    very frequent key collapses to one row before it meets the parent keys.
    """
    keys = child.groupBy(F.col(child_column).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_column).alias("key")).where(F.col("key").isNotNull()).distinct()
    matched = keys.join(parents.withColumn("found", F.lit(True)), "key", "left")
    return matched.agg(
        F.sum("rows").alias("child_rows"),
        F.sum(F.when(F.col("found").isNull(), F.col("rows")).otherwise(0)).alias("orphan_rows"),
    ).select(F.lit(relation).alias("relation"),
             F.coalesce(F.col("child_rows"), F.lit(0)).cast("long").alias("child_rows"),
             F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"))
