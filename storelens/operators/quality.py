"""Data-quality operators: orphan keys and column profiles."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Distinct non-NULL ``left_key`` values with no equal ``right_key`` value on the right.

    Both sides are reduced to distinct keys before the anti-join, so the shuffle carries one row
    per key rather than every fact row.
    """
    right_key = right_key or left_key
    lk = left.select(F.col(left_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    rk = right.select(F.col(right_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return lk.join(rk, "_k", "left_anti").withColumnRenamed("_k", left_key)


def profile_many(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, distinct non-NULL values, and the table's duplicate rows.

    All tables are unpivoted into one stream of ``(table, column, value)`` triples (values as text,
    compared exactly, NULLs kept) and counted per triple by one shuffle with map-side combining, so
    a column dominated by one value is reduced before the shuffle; a second aggregation per column
    gives rows, NULLs and distinct values. Whole rows are compared by their typed columns, table by table.
    """
    pairs, rows = [], []
    for name, df in tables.items():
        cols = df.columns
        triples = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols]
        )
        pairs.append(df.select(F.lit(name).alias("table_name"), F.explode(triples).alias("_p")))
        rows.append(df.distinct().agg(F.count("*").alias("_distinct_rows")).withColumn("table_name", F.lit(name)))
    all_pairs = reduce(DataFrame.unionByName, pairs).select("table_name", "_p.column_name", "_p.v")
    per_value = all_pairs.groupBy("table_name", "column_name", "v").agg(F.count("*").alias("n"))
    per_column = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("v").alias("distinct_values"),
    )
    distinct_rows = reduce(DataFrame.unionByName, rows)
    return per_column.join(distinct_rows, "table_name").select(
        "table_name",
        "column_name",
        "rows",
        "nulls",
        "distinct_values",
        (F.col("rows") - F.col("_distinct_rows")).alias("duplicate_rows"),
    )


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """:func:`profile_many` for a single table."""
    return profile_many({table_name: df})
