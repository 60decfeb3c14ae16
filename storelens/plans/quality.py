"""Data-quality profile of the raw business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.quality import profile_many
from storelens.sources.schemas import RAW_TABLES, SCHEMAS
from storelens.sources.tables import read_table


def raw_table_profile(spark: SparkSession, data_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Rows, NULLs and distinct values per column, and duplicate rows per table, for every raw table."""
    return profile_many({t: read_table(spark, data_dir, t) for t in tables})


def _columns(table: str) -> list[str]:
    return [field.strip().split(" ")[0] for field in SCHEMAS[table].split(",")]


def _profile_sql(table: str) -> str:
    cols = _columns(table)
    parts = []
    for c in cols:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count(\"{c}\") AS BIGINT) AS nulls, "
            f"CAST(count(DISTINCT CAST(\"{c}\" AS VARCHAR)) AS BIGINT) AS distinct_values, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS duplicate_rows "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


# One SELECT per column of every raw table, stacked.
RAW_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in RAW_TABLES)
