"""Reading, writing and editing tables.

Tables are parquet files or folders named ``<name>.parquet`` under a data folder given by the
caller. Edits that a SQL script would run in place (``UPDATE``, ``DELETE``, ``ALTER ... TYPE``)
are projections and filters here, so they stay in the lazy plan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources.schemas import SCHEMAS

OUTPUT_DIR_KEY = "storelens.output.dir"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a table, with its declared schema when it has one.

    Only the columns and filters the caller uses reach the parquet reader (Catalyst prunes the
    rest), so reading the whole schema here costs nothing.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def values(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """A small literal table with a declared schema (lookups such as plan names)."""
    return spark.createDataFrame([tuple(r) for r in rows], ddl)


def update_where(df: DataFrame, col: str, value: Column, where: Column | None = None) -> DataFrame:
    """Rewrite ``col`` to ``value`` on rows where ``where`` is true (all rows when it is None)."""
    if where is None:
        return df.withColumn(col, value)
    return df.withColumn(col, F.when(F.coalesce(where, F.lit(False)), value).otherwise(F.col(col)))


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Drop rows where ``where`` is true; a NULL predicate keeps the row, as SQL ``DELETE`` does."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def retype(df: DataFrame, col: str, dtype: str | T.DataType) -> DataFrame:
    """Change a column's type; values that do not convert become NULL."""
    return df.withColumn(col, F.col(col).try_cast(dtype))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result for later SQL in this session, replacing an earlier view of that name."""
    df.createOrReplaceTempView(name)
    return df


class TableStore:
    """Where derived tables are written: a folder that every executor and the driver can reach.

    The folder is the session setting ``storelens.output.dir``, or else a ``tables`` folder under the
    checkpoint directory (``spark.checkpoint.dir``, or the one set on the context). A session that names
    neither gets an error, because a machine-local default would lose data on a cluster.

    Every write goes to a new version folder of the table, so results of earlier writes stay readable,
    and a failed or repeated job never leaves a half-written table behind. The table's name then stands for
    the newest version in this session.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or self.default_root(spark)

    @staticmethod
    def default_root(spark: SparkSession) -> str:
        configured = spark.conf.get(OUTPUT_DIR_KEY, None)
        if configured:
            return configured
        # The configured folder is stable across sessions (the context's own checkpoint folder gets
        # a fresh subfolder per session), so streams and tables written under it survive restarts.
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint:
            try:
                checkpoint = spark.sparkContext.getCheckpointDir()
            except Exception:
                # Sessions without a local SparkContext (Spark Connect) expose only the setting.
                checkpoint = None
        if not checkpoint:
            raise ValueError(
                f"Derived tables need a folder that all executors share: set {OUTPUT_DIR_KEY} or spark.checkpoint.dir."
            )
        return os.path.join(checkpoint.rstrip("/"), "tables")

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def new_folder(self, name: str) -> str:
        """A path below table ``name`` that no earlier write has used."""
        return os.path.join(self.path(name), f"v-{uuid.uuid4().hex}")

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Iterable[str] = (),
        sort_within: Iterable[str] = (),
    ) -> DataFrame:
        """Write ``df`` as the newest version of table ``name`` and return the stored rows.

        With ``partition_by``, every task writes its own rows into the partition folders; rows are
        sorted by the partition columns within each task so a task keeps one file open at a time.
        Nothing is shuffled by the partition value, which would put a whole partition (a year, say)
        into a single task.
        """
        partition_by, sort_within = list(partition_by), list(sort_within)
        out = df
        if partition_by or sort_within:
            out = out.sortWithinPartitions(*partition_by, *sort_within)
        writer = out.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        folder = self.new_folder(name)
        writer.parquet(folder)
        stored = self.spark.read.schema(df.schema).parquet(folder).select(*[F.col(f"`{c}`") for c in df.columns])
        return register_view(stored, name)

    def declare(self, name: str, schema: str) -> DataFrame:
        """Write table ``name`` without rows, typed by ``schema`` (``"id INT, name STRING"``)."""
        return self.write(self.spark.createDataFrame([], schema), name)

    def read(self, name: str) -> DataFrame:
        """The newest version that this session wrote of table ``name``."""
        return self.spark.table(name)
