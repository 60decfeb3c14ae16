"""Sums per key that grow by micro-batches.

Each micro-batch is summed by Spark and written to a folder of its own, ``batch_id=<n>``. Some folders take earlier ones in: batch 1
holds the sums of batches 0 and 1, batch 3 those of 0 to 3, batch 5 those of 4 and 5, batch 7 those of 0 to 7. So a
reader opens one folder per binary digit of the number of batches instead of all, and a key is rewritten as rarely. Which
batches a folder covers follows from its number alone, and no folder is read by the batch that writes it: a batch that is
repeated after a failure replaces its own folder by the same sums. Folders that were taken in stay until their owner removes them.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def first_covered(batch_id: int) -> int:
    """The first of the batches whose sums the folder of ``batch_id`` holds; it is the last."""
    return batch_id & (batch_id + 1)


def folders(log_dir: str, first: int, last: int) -> list[str]:
    """The folders that together cover the batches from ``first`` to ``last``; ``first`` must begin a folder's range."""
    found = []
    while last >= first:
        found.append(os.path.join(log_dir, f"batch_id={last}"))
        last = first_covered(last) - 1
    return found


def add_batch(rows: DataFrame, batch_id: int, log_dir: str, keys: list[str], schema: str) -> None:
    """Write the sums of the columns of ``schema`` that aren't ``keys`` for one micro-batch, with those of the batches it takes in."""
    spark = rows.sparkSession
    before = folders(log_dir, first_covered(batch_id), batch_id - 1)
    parts = [summed(rows, keys), *([spark.read.schema(schema).parquet(*before)] if before else [])]
    merged = summed(reduce(DataFrame.unionByName, parts), keys) if before else parts[0]
    merged.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch_id={batch_id}"))


def summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(f"`{c}`").alias(c) for c in rows.columns if c not in keys])


def current_sums(spark: SparkSession, log_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The sums over all batches written so far; no rows before the first."""
    last = last_batch(spark, log_dir)
    if last is None:
        return spark.createDataFrame([], schema)
    return summed(spark.read.schema(schema).parquet(*folders(log_dir, 0, last)), keys)


def last_batch(spark: SparkSession, log_dir: str) -> int | None:
    """The newest batch whose folder is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(log_dir, "batch_id=*", "_SUCCESS"))
    done = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in done or []), default=None)
