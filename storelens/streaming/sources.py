"""File-stream sources for the raw tables."""

from __future__ import annotations

import hashlib
import itertools
import os
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.schemas import SCHEMAS

# Bumped whenever a stream's state layout changes, so a new layout never resumes an old checkpoint.
STATE_VERSION = 3


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table stored at ``path`` (a folder of parquet files, or a single parquet file).

    Files are taken in arrival order, ``max_files_per_trigger`` per micro-batch when given. A
    single file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def state_folder(spark: SparkSession, root: str, source: str) -> str:
    """The folder with the state of the stream that reads ``source``, or a new one if that state no longer holds.

    State holds while every file that the stream has read is still there, unchanged; files that came since are read next. After
    a file was replaced, rewritten or removed, the stream starts afresh beside the old folder, whose results stay readable.
    """
    table = spark._jvm.org.apache.hadoop.fs.Path(source)
    fs = table.getFileSystem(spark._jsc.hadoopConfiguration())
    present, files = {}, fs.listFiles(table, True)
    while files.hasNext():
        file = files.next()
        present[file.getPath().toUri().getPath()] = file.getModificationTime()

    key = hashlib.sha1(fs.makeQualified(table).toString().encode()).hexdigest()[:16]
    for generation in itertools.count():
        folder = os.path.join(root, f"v{STATE_VERSION}-{key}-{generation}")
        if all(present.get(path) == changed for path, changed in files_read(spark, folder)):
            return folder


def files_read(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Path and modification time of each file in the source log of the stream's checkpoint; none before its first run."""
    log = os.path.join(folder, "checkpoint", "sources", "0")
    path = spark._jvm.org.apache.hadoop.fs.Path(log)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return []
    entries = spark.read.text(log).select(F.from_json("value", "path string, timestamp long").alias("f")).filter("f.path is not null")
    return [(unquote(urlparse(r.path).path), r.timestamp) for r in entries.select("f.*").distinct().collect()]
