"""Keep the click product funnel up to date while events arrive.

A visit's add counts as purchased or abandoned by the visit's whole history, so a late purchase can change earlier adds. The
stream therefore stores what can be added up: adds and purchases per visit and page, and views per page. Each
micro-batch is summed that way and joins the stored sums; the funnel is judged from them when it is read, by the same code as the
batch report. Views, most of the events, take one row per page.

There is no watermark: every delivered row counts, however late. The checkpoint folder records which files were read, and a
repeated micro-batch replaces its own sums, so a restart resumes where the last finished batch ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans.click import ADD, PURCHASE, VIEW, funnel_of_counts
from storelens.sources.tables import TableStore, read_table, table_path
from storelens.streaming.sources import state_folder, stream_table
from storelens.streaming.sums import add_batch, current_sums

#: ``step`` tells adds and purchases, kept by visit, from all other events, whose visit is null.
KEYS = ["step", "visit_id", "page_id"]
SCHEMA = "step BOOLEAN, visit_id STRING, page_id INT, views BIGINT, adds BIGINT, converts BIGINT"


def read_funnel(spark: SparkSession, folder: str, catalogue: DataFrame) -> DataFrame:
    """The funnel table maintained by the stream under ``folder``."""
    counts = current_sums(spark, os.path.join(folder, "changes"), KEYS, SCHEMA)
    return funnel_of_counts(counts.select("page_id", "views"), counts.filter("step"), catalogue)


def start_funnel_stream(
    spark: SparkSession,
    events_path: str,
    catalogue: DataFrame,
    folder: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream; returns the ``StreamingQuery``. Output goes under ``folder``.

    Every visit's counts are kept, so a row counts however late it arrives.
    """
    events = stream_table(spark, events_path, "web_events", max_files_per_trigger)
    t = F.col("event_type")
    step = F.coalesce(t.isin(ADD, PURCHASE), F.lit(False))
    known = events.join(catalogue.select("page_id"), "page_id").select(
        step.alias("step"), F.when(step, F.col("visit_id")).alias("visit_id"), "page_id",
        *[F.when(t == kind, F.lit(1).cast("bigint")).alias(name) for name, kind in (("views", VIEW), ("adds", ADD), ("converts", PURCHASE))])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, batch_id, os.path.join(folder, "changes"), KEYS, SCHEMA)

    writer = known.writeStream.foreachBatch(write_batch).option("checkpointLocation", os.path.join(folder, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def funnel_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``web_events`` from ``data_dir`` into the funnel table and return the table."""
    events_path = table_path(data_dir, "web_events")
    folder = state_folder(spark, TableStore(spark).path("click_funnel_stream"), events_path)
    catalogue = read_table(spark, data_dir, "page_hierarchy")
    query = start_funnel_stream(spark, events_path, catalogue, folder)
    query.awaitTermination()
    return read_funnel(spark, folder, catalogue)
