"""Maintain monthly closing balances per customer while transactions arrive.

A late transaction changes its month's net and every later closing balance of that customer. Nets can be added up, so the
stream stores them alone: each micro-batch is summed per customer and month and joins the stored sums. Balances are their
running total, taken when the table is read, over at most one row per customer and month.

No watermark is set, so no transaction is dropped for being late. The checkpoint folder records which files were read, and a
repeated micro-batch replaces its own sums, so a restart neither loses nor double counts a row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import to_month
from storelens.operators.periods import running_total
from storelens.sources.tables import TableStore, table_path
from storelens.streaming.sources import state_folder, stream_table
from storelens.streaming.sums import add_batch, current_sums

KEYS = ["customer_id", "month"]
SCHEMA = "customer_id BIGINT, month DATE, net BIGINT"


def current_balances(spark: SparkSession, log_dir: str) -> DataFrame:
    """The balance table: net and closing balance of every customer and active month."""
    return running_total(current_sums(spark, log_dir, KEYS, SCHEMA), "customer_id")


def start_balance_stream(
    spark: SparkSession,
    transactions_path: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    deposit: str = "deposit",
):
    """Start the stream; returns the ``StreamingQuery``. Output goes under ``folder``."""
    txns = stream_table(spark, transactions_path, "customer_transactions", max_files_per_trigger)
    amount = F.coalesce(F.col("txn_amount").cast("bigint"), F.lit(0).cast("bigint"))
    signed = F.when(F.col("txn_type") == deposit, amount).otherwise(-amount)
    nets = txns.select("customer_id", to_month("txn_date").alias("month"), signed.alias("net"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, batch_id, os.path.join(folder, "balances"), KEYS, SCHEMA)

    writer = nets.writeStream.foreachBatch(write_batch).option("checkpointLocation", os.path.join(folder, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def balance_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``customer_transactions`` from ``data_dir`` into the balance table and return it."""
    path = table_path(data_dir, "customer_transactions")
    folder = state_folder(spark, TableStore(spark).path("ledger_balance_stream"), path)
    query = start_balance_stream(spark, path, folder)
    query.awaitTermination()
    return current_balances(spark, os.path.join(folder, "balances"))
