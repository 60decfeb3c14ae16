"""Streams fed in several files, with a restart in between, must equal the batch reports."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq

from storelens.plans import click, ledger
from storelens.sources.tables import read_table
from storelens.streaming.balance_stream import current_balances, start_balance_stream
from storelens.streaming.funnel_stream import read_funnel, start_funnel_stream


def _split(src: str, dest: str, parts: int, order: str):
    """Write the table as ``parts`` files in a scrambled row order, so later files hold early rows."""
    os.makedirs(dest, exist_ok=True)
    table = duckdb.sql(f"SELECT * FROM read_parquet('{src}') ORDER BY {order}").fetch_arrow_table()
    step = -(-table.num_rows // parts)
    return [(os.path.join(dest, f"part-{i:03d}.parquet"), table.slice(i * step, step)) for i in range(parts)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_funnel_stream_equals_batch_after_restart(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="funnel-stream-")
    src = os.path.join(odd_dir, "web_events.parquet")
    files = _split(src, os.path.join(scratch, "in"), 4, "hash(visit_id || sequence_number)")
    catalogue = read_table(spark, odd_dir, "page_hierarchy")
    folder = os.path.join(scratch, "out")
    for path, table in files[:2]:
        pq.write_table(table, path)
    start_funnel_stream(spark, os.path.join(scratch, "in"), catalogue, folder, max_files_per_trigger=1).awaitTermination()
    # Restart from the saved checkpoint after more files arrived.
    for path, table in files[2:]:
        pq.write_table(table, path)
    start_funnel_stream(spark, os.path.join(scratch, "in"), catalogue, folder, max_files_per_trigger=1).awaitTermination()
    streamed = read_funnel(spark, folder, catalogue)
    batch = click.product_funnel(click.events(spark, odd_dir), catalogue)
    assert _rows(streamed) == _rows(batch)
    assert len(os.listdir(os.path.join(folder, "changes"))) >= 4


def test_balance_stream_equals_batch_after_restart(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="balance-stream-")
    src = os.path.join(odd_dir, "customer_transactions.parquet")
    files = _split(src, os.path.join(scratch, "in"), 4, "hash(customer_id + txn_amount)")
    folder = os.path.join(scratch, "out")
    for path, table in files[:2]:
        pq.write_table(table, path)
    start_balance_stream(spark, os.path.join(scratch, "in"), folder, max_files_per_trigger=1).awaitTermination()
    for path, table in files[2:]:
        pq.write_table(table, path)
    start_balance_stream(spark, os.path.join(scratch, "in"), folder, max_files_per_trigger=1).awaitTermination()
    streamed = current_balances(spark, os.path.join(folder, "balances"))
    batch = ledger.closing_balance(ledger.transactions(spark, odd_dir))
    assert _rows(streamed) == _rows(batch)


def test_streams_follow_their_table(spark, tmp_path):
    """Added files are read on; after a file was replaced or the folder rewritten, the stream starts afresh."""
    from storelens.plans import ledger
    from storelens.streaming.balance_stream import balance_stream_job

    schema = "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT"
    path = str(tmp_path / "customer_transactions.parquet")

    def write(rows, mode):
        table = spark.createDataFrame(rows, "customer_id BIGINT, d STRING, txn_type STRING, txn_amount INT")
        table.selectExpr("customer_id", "CAST(d AS DATE) AS txn_date", "txn_type", "txn_amount").coalesce(1).write.mode(mode).parquet(path)

    def same():
        batch = ledger.closing_balance(spark.read.schema(schema).parquet(path))
        return _rows(balance_stream_job(spark, str(tmp_path)).select(*batch.columns)) == _rows(batch)

    first = [(1, "2023-01-05", "deposit", 100), (2, "2023-02-01", "purchase", 30)]
    write(first, "overwrite")
    assert same()
    write([(1, "2023-03-01", "withdrawal", 20)], "append")
    assert same()
    write(first, "overwrite")
    assert same()
    write([(3, "2023-04-01", "deposit", 7)], "overwrite")
    assert same()
