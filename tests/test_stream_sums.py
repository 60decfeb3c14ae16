"""Sums that grow by micro-batches."""

import os
import shutil

from storelens.streaming.sums import add_batch, current_sums, folders, last_batch

SCHEMA = "k STRING, n BIGINT"


def test_every_batch_is_covered_once():
    for last in range(200):
        opened = [int(f.partition("=")[2]) for f in folders("log", 0, last)]
        covered = [b for n in opened for b in range(n & (n + 1), n + 1)]
        assert sorted(covered) == list(range(last + 1))
        assert len(opened) <= (last + 1).bit_length()


def test_sums_after_each_batch_and_after_repeats(spark, tmp_path):
    log, total = str(tmp_path / "log"), {}
    assert current_sums(spark, log, ["k"], SCHEMA).collect() == [] and last_batch(spark, log) is None
    for batch in range(9):
        rows = [("a", batch), ("a", 1), (None, 2), (f"only {batch}", None)]
        for k, n in rows:
            total[k] = n if total.get(k) is None else total[k] + (n or 0)
        for _ in range(1 + batch % 2):  # every other batch is delivered again after a failure
            add_batch(spark.createDataFrame(rows, SCHEMA), batch, log, ["k"], SCHEMA)
        assert {r.k: r.n for r in current_sums(spark, log, ["k"], SCHEMA).collect()} == total


def test_an_unfinished_batch_is_not_read(spark, tmp_path):
    log = str(tmp_path / "log")
    for batch in range(2):
        add_batch(spark.createDataFrame([("a", 1)], SCHEMA), batch, log, ["k"], SCHEMA)
    shutil.copytree(os.path.join(log, "batch_id=1"), os.path.join(log, "batch_id=2"), ignore=shutil.ignore_patterns("*_SUCCESS*"))
    assert [tuple(r) for r in current_sums(spark, log, ["k"], SCHEMA).collect()] == [("a", 2)]


def test_an_empty_batch_changes_nothing(spark, tmp_path):
    log = str(tmp_path / "log")
    for batch, rows in enumerate([[("a", 1)], [], []]):
        add_batch(spark.createDataFrame(rows, SCHEMA), batch, log, ["k"], SCHEMA)
    assert [tuple(r) for r in current_sums(spark, log, ["k"], SCHEMA).collect()] == [("a", 1)]
