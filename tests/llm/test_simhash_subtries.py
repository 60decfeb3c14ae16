"""How fingerprints are dealt to subtries."""

import random

from storelens.llm import simhash
from storelens.llm.components import connected_components


def test_copies_of_a_fingerprint_do_not_grow_with_the_table(spark):
    rng = random.Random(5)
    for n in (10, 4000):
        prints = spark.createDataFrame([(rng.getrandbits(63),) for _ in range(n)], "fingerprint long")
        assert simhash.in_subtries(prints, 4).count() == 35 * n


def test_any_fingerprints_within_distance_share_a_subtrie():
    rng, masks = random.Random(6), [m % (1 << 64) for m in simhash.subtrie_masks(4)]
    for _ in range(2000):
        differ = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not differ & mask for mask in masks)


def test_groups_that_span_batches_are_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "ROWS", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rng, prints = random.Random(7), []
        for group in range(20):
            base = rng.getrandbits(63)
            prints += [(base ^ (1 << b),) for b in range(30)]
        found = connected_components(simhash.near_links(spark.createDataFrame(prints, "fingerprint long"), 4)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 600 and len({r.component for r in found}) == 20
