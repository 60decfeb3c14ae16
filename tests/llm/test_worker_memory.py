"""What operators leave in a Python worker for the next one, and how much they hold at a time."""

import tracemalloc
import weakref

import numpy as np
import pandas as pd

from storelens.llm import simhash, toxicity
from storelens.llm.workers import worker_state


class Words(dict):
    """A word cache that can be watched."""


def test_fingerprints_drop_the_word_cache_of_an_earlier_operator():
    cache = weakref.ref(worker_state("words", Words))
    assert cache() is not None
    found = simhash.simhashes(pd.Series(["a b c d e", "A b c d e", None]), 4)
    assert cache() is None
    assert found[0] == found[1] != 0 and found[2] == 0


def test_training_drops_the_word_cache_of_an_earlier_operator():
    cache = weakref.ref(worker_state("words", Words))
    assert cache() is not None
    sample = pd.DataFrame({"id": ["1", "2"], "text": ["a kind word", None], "toxic": [0, 1]})
    (model,) = toxicity.train_in_worker([sample])
    assert cache() is None
    assert list(model.columns) == ["landmarks", "weights", "curve"]


def test_training_keeps_similarities_of_the_words_that_have_any():
    # Made-up texts: 120 words mark toxic ones, and 250,000 other words are like none of them.
    rng = np.random.default_rng(5)
    marks = ["".join(rng.choice(list("abcdefghijklm"), 9)) for _ in range(120)]
    others = ["".join(map(chr, row)) for row in rng.integers(ord("n"), ord("z") + 1, (250_000, 9))]
    texts = [" ".join(others[k::500]) for k in range(500)]
    texts = [f"{text} {' '.join(marks)}" if k < 50 else text for k, text in enumerate(texts)]
    tracemalloc.start()
    try:
        model = toxicity.train(texts, [1] * 50 + [0] * 450)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted(model.landmarks) == sorted(marks)
    assert peak < 120e6, peak


def test_worker_state_is_kept_while_its_key_is_asked_for():
    first = worker_state("words", Words)
    assert worker_state("words", Words) is first
    assert worker_state("other words", Words) is not first


def test_many_small_subtries_are_compared_in_bounded_memory():
    # 60,000 subtries of 8 fingerprints each: 3.8 million pairs.
    rng, n = np.random.default_rng(3), 60_000
    base = np.repeat(rng.integers(0, 1 << 63, n, dtype="u8") >> np.uint64(3) << np.uint64(3), 8)
    prints, groups = base + np.tile(np.arange(8, dtype="u8"), n), np.repeat(np.arange(n), 8)
    tracemalloc.start()
    try:
        child, root = simhash.trie_trees(prints, groups, np.zeros(len(prints), dtype="i8"), 4)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(child) == 7 * n and (groups[child] == groups[root]).all()
    assert peak < 120e6
