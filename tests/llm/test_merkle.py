"""Roots and proofs against a plain Merkle tree that is built in one piece."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from storelens.llm import merkle


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def tree(nodes):
    """Root, and per leaf the digests before and after its own on every level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            run = own[k] // 8 * 8
            path += ["".join(nodes[run : own[k]]), "".join(nodes[own[k] + 1 : run + 8])]
            own[k] //= 8
        nodes = [joined(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("segment_levels", [1, 2, 4])
def test_paths_equal_those_of_a_plain_tree(spark, monkeypatch, segment_levels):
    monkeypatch.setattr(merkle, "LEVELS", segment_levels)  # so that small trees have several logs
    monkeypatch.setattr(merkle, "SEGMENT", 8**segment_levels)
    rng, rows = random.Random(4), []
    for lang, n in ((None, 1), ("de", 8), ("en", 150), ("fr", 65), ("é", 9), *((f"x{k}", 1) for k in range(6))):
        rows += [(k, lang, joined(str((lang, k)))) for k in rng.sample(range(1000), n)]
    rng.shuffle(rows)
    found = merkle.manifest(spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(5), ["doc_id"])
    found = {r.leaf: r for r in found.withColumn("back", merkle.root_from(F.col("leaf"), F.col("path"))).collect()}
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted(r for r in rows if r[1] == lang) for lang in langs}
    subroots = {lang: tree([r[2] for r in some]) for lang, some in trees.items()}
    root, above = tree([subroots[lang][0] for lang in langs])
    assert len(found) == len(rows)
    for lang, last in zip(langs, above):
        for row, path in zip(trees[lang], subroots[lang][1]):
            got = found[row[2]]
            assert (got.subroot, got.root, got.back, got.path) == (subroots[lang][0], root, root, path + last)


def test_odd_rows(spark, tmp_path):
    rows = [(None, None, None, None, None), (1, "a", "en", 3, "Abé"), (1, "a", "en", 3, "Abé"), (3, None, "en", None, ""), (12, "s", "fr", 1, "Word " * 50_000)]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    for name, some in (("full", rows), ("none", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(some, schema).write.parquet(f"{folder}/documents.parquet")
        found = merkle.manifest_job(spark, folder).collect()
        assert len(found) == len(some)
        for r in found:
            values = next(x for x in rows if x[0] == r.doc_id)
            text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
            assert r.leaf == joined(text)
            changed = r.doc_id == 12  # the only one whose checksum 3 divides
            assert r.verified == (not changed or values[4] == values[4].lower())
