"""Merkle manifest of a dataset: one digest for all rows, and a short proof that a row belongs to it.

Each group (a language, say) is a tree of its own whose leaves are its rows in order; every ``ARITY`` neighbours make their parent, up to
one subroot. The subroots make the root in the same way. A digest is the SHA-256 of the digests below it, as hexadecimal text.

Trees are logs. A builder takes an aligned segment of leaves and appends each node when it is complete, children before their parent.
So a node's position follows from the sizes of the subtrees before it, and a proof reads siblings by position without a
search. Segments' last nodes are the leaves of the next log, until one node remains; each log has a 4096th of the nodes of the one below.

Null groups come first, and so do null values of the order. Rows equal in it are ordered by their digests, so repeated rows get
neighbouring leaves. An empty table has no root and no rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.keys import ascii_lower
from storelens.sources.tables import TableStore, read_table

ARITY = 8
#: Levels that a builder completes, and the leaves below them.
LEVELS = 4
SEGMENT = ARITY**LEVELS
DIGEST = 64


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]))


def height(leaves: int) -> int:
    """Levels above the leaves of a segment; a tree of one segment ends where one node remains."""
    levels = 0
    while levels < LEVELS and ARITY**levels < leaves:
        levels += 1
    return levels


def append_nodes(leaves: list[str], levels: int) -> str:
    """A segment's log: all digests in the order of completion."""
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]
    log = []
    for k, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        for level in range(levels):
            if len(waiting[level]) < ARITY and k < len(leaves):
                break
            node = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level].clear()
            log.append(node)
            waiting[level + 1].append(node)
    return "".join(log)


def position(level: int, number: int, leaves: int, levels: int) -> int:
    """Where the log has a node: after its last leaf, which stands after all leaves and complete subtrees before it."""
    last = min((number + 1) * ARITY**level, leaves) - 1
    return last + sum(last // ARITY**k for k in range(1, levels + 1)) + level


def siblings(log: str, leaf: int, leaves: int, levels: int) -> list[str]:
    """Digests before and after the node above ``leaf`` in its run, for each level from the leaves up."""
    found = []
    for level in range(levels):
        own, nodes = leaf // ARITY**level, -(-leaves // ARITY**level)
        run = range(own - own % ARITY, min(own - own % ARITY + ARITY, nodes))
        digests = [log[DIGEST * at : DIGEST * (at + 1)] for at in (position(level, k, leaves, levels) for k in run)]
        found += ["".join(digests[: own % ARITY]), "".join(digests[own % ARITY + 1 :])]
    return found


def build_log(nodes: DataFrame, name: str) -> DataFrame:
    """A row per segment of ``nodes`` (tree, number, digest, total of the tree): tree, segment, total, leaves and log."""

    def build(key, rows):
        import pandas as pd

        leaves, total = rows.sort_values("number")["digest"].tolist(), int(rows["total"].iloc[0])
        return pd.DataFrame({"tree": [key[0]], "segment": [key[1]], "total": [total], "leaves": [len(leaves)], "log": [append_nodes(leaves, height(total))]})

    keyed = nodes.withColumn("segment", F.floor(F.col("number") / SEGMENT))
    built = keyed.groupBy("tree", "segment").applyInPandas(build, "tree long, segment long, total long, leaves long, log string")
    return TableStore(nodes.sparkSession).write(built, name)


def tops(log: DataFrame) -> DataFrame:
    """The last node of each segment, as a leaf of the next log."""
    return log.select("tree", F.col("segment").alias("number"), F.right("log", F.lit(DIGEST)).alias("digest"), F.ceil(F.col("total") / SEGMENT).alias("total"))


def with_paths(rows: DataFrame, log: DataFrame) -> DataFrame:
    """``rows`` (tree, number and others) with ``path``: all siblings up to the root. ``log`` has the path above each segment."""
    schema = T.StructType([*rows.schema.fields, T.StructField("path", T.ArrayType(T.StringType()))])

    def extract(rows, log):
        if log.empty or rows.empty:
            return rows.assign(path=None).iloc[:0]
        log = log.iloc[0]
        leaves, levels, above = int(log["leaves"]), height(int(log["total"])), list(log["above"])
        return rows.drop(columns="segment").assign(path=[siblings(log["log"], k % SEGMENT, leaves, levels) + above for k in rows["number"].tolist()])

    keyed = rows.withColumn("segment", F.floor(F.col("number") / SEGMENT))
    return keyed.groupBy("tree", "segment").cogroup(log.groupBy("tree", "segment")).applyInPandas(extract, schema)


def root_from(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    level = F.sequence(F.lit(0), F.floor(F.size(path) / 2).cast("int") - 1)
    climbed = F.aggregate(level, leaf, lambda node, k: digest(F.concat(F.get(path, 2 * k), node, F.get(path, 2 * k + 1))))
    return F.when(F.size(path) > 0, climbed).otherwise(leaf)


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (lang, leaf and others) with the tree's number, the leaf's number in it and the tree's total, in place of lang."""
    store = TableStore(leaves.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in ("lang", *order, "leaf")]
    ordered = store.write(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "merkle_leaves")
    part = F.shiftright("place", 33)  # Spark's number of the task
    parts = ordered.groupBy("lang", part.alias("part")).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    parts = store.write(parts, "merkle_parts")
    trees = parts.groupBy("lang").agg(F.sum("n").alias("total"))  # a row per group from here on
    trees = trees.withColumn("tree", F.row_number().over(Window.orderBy(F.col("lang").asc_nulls_first())).cast("long") - 1)
    before = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
    parts = parts.select(F.col("lang").alias("_lang"), "part", "shift").join(trees, F.col("_lang").eqNullSafe(F.col("lang"))).drop("lang")
    joined = ordered.withColumn("part", part).join(parts.withColumnRenamed("part", "_part"), (F.col("part") == F.col("_part")) & F.col("lang").eqNullSafe(F.col("_lang")))
    return joined.withColumn("number", F.col("place") + F.col("shift")).drop("lang", "_lang", "part", "_part", "shift", "place")


def manifest(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (lang, leaf, the columns of ``order`` and others) with subroot, root and path, without lang.

    ``path`` holds, for each level, the joined digests before and after the row's own. Every digest from the logs is stored once.
    """
    store = TableStore(leaves.sparkSession)
    rows = store.write(numbered(leaves, order), "merkle_numbered")
    logs = [build_log(rows.select("tree", "number", F.col("leaf").alias("digest"), "total"), "merkle_log")]
    while not logs[-1].filter(F.col("total") > SEGMENT).isEmpty():
        logs.append(build_log(tops(logs[-1]), "merkle_log"))
    subroots = tops(logs[-1]).select("tree", F.col("digest").alias("subroot"))
    trees = subroots.count()
    joined = tops(logs[-1]).select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("number"), "digest", F.lit(trees).cast("long").alias("total"))
    among = [build_log(joined, "merkle_log")]
    while not among[-1].filter(F.col("total") > SEGMENT).isEmpty():
        among.append(build_log(tops(among[-1]), "merkle_log"))
    root = among[-1].select(F.right("log", F.lit(DIGEST)).alias("root")).first()

    above = among.pop().withColumn("above", F.array().cast("array<string>"))
    while among:
        log = among.pop()
        above = with_paths(log.withColumn("number", F.col("segment")).drop("segment"), above)
        above = store.write(above.withColumnsRenamed({"number": "segment", "path": "above"}), "merkle_paths")
    # The last log of the trees has a segment for each, whose number among the trees is the tree's.
    log = logs.pop().select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("number"), "total", "leaves", "log")
    above = with_paths(log, above).select(F.col("number").alias("tree"), F.lit(0).cast("long").alias("segment"), "total", "leaves", "log", F.col("path").alias("above"))
    above = store.write(above, "merkle_paths")
    while logs:
        log = logs.pop()
        above = with_paths(log.withColumn("number", F.col("segment")).drop("segment"), above)
        above = store.write(above.withColumnsRenamed({"number": "segment", "path": "above"}), "merkle_paths")
    return with_paths(rows, above).join(subroots, "tree").withColumn("root", F.lit(root and root["root"])).drop("tree", "number", "total")


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every row of ``documents`` against the root, after the text of every third or so was put in small letters."""
    docs = read_table(spark, data_dir, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = row_digest(*others, F.col("text"))
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, row_digest(*others, ascii_lower(F.col("text")))).alias("changed"))
    proved = manifest(TableStore(spark).write(rows, "merkle_rows"), ["doc_id"])
    folded = root_from(F.coalesce("changed", "leaf"), F.col("path"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", digest(F.array_join("path", "")).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
