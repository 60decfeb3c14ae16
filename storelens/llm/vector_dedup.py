"""Near-duplicate vectors by spherical caps: directions that two close vectors both lean towards.

A random product code has ``WORDS`` short vectors for either half of the dimensions, so it names WORDS * WORDS directions while a
vector meets only 2 * WORDS of them. List decoding finds all directions within a vector's cap: both halves are scored, one is sorted,
and for each word of the other the fitting ones are a prefix. ``CODES`` codes, each turned at random, make up for vectors that lie badly
for one of them. Vectors are compared where they share a direction, in double precision.

With 64 dimensions, two vectors with a cosine of just 0.98 share a direction in all but about one of 10,000 cases, closer ones more
often; a random pair does in one of a million. Larger ``words`` with a larger ``cap`` keep that up for more vectors.

Only vectors of one label and length are compared. Null labels, and vectors that are null, empty, zero or hold null or non-finite
numbers, link with nothing. Equal vectors are one until the end, so a thousand copies cost as much as one. Directions that the same
vectors share are compared once, and a pair that shares several counts at the first. Crowded directions are dealt out in lots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.components import connected_components, join_trees
from storelens.sources.tables import TableStore, read_table

CODES, WORDS, CAP = 6, 500, 0.46
#: Vectors of one direction that meet in a task.
LOT = 2048
#: Pairs that are compared at a time.
PAIRS = 1 << 16
COPY = ["_copy", "_copy_check"]


def unit(vectors):
    """Vectors of length 1; large and small numbers are scaled first, so that squares neither overflow nor vanish."""
    import numpy as np

    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def product_code(dimensions: int, number: int, words: int):
    """A rotation, and the words of either half as columns."""
    import numpy as np

    rng, half = np.random.default_rng([dimensions, number]), (dimensions + 1) // 2
    halves = [rng.normal(size=(n, words)) for n in (half, dimensions - half)]
    turn = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
    return turn, *(x / np.maximum(np.linalg.norm(x, axis=0), 1e-300) / np.sqrt(2) for x in halves)


def decode(vectors, code, cap: float):
    """(row, direction) for every direction whose cosine with a vector is ``cap`` or more."""
    import numpy as np

    turn, first, second = code
    turned, words = vectors @ turn, first.shape[1]
    first, second = turned[:, : len(first)] @ first, turned[:, len(first) :] @ second
    order = np.argsort(-second, axis=1)
    second = np.take_along_axis(second, order, axis=1)
    row, word = np.nonzero(first + second[:, :1] >= cap)
    # Scores lie between -1 and 1, so steps of 4 keep the rows apart in one sorted list.
    n = np.searchsorted((4.0 * np.arange(len(vectors))[:, None] - second).ravel(), 4.0 * row + first[row, word] - cap, side="right") - row * words
    k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    row, word = np.repeat(row, n), np.repeat(word, n)
    return row, word * words + order[row, k]


def directions(vectors: DataFrame, codes: int = CODES, words: int = WORDS, cap: float = CAP) -> DataFrame:
    """``node`` and ``directions``, an array of numbers, for each ``vector``."""

    def decoded(batches):
        import numpy as np
        import pandas as pd

        known = {}
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(rows), 1000):
                    some = rows.iloc[at : at + 1000]
                    x, row, found = unit(np.stack(some["vector"])), [], []
                    for number in range(codes):
                        if (size, number) not in known:
                            known[size, number] = product_code(size, number, words)
                        r, direction = decode(x, known[size, number], cap)
                        row.append(r)
                        found.append(direction + number * words**2)
                    row, found = np.concatenate(row), np.concatenate(found)
                    found = found[np.argsort(row, kind="stable")]
                    ends = np.cumsum(np.bincount(row, minlength=len(some)))
                    yield pd.DataFrame({"node": some["node"].to_numpy(), "directions": np.split(found, ends[:-1])})

    return vectors.select("node", "vector").mapInPandas(decoded, "node long, directions array<long>")


def whole_groups(batches, keys: list[str]):
    """Sorted batches, cut so that rows with equal keys come together."""
    import pandas as pd

    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if rows.empty:
            continue
        cut = int((rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy().argmax())
        if cut:
            yield rows.iloc[:cut]
        held = rows.iloc[cut:]
    if held is not None:
        yield held


def close_pairs(vectors, group, side, crossed, shared, bucket, cosine: float):
    """Positions (i, j) of close vectors in one group. Pairs that share an earlier bucket are left out, and, where a group is
    ``crossed``, pairs of one side. ``shared`` has the sorted buckets of each vector."""
    import numpy as np

    _, start, own = np.unique(group, return_index=True, return_inverse=True)
    ends = np.append(start[1:], len(group))[own]
    # Earlier buckets become bits, numbered within each group.
    sizes = [len(x) for x in shared]
    row, other = np.repeat(np.arange(len(group)), sizes), np.concatenate(shared)
    earlier = other < bucket[row]
    row, other = row[earlier], other[earlier]
    order = np.lexsort((other, own[row]))
    row, other = row[order], other[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (other[1:] != other[:-1]) | (own[row[1:]] != own[row[:-1]])
    number = np.cumsum(new)
    first = np.searchsorted(own[row], own[row])
    number -= number[first] if len(row) else 0
    bits = np.zeros((len(group), int(number.max(initial=0)) // 64 + 1), dtype="u8")
    np.bitwise_or.at(bits, (row, number // 64), np.uint64(1) << (number % 64).astype("u8"))

    partners = ends - np.arange(len(group)) - 1
    total = np.cumsum(partners)
    for low in range(0, int(total[-1]), PAIRS):
        pair = np.arange(low, min(low + PAIRS, int(total[-1])))
        i = np.searchsorted(total, pair, side="right")
        j = i + 1 + pair - (total[i] - partners[i])
        meant = ~crossed[i] | (side[i] != side[j])
        i, j = i[meant], j[meant]
        near = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= cosine
        i, j = i[near], j[near]
        once = ~(bits[i] & bits[j]).any(axis=1)
        yield i[once], j[once], i, j


def links(vectors: DataFrame, found: DataFrame, cosine: float) -> DataFrame:
    """For vectors (node, label, vector, n copies) and their directions: node, links (copies of other vectors within ``cosine``) and
    ``to``, a node that it is connected with. A node may have several rows."""
    store = TableStore(vectors.sparkSession)
    rows = found.join(vectors.select("node", "label", F.size("vector").alias("size")), "node")
    rows = store.write(rows.select("node", "label", "size", F.explode("directions").alias("direction")), "vector_directions")
    cap = ["label", "size", "direction"]
    marks = [F.bit_xor(F.xxhash64(F.lit(k), "node")).alias(f"mark{k}") for k in (1, 2)]
    caps = rows.groupBy(*cap).agg(F.count("*").alias("members"), *marks).filter("members > 1")
    # Directions with the same members are one bucket.
    caps = caps.groupBy("label", "size", "members", "mark1", "mark2").agg(F.min("direction").alias("direction"))
    caps = store.write(caps.select(*cap, "members", F.monotonically_increasing_id().alias("bucket")), "vector_buckets")
    members = store.write(rows.join(caps, cap).select("node", "bucket", F.ceil(F.col("members") / LOT).alias("lots")), "vector_members")
    shared = members.groupBy("node").agg(F.sort_array(F.collect_set("bucket")).alias("shared"))  # at most as many as directions
    shared = store.write(vectors.select("node", "vector", "n").join(shared, "node"), "vector_shared")
    lot = F.pmod(F.xxhash64("node"), "lots")
    # Lot i meets every lot j: itself once, the others as the lower or the higher of the two.
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1), lambda j: F.struct(
        F.least("lot", j).alias("low"), F.greatest("lot", j).alias("high"), (F.col("lot") > j).alias("side")))
    dealt = members.withColumn("lot", lot).select("node", "bucket", F.explode(meets).alias("m")).select("node", "bucket", "m.*").join(shared, "node")
    keys = ["bucket", "low", "high"]

    def compared(batches):
        import numpy as np
        import pandas as pd

        for rows in whole_groups(batches, keys):
            group = rows.groupby(keys, sort=False).ngroup().to_numpy()
            node, n, size = rows["node"].to_numpy(), rows["n"].to_numpy("i8"), rows["vector"].map(len).to_numpy()
            parent, counts = np.arange(len(rows)), np.zeros(len(rows), dtype="i8")
            crossed = (rows["low"] != rows["high"]).to_numpy()
            for k in np.unique(size):
                at = np.flatnonzero(size == k)
                some = [x.to_numpy()[at] for x in (rows["side"], rows["shared"], rows["bucket"])]
                x = unit(np.stack(rows["vector"].to_numpy()[at]))
                for i, j, a, b in close_pairs(x, group[at], some[0], crossed[at], some[1], some[2], cosine):
                    counts += np.bincount(at[i], n[at[j]], len(rows)).astype("i8") + np.bincount(at[j], n[at[i]], len(rows)).astype("i8")
                    join_trees(parent, at[a], at[b])
            linked = np.flatnonzero((counts > 0) | (parent != np.arange(len(rows))))
            yield pd.DataFrame({"node": node[linked], "links": counts[linked], "to": node[parent[linked]]})

    dealt = dealt.repartition(*keys).sortWithinPartitions(*keys, "node")  # so the first of connected ones is the smallest node
    return store.write(dealt.mapInPandas(compared, "node long, links long, to long"), "vector_links")


def near_vectors(
    table: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    codes: int = CODES, words: int = WORDS, cap: float = CAP,
) -> DataFrame:
    """The id, n_links, component_id and kept of every row.

    n_links counts other rows within ``cosine``; component_id is the smallest id that links reach; kept marks the row with that id.
    Rows with a null id take part and are not kept unless they link with nothing. Repeated rows link with each other.
    """
    store = TableStore(table.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = table.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"),
        F.when(F.col(label_col).isNotNull() & F.coalesce(sound, F.lit(False)), F.xxhash64(F.lit(1), label_col, vector)).alias(COPY[0]),
        F.xxhash64(F.lit(2), label_col, vector).alias(COPY[1]))
    marked = store.write(rows.select("id", *COPY), "vector_rows")
    first = rows.filter(F.col(COPY[0]).isNotNull()).groupBy(*COPY).agg(
        F.min("id").alias("first"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    first = store.write(first.withColumn("node", F.monotonically_increasing_id()), "vector_firsts")
    found = links(first, store.write(directions(first, codes, words, cap), "vector_caps"), cosine)
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = first.select("node", "first", "n", *COPY).join(counts, "node", "left").join(parts, "node", "left")
    named = store.write(named.withColumn("component", F.coalesce("component", "node")), "vector_names")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = store.write(named.join(smallest, "component").select(*COPY, (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"), "vector_components")
    n_links, component = F.coalesce("n_links", F.lit(0)).cast("long"), F.when(F.col("n_links") > 0, F.col("component_id")).otherwise(F.col("id"))
    out = marked.join(named, COPY, "left").select(F.col("id").alias(id_col), n_links.alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all ``embeddings`` of a label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
