"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints are joined with themselves by walking a binary trie in pairs of nodes. A pair starts at the root, goes on
to the pairs of children, counts a bit whenever the two paths part, and is dropped as soon as the count exceeds the
allowed distance. Only distinct fingerprints are joined, so a thousand exact copies cost as much as one.

For Spark the trie is cut into subtries. Of d + 3 blocks of bits, two fingerprints within distance d agree on at least three, so
each fingerprint goes to one subtrie per set of three blocks: the fingerprints with the same bits there. For distance 4 these are 35
copies, however many fingerprints there are, and some 27 common bits keep subtries small. Subtries that many alike
fingerprints share nevertheless are dealt out in lots, and every pair of lots meets on its own. A task
reports the trees that connect its fingerprints and not all links, and connected components join the trees.
"""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.components import connected_components, join_trees
from storelens.llm.keys import ROW_KEY, row_key
from storelens.llm.workers import forget_worker_state
from storelens.sources.tables import TableStore, read_table

#: Blocks of bits that the fingerprints of a subtrie have in common.
COMMON = 3
#: Fingerprints of one subtrie that are compared at a time, and rows that a task holds before it compares them.
LOT = 2048
ROWS = 1 << 18
#: Pairs of nodes, and of fingerprints, that are held in memory at a time.
PAIRS = 1 << 18


def simhashes(texts, shingle: int):
    """The SimHash of each text in a series, as a signed number."""
    forget_worker_state()

    def hashed(text: str | None) -> int:
        import numpy as np
        from xxhash import xxh64_intdigest

        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return 0
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        last = max(0, len(words) - shingle)
        spans = zip(starts[: last + 1].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
        counts, n = np.zeros(64, dtype="i8"), last + 1
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), dtype=">u8", count=n)
        for at in range(0, n, 1 << 16):
            part = hashes[at : at + (1 << 16)]
            counts += np.unpackbits(part.view("u1")).reshape(-1, 64).sum(axis=0, dtype="i8")
        return int(np.packbits(2 * counts > n).view(">i8")[0])

    return texts.map(hashed, na_action=None)


def fingerprints(docs: DataFrame, shingle: int = 4, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with its 64-bit SimHash in ``fingerprint``.

    Words are what stands between ASCII blanks, with A-Z in lower case. Each run of ``shingle`` words is hashed by
    XXH64 (seed 42), and a bit is set if it is set in over half the hashes. Shorter texts are one run; null texts and texts
    without words get fingerprint 0.
    """

    @F.pandas_udf("long")
    def simhash(texts):
        return simhashes(texts, shingle)

    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    return docs.select(*others, simhash(F.col(text_col)).alias("fingerprint"))


def trie_trees(prints, groups, lots, distance: int):
    """Links (a, b) between positions of fingerprints within ``distance``, enough to connect all that are linked.

    ``prints`` is sorted within each run of equal ``groups``; a run is one subtrie. ``lots`` has 0 or 1: where a run holds both,
    only pairs of unlike lots are compared, as others meet elsewhere.
    """
    import numpy as np

    parent = np.arange(len(prints))

    edges = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
    low, high = edges[:-1], edges[1:]
    cross = np.maximum.reduceat(lots, low) != np.minimum.reduceat(lots, low) if len(low) else low
    # Node pairs: two ranges of positions, the bit below the nodes, and the bits that differ above it.
    work = [(low, high, low, high, np.zeros(len(low), dtype="i8"), 63, cross)]
    while work:
        a0, a1, b0, b1, errors, bit, cross = work.pop()
        if len(a0) > PAIRS:
            half = len(a0) // 2
            work += [(*(x[part] for x in (a0, a1, b0, b1, errors)), bit, cross[part]) for part in (slice(half), slice(half, None))]
            continue
        # Small pairs of nodes are compared leaf by leaf: their paths below are single branches.
        small = ((a1 - a0) * (b1 - b0) <= 64) | (bit < 0)
        if small.any():
            first, second, wide, apart = a0[small], b0[small], (b1 - b0)[small], cross[small]
            total = (a1 - a0)[small] * wide
            ends = np.cumsum(total)
            # Parts of about PAIRS pairs; a pair of nodes is never parted.
            cuts = np.unique(np.searchsorted(ends, np.arange(PAIRS, ends[-1], PAIRS), side="right"))
            for part in np.split(np.arange(len(total)), cuts):
                of = np.repeat(part, total[part])
                k = np.arange(len(of)) - np.repeat(np.cumsum(total[part]) - total[part], total[part])
                i, j = first[of] + k // wide[of], second[of] + k % wide[of]
                near = (i < j) | (first[of] != second[of])
                near &= np.bitwise_count(prints[i] ^ prints[j]) <= distance
                near &= ~apart[of] | (lots[i] != lots[j])
                join_trees(parent, i[near], j[near])
        a0, a1, b0, b1, errors, cross = (x[~small] for x in (a0, a1, b0, b1, errors, cross))
        if not len(a0):
            continue
        a, b = split(prints, a0, a1, bit), split(prints, b0, b1, bit)
        same = (a0 == b0) & (a1 == b1)
        children = [(a0, a, b0, b, 0), (a, a1, b, b1, 0), (a0, a, b, b1, 1), (a, a1, b0, b, 1)]
        found = []
        for k, (x0, x1, y0, y1, differ) in enumerate(children):
            keep = (x1 > x0) & (y1 > y0) & (errors + differ <= distance)
            if k == 3:
                keep &= ~same  # the mirror image of the pair before
            found.append([x[keep] for x in (x0, x1, y0, y1, errors + differ, cross)])
        a0, a1, b0, b1, errors, cross = (np.concatenate(x) for x in zip(*found))
        work.append((a0, a1, b0, b1, errors, bit - 1, cross))
    child = np.flatnonzero(parent != np.arange(len(parent)))
    return child, parent[child]


def split(prints, low, high, bit: int):
    """For sorted ranges that agree on all bits above ``bit``: where the bit turns from 0 to 1."""
    import numpy as np

    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (prints[np.minimum(middle, len(prints) - 1)] >> np.uint64(bit)) & np.uint64(1) > 0
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def subtrie_masks(distance: int) -> list[int]:
    """The bits of each set of ``COMMON`` blocks, as signed numbers. Fingerprints within ``distance`` agree on one set at least."""
    blocks = distance + COMMON
    bounds = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    return [mask - (mask >> 63 << 64) for mask in map(sum, combinations(masks, COMMON))]


def in_subtries(prints: DataFrame, distance: int) -> DataFrame:
    """Each ``fingerprint`` once per set of blocks, with the set's ``mask`` and the fingerprint's bits there as ``path``."""
    masks = F.array(*map(F.lit, subtrie_masks(distance)))
    rows = prints.select("fingerprint", F.explode(masks).alias("mask"))
    return rows.withColumn("path", F.col("fingerprint").bitwiseAND(F.col("mask")))


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all values of ``fingerprint``, which are distinct, within ``distance`` bits."""
    rows = in_subtries(prints, distance)
    lots = rows.groupBy("mask", "path").agg(F.count("*").alias("n")).filter("n > 1")
    lots = TableStore(prints.sparkSession).write(lots.select("mask", "path", F.ceil(F.col("n") / LOT).alias("lots")), "simhash_subtries")
    dealt = rows.join(lots, ["mask", "path"]).withColumn("lot", F.pmod(F.xxhash64("fingerprint"), "lots"))
    # Lot i meets every lot j: itself once, the others as the lower or the higher of the two.
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1), lambda j: F.struct(
        F.least("lot", j).alias("low"), F.greatest("lot", j).alias("high"), (F.col("lot") > j).cast("int").alias("side")))
    dealt = dealt.select("mask", "path", "fingerprint", F.explode(meets).alias("m")).select("mask", "path", "fingerprint", "m.*")
    keys = ["mask", "path", "low", "high"]

    def link(batches):
        import numpy as np
        import pandas as pd

        forget_worker_state()
        held, n = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                n += len(batch)
            if not n or batch is not None and n < ROWS:
                continue
            rows = pd.concat(held, ignore_index=True)
            new = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
            # The last group may go on in the next batch.
            end = n if batch is None else np.flatnonzero(new)[-1]
            held, n = [rows[end:]], n - end
            group, bits = np.cumsum(new[:end]), rows["fingerprint"].to_numpy("i8")[:end].view("u8")
            order = np.lexsort((bits, group))
            bits = bits[order]
            child, root = trie_trees(bits, group[order], rows["side"].to_numpy()[order], distance)
            yield pd.DataFrame({"a": bits[child].view("i8"), "b": bits[root].view("i8")})

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, fingerprint and component_id of every row: the smallest id that links of ``distance`` bits or fewer reach.

    Rows with a null id take part; a component of null ids alone has a null component_id. Repeated rows are repeated.
    """
    store = TableStore(docs.sparkSession)
    marked = store.write(fingerprints(docs.select(id_col, text_col), shingle, text_col), "simhash_documents")
    firsts = store.write(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "simhash_firsts")
    found = connected_components(near_links(firsts, distance)).withColumnRenamed("node", "fingerprint")
    joined = firsts.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = store.write(joined.groupBy("component").agg(F.min("first").alias("component_id")), "simhash_components")
    named = store.write(joined.join(smallest, "component").select("fingerprint", "component_id"), "simhash_names")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` (doc_id, text and any others) from each component.

    It is the one with the smallest id; null ids come last, and of equal ids the text with the smallest hash stays. Of rows that agree
    in both, one stays.
    """
    store = TableStore(docs.sparkSession)
    marked = store.write(fingerprints(docs.select("doc_id", "text", *row_key()), shingle), "simhash_documents")
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id"), *ROW_KEY)
    # Exact copies are settled first, so a group of them is one row from here on.
    firsts = store.write(marked.groupBy("fingerprint").agg(F.min(order).alias("first"), F.count("*").alias("n")), "simhash_firsts")
    found = connected_components(near_links(firsts, distance)).withColumnRenamed("node", "fingerprint")
    joined = firsts.join(found, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint").alias("component"))
    kept = store.write(joined.agg(F.min("first").alias("first")).select("first.*").select(*ROW_KEY), "simhash_kept")
    rows = docs.select(F.struct("*").alias("row"), *row_key()).join(kept, ROW_KEY, "left_semi")
    again = marked.groupBy(*ROW_KEY).count().filter("count > 1").join(kept, ROW_KEY, "left_semi")
    again = store.write(again.select(*ROW_KEY), "simhash_repeated_rows")
    if again.isEmpty():
        return rows.select("row.*")
    once = rows.join(again, ROW_KEY, "left_anti")
    return once.unionByName(rows.join(again, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)).select("row.*")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents``, with fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
