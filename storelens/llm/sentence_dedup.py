"""Removal of passages that several documents share, piece by piece.

From every piece of a text, a span runs forward until it holds at least ``WORDS`` words, and another one runs back. All spans are
hashed and compared across the corpus. The first occurrence, by document id and place, stays; pieces that any later occurrence
covers are removed. So one copy of each passage survives, and common short phrases never count.

A piece ends with a sentence (``.``, ``!`` or ``?`` before a blank), with a line, or where ``WINDOW`` words in a row hold neither:
then after the one of them with the least hash. So ends depend on the words around them alone, and a passage is cut alike wherever
it begins. Any passage of 51 words or more is found, and fewer than ``WINDOW`` words at either end of it may stay.

Words are compared as they are, blanks between them are not. Ids are whole numbers. Rows that share an id are one document, so passages
that they share all stay, as do repeated rows; rows without an id come first, told apart by their texts. Null texts stay null.
"""

from __future__ import annotations

import re
from itertools import islice
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.keys import ROW_KEY, row_key
from storelens.sources.tables import TableStore, read_table

WORDS = 25
#: No piece is longer. A shared passage of n words has at least n + 1 - 2 * WINDOW words between ends that all its copies have, and a
#: span takes up to WORDS - 1 + WINDOW.
WINDOW = 9
WORD = re.compile(r"\s*\S+\s*")


def pieces(text: str) -> list[list[str]]:
    """The words of each piece."""
    found = []
    for line in text.split("\n"):
        words = line.split()
        ends = [k for k, w in enumerate(words, 1) if w[-1] in ".!?" and len(w) > 1]
        if words and (not ends or ends[-1] < len(words)):
            ends.append(len(words))
        start = 0
        for end in ends:
            inner = inner_ends(words[start : end - 1]) if end - start > WINDOW else []
            for cut in [*(start + k for k in inner), end]:
                found.append(words[start:cut])
                start = cut
    return found


def inner_ends(words: list[str]) -> list[int]:
    """Ends of pieces within a sentence: after the first least hash of every window."""
    hashes = [crc32(w.encode()) for w in words]
    least, found = -1, []
    for last in range(WINDOW - 1, len(hashes)):
        first = last - WINDOW + 1
        if least < first:
            least = hashes.index(min(hashes[first : last + 1]), first)
        elif hashes[last] < hashes[least]:
            least = last
        else:
            continue
        found.append(least + 1)
    return found


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces to remove: the hashes of id and text of a document, and ``spans`` of pieces, as ``hashed_spans`` has them.

    A document keeps its spans in one row. What is shuffled for each span is its hash, the document's id and the piece numbers, once: to find
    the smallest id of each hash that several documents have, and then the later occurrences.
    """
    store = TableStore(docs.sparkSession)

    @F.pandas_udf("struct<hashes:array<long>,spans:array<int>,again:array<int>>")
    def spans(texts):
        import pandas as pd

        return pd.DataFrame(map(hashed_spans, texts), columns=["hashes", "spans", "again"])

    # Rows without an id take their place by their text.
    place = F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col).bitwiseOR(F.lit(-(1 << 63))))
    rows = docs.select(place.alias("place"), *row_key(id_col, text_col), spans(F.coalesce(F.col(text_col), F.lit(""))).alias("s"))
    rows = store.write(rows.select("place", *ROW_KEY, "s.*"), "sentence_spans")
    each = rows.select("place", F.explode(F.arrays_zip("hashes", "spans")).alias("s")).select("place", "s.hashes", "s.spans").toDF("place", "hash", "span")
    # Both uses name all columns and drop the same nulls, so that Spark shuffles the spans once for both.
    each = each.filter("hash IS NOT NULL AND place IS NOT NULL").repartition("hash")
    several = each.groupBy("hash").agg(F.min("place").alias("kept"), F.count("span").alias("n")).filter("n > 1").select("hash", "kept")
    later = each.join(several, "hash").filter("place > kept")
    later = later.groupBy("place").agg(F.collect_set("span").alias("later"))
    found = rows.select("place", *ROW_KEY, "again").join(later, "place", "left")
    found = found.select(*ROW_KEY, F.concat("again", F.coalesce("later", F.array().cast("array<int>"))).alias("spans")).filter(F.size("spans") > 0)
    return found.dropDuplicates(ROW_KEY)


def hashed_spans(text: str) -> tuple:
    """Hashes of the spans that start or end at each piece, these spans, and the spans whose hash came before in the text.

    The results are arrays, as a long text has many spans. A span is one number, first * WORDS + last - first: each piece has a word, so
    it never holds more than WORDS of them.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    split = pieces(text)
    found = {}
    for step in (1, -1):
        # The shortest span from each piece on, or back: its other end only moves on.
        order = range(len(split)) if step > 0 else range(len(split) - 1, -1, -1)
        words, far = 0, order.start
        for k in order:
            while 0 <= far < len(split) and words < WORDS:
                words, far = words + len(split[far]), far + step
            if words < WORDS:
                break
            found[min(k, far - step), max(k, far - step)] = None
            words -= len(split[k])
    joined = [" ".join(s) for s in split]
    first, again = {}, []
    for a, b in sorted(found):
        # Unsigned hashes become the signed integers that Spark stores.
        hashed = (xxh64_intdigest(" ".join(joined[a : b + 1])) + (1 << 63)) % (1 << 64) - (1 << 63)
        if first.setdefault(hashed, (a, b)) != (a, b):
            again.append(a * WORDS + b - a)
    return np.array(list(first), dtype="i8"), np.array([a * WORDS + b - a for a, b in first.values()], dtype="i4"), np.array(again, dtype="i4")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated passages, with the number of pieces removed in ``n_removed``."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_removed")]).alias("row")
    repeats = TableStore(docs.sparkSession).write(repeated_spans(docs, id_col, text_col), "sentence_removals")

    @F.pandas_udf("struct<text:string,n_removed:long>")
    def cut(texts, spans):
        import pandas as pd

        rows = [(t, 0) if t is None or s is None else removed(t, s) for t, s in zip(texts, spans)]
        return pd.DataFrame(rows, columns=["text", "n_removed"])

    found = docs.select(row, *row_key(id_col, text_col), F.col(text_col).alias("text")).join(repeats, ROW_KEY, "left")
    return found.select("row", cut("text", "spans").alias("cut")).select("row.*", F.col("cut.text").alias(text_col), "cut.n_removed")


def removed(text: str, spans) -> tuple[str, int]:
    """The text without the pieces that ``spans`` cover, and their number."""
    gone = {k for s in spans for k in range(s // WORDS, s // WORDS + s % WORDS + 1)}
    words, kept = WORD.finditer(text), []
    for k, piece in enumerate(pieces(text)):
        found = [w[0] for w in islice(words, len(piece))]
        if k not in gone:
            kept += found
    return "".join(kept).rstrip(), len(gone)


def sentence_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` with repeated passages removed."""
    return without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
