"""Removal of documents that contain passages of benchmark items.

A window is 13 consecutive words of an item, or all words of a shorter one. Documents are scanned by hashes: a document
that holds a window of m words holds one of its own aligned blocks of (m + 1) / 2 words in full, so hashing only those blocks,
a seventh of all positions, finds every candidate. The blocks are looked up in the hash set of all such runs in the items, which is
broadcast. Around each block found, whole windows are then compared word by word.

Null texts have no words and items without words have no windows. Rows with the same id and text are one document
and get the same result. A passage that several items share counts for each. An empty benchmark hits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.keys import ROW_KEY, ascii_lower, row_key, small
from storelens.sources.tables import TableStore, read_table

WINDOW = 13
#: A document is contaminated if one in so many of its words is hit, or more.
HIT_SHARE = 20


def benchmark_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))


def runs(words: Column, length: Column | int, step: Column | int = 1) -> Column:
    """Start and hash of each run of ``length`` words that begins at a multiple of ``step``."""
    length, step = F.lit(length), F.lit(step)
    last = F.floor((F.size(words) - length) / step).cast("int")
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda k: F.struct(
        (k * step).alias("start"), length.alias("length"), F.xxhash64(F.slice(words, k * step + 1, length)).alias("hash")))


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per row of ``docs``: its id, hashes of id and text, n_words, n_hit and item_ids (sorted, as text)."""
    store = TableStore(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), benchmark_words(F.col("text")).alias("words"))
    items = items.filter(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    items = store.write(items, "benchmark_items")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # ``window`` rows at most
    blocks = sorted({(n + 1) // 2 for n in lengths})

    words = benchmark_words(F.col(text_col))
    scanned = docs.select(F.col(id_col), *row_key(id_col, text_col), words.alias("words"))
    hashes = F.flatten(F.array(*[runs(F.col("words"), b, b) for b in blocks])) if blocks else F.lit(None)
    columns = [F.col(id_col), *ROW_KEY, F.size("words").cast("long").alias("n_words")]
    if not blocks:
        return scanned.select(*columns, F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    scanned = store.write(scanned.select(*columns, hashes.alias("blocks")), "benchmark_scan")

    known = items.select(F.explode(runs(F.col("words"), F.floor((F.col("length") + 1) / 2).cast("int"))).alias("r"))
    known = store.write(known.select("r.length", "r.hash").distinct(), "benchmark_blocks")
    found = scanned.select(*ROW_KEY, F.explode("blocks").alias("r")).select(*ROW_KEY, "r.*").join(small(known), ["length", "hash"])
    found = store.write(found.groupBy(*ROW_KEY).agg(F.collect_set(F.struct("start", "length")).alias("found")), "benchmark_candidates")

    # Whole windows around each block: those that hold it start at most (window - block) words before it.
    texts = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text")).join(found, ROW_KEY).dropDuplicates(ROW_KEY)
    texts = texts.select(*ROW_KEY, benchmark_words(F.col("text")).alias("words"), "found")
    def around(n: int) -> Column:
        blocks = F.filter("found", lambda b: b["length"] == (n + 1) // 2)
        return F.flatten(F.transform(blocks, lambda b: F.transform(
            F.sequence(b["start"] + b["length"] - n, b["start"]), lambda k: F.struct(k.alias("start"), F.lit(n).alias("length")))))

    starts = F.flatten(F.array(*map(around, lengths)))
    within = F.filter(F.array_distinct(starts), lambda w: (w["start"] >= 0) & (w["start"] + w["length"] <= F.size("words")))
    windows = F.transform(within, lambda w: F.struct(w["start"].alias("start"), w["length"].alias("length"), F.slice("words", w["start"] + 1, w["length"]).alias("window")))
    windows = texts.select(*ROW_KEY, F.explode(windows).alias("w")).select(*ROW_KEY, "w.*")
    wanted = items.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("length") + 1), lambda k: F.slice("words", k, F.col("length")))).alias("window"))
    wanted = store.write(wanted.groupBy("window").agg(F.collect_set("item_id").alias("items")), "benchmark_windows")
    hits = windows.join(small(wanted), "window").groupBy(*ROW_KEY).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("length") - 1))))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"))
    hits = store.write(hits, "benchmark_hits")
    return scanned.drop("blocks").join(hits, ROW_KEY, "left").select(
        F.col(id_col), *ROW_KEY, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def contaminated() -> Column:
    """Whether benchmark passages make up enough of a document for it to go."""
    return (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) without the contaminated documents."""
    bad = TableStore(docs.sparkSession).write(
        overlaps(docs, benchmark).filter(contaminated()).select(*ROW_KEY).distinct(), "benchmark_contaminated")
    rows = docs.select(F.struct("*").alias("row"), *row_key())
    return rows.join(bad, ROW_KEY, "left_anti").select("row.*")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each of ``documents`` repeats items of ``benchmark``."""
    found = overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), contaminated().alias("contaminated"))
