"""Packing tokenized documents into training sequences of a fixed capacity, with as few sequences as it can.

The lengths of all pieces form a histogram with at most ``capacity`` bars, whatever the size of the corpus. It
is packed as a histogram too, so a decision covers all pieces of a length at once:

1. Dominance reduction after Martello and Toth. Taking lengths from the longest down, a small set that
   holds the length and dominates every other set that could hold it is fixed for good: the length alone when
   nothing fits beside it, and the length with its exact complement, or with the longest partner that fits when only
   one can. Some best packing contains such a set, so fixing it loses nothing and shrinks the instance.
2. Best fit, longest first, packs what remains.

The plan is a list of runs ("the next 500 pieces of length 1300 go, 2 each, to sequences 7000 and after, from place 1496").
Every piece then finds its place from its rank among the pieces of its length. Ranks come from counts per length and task, so
a length that a third of all pieces share is spread over all tasks, and the pieces stay where they are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.keys import small
from storelens.llm.workers import WordEncoder, read_tokenizer, return_memory
from storelens.sources.tables import TableStore, read_table

CAPACITY = 4096

#: Documents whose pieces a task holds at a time.
CUT_TOGETHER = 1000

#: length, rank of the first piece, sequences, pieces in each, first sequence, place in it
Run = tuple[int, int, int, int, int, int]


def token_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of each document and its end token, cut only where they exceed ``capacity``.

    Columns: the id, piece (from 0), start (the document's ids before it), length, ids (little-endian unsigned 32-bit integers), and
    cut_task and cut_rank, which ``pack`` reads: the task that cut the piece, and how many of the same length that task had cut before.
    A null or empty text gives the end token alone. Null and repeated ids are kept, one document per row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext

        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype="i8")
        encoder, end = WordEncoder.of_worker(shared.value), np.array([end_id], dtype="<u4").tobytes()
        for batch in (b.iloc[at : at + CUT_TOGETHER] for b in batches for at in range(0, len(b), CUT_TOGETHER)):
            return_memory()  # of earlier documents
            rows = [
                (i, at // capacity, at, ids[4 * at : 4 * (at + capacity)])
                for i, ids in enumerate(x + end for x in encoder.encode(batch["text"].tolist()))
                for at in range(0, len(ids) // 4, capacity)
            ]
            where, piece, start, ids = (list(x) for x in zip(*rows)) if rows else ([], [], [], [])
            length = pd.Series([len(x) // 4 for x in ids], dtype="i8")
            yield pd.DataFrame({
                id_col: batch["id"].take(where).to_numpy(), "piece": piece, "start": start, "length": length, "ids": ids,
                "cut_task": task, "cut_rank": next_ranks(length, seen),
            })

    kind = docs.schema[id_col].dataType.simpleString()
    # Ids travel as text: pandas would turn integers into floats beside a null.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInPandas(cut, f"`{id_col}` string, piece int, start long, length long, ids binary, cut_task int, cut_rank long")
    return out.withColumn(id_col, F.col(id_col).cast(kind))


def next_ranks(lengths, seen):
    """For each of ``lengths``, how many equal ones came before it; ``seen`` has the numbers so far and is brought up to date."""
    import numpy as np

    ranks = lengths.groupby(lengths).cumcount() + seen[lengths]
    seen += np.bincount(lengths, minlength=len(seen))
    return ranks


def dominating_partner(counts: dict[int, int], length: int, capacity: int) -> int | None:
    """What a best packing can put beside a piece of ``length``: another length, 0 for nothing, None if undecided."""
    room = capacity - length
    others = (x for x in range(1, room + 1) for _ in range(min(2, counts.get(x, 0) - (x == length))))
    fitting = list(islice(others, 2))
    if not fitting:
        return 0
    if counts.get(room, 0) > (room == length):
        return room
    if len(fitting) == 2 and sum(fitting) <= room:
        return None
    return next(x for x in range(room, 0, -1) if counts.get(x, 0) > (x == length))


def fixed_sets(counts: dict[int, int], capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Sets that dominate all others with their longest piece, and how often each is taken; shrinks ``counts``."""
    for length in sorted(counts, reverse=True):
        while n := counts[length]:
            partner = dominating_partner(counts, length, capacity)
            if partner is None:
                break
            times = n if not partner else n // 2 if partner == length else min(n, counts[partner])
            for piece in (pieces := (length, partner) if partner else (length,)):
                counts[piece] -= times
            yield pieces, times


def pack_histogram(counts: dict[int, int], capacity: int) -> list[Run]:
    """The places of all pieces, for ``counts`` pieces of each length from 1 to ``capacity``."""
    left, runs, sequences = dict(counts), [], 0
    taken = dict.fromkeys(counts, 0)

    def put(length: int, bins: int, each: int, first: int, place: int) -> None:
        runs.append((length, taken[length], bins, each, first, place))
        taken[length] += bins * each

    for pieces, times in fixed_sets(left, capacity):
        place = 0
        for length in pieces:
            put(length, times, 1, sequences, place)
            place += length
        sequences += times

    room: dict[int, list[tuple[int, int]]] = {}  # free places of open sequences: (first sequence, how many)
    rooms: list[int] = []

    def open_up(free: int, first: int, bins: int) -> None:
        if free and bins:
            if free not in room:
                room[free] = []
                insort(rooms, free)
            room[free].append((first, bins))

    for length in sorted(left, reverse=True):
        while n := left[length]:
            if (k := bisect_left(rooms, length)) < len(rooms):
                free = rooms[k]
                first, bins = room[free].pop()
                if not room[free]:
                    del room[free], rooms[k]
            else:
                free, first, bins = capacity, sequences, -(-n // (capacity // length))
                sequences += bins
            each = min(free // length, n)
            full = min(bins, n // each)
            put(length, full, each, first, capacity - free)
            open_up(free - full and free - each * length, first, full)
            rest = 0 if full == bins else min(n - full * each, each)
            if rest:
                put(length, 1, rest, first + full, capacity - free)
                open_up(free - rest * length, first + full, 1)
            open_up(free, first + full + bool(rest), bins - full - bool(rest))
            left[length] = n - full * each - rest
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset: gapless places in sequences of at most ``capacity``.

    Lengths must lie between 1 and ``capacity``. Pieces of equal length are interchangeable, so ties and repeated rows each get
    a place of their own. An empty table stays empty. Pieces with columns cut_task and cut_rank are taken to come from ``token_pieces``
    and lose them; others are numbered here, in a Python worker more.
    """
    spark = pieces.sparkSession

    def counted(batches):
        import numpy as np

        seen = np.zeros(capacity + 1, dtype="i8")
        for lengths in batches:
            yield next_ranks(lengths, seen)

    # Ranks are counted where the pieces are written, so token ids need no shuffle.
    length = F.col(length_col).cast("long")
    fits = F.when(length.between(1, capacity), length).otherwise(F.raise_error(F.lit(f"lengths must lie between 1 and {capacity}")))
    numbers = ["cut_task", "cut_rank"]
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in numbers]).alias("row")
    if set(numbers) <= set(pieces.columns):
        numbered = pieces.select(row, fits.cast("long").alias("length"), F.col("cut_task").alias("task"), F.col("cut_rank").alias("rank"))
    else:
        rank = F.pandas_udf(counted, "long", F.PandasUDFType.SCALAR_ITER)
        row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row")
        numbered = pieces.select(row, fits.cast("long").alias("length"))
        numbered = numbered.select("row", "length", F.spark_partition_id().alias("task"), rank("length").alias("rank"))
    stored = TableStore(spark).write(numbered, "packing_pieces")

    groups = stored.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    groups = TableStore(spark).write(
        groups.select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "packing_groups"
    )
    counts = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    runs = spark.sparkContext.broadcast(sorted(pack_histogram(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import numpy as np
        import pandas as pd

        size, first_rank, _, each, first, offset = np.array(runs.value, dtype="i8").T
        # Ranks stay below 2**50 and lengths below 2**13, so one number orders runs by both.
        k = np.searchsorted((size << 50) + first_rank, (length.to_numpy() << 50) + rank.to_numpy(), side="right") - 1
        i = rank.to_numpy() - first_rank[k]
        return pd.DataFrame({"sequence_id": first[k] + i // each[k], "offset": offset[k] + i % each[k] * size[k]})

    ranked = stored.join(small(groups.select("length", "task", "before")), ["length", "task"])  # three numbers a row
    placed = ranked.select("row", place("length", F.col("rank") + F.col("before")).alias("place"))
    return placed.select("row.*", "place.*")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all of ``documents``: a row per piece with the checksum of its ids and its place."""
    pieces = token_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_tokenizer())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "cut_task", "cut_rank"))
