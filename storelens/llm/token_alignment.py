"""Alignment of two tokenizers' ids on the same texts: which tokens cover the same bytes, and which ids mostly meet.

Both tokenizers encode each whole text with a blank before it. Where both end a token at the same byte and both next tokens start with
a blank, the text has an anchor. Anchors cut a document into windows, mostly single words, and each distinct window, as its pair of
id tuples, is aligned once and remembered. A document is then a list of windows.

Counts of linked id pairs need the whole corpus. Each block of documents keeps a list of the distinct pairs in it, so that only a row per
block and pair is shuffled: to sum the counts, and to bring them back to the block. No table of pairs is held in one place.

Texts that are null, empty, or that the two tokenizers do not give back byte for byte have no tokens. Repeated rows are repeated; an
empty table stays empty. Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.workers import tokenizer_file, worker_state
from storelens.sources.tables import TableStore, read_table

#: Windows and words that a worker remembers before it starts afresh: about 100 MB.
REMEMBERED = 250_000
#: Characters of a block of documents, unless a single one has more.
BLOCK = 4_000_000
#: A blank before another one: there a tokenizer may join blanks of two words.
BLANKS = re.compile(r" \s| $")


@cache
def byte_characters() -> dict[str, int]:
    """The characters of byte-level tokens: printable Latin ones stand for themselves, those of other bytes follow from U+0100 on."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in kept)
    return {chr(b): b for b in kept} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_level(token: str) -> bytes:
    """Bytes of a byte-level token."""
    table = byte_characters()
    return bytes(map(table.__getitem__, token)) if all(c in table for c in token) else token.encode()


def piece_bytes(piece: str) -> bytes:
    """Bytes of a sentence piece: ``<0xHH>`` is a byte, U+2581 a blank."""
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    """Tokenizes texts and cuts them into numbered windows. All numbers are lost at ``forget``."""

    def __init__(self, a_json: str, b_model: bytes):
        import numpy as np
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a_json)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=b_model)
        names = {k: token for token, k in self.a.get_vocab(with_added_tokens=True).items()}
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        # Words can be encoded one by one only if no piece goes on after a blank within it.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.bytes = [byte_level(names.get(k, "")) for k in range(max(names) + 1)], list(map(piece_bytes, pieces))
        self.sizes = [np.array([len(x) for x in t]) for t in self.bytes]
        self.blank = [np.array([x.startswith(b" ") for x in t]) for t in self.bytes]
        # Ids as text with what may follow them: for the first tokenizer an id of the group or "|", then an id, group or window.
        self.texts = [np.array([[f"{k}{end}" for end in ends] for k in range(len(t))], dtype=object) for t, ends in zip(self.bytes, (",|", ",;\n"))]
        self.forget()

    def forget(self) -> None:
        import numpy as np

        self.windows: dict[tuple[bytes, bytes], int] = {}
        self.words: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), dtype="i8")  # tokens of either kind, groups and links of each window
        self.pairs = np.zeros(0, dtype="i8")  # their linked ids, a * 2**32 + b

    def encode(self, text: str) -> tuple | None:
        """Both id arrays of a text with a blank before it; None where they don't give it back."""
        import numpy as np

        a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = self.b.encode(text, num_threads=1)
        raw = b" " + text.encode()
        same = b"".join(map(self.bytes[0].__getitem__, a)) == raw == b"".join(map(self.bytes[1].__getitem__, b))
        return (np.array(a, dtype="<u4"), np.array(b, dtype="<u4")) if same else None

    def cut(self, a, b) -> list[int]:
        """The windows between anchors."""
        import numpy as np

        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        _, i, j = np.intersect1d(a_ends[:-1], b_ends[:-1], assume_unique=True, return_indices=True)
        anchors = self.blank[0][a[i + 1]] & self.blank[1][b[j + 1]]
        keys = []
        for ids, last in ((a, i), (b, j)):
            raw, at = ids.tobytes(), [0, *(4 * last[anchors] + 4).tolist(), 4 * len(ids)]
            keys.append([raw[low:high] for low, high in zip(at, at[1:])])
        keys = list(zip(*keys))
        self.align([key for key in dict.fromkeys(keys) if key not in self.windows])
        return list(map(self.windows.__getitem__, keys))

    def align(self, keys: list[tuple[bytes, bytes]]) -> None:
        """Number windows and remember their groups, counts and links."""
        import numpy as np

        if not keys:
            return
        self.windows.update(zip(keys, range(len(self.groups), len(self.groups) + len(keys))))
        a, b = (np.frombuffer(b"".join(part), "<u4").astype("i8") for part in zip(*keys))
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        n_a, n_b = (np.array([len(x) // 4 for x in part]) for part in zip(*keys))
        bounds = b_ends[np.cumsum(n_b) - 1]
        shared, ends = np.intersect1d(a_ends, b_ends, assume_unique=True), np.union1d(a_ends, b_ends)
        # Between neighbouring ends of either kind lies one link.
        self.pairs = np.concatenate((self.pairs, a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]))
        n_groups, n_links = (np.diff(np.searchsorted(x, bounds, side="right"), prepend=0) for x in (shared, ends))
        self.counts = np.concatenate((self.counts, np.stack((n_a, n_b, n_groups, n_links), axis=1)))
        a_last, b_last = np.isin(a_ends, shared), np.isin(b_ends, shared)
        texts = np.concatenate((self.texts[0][a, a_last.astype("i8")], self.texts[1][b, b_last.astype("i8") + np.isin(b_ends, bounds)]))
        order = np.argsort(np.concatenate((2 * np.searchsorted(shared, a_ends), 2 * np.searchsorted(shared, b_ends) + 1)), kind="stable")
        self.groups += "".join(texts[order].tolist()).split("\n")[:-1]

    def documents(self, texts: list[str | None]) -> list[list[int]]:
        """The windows of each text; none where it has no tokens.

        A blank before a word is always an anchor, as neither tokenizer joins a blank to what stands before it. So each distinct
        word is tokenized once, and only texts with several blanks in a row go through the tokenizers as a whole.
        """
        if len(self.windows) > REMEMBERED:
            self.forget()
        split = [t.split(" ") if t and self.by_word and not BLANKS.search(t) and not t[0].isspace() else None for t in texts]
        self.learn(list(set().union(*filter(None, split)).difference(self.words)))
        known, found = self.words, []
        for text, words in zip(texts, split):
            if words is None:
                ids = self.encode(text) if text else None
                found.append(self.cut(*ids) if ids else [])
            else:
                windows = list(map(known.__getitem__, words))
                found.append([] if -1 in windows else windows)
        return found

    def learn(self, words: list[str]) -> None:
        """Find the windows of words; -1 for those that a tokenizer doesn't give back."""
        for at in range(0, len(words), 20_000):
            some = words[at : at + 20_000]
            ids = self.encode(" ".join(some))
            windows = self.cut(*ids) if ids else []
            if len(windows) != len(some):  # one of them spoils the rest
                each = map(self.encode, some)
                windows = [-1 if ids is None else self.cut(*ids)[0] for ids in each]
            self.words.update(zip(some, windows))


def aligned_windows(docs: DataFrame, a_json: str, b_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per document, and a row per block of documents with the id pairs linked in it.

    Rows of documents have the id, n_a, n_b, n_groups, n_links, groups_sha256 and links: the position of each link's pair in the block's
    list, ascending, as differences. Rows of blocks have pairs (distinct linked ids, ascending) and totals (links of each).
    """
    shared = docs.sparkSession.sparkContext.broadcast((a_json, b_model))

    def measured(batches):
        import numpy as np
        import pandas as pd

        aligner = worker_state("aligner", lambda: Aligner(*shared.value))
        parts = (part for batch in batches for _, part in batch.groupby(batch["text"].fillna("").str.len().cumsum() // BLOCK))
        for k, batch in enumerate(parts):
            block = TaskContext.get().partitionId() << 24 | k
            documents = aligner.documents(batch["text"].tolist())
            windows = np.fromiter((w for x in documents for w in x), dtype="i8")
            ends = np.cumsum([len(x) for x in documents])
            sums = np.concatenate((np.zeros((1, 4), dtype="i8"), np.cumsum(aligner.counts[windows], axis=0)))[[0, *ends]]
            n_links = aligner.counts[:, 3]
            first, n = (np.cumsum(n_links) - n_links)[windows], n_links[windows]
            where = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            pairs, at = np.unique(aligner.pairs, return_inverse=True)
            totals = np.bincount(at := at[where], minlength=len(pairs))
            at = (np.cumsum(totals > 0) - 1)[at]
            pairs, totals = pairs[totals > 0], totals[totals > 0]
            of_document = np.repeat(np.arange(len(documents)), np.diff(sums[:, 3]))
            at = np.sort(of_document << 32 | at) & 0xFFFFFFFF
            steps = np.diff(at, prepend=0)
            bounds = sums[:, 3].tolist()
            starts = [k for k in bounds[:-1] if k < len(at)]
            steps[starts] = at[starts]
            width = position_type(pairs)
            raw = steps.astype(width).tobytes()
            groups, size = aligner.groups, np.dtype(width).itemsize
            yield pd.DataFrame({
                "block": block, "id": batch["id"].to_numpy(), **dict(zip(("n_a", "n_b", "n_groups", "n_links"), np.diff(sums, axis=0).T)),
                "groups_sha256": [hashlib.sha256(";".join(map(groups.__getitem__, x)).encode()).hexdigest() if x else "" for x in documents],
                "links": [raw[size * low : size * high] for low, high in zip(bounds, bounds[1:])], "pairs": None, "totals": None,
            })
            yield pd.DataFrame({
                "block": [block], "id": None, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": None, "links": None,
                "pairs": [pairs], "totals": [totals],
            })

    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(
        measured, "block long, id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, "
        "pairs array<long>, totals array<long>")


def position_type(pairs) -> str:
    """The unsigned integers that positions in a list need."""
    return "<u2" if len(pairs) <= 1 << 16 else "<u4"


def aligned_tokens(docs: DataFrame, a_json: str, b_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """How well the tokens of each document agree, and how often each pair of ids is linked in the corpus.

    The first table has the id, the tokens of both kinds (n_a, n_b), n_groups (bytes between neighbouring shared ends), n_links (pairs
    of overlapping tokens), groups_sha256 (of all groups as text), n_best (links to the id that the second tokenizer's id meets most
    often) and count_sum (of the links' counts in the corpus). The second has a, b, links and best (whether no other ``a`` meets
    ``b`` more often).
    """
    store = TableStore(docs.sparkSession)
    stored = store.write(aligned_windows(docs, a_json, b_model, id_col, text_col), "token_windows")
    blocks = stored.filter("pairs IS NOT NULL")
    totals = blocks.select(F.explode(F.arrays_zip("pairs", "totals")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
    totals = store.write(totals.agg(F.sum("p.totals").alias("count")), "token_pair_totals")
    b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = totals.groupBy(b.alias("b")).agg(F.max("count").alias("most"))
    counts = totals.withColumn("b", b).join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    counts = store.write(counts, "token_pairs")
    found = blocks.select(F.col("block").alias("home"), F.explode("pairs").alias("pair")).join(counts, "pair").select("home", "pair", "count", "best")
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def scored(documents, pairs):
        import numpy as np

        pairs = pairs.sort_values("pair")
        count, best = pairs["count"].to_numpy("i8"), pairs["best"].to_numpy("i8")
        at = [np.cumsum(np.frombuffer(x, position_type(pairs)), dtype="i8") for x in documents["links"]]
        return documents[["id", *columns]].assign(n_best=[int(best[k].sum()) for k in at], count_sum=[int(count[k].sum()) for k in at])

    documents = stored.filter("pairs IS NULL").select("block", "id", *columns, "links")
    out = documents.groupBy("block").cogroup(found.groupBy("home")).applyInPandas(
        scored, "id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    kind = docs.schema[id_col].dataType
    pair = counts.select(F.shiftright("pair", 32).cast("int").alias("a"), b.cast("int").alias("b"), F.col("count").alias("links"), "best")
    return out.select(F.col("id").cast(kind).alias(id_col), *columns, "n_best", "count_sum"), pair


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level tokenizer with sentence pieces on all of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return aligned_tokens(docs, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))[0]
