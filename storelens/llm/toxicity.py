"""Toxicity scores from a support vector machine on a string kernel over character subsequences.

Two words are similar if they share three-letter subsequences, also with letters between them: a subsequence counts less the
wider it spans. So ``idiot``, ``id-iot``, ``i d i o t`` and ``idxiot`` resemble each other, and so do forms of a word with other
endings. The kernel of two words is the cosine of their weighted subsequences to the power ``SHARPNESS``; that of two sentences is
the sum over their pairs of words.

The kernel is approximated by Nystrom's method: a sentence is described by its kernel with some landmark words, those most tied
to toxic documents in the labelled sample and some common ones. A linear machine is trained on these descriptions. Labels
mark documents, so training alternates between finding each toxic document's most toxic sentence and fitting the machine to
those sentences against all sentences of clean documents. A document's score is the calibrated margin of its worst sentence.

The machine's decision is a sum over words, so that each worker evaluates the kernel once per distinct word.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nlargest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.workers import CACHED_WORDS, forget_worker_state, return_memory, worker_state
from storelens.sources.tables import read_table

#: Labelled documents that a model is trained on, at most. Scoring covers every document.
TRAINING_DOCUMENTS = 4000
LANDMARKS = 120
SHARPNESS = 3
#: Words less similar than this count as unlike. One foreign letter changes a short word more, so words of up to SHORT letters have a
#: floor of their own.
FLOOR = 0.65
SHORT = 8
SHORT_FLOOR = 0.55
DECAY = 0.7
#: Offsets of the second and third letter of a subsequence.
SPANS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
#: Letters of a word, at most. A longer one, or a row of more than SHORT single letters, is judged by the pieces of PIECE letters that start
#: at each of its letters: in a longer piece, a short insult would not stand out.
WORD = 24
PIECE = 5
#: Sentences that a document is judged by.
WORST = 5
#: What a sentence on the wrong side of the margin costs in training.
COST = 1.0
#: Words of a sentence; a longer one is judged in pieces.
SENTENCE = 40

ENDS = re.compile(r"[.!?]+\s|\n")
SPELLED = re.compile(r"(?<!\S)(?:\w[^\w\s]*\s){2,}\w(?!\w)")
OTHER = re.compile(r"[\W\d_]+")


def sentences(text: str | None) -> list[list[str]]:
    """Words of each sentence in lower case; letters that stand alone in a row are one more word."""
    found = []
    for part in ENDS.split((text or "").lower()):
        words = part.split()
        if any(len(a) == 1 == len(b) for a, b in zip(words, words[1:])):
            words += [piece for run in SPELLED.findall(part) for piece in pieces(re.sub(r"\s", "", run), SHORT)]
        if any(len(w) > WORD for w in words):
            words = [piece for w in words for piece in pieces(w, WORD)]
        found += [words[k : k + SENTENCE] for k in range(0, len(words), SENTENCE)]
    return found


def pieces(word: str, most: int) -> list[str]:
    """The word itself if it has at most ``most`` letters, or else its overlapping pieces."""
    if len(word) <= most or len(bare := letters_of(word)) <= most:
        return [word]
    return [bare[k : k + PIECE] for k in range(len(bare) - 2)]


def letters_of(word: str) -> str:
    return word if word.isalpha() else OTHER.sub("", word)


def subsequences(words: list[str]):
    """The weighted three-letter subsequences of each word: hashes and weights, a row per word. 0: none."""
    import numpy as np

    width = max(map(len, words), default=0)
    letters = np.zeros((len(words), width + 4), dtype="u8")
    text = "".join(w.ljust(width, "\0") for w in words)
    letters[:, :width] = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").reshape(len(words), width)
    hashes, weights = [], []
    for a, b in SPANS:
        x, y, z = letters[:, :width], letters[:, a : a + width], letters[:, b : b + width]
        hashes.append(((x << 42) + (y << 21) + z) * (z > 0))  # 21 bits hold any character
        weights.append(DECAY ** (b - 2))
    return np.concatenate(hashes, axis=1), np.repeat(np.array(weights, dtype="f4"), width)


def marked(word: str) -> str:
    """The letters of a word after a sign for its start."""
    return "^" + letters_of(word)


@dataclass
class StringKernel:
    """Kernel values of any words with the landmarks."""

    features: object  # hashes of the landmarks' subsequences, each at the slot that its own hash gives
    slots: object  # row of ``table`` for each slot
    table: object  # weight of each feature in each landmark, lengths 1

    @classmethod
    def of(cls, landmarks: list[str]) -> StringKernel:
        import numpy as np

        hashes, weights = subsequences([marked(w) for w in landmarks])
        features, where = np.unique(hashes, return_inverse=True)
        table = np.zeros((len(features), len(landmarks)), dtype="f4")
        owner = np.repeat(np.arange(len(landmarks)), hashes.shape[1])
        np.add.at(table, (where.ravel(), owner), np.tile(weights, len(landmarks)))
        table[features == 0] = 0
        table /= np.maximum(np.sqrt((table**2).sum(axis=0)), 1e-9)
        at = cls.slot(features)
        by_slot, slots = np.zeros(1 << 20, dtype="u8"), np.zeros(1 << 20, dtype="i4")
        by_slot[at], slots[at] = features, np.arange(len(features))  # of features that meet in a slot, one stays
        return cls(by_slot, slots, table)

    @staticmethod
    def slot(hashes):
        import numpy as np

        return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def similar(self, words: list[str]) -> Iterator[tuple[str, object]]:
        """The words that are like any landmark, with their similarities."""
        for at in range(0, len(words), 1 << 14):
            some = words[at : at + (1 << 14)]
            values = self(some)
            for k in values.any(axis=1).nonzero()[0]:
                yield some[k], values[k]

    def __call__(self, words: list[str]):
        """A row per word: its similarity to each landmark, from 0 to 1."""
        import numpy as np

        out = np.zeros((len(words), self.table.shape[1]), dtype="f4")
        bare = [marked(w) for w in words]
        by_length = sorted(range(len(words)), key=lambda k: len(bare[k]))
        for at in range(0, len(words), 4096):
            rows = np.array(by_length[at : at + 4096])
            hashes, weights = subsequences([bare[k] for k in rows])
            slot = self.slot(hashes)
            shared = (self.features[slot] == hashes) & (hashes > 0)
            # Repeated subsequences within a word are rare, so its length is taken as if they were apart.
            length = np.sqrt(((hashes > 0) * weights**2).sum(axis=1))
            floor = np.array([SHORT_FLOOR if len(bare[k]) <= SHORT + 1 else FLOOR for k in rows], dtype="f4")
            # No similarity exceeds the part of the word that the landmarks know.
            shared &= (np.sqrt((shared * weights**2).sum(axis=1)) >= floor * length)[:, None]
            word, column = np.nonzero(shared)
            if len(word):
                some, word = np.unique(word, return_inverse=True)
                parts = np.zeros((len(some), len(self.table)), dtype="f4")
                parts[word, self.slots[slot[some[word], column]]] = weights[column]
                like = parts @ self.table / length[some, None]
                out[rows[some]] = np.where(like < floor[some, None], 0, np.minimum(like, 1))
        return out**SHARPNESS


@dataclass
class ToxicityModel:
    """A fitted machine. ``curve`` turns a document's evidence into a probability."""

    landmarks: list[str]
    weights: list[float]  # of each landmark
    curve: tuple[float, float]

    def __post_init__(self) -> None:
        self.kernel = StringKernel.of(self.landmarks)

    def scores(self, texts: list[str | None], known: dict[str, float]) -> list[float]:
        """A score from 0 to 1 per text. ``known`` keeps what single words add, from call to call."""
        import math

        import numpy as np

        split = [sentences(t) for t in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
        new = list({w for s in split for words in s for w in words if w not in known})
        known.update(dict.fromkeys(new, 0.0))
        weights = np.array(self.weights)
        known.update((word, float(values @ weights)) for word, values in self.kernel.similar(new))
        slope, offset = self.curve
        sums = (evidence(sum(map(known.__getitem__, words)) for words in s) for s in split)
        return [1 / (1 + math.exp(-max(-30.0, min(30.0, slope * x + offset)))) for x in sums]


def evidence(sums) -> float:
    """What a document's sentences say together: the sum of the ``WORST`` most toxic ones."""
    return sum(x for x in nlargest(WORST, sums) if x > 0)


def fit_machine(rows, labels, cost, steps: int = 12):
    """A linear support vector machine with squared hinge loss, by Newton's method. The last weight is the bias."""
    import numpy as np

    rows = np.hstack([rows, np.ones((len(rows), 1))])
    sign, w = np.where(labels, 1.0, -1.0), np.zeros(rows.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        active = sign * (rows @ w) < 1
        x, c = rows[active], cost[active]
        before, w = w, np.linalg.solve(ridge + (x * c[:, None]).T @ x, x.T @ (c * sign[active]))
        if np.allclose(w, before, atol=1e-5):
            break
    return w


def fit_curve(sums, labels) -> tuple[float, float]:
    """Slope and offset of the logistic curve from evidence to probability."""
    import numpy as np

    x, w = np.column_stack([sums, np.ones(len(sums))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - labels) + 1e-2 * w)
        w -= np.clip(step, -5, 5)
    return float(max(w[0], 1e-3)), float(w[1])


def landmark_words(split: list[list[list[str]]], labels) -> dict[str, float]:
    """Words that toxic documents hold more often than chance allows, with the excess in standard errors."""
    seen = [Counter(), Counter()]
    for doc, label in zip(split, labels):
        seen[int(label)].update({marked(w)[1:] for words in doc for w in words} - {""})
    share = sum(labels) / max(1, len(labels))
    tied = {}
    for word, n in seen[1].items():
        total = n + seen[0][word]
        excess = (n - total * share) / (total * share * (1 - share) + 1e-9) ** 0.5
        if n >= 4 and excess > 4:
            tied[word] = excess
    return dict(sorted(tied.items(), key=lambda x: (-x[1], x[0]))[:LANDMARKS])


def train(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Fit landmarks, machine and curve. Where the labels show no difference, every score is the toxic share."""
    import numpy as np

    labels = np.array(toxic, dtype=bool)
    split = [[[*map(sys.intern, words)] for words in sentences(t)] for t in texts]
    tied = landmark_words(split, labels)
    landmarks = list(tied) or ["-"]
    kernel = StringKernel.of(landmarks)
    # Copies, since a row of a table keeps the whole table in memory.
    like = {w: values.copy() for w, values in kernel.similar(list({w for doc in split for words in doc for w in words}))}
    # Sentences without a word like a landmark are all alike: one row with their number as its cost.
    owner, rows, blank = [], [], 0
    for k, doc in enumerate(split):
        for words in doc:
            if found := [like[w] for w in words if w in like]:
                owner.append(k)
                rows.append(sum(found))
            else:
                blank += not labels[k]
    weights = np.zeros(kernel.table.shape[1])
    if tied and rows:
        owner, rows = np.array(owner), np.array(rows, dtype="f8")
        size, turn = np.linalg.eigh(kernel(list(tied)).astype("f8"))
        whiten = turn[:, size > 1e-2] / np.sqrt(size[size > 1e-2])
        mapped = np.vstack([rows @ whiten, np.zeros(whiten.shape[1])])
        sums = rows @ np.array(list(tied.values()))  # at first, the sentence with the most tied words
        for _ in range(4):
            best = np.full(len(split), -np.inf)
            np.maximum.at(best, owner, sums)
            chosen = np.append(labels[owner] & (sums >= best[owner]), False)
            use = np.append(chosen[:-1] | ~labels[owner], True)
            cost = np.append(np.ones(len(rows)), blank)
            w = fit_machine(mapped[use], chosen[use], COST * cost[use])
            weights = whiten @ w[:-1]
            sums = rows @ weights
        totals = [[] for _ in split]
        for k, x in zip(owner, sums):
            totals[k].append(x)
        sums = np.array([evidence(x) for x in totals])
    else:
        sums = np.zeros(len(split))
    return ToxicityModel(landmarks, weights.tolist(), fit_curve(sums, labels.astype(float)))


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Texts and labels of at most ``TRAINING_DOCUMENTS`` labelled documents, drawn by a hash of their ids."""
    drawn = labels.filter(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_DOCUMENTS)
    found = docs.select(id_col, "text").join(F.broadcast(drawn), id_col)
    return found.groupBy(id_col).agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))


def train_in_worker(batches):
    """The parts of a model trained on all rows of ``batches`` (id, text, toxic), as a table of one row."""
    import pandas as pd

    forget_worker_state()  # training takes memory of its own
    # Sorted, so that the model doesn't depend on the order in which tasks end.
    rows = pd.concat([b.iloc[:, 1:].set_index(b.iloc[:, 0]) for b in batches]).sort_index()
    model = train(rows["text"].tolist(), rows["toxic"].tolist())
    yield pd.DataFrame({"landmarks": [model.landmarks], "weights": [model.weights], "curve": [list(model.curve)]})


def fitted_model(sample: DataFrame) -> tuple[list[str], list[float], list[float]]:
    """The parts of a model trained on a bounded sample (id, text, toxic), in one task, which spares the driver the texts."""
    # The empty row keeps the task alive where nothing is labelled.
    some = sample.select(F.col(sample.columns[0]).cast("string"), "text", F.col("toxic").cast("int"))
    some = some.union(sample.sparkSession.createDataFrame([(None, None, 0)], some.schema)).coalesce(1)
    model = some.mapInPandas(train_in_worker, "landmarks array<string>, weights array<double>, curve array<double>").first()
    return model.landmarks, model.weights, model.curve


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a score from 0 to 1 of each text; 1 is most likely toxic.

    ``labels`` (id, toxic) may cover any part of ``docs``; rows with null ids or labels are left out, and of repeated labels the
    highest counts. Null and empty texts get the score of a document without any sign of toxicity. A column named ``score`` is
    replaced.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(fitted_model(training_sample(texts, labels, id_col)))
    name = f"toxicity words {uuid.uuid4().hex}"

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return_memory()  # of earlier batches
        model, known = worker_state(name, lambda: (ToxicityModel(*shared.value), {}))
        found = []
        for at in range(0, len(texts), 500):
            found += model.scores(texts.iloc[at : at + 500].tolist(), known)
        return pd.Series(found, dtype="float64")

    return docs.withColumn("score", score(F.col(text_col)))


def held_out(id_col: str = "doc_id"):
    """True for the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all of ``documents`` with a model that learns from the labels outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored = toxicity_scores(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
