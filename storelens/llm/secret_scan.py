"""Passwords, access keys and other secrets in texts, found by pattern and by randomness.

Three kinds have a form of their own: values assigned to a name like ``password`` (*assign*), access key ids (*access*) and long
hexadecimal numbers (*hex*). Other secrets are runs of characters that look random (*random*). Each run of 20 or more
letters, digits and ``+/_=-`` gets a battery of tests against the alphabet that it seems to be written in: chi-squared for
uniform use of the alphabet, the shares of capitals, small letters and digits, the number of runs of these, and the correlation of
neighbours. Their sum is the departure from randomness.

The departure gives a p-value: how often an ordinary long string of that length looks as random (``ORDINARY``). Among the runs of a text,
those are reported for which the expected share of false reports stays within ``FALSE_SHARE`` (Benjamini and Hochberg). So a verdict
depends on the text alone: a single key is found in a corpus of any size, while a text full of long names needs a stronger one. Plain
words are never reported as random and don't count. A random run that overlaps a secret of another kind is left out.

Positions count code points, ends are exclusive. Null texts are empty. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Greedy runs: shorter matches fail as a whole, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
RUN = r"[A-Za-z0-9+/_=-]{20,}"
WORD = "^[A-Za-z]?[a-z]+$|^[A-Z]+$"
KINDS = ["assign", "access", "hex", "random"]

#: Departures of ordinary strings by least length: their median, and the exponent with which smaller ones get rare. Measured on the names,
#: paths and assignments in the sources of Python's standard library.
ORDINARY = {20: (46.0, 4.4), 28: (84.0, 3.8), 40: (188.0, 2.5)}
#: Accepted share of ordinary strings among the random runs reported of a text.
FALSE_SHARE = 0.005
#: Results are gathered in blocks of this size, as each step of an aggregation copies what it has gathered.
BLOCK = 128


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however many elements the functions in ``use`` see it for."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def gathered(values: Column, state: dict[str, Column], item: str, step: Callable, last: Callable | None = None) -> Column:
    """One pass over the array ``values`` that gathers items of type ``item``.

    ``step(state, value)`` returns the next state and an array of items to add, ``last(state)`` items to add at the end.
    """
    start = F.struct(*(c.alias(name) for name, c in state.items()), F.array().cast(f"array<{item}>").alias("items"))

    def add(now: Column, value: Column) -> Column:
        following, items = step(now, value)
        return F.struct(*(c.alias(name) for name, c in following.items()), F.concat(now["items"], items.cast(f"array<{item}>")).alias("items"))

    def add_block(now: Column, block: Column) -> Column:
        fields = [now[name].alias(name) for name in state]
        added = F.aggregate(block, F.struct(*fields, F.array().cast(f"array<{item}>").alias("items")), add)
        return once(added, lambda new: F.struct(*(new[name].alias(name) for name in state), F.concat(now["items"], new["items"]).alias("items")))

    def end(now: Column) -> Column:
        return F.concat(now["items"], last(now).cast(f"array<{item}>")) if last else now["items"]

    def blocks(all_values: Column) -> Column:
        numbers = F.sequence(F.lit(0), (F.size(all_values) / BLOCK).cast("int"))
        return F.transform(numbers, lambda k: F.slice(all_values, k * BLOCK + 1, F.lit(BLOCK)))

    return F.aggregate(once(values, blocks), start, add_block, end)


def matches(text: Column, pattern: str) -> Column:
    """Start, end and wording of each leftmost match of ``pattern``, without overlaps.

    The text is split at the matches; a match starts after all pieces and matches before it.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    pairs = F.filter(F.zip_with(found, between, lambda m, b: F.struct(m.alias("match"), b.alias("before"))), lambda p: p["match"].isNotNull())

    def add(state: Column, pair: Column) -> tuple[dict[str, Column], Column]:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        return {"at": end}, F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match")))

    span = "struct<start:int,end:int,match:string>"
    return F.when(text.rlike(pattern), gathered(pairs, {"at": F.lit(0)}, span, add)).otherwise(F.array().cast(f"array<{span}>"))


def departure(run: Column) -> Column:
    """How far a run of ASCII characters is from random; a few units if it is random."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="
    classes = [letters[:26], letters[26:52], letters[52:62], letters[62:]]

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def count(some: str) -> Column:
        return (F.length(run) - F.length(F.translate(run, some, ""))).cast("double")

    size = (F.when(run.rlike("^[0-9]+$"), 10.0).when(run.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16.0)
            .when(run.rlike("^[A-Z2-7=]+$"), 32.0).when(run.rlike("^[a-z0-9]+$"), 36.0).otherwise(64.0))
    kinds = F.translate(run, "".join(classes), "".join(c * len(s) for c, s in zip("Aa0+", classes)))
    characters = F.filter(F.split(run, ""), lambda c: c != "")
    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))
    squares = total(F.transform(F.array_distinct(characters), lambda c: F.pow(F.length(run) - F.length(F.replace(run, c, F.lit(""))), F.lit(2))))
    measured = F.struct(
        F.length(run).cast("double").alias("n"), size.alias("size"), F.array(*map(count, classes)).alias("counts"), codes.alias("codes"),
        squares.alias("squares"),
        F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")).alias("changes"))

    def tests(m: Column) -> Column:
        n, size, counts = m["n"], m["size"], [F.get(m["counts"], F.lit(k)) for k in range(4)]
        uniform = F.greatest((size / n * m["squares"] - n - (size - 1)) / F.sqrt(2 * (size - 1)), F.lit(0.0))
        shares = [F.pow(c - len(s) * n / size, F.lit(2)) / (len(s) * n / size) for c, s in zip(counts[:3], classes)]
        mixed = F.when(size == 64, sum(shares, F.lit(0.0))).when(size == 36, shares[1] + shares[2]).otherwise(0.0)
        second, third = (sum((F.pow(c, F.lit(p)) for c in counts), F.lit(0.0)) for p in (2, 3))
        expected = 1 + (n * n - second) / n
        spread = (second * (second + n * (n + 1)) - 2 * n * third - n * n * n) / (n * n * (n - 1))
        # Ordinary strings change less often than random ones, not more.
        runs = F.when(spread > 0, F.least((m["changes"] - expected) / F.sqrt(spread), F.lit(0.0))).otherwise(0.0)
        apart = once(total(m["codes"]) / n, lambda mean: F.transform(m["codes"], lambda x: x - mean))
        serial = once(apart, lambda xs: correlation(xs, n))
        return uniform * uniform + mixed + runs * runs + F.pow(serial, F.lit(2))

    def correlation(xs: Column, n: Column) -> Column:
        """Of neighbours, in units of its spread in random strings."""
        ahead = total(F.transform(xs, lambda x: x * x))
        pairs = total(F.zip_with(xs, F.slice(xs, 2, F.size(xs)), lambda x, y: F.coalesce(x * y, F.lit(0.0))))
        return F.when(ahead > 0, pairs / ahead * F.sqrt(n)).otherwise(F.sqrt(n))

    return once(measured, tests)


def chance(run: Column) -> Column:
    """How often an ordinary string as long as ``run`` looks as random; null for plain words."""
    least = F.greatest(departure(run), F.lit(0.001))
    p = F.lit(None).cast("double")
    for length, (median, exponent) in ORDINARY.items():
        p = F.when(F.length(run) >= length, 1 / (1 + F.pow(median / least, F.lit(exponent)))).otherwise(p)
    return F.when(~run.rlike(WORD), p)


def random_runs(text: Column, false_share: float) -> Column:
    """The runs of a text that are reported as random, with their chances ``p``."""
    judged = F.transform(matches(text, RUN), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), chance(m["match"]).alias("p")))

    def accepted(runs: Column) -> Column:
        chances = F.array_sort(F.transform(runs, lambda m: m["p"]))
        bar = once(chances, lambda ps: F.array_max(F.transform(ps, lambda p, k: F.when(p * F.size(ps) <= false_share * (k + 1), p))))
        return once(bar, lambda most: F.filter(runs, lambda m: m["p"] <= most))

    return once(F.filter(judged, lambda m: m["p"].isNotNull()), accepted)


def secret_spans(text: Column, false_share: float = FALSE_SHARE) -> Column:
    """All secrets of a text by start: start, kind (a position in ``KINDS``) and end. With a ``false_share`` of 0, none of kind *random*."""
    text = F.coalesce(text, F.lit(""))
    span = "struct<start:int,kind:int,end:int>"

    def of_kind(found: Column, kind: int) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    assigned = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 1)) >= 12)
    known = [of_kind(assigned, 0), of_kind(matches(text, ACCESS), 1), of_kind(matches(text, HEX), 2)]
    if not false_share:
        return F.array_sort(F.concat(*known))
    random = KINDS.index("random")

    def add(state: Column, s: Column) -> tuple[dict[str, Column], Column]:
        # A random run waits in ``held`` until the next span shows that nothing overlaps it.
        held, is_random = state["held"], s["kind"] == random
        free = F.filter(held, lambda h: is_random | (h["end"] <= s["start"]))
        waiting = F.when(is_random & (s["start"] >= state["reach"]), F.array(s)).otherwise(F.array().cast(f"array<{span}>"))
        reach = F.when(is_random, state["reach"]).otherwise(F.greatest(state["reach"], s["end"]))
        return {"reach": reach, "held": waiting}, F.when(is_random, free).otherwise(F.concat(free, F.array(s)))

    start = {"reach": F.lit(0), "held": F.array().cast(f"array<{span}>")}
    return gathered(F.array_sort(F.concat(*known, of_kind(random_runs(text, false_share), random))), start, span, add, lambda state: state["held"])


def without_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of each secret; overlapping ones are replaced together. Null texts stay null."""
    text = F.col(text_col)

    def cut(state: Column, s: Column) -> tuple[dict[str, Column], Column]:
        piece = F.array(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return {"at": F.greatest(state["at"], s["end"])}, F.when(s["start"] >= state["at"], piece).otherwise(F.array().cast("array<string>"))

    pieces = gathered(secret_spans(text), {"at": F.lit(0)}, "string", cut, lambda state: F.array(F.substring(text, state["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(text.isNotNull(), F.array_join(pieces, "")))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each of ``documents`` holds secrets."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
