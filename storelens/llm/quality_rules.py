"""Quality rules for texts, kept as a ledger: each rule is evaluated once, and policies are bit masks over the outcome.

``measure`` reads a text once and returns its measurements. ``ledger`` stores a bit for each rule that a text fails. A policy
is a set of rules under a version name; whether a document passes one is a bitwise test, so a new policy needs no new pass over the texts.
``ablation`` tells from the same bits what each rule of a policy removes, and what it alone removes.

Words stand between ASCII blanks. Null and empty texts have none and fail ``few_words``. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_top_word"]


def share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def rules() -> dict[str, Column]:
    """Rules in the order of their bits; new ones go to the end. Each is true for a text that fails it."""
    return {
        "few_words": F.col("n_words") < 50,
        "repeated_words": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": share("n_symbols", "n_words") > 0.5,
        "repeated_lines": share("n_dup_lines", "n_lines") > 0.5,
        "word_length": ~(share("word_chars", "n_words").between(2, 15)),
        "capitals": share("n_capitals", "word_chars") > 0.5,
        "one_word": share("n_top_word", "n_words") > 0.4,
    }


BASE = ["few_words", "repeated_words"]
POLICIES = {"base": BASE, "v1": [*BASE, "symbols", "repeated_lines", "word_length", "capitals", "one_word"]}


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of a text, in the order of ``MEASURES``."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    triples = list(zip(words, words[1:], words[2:]))
    seen = Counter(triples)
    repeated, covered = 0, 0
    for k, triple in enumerate(triples):
        if seen[triple] > 1:
            repeated += k + 3 - max(covered, k)
            covered = k + 3
    lines = [line for line in raw.split(b"\n") if line.strip()]
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    return (
        len(words), len(text) - blanks, sum(map(text.count, "#*$%&|<>")), len(lines), len(lines) - len(set(lines)), repeated,
        sum(map(str.isupper, text)) if not text.islower() else 0, max(Counter(words).values(), default=0),
    )


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with the measurements and ``failures``, a bit per rule."""
    @F.pandas_udf(f"struct<{','.join(f'{m}:long' for m in MEASURES)}>")
    def measured(texts):
        import pandas as pd

        return pd.DataFrame(map(measure, texts), columns=MEASURES)

    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "failures", *MEASURES)])
    rows = docs.select(others.alias("row"), measured(F.col(text_col)).alias("measured")).select("row.*", "measured.*")
    bits = [F.when(failed, F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, failed in enumerate(rules().values())]
    return rows.withColumn("failures", sum(bits[1:], bits[0]))


def mask(policy: list[str]) -> int:
    """The bits of a policy's rules."""
    names = list(rules())
    return sum(1 << names.index(rule) for rule in set(policy))


def passes(policy: list[str]) -> Column:
    """Whether a row of the ledger breaks none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablation(judged: DataFrame, policy: list[str]) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would pass without it."""
    broken = judged.select(F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long")).alias("bits")).groupBy("bits").count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in policy])).alias("r")
    rows = broken.select("bits", "count", each).select("bits", "count", "r.*")
    return rows.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("failed_alone"))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of each of ``documents``."""
    judged = ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *MEASURES, "failures", (~passes(POLICIES["base"])).alias("base_failed"), passes(POLICIES["v1"]).alias("kept"))
