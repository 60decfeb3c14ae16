"""Sets of items that often occur together, and rules from some of them to another."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numbers import percent, ratio


def frequent_sets(baskets: DataFrame, items: str, total: int, min_percent: int) -> DataFrame:
    """Every set of items, of any size, that at least ``min_percent`` of the ``total`` baskets contain: items, ascending, and baskets.

    ``items`` is an array of distinct values. Baskets are dealt out by their items, so each task mines the sets that end with its own.
    """
    # The share is a fraction of doubles, so it is asked for a trifle too low and checked in whole numbers.
    miner = FPGrowth(itemsCol=items, minSupport=min_percent / 100 * (1 - 1e-9))
    found = miner.fit(baskets).freqItemsets.filter(F.col("freq") * 100 >= min_percent * total)
    return found.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))


def association_rules(sets: DataFrame, total: int) -> DataFrame:
    """A row per set of two or more items and item in it, the consequent: what baskets with the others tell about it.

    ``sets`` must hold every subset of a set too, as ``frequent_sets`` returns them; pass a stored table, as it is read three times.
    """
    rules = sets.filter(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    others = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("n_antecedent"))
    single = sets.filter(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("consequent"), F.col("baskets").alias("n_consequent"))
    rules = rules.join(others, "antecedent").join(single, "consequent")
    wide = "decimal(38,0)"
    return rules.select(
        F.array_join("antecedent", ",").alias("antecedent"), "consequent", "baskets",
        percent("baskets", F.lit(total)).alias("support"),
        percent("baskets", "n_antecedent").alias("confidence"),
        ratio(F.col("baskets").cast(wide) * total, F.col("n_antecedent").cast(wide) * F.col("n_consequent"), 4, 12).alias("lift"),
    )
