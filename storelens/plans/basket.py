"""Basket reports: units, revenue, discounts, member split, best sellers, shares and penetration.

Inputs are ``basket_lines`` (one row per product in a transaction) and the ``product_details``
catalogue. An exact repeated line is a delivery artefact and counts once. Revenue is quantity times
unit price before discount; ``discount`` is a percentage, so the money given away on a line is
``qty * price * discount / 100``, summed exactly and rounded once at the end.

The catalogue is a fixed-size lookup: Spark's size-checked automatic broadcast
(``spark.sql.autoBroadcastJoinThreshold``) ships it to the line scan, so no line is shuffled for
the join, and every aggregation is combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import to_month
from storelens.functions.numbers import ratio
from storelens.operators.itemsets import association_rules as rules_of_sets
from storelens.operators.itemsets import frequent_sets
from storelens.operators.ranking import best_per_group, top_k
from storelens.operators.shares import penetration as penetration_op
from storelens.operators.shares import share_of_total
from storelens.sources.tables import TableStore, read_table



def _qty():
    return F.col("qty").cast("bigint")


def _revenue():
    return F.col("qty").cast("bigint") * F.col("price").cast("bigint")


def _discount_hundredths():
    """qty * price * discount: the discount amount in hundredths of a currency unit."""
    return _revenue() * F.col("discount").cast("bigint")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket lines with exact repeats collapsed."""
    return read_table(spark, data_dir, "basket_lines").distinct()


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_details")


def catalogued(basket: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Lines of catalogued products with their names, segment and category."""
    return basket.join(catalogue.drop("price"), basket.prod_id == catalogue.product_id)


# ---------------------------------------------------------------- whole-table figures


def overview(basket: DataFrame) -> DataFrame:
    """Units, gross revenue, summed discount percentages and distinct transactions."""
    return basket.agg(
        F.sum(_qty()).alias("quantity"),
        F.sum(_revenue()).alias("revenue"),
        F.sum(F.col("discount").cast("bigint")).alias("discount"),
        F.count_distinct("txn_id").alias("transactions"),
    )


BASKET_OVERVIEW_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines)
SELECT CAST(sum(qty) AS BIGINT) AS quantity,
       CAST(sum(CAST(qty AS BIGINT) * price) AS BIGINT) AS revenue,
       CAST(sum(discount) AS BIGINT) AS discount,
       CAST(count(DISTINCT txn_id) AS BIGINT) AS transactions
FROM l
"""


def discount_amount(basket: DataFrame) -> DataFrame:
    """Total discount in money over all lines, catalogued or not."""
    return basket.agg(ratio(F.sum(_discount_hundredths()), F.lit(100), 2, 20).alias("discount"))


BASKET_DISCOUNT_AMOUNT_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines)
SELECT CAST(CAST(sum(CAST(qty AS HUGEINT) * price * discount) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS discount
FROM l
"""


def transaction_averages(basket: DataFrame) -> DataFrame:
    """Mean distinct products and mean discount amount per transaction."""
    per_txn = basket.groupBy("txn_id").agg(
        F.count_distinct("prod_id").alias("n"), F.sum(_discount_hundredths()).alias("d")
    )
    return per_txn.agg(
        ratio(F.sum("n"), F.count("*"), 0, 12).alias("products"),
        ratio(F.sum("d"), F.count("*") * 100, 2, 20).alias("discount"),
    )


BASKET_TRANSACTION_AVERAGES_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines),
t AS (SELECT txn_id, count(DISTINCT prod_id) AS n, sum(CAST(qty AS HUGEINT) * price * discount) AS d
      FROM l GROUP BY txn_id)
SELECT CAST((2 * sum(n) + count(*)) // (2 * count(*)) AS DECIMAL(12,0)) AS products,
       CAST(CAST((200 * sum(d) + 100 * count(*)) // (200 * count(*)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS discount
FROM t
"""


def member_split(basket: DataFrame) -> DataFrame:
    """Share of lines and revenue per transaction, members against non-members.

    A NULL member flag counts as a member (only an explicit false is 'no').
    """
    labelled = basket.withColumn("member", F.when(F.col("member") == F.lit(False), "no").otherwise("yes"))
    per_label = labelled.groupBy("member").agg(
        F.count("*").alias("lines"),
        F.sum(_revenue()).alias("revenue"),
        F.count_distinct("txn_id").alias("txns"),
    )
    return share_of_total(per_label, "lines").select(
        "member",
        "share",
        ratio(F.col("revenue"), F.col("txns"), 2, 20).alias("revenue_per_txn"),
    )


BASKET_MEMBER_SPLIT_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines),
m AS (SELECT CASE WHEN member = false THEN 'no' ELSE 'yes' END AS member,
             count(*) AS lines, sum(CAST(qty AS HUGEINT) * price) AS revenue, count(DISTINCT txn_id) AS txns
      FROM l GROUP BY 1),
t AS (SELECT sum(lines) AS total FROM m)
SELECT member,
       CAST(CAST((2 * lines * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS share,
       CAST(CAST((2 * revenue * 100 + txns) // (2 * txns) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))
            AS revenue_per_txn
FROM m, t
"""


# ---------------------------------------------------------------- product, segment, category


def top_products(basket: DataFrame, catalogue: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest gross revenue, smaller product id first on ties."""
    per_product = (
        catalogued(basket, catalogue)
        .groupBy("product_id", "product_name")
        .agg(F.sum(_revenue()).alias("revenue"))
    )
    best = top_k(per_product, [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return best.select("rank", "product_id", "product_name", "revenue")


BASKET_TOP_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines),
p AS (SELECT p.product_id, p.product_name, sum(CAST(l.qty AS BIGINT) * l.price) AS revenue
      FROM l JOIN product_details p ON l.prod_id = p.product_id GROUP BY 1, 2)
SELECT CAST(rn AS INTEGER) AS rank, product_id, product_name, CAST(revenue AS BIGINT) AS revenue
FROM (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rn FROM p)
WHERE rn <= 3
"""


def _totals(basket: DataFrame, catalogue: DataFrame, level: str) -> DataFrame:
    return (
        catalogued(basket, catalogue)
        .groupBy(f"{level}_id", f"{level}_name")
        .agg(
            F.sum(_qty()).alias("quantity"),
            F.sum(_revenue()).alias("revenue"),
            ratio(F.sum(_discount_hundredths()), F.lit(100), 2, 20).alias("discount"),
        )
    )


def segment_totals(basket: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Units, gross revenue and discount amount per segment."""
    return _totals(basket, catalogue, "segment")


def category_totals(basket: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Units, gross revenue and discount amount per category."""
    return _totals(basket, catalogue, "category")


_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines)
SELECT p.{level}_id, p.{level}_name,
       CAST(sum(l.qty) AS BIGINT) AS quantity,
       CAST(sum(CAST(l.qty AS BIGINT) * l.price) AS BIGINT) AS revenue,
       CAST(CAST(sum(CAST(l.qty AS HUGEINT) * l.price * l.discount) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS discount
FROM l JOIN product_details p ON l.prod_id = p.product_id
GROUP BY 1, 2
"""
BASKET_SEGMENT_TOTALS_SQL = _TOTALS_SQL.format(level="segment")
BASKET_CATEGORY_TOTALS_SQL = _TOTALS_SQL.format(level="category")


def _best_seller(basket: DataFrame, catalogue: DataFrame, level: str) -> DataFrame:
    units = (
        catalogued(basket, catalogue)
        .groupBy(f"{level}_id", f"{level}_name", "product_id", "product_name")
        .agg(F.sum(_qty()).alias("quantity"))
    )
    # One row per product after the aggregation: the per-group ranking is over a bounded frame.
    return best_per_group(units, [f"{level}_id"], [F.col("quantity").desc(), F.col("product_id").asc()])


def segment_best_seller(basket: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The product with the most units in each segment, smaller product id first on ties."""
    return _best_seller(basket, catalogue, "segment")


def category_best_seller(basket: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The product with the most units in each category, smaller product id first on ties."""
    return _best_seller(basket, catalogue, "category")


_BEST_SELLER_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines),
u AS (SELECT p.{level}_id, p.{level}_name, p.product_id, p.product_name, sum(l.qty) AS quantity
      FROM l JOIN product_details p ON l.prod_id = p.product_id GROUP BY 1, 2, 3, 4)
SELECT {level}_id, {level}_name, product_id, product_name, CAST(quantity AS BIGINT) AS quantity
FROM (SELECT *, row_number() OVER (PARTITION BY {level}_id ORDER BY quantity DESC, product_id) AS rn FROM u)
WHERE rn = 1
"""
BASKET_SEGMENT_BEST_SELLER_SQL = _BEST_SELLER_SQL.format(level="segment")
BASKET_CATEGORY_BEST_SELLER_SQL = _BEST_SELLER_SQL.format(level="category")


def product_share(basket: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each product's share of its segment's gross revenue."""
    per_product = (
        catalogued(basket, catalogue)
        .groupBy("segment_id", "segment_name", "product_id", "product_name")
        .agg(F.sum(_revenue()).alias("revenue"))
    )
    return share_of_total(per_product, "revenue", within=["segment_id"]).select(
        "segment_name", "product_id", "product_name", "revenue", "share"
    )


BASKET_PRODUCT_SHARE_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines),
r AS (SELECT p.segment_id, p.segment_name, p.product_id, p.product_name,
             sum(CAST(l.qty AS HUGEINT) * l.price) AS revenue
      FROM l JOIN product_details p ON l.prod_id = p.product_id GROUP BY 1, 2, 3, 4),
t AS (SELECT segment_id, sum(revenue) AS total FROM r GROUP BY 1)
SELECT segment_name, product_id, product_name, CAST(revenue AS BIGINT) AS revenue,
       CAST(CAST((2 * revenue * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS share
FROM r JOIN t USING (segment_id)
"""


def segment_share(basket: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each segment's share of its category's gross revenue."""
    per_segment = (
        catalogued(basket, catalogue)
        .groupBy("category_id", "category_name", "segment_id", "segment_name")
        .agg(F.sum(_revenue()).alias("revenue"))
    )
    return share_of_total(per_segment, "revenue", within=["category_id"]).select(
        "category_name", "segment_id", "segment_name", "revenue", "share"
    )


BASKET_SEGMENT_SHARE_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines),
r AS (SELECT p.category_id, p.category_name, p.segment_id, p.segment_name,
             sum(CAST(l.qty AS HUGEINT) * l.price) AS revenue
      FROM l JOIN product_details p ON l.prod_id = p.product_id GROUP BY 1, 2, 3, 4),
t AS (SELECT category_id, sum(revenue) AS total FROM r GROUP BY 1)
SELECT category_name, segment_id, segment_name, CAST(revenue AS BIGINT) AS revenue,
       CAST(CAST((2 * revenue * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS share
FROM r JOIN t USING (category_id)
"""


def category_share(basket: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each category's share of all gross revenue of catalogued lines."""
    per_category = (
        catalogued(basket, catalogue)
        .groupBy("category_id", "category_name")
        .agg(F.sum(_revenue()).alias("revenue"))
    )
    return share_of_total(per_category, "revenue").select("category_id", "category_name", "revenue", "share")


BASKET_CATEGORY_SHARE_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines),
r AS (SELECT p.category_id, p.category_name, sum(CAST(l.qty AS HUGEINT) * l.price) AS revenue
      FROM l JOIN product_details p ON l.prod_id = p.product_id GROUP BY 1, 2),
t AS (SELECT sum(revenue) AS total FROM r)
SELECT category_id, category_name, CAST(revenue AS BIGINT) AS revenue,
       CAST(CAST((2 * revenue * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS share
FROM r, t
"""


def penetration(basket: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per catalogued product sold, the percentage of all transactions that contain it.

    The denominator counts every transaction, including those holding only unknown products.
    """
    per_product = penetration_op(
        basket.select("prod_id", "txn_id"), item="prod_id", basket="txn_id", universe=basket.select("txn_id")
    )
    return per_product.join(catalogue, per_product.prod_id == catalogue.product_id).select(
        "product_id", "product_name", "penetration"
    )


BASKET_PENETRATION_SQL = """
WITH t AS (SELECT count(DISTINCT txn_id) AS total FROM basket_lines),
h AS (SELECT prod_id, count(DISTINCT txn_id) AS holding FROM basket_lines GROUP BY 1)
SELECT p.product_id, p.product_name,
       CAST(CAST((2 * h.holding * 10000 + t.total) // (2 * t.total) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(5,2)) AS penetration
FROM h JOIN product_details p ON h.prod_id = p.product_id, t
"""


# ---------------------------------------------------------------- jobs over a data folder


def _job(report):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(lines(spark, data_dir), products(spark, data_dir))

    run.__name__ = report.__name__ + "_job"
    run.__doc__ = report.__doc__
    return run


def overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview(lines(spark, data_dir))


def discount_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_amount(lines(spark, data_dir))


def transaction_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_averages(lines(spark, data_dir))


def member_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_split(lines(spark, data_dir))


def penetration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repeats do not change distinct transaction counts, so the raw lines are used as they are.
    return penetration(read_table(spark, data_dir, "basket_lines"), products(spark, data_dir))


top_products_job = _job(top_products)
segment_totals_job = _job(segment_totals)
category_totals_job = _job(category_totals)
segment_best_seller_job = _job(segment_best_seller)
category_best_seller_job = _job(category_best_seller)
product_share_job = _job(product_share)
segment_share_job = _job(segment_share)
category_share_job = _job(category_share)


def association_rules(spark: SparkSession, basket: DataFrame, min_percent: int = 1) -> DataFrame:
    """Rules from one or more products to another, with support, confidence and lift, for every frequent set of products.

    A set is frequent when at least ``min_percent`` of all transactions contain it. The sets are stored as ``basket_product_sets``.
    """
    store = TableStore(spark)
    baskets = store.write(basket.groupBy("txn_id").agg(F.collect_set("prod_id").alias("products")), "basket_products")
    total = baskets.count()
    sets = store.write(frequent_sets(baskets, "products", total, min_percent), "basket_product_sets")
    return rules_of_sets(sets, total)


def association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repeats don't change the set of products, so the raw lines are used as they are.
    return association_rules(spark, read_table(spark, data_dir, "basket_lines"))


def monthly_report(basket: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Transactions, units, revenue, discount and net revenue per month by product, segment, category and in total.

    Lines of unknown products stay, under the name ``unknown``. Each line counts once on each of the four levels; they are summed per
    transaction first, so distinct transactions need no second pass and no level's counting is left to a single task.
    """
    def level(name: str, item, label):
        return F.struct(F.lit(name).alias("level"), F.coalesce(item, F.lit("unknown")).alias("item"), F.coalesce(label, F.lit("unknown")).alias("name"))

    levels = F.explode(F.array(
        level("product", F.col("prod_id"), F.col("product_name")),
        level("segment", F.col("segment_id").cast("string"), F.col("segment_name")),
        level("category", F.col("category_id").cast("string"), F.col("category_name")),
        level("total", F.lit("all"), F.lit("all"))))
    lines = basket.join(catalogue.drop("price"), basket.prod_id == catalogue.product_id, "left")
    lines = lines.select(to_month("start_txn_time").alias("month"), levels.alias("l"), "txn_id", _qty().alias("q"), _revenue().alias("r"), _discount_hundredths().alias("d"))
    keys = ["month", "level", "item"]
    per_txn = lines.select("month", "l.*", "txn_id", "q", "r", "d").groupBy(*keys, "txn_id").agg(
        F.min("name").alias("name"), *[F.sum(c).alias(c) for c in "qrd"])
    totals = per_txn.groupBy(*keys).agg(
        F.min("name").alias("name"), F.count("*").alias("transactions"), F.sum("q").alias("quantity"), F.sum("r").alias("revenue"), F.sum("d").alias("d"))
    return totals.select(
        *keys, "name", "transactions", "quantity", "revenue", ratio(F.col("d"), F.lit(100), 2, 20).alias("discount"),
        ratio(F.col("revenue") * 100 - F.col("d"), F.lit(100), 2, 20).alias("net_revenue"))


BASKET_MONTHLY_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines),
j AS (SELECT CAST(date_trunc('month', l.start_txn_time) AS DATE) AS month, l.*, p.* EXCLUDE (price)
      FROM l LEFT JOIN product_details p ON l.prod_id = p.product_id),
u AS (SELECT 'product' AS level, prod_id AS item, coalesce(product_name, 'unknown') AS name, * FROM j UNION ALL
      SELECT 'segment', coalesce(CAST(segment_id AS VARCHAR), 'unknown'), coalesce(segment_name, 'unknown'), * FROM j UNION ALL
      SELECT 'category', coalesce(CAST(category_id AS VARCHAR), 'unknown'), coalesce(category_name, 'unknown'), * FROM j UNION ALL
      SELECT 'total', 'all', 'all', * FROM j)
SELECT month, level, item, min(name) AS name, CAST(count(DISTINCT txn_id) AS BIGINT) AS transactions,
       CAST(sum(qty) AS BIGINT) AS quantity, CAST(sum(CAST(qty AS BIGINT) * price) AS BIGINT) AS revenue,
       CAST(CAST(sum(CAST(qty AS HUGEINT) * price * discount) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS discount,
       CAST(CAST(sum(CAST(qty AS HUGEINT) * price * (100 - discount)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS net_revenue
FROM u GROUP BY 1, 2, 3
"""


def monthly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the report as ``basket_monthly_report``."""
    return TableStore(spark).write(monthly_report(lines(spark, data_dir), products(spark, data_dir)), "basket_monthly_report")
