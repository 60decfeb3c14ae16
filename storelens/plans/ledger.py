"""Ledger reports: node allocation, transaction totals, deposit habits and monthly balances.

``customer_nodes`` allocates customers to nodes within regions over time; ``customer_transactions``
holds deposits, purchases and withdrawals (an exact repeat is a genuine second transaction and
counts; a NULL amount counts as 0 in balances). Region names come from the shared ``region`` table.
Balances are computed per customer and month: an aggregation first, then a running total over at
most one row per month of a customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.dates import to_month
from storelens.functions.numbers import ratio
from storelens.operators.periods import filled_balance, running_balance
from storelens.operators.shares import two_level_agg
from storelens.sources.tables import TableStore, read_table


def nodes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_nodes")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_transactions")


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region").select(
        F.col("r_regionkey").alias("region_id"), F.col("r_name").alias("region_name")
    )


def nodes(alloc: DataFrame) -> DataFrame:
    """Distinct node ids over the whole network, region ignored."""
    return alloc.agg(F.count_distinct("node_id").alias("nodes"))


LEDGER_NODES_SQL = "SELECT CAST(count(DISTINCT node_id) AS BIGINT) AS nodes FROM customer_nodes"


def nodes_by_region(alloc: DataFrame, region_names: DataFrame) -> DataFrame:
    """Per region present: its name, distinct nodes and distinct customers ever allocated there."""
    per_region = alloc.groupBy("region_id").agg(
        F.count_distinct("node_id").alias("nodes"), F.count_distinct("customer_id").alias("customers")
    )
    return per_region.join(region_names, "region_id", "left").select("region_id", "region_name", "nodes", "customers")


LEDGER_NODES_BY_REGION_SQL = """
SELECT c.region_id, r.r_name AS region_name, CAST(count(DISTINCT c.node_id) AS BIGINT) AS nodes,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers
FROM customer_nodes c LEFT JOIN region r ON c.region_id = r.r_regionkey GROUP BY 1, 2
"""


def totals_by_type(txns: DataFrame) -> DataFrame:
    """Transactions and total amount per transaction type as written."""
    return txns.groupBy("txn_type").agg(
        F.count("*").alias("txns"), F.sum(F.col("txn_amount").cast("bigint")).alias("amount")
    )


LEDGER_TOTALS_BY_TYPE_SQL = """
SELECT txn_type, CAST(count(*) AS BIGINT) AS txns, CAST(sum(txn_amount) AS BIGINT) AS amount
FROM customer_transactions GROUP BY 1
"""


def average_deposits(txns: DataFrame, deposit: str = "deposit") -> DataFrame:
    """Mean deposit count and mean total deposited per depositing customer, exact to 4 places."""
    per_customer = (
        txns.filter(F.col("txn_type") == deposit)
        .groupBy("customer_id")
        .agg(F.count("*").alias("k"), F.sum(F.coalesce(F.col("txn_amount").cast("bigint"), F.lit(0))).alias("s"))
    )
    return per_customer.agg(
        ratio(F.sum("k"), F.count("*"), 4, 20).alias("deposits"),
        ratio(F.sum("s"), F.count("*"), 4, 20).alias("amount"),
    )


LEDGER_AVERAGE_DEPOSITS_SQL = """
WITH c AS (SELECT customer_id, CAST(count(*) AS HUGEINT) AS k, CAST(sum(coalesce(txn_amount, 0)) AS HUGEINT) AS s
           FROM customer_transactions WHERE txn_type = 'deposit' GROUP BY 1),
t AS (SELECT sum(k) AS k, sum(s) AS s, CAST(count(*) AS HUGEINT) AS n FROM c)
SELECT CASE WHEN n > 0 THEN CAST(CAST((2 * k * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(20,4)) END
           AS deposits,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.0001
                                 AS DECIMAL(20,4)) END AS amount
FROM t
"""


def active_by_month(txns: DataFrame) -> DataFrame:
    """Per month, customers with at least two deposits and at least one purchase or withdrawal."""
    t = F.col("txn_type")
    return two_level_agg(
        txns.withColumn("month", to_month("txn_date")),
        ["customer_id", "month"],
        [F.count_if(t == "deposit").alias("d"), F.count_if((t == "purchase") | (t == "withdrawal")).alias("pw")],
        ["month"],
        [F.count("*").alias("customers")],
        where=(F.col("d") >= 2) & (F.col("pw") >= 1),
    )


LEDGER_ACTIVE_BY_MONTH_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
                  count(*) FILTER (WHERE txn_type = 'deposit') AS d,
                  count(*) FILTER (WHERE txn_type IN ('purchase', 'withdrawal')) AS pw
           FROM customer_transactions GROUP BY 1, 2)
SELECT month, CAST(count(*) AS BIGINT) AS customers FROM c WHERE d >= 2 AND pw >= 1 GROUP BY 1
"""


def closing_balance(txns: DataFrame, deposit: str = "deposit") -> DataFrame:
    """Per customer and active month: net change (deposits add, other types subtract) and closing balance."""
    amount = F.coalesce(F.col("txn_amount").cast("bigint"), F.lit(0).cast("bigint"))
    return running_balance(
        txns, "customer_id", to_month("txn_date"), amount, F.col("txn_type") == deposit
    ).select("customer_id", "month", "net", "closing_balance")


LEDGER_CLOSING_BALANCE_SQL = """
WITH n AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
                  sum(CASE WHEN txn_type = 'deposit' THEN coalesce(txn_amount, 0) ELSE -coalesce(txn_amount, 0) END) AS net
           FROM customer_transactions GROUP BY 1, 2)
SELECT customer_id, month, CAST(net AS BIGINT) AS net,
       CAST(sum(net) OVER (PARTITION BY customer_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS closing_balance
FROM n
"""


def closing_balance_filled(txns: DataFrame, deposit: str = "deposit") -> DataFrame:
    """Closing balance for every month from each customer's first through the table's last month."""
    return with_idle_months(closing_balance(txns, deposit).select("customer_id", "month", "net"))


def with_idle_months(net: DataFrame) -> DataFrame:
    """The same from each customer's net change in active months."""
    return filled_balance(net, "customer_id").select("customer_id", "month", "net", "closing_balance")


LEDGER_CLOSING_BALANCE_FILLED_SQL = """
WITH n AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
                  sum(CASE WHEN txn_type = 'deposit' THEN coalesce(txn_amount, 0) ELSE -coalesce(txn_amount, 0) END) AS net
           FROM customer_transactions GROUP BY 1, 2),
l AS (SELECT max(month) AS last FROM n),
g AS (SELECT customer_id, CAST(unnest(generate_series(min(month), (SELECT last FROM l), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM n GROUP BY 1),
f AS (SELECT g.customer_id, g.month, coalesce(n.net, 0) AS net FROM g LEFT JOIN n USING (customer_id, month))
SELECT customer_id, month, CAST(net AS BIGINT) AS net,
       CAST(sum(net) OVER (PARTITION BY customer_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS closing_balance
FROM f
"""


# ---------------------------------------------------------------- jobs over a data folder


def nodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nodes(nodes_table(spark, data_dir))


def nodes_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nodes_by_region(nodes_table(spark, data_dir), regions(spark, data_dir))


def totals_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_by_type(transactions(spark, data_dir))


def average_deposits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_deposits(transactions(spark, data_dir))


def active_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_by_month(transactions(spark, data_dir))


def closing_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly balances as ``ledger_closing_balance``."""
    return TableStore(spark).write(closing_balance(transactions(spark, data_dir)), "ledger_closing_balance")


def closing_balance_filled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the gap-filled monthly balances as ``ledger_closing_balance_filled``."""
    active = closing_balance_job(spark, data_dir).select("customer_id", "month", "net")
    return TableStore(spark).write(with_idle_months(active), "ledger_closing_balance_filled")


OPEN_END = "9999-12-31"


def reallocation_days(alloc: DataFrame, region_names: DataFrame) -> DataFrame:
    """Days customers stay on a node before being moved, per region: count, mean and percentiles.

    Each closed allocation (its end date is not the open-ended 9999-12-31) lasts
    ``end_date - start_date`` days. Per region: ``allocations``, ``mean_days`` (exact, 2 places) and
    the median, 80th and 95th percentiles with linear interpolation, to 2 places (interpolated day
    counts are multiples of 0.05, so the rounding is exact). The exact ``percentile``
    aggregate keeps one counter per distinct day count, and day counts are bounded by the calendar,
    so its memory does not grow with the number of allocations.
    """
    closed = alloc.filter(F.col("end_date") != F.lit(OPEN_END).cast("date")).select(
        "region_id", F.datediff("end_date", "start_date").alias("days")
    )
    per_region = closed.groupBy("region_id").agg(
        F.count("*").alias("allocations"),
        ratio(F.sum("days"), F.count("*"), 2, 12).alias("mean_days"),
        F.round(F.percentile("days", F.lit(0.5)), 2).cast("decimal(12,2)").alias("median_days"),
        F.round(F.percentile("days", F.lit(0.8)), 2).cast("decimal(12,2)").alias("p80_days"),
        F.round(F.percentile("days", F.lit(0.95)), 2).cast("decimal(12,2)").alias("p95_days"),
    )
    return per_region.join(region_names, "region_id", "left").select(
        "region_id", "region_name", "allocations", "mean_days", "median_days", "p80_days", "p95_days"
    )


LEDGER_REALLOCATION_DAYS_SQL = """
WITH c AS (SELECT region_id, date_diff('day', start_date, end_date) AS days FROM customer_nodes
           WHERE end_date <> DATE '9999-12-31'),
s AS (SELECT region_id, CAST(count(*) AS HUGEINT) AS n, CAST(sum(days) AS HUGEINT) AS t,
             quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.8) AS p80_days,
             quantile_cont(days, 0.95) AS p95_days
      FROM c GROUP BY 1)
SELECT s.region_id, r.r_name AS region_name, CAST(n AS BIGINT) AS allocations,
       CAST(CAST(sign(t) * ((2 * abs(t) * 100 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS mean_days,
       CAST(round(median_days, 2) AS DECIMAL(12,2)) AS median_days, CAST(round(p80_days, 2) AS DECIMAL(12,2)) AS p80_days,
       CAST(round(p95_days, 2) AS DECIMAL(12,2)) AS p95_days
FROM s LEFT JOIN region r ON s.region_id = r.r_regionkey
"""


def reallocation_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reallocation_days(nodes_table(spark, data_dir), regions(spark, data_dir))


def node_balances(alloc: DataFrame, txns: DataFrame, deposit: str = "deposit") -> DataFrame:
    """Customers on each node at every month's end, and the money that they hold.

    Allocations and balances both become a row per customer and month end, within the months that have transactions, so they meet by
    equality. Balances are carried over idle months; a customer without any transaction so far has 0.
    """
    months = txns.agg(F.min(to_month("txn_date")).alias("first"), F.max(to_month("txn_date")).alias("last"))
    first, last = months.select("first").scalar(), months.select("last").scalar()
    start = F.greatest(to_month("start_date"), first)
    # The month of the end date counts only if the allocation lasts to its last day.
    end = F.add_months(to_month(F.date_add(F.least("end_date", F.last_day(last)), 1)), -1)
    held = alloc.withColumns({"_start": start, "_end": end}).filter("_start <= _end").select(
        "customer_id", "region_id", "node_id", F.explode(F.sequence("_start", "_end", F.expr("INTERVAL 1 MONTH"))).alias("month")).distinct()
    balances = closing_balance_filled(txns, deposit).select("customer_id", "month", "closing_balance")
    return held.join(balances, ["customer_id", "month"], "left").groupBy(F.last_day("month").alias("month_end"), "region_id", "node_id").agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("closing_balance"), F.lit(0).cast("bigint")).alias("balance"))


LEDGER_NODE_BALANCES_SQL = """
WITH e AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(txn_date)), max(txn_date), INTERVAL 1 MONTH)) AS DATE) AS m
           FROM customer_transactions),
d AS (SELECT last_day(m) AS month_end FROM e),
n AS (SELECT DISTINCT d.month_end, c.region_id, c.node_id, c.customer_id FROM d JOIN customer_nodes c ON d.month_end BETWEEN c.start_date AND c.end_date),
t AS (SELECT customer_id, txn_date, sum(CASE WHEN txn_type = 'deposit' THEN coalesce(txn_amount, 0) ELSE -coalesce(txn_amount, 0) END) AS net
      FROM customer_transactions GROUP BY 1, 2),
b AS (SELECT d.month_end, t.customer_id, sum(t.net) AS balance FROM d JOIN t ON t.txn_date <= d.month_end GROUP BY 1, 2)
SELECT month_end, region_id, node_id, CAST(count(*) AS BIGINT) AS customers, CAST(coalesce(sum(b.balance), 0) AS BIGINT) AS balance
FROM n LEFT JOIN b USING (month_end, customer_id) GROUP BY 1, 2, 3
"""


def node_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_balances(nodes_table(spark, data_dir), transactions(spark, data_dir))


def balance_forecast(alloc: DataFrame, txns: DataFrame, months: int = 3, deposit: str = "deposit") -> DataFrame:
    """The money held in each region: ``months`` ahead, and a check of the method on the last known ``months``.

    A forecast goes on from the last balance it may know by the mean monthly change of the ``months`` before it. A region is that of its
    customers' latest allocation, the smallest on a tie.
    """
    latest = alloc.groupBy("customer_id").agg(F.min_by("region_id", F.struct(-F.datediff("start_date", F.lit("1970-01-01")), "region_id")).alias("region_id"))
    last = txns.agg(F.max(to_month("txn_date"))).scalar()
    amount = F.coalesce(F.col("txn_amount").cast("bigint"), F.lit(0).cast("bigint"))
    net = txns.groupBy("customer_id", to_month("txn_date").alias("month")).agg(F.sum(F.when(F.col("txn_type") == deposit, amount).otherwise(-amount)).alias("net"))
    known = latest.join(net, "customer_id", "left")

    def balance(before: int):
        """The balance at the end of the month that lies ``before`` months before the last."""
        return F.coalesce(F.sum(F.when(F.col("month") <= F.add_months(last, -before), F.col("net"))), F.lit(0).cast("bigint"))

    regions = known.groupBy("region_id").agg(*[balance(k).alias(f"b{k}") for k in range(2 * months + 1)])

    def row(kind: str, ahead: int, base: int):
        step = (F.col(f"b{base}") - F.col(f"b{base + months}")) / months
        actual = F.col(f"b{base - ahead}") if kind == "check" else F.lit(None).cast("bigint")
        return F.struct(F.add_months(last, ahead - base).alias("month"), F.lit(kind).alias("kind"), actual.alias("actual"),
                        (F.col(f"b{base}") + ahead * step).cast("double").alias("forecast"))

    rows = [row(kind, ahead, base) for kind, base in (("check", months), ("forecast", 0)) for ahead in range(1, months + 1)]
    return regions.select("region_id", F.explode(F.array(*rows)).alias("r")).select("region_id", "r.*")


def balance_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_forecast(nodes_table(spark, data_dir), transactions(spark, data_dir))


def overdrafts(txns: DataFrame, deposit: str = "deposit") -> DataFrame:
    """Every unbroken run of days on which a customer's balance was below zero, up to the table's last day.

    A balance holds from its day until the next one with transactions, so idle days need no rows. An overdraft that lasts to the last day
    is open and has no end date.
    """
    amount = F.coalesce("txn_amount", F.lit(0))
    signed = F.when(F.col("txn_type") == deposit, amount).otherwise(-amount)
    daily = txns.groupBy("customer_id", "txn_date").agg(F.sum(signed).alias("_net"))
    by_day = Window.partitionBy("customer_id").orderBy("txn_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = daily.withColumns({"balance": F.sum("_net").over(so_far), "_until": F.date_add(F.lead("txn_date").over(by_day), -1)})
    # Days at zero or above, counted so far, tell the runs between them apart.
    runs = balances.withColumn("_run", F.count_if(F.col("balance") >= 0).over(so_far)).filter("balance < 0")
    found = runs.groupBy("customer_id", "_run").agg(
        F.min("txn_date").alias("start_date"), F.max_by(F.struct("_until"), "txn_date")["_until"].alias("end_date"), F.min("balance").alias("lowest_balance"))
    last = txns.agg(F.max("txn_date")).scalar()
    days = F.date_diff(F.coalesce("end_date", last), "start_date") + 1
    return found.select("customer_id", "start_date", "end_date", days.alias("days"), "lowest_balance")


LEDGER_OVERDRAFTS_SQL = """
WITH t AS (SELECT customer_id, txn_date, sum(CASE WHEN txn_type = 'deposit' THEN coalesce(txn_amount, 0) ELSE -coalesce(txn_amount, 0) END) AS net
           FROM customer_transactions GROUP BY 1, 2),
f AS (SELECT customer_id, min(txn_date) AS first, (SELECT max(txn_date) FROM customer_transactions) AS last FROM t GROUP BY 1),
d AS (SELECT customer_id, last, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM f),
b AS (SELECT d.*, sum(coalesce(net, 0)) OVER (PARTITION BY d.customer_id ORDER BY day) AS balance
      FROM d LEFT JOIN t ON t.customer_id = d.customer_id AND t.txn_date = d.day),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS run FROM b WHERE balance < 0)
SELECT customer_id, min(day) AS start_date, CASE WHEN max(day) < any_value(last) THEN max(day) END AS end_date,
       CAST(count(*) AS INTEGER) AS days, CAST(min(balance) AS BIGINT) AS lowest_balance
FROM r GROUP BY customer_id, run
"""


def overdrafts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overdrafts(transactions(spark, data_dir))
