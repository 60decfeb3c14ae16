"""Subscription reports over plan-change histories.

``subscriptions`` has one row per plan change: customer, plan code and start date. Codes: 0 trial,
1 basic monthly, 2 pro monthly, 3 pro annual, 4 churn. Exact repeated rows are delivery artefacts
and count once; rows without a start date are left out of ordered histories. A history is ordered
by start date, ties on a date broken by plan code. Shares divide by the distinct customers of the
whole table.

After repeats are removed a customer has at most one row per date and plan, so the per-customer
window that numbers a history is bounded by the calendar, however many rows arrive for one
customer. Snapshots and first/last rows use struct ``min``/``max`` aggregations instead.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.functions.dates import to_month
from storelens.functions.numbers import percent, ratio
from storelens.operators.lifecycle import histogram, state_at, time_between, transitions
from storelens.operators.periods import filled_balance
from storelens.sources.tables import TableStore, read_table, values

TRIAL, BASIC, PRO, ANNUAL, CHURN = 0, 1, 2, 3, 4
# Plan codes and their names.
PLANS = [(0, "trial"), (1, "basic monthly"), (2, "pro monthly"), (3, "pro annual"), (4, "churn")]
_PLANS_SQL = "(VALUES (0, 'trial'), (1, 'basic monthly'), (2, 'pro monthly'), (3, 'pro annual'), (4, 'churn'))"


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriptions")


def plans(spark: SparkSession) -> DataFrame:
    return values(spark, PLANS, "plan_id INT, plan_name STRING")


def unique_rows(subs: DataFrame) -> DataFrame:
    return subs.distinct()


def history(subs: DataFrame) -> DataFrame:
    """Each customer's ordered history: step number, plan, start date, and the next plan and date."""
    dated = unique_rows(subs).filter(F.col("start_date").isNotNull())
    numbered = transitions(
        dated,
        "customer_id",
        "plan_id",
        ["start_date", "plan_id"],
        next_cols=[("plan_id", "next_plan_id"), ("start_date", "next_start_date")],
    )
    return numbered.select("customer_id", "step", "plan_id", "start_date", "next_plan_id", "next_start_date")


_HISTORY_CTE = """h AS (
  SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS step, plan_id, start_date,
         lead(plan_id) OVER w AS next_plan_id, lead(start_date) OVER w AS next_start_date
  FROM (SELECT DISTINCT * FROM subscriptions) WHERE start_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))"""
SUBSCRIPTION_HISTORY_SQL = f"WITH {_HISTORY_CTE} SELECT * FROM h"
_ALL_CUSTOMERS = "(SELECT CAST(count(DISTINCT customer_id) AS HUGEINT) AS total FROM subscriptions)"


def _all_customers(subs: DataFrame):
    """Distinct customers of the whole table, as a scalar subquery column."""
    return subs.agg(F.count_distinct("customer_id")).scalar()


def churn_rate(subs: DataFrame) -> DataFrame:
    """Customers ever seen, distinct churn rows, and churns as a percentage of customers."""
    churns = unique_rows(subs).filter(F.col("plan_id") == CHURN).agg(F.count("*").alias("churns"))
    counted = churns.withColumn("customers", _all_customers(subs))
    return counted.select("customers", "churns", percent(F.col("churns"), F.col("customers"), 1, 5).alias("rate"))


SUBSCRIPTION_CHURN_RATE_SQL = f"""
WITH c AS (SELECT CAST(count(*) AS HUGEINT) AS churns FROM (SELECT DISTINCT * FROM subscriptions) WHERE plan_id = 4),
t AS {_ALL_CUSTOMERS}
SELECT CAST(total AS BIGINT) AS customers, CAST(churns AS BIGINT) AS churns,
       CAST(CAST((2 * churns * 1000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS rate
FROM c, t
"""


def trials_by_month(subs: DataFrame) -> DataFrame:
    """Trial starts per calendar month, years pooled, with the full month name."""
    trials = unique_rows(subs).filter((F.col("plan_id") == TRIAL) & F.col("start_date").isNotNull())
    per_month = trials.groupBy(F.month("start_date").alias("month_number")).agg(F.count("*").alias("trials"))
    name = F.date_format(F.make_date(F.lit(2000), F.col("month_number"), F.lit(1)), "MMMM")
    return per_month.select(F.col("month_number").cast("int"), name.alias("month_name"), "trials")


SUBSCRIPTION_TRIALS_BY_MONTH_SQL = """
SELECT CAST(month(start_date) AS INTEGER) AS month_number, monthname(start_date) AS month_name,
       CAST(count(*) AS BIGINT) AS trials
FROM (SELECT DISTINCT * FROM subscriptions) WHERE plan_id = 0 AND start_date IS NOT NULL GROUP BY 1, 2
"""


def starts_since(spark: SparkSession, subs: DataFrame, since: dt.date) -> DataFrame:
    """Plan starts on or after ``since``, per plan, with the plan's name (NULL for unknown codes)."""
    starts = (
        unique_rows(subs)
        .filter(F.col("start_date") >= F.lit(since))
        .groupBy("plan_id")
        .agg(F.count("*").alias("starts"))
    )
    return starts.join(plans(spark), "plan_id", "left").select("plan_id", "plan_name", "starts")


SUBSCRIPTION_STARTS_SINCE_SQL = f"""
SELECT s.plan_id, p.plan_name, CAST(count(*) AS BIGINT) AS starts
FROM (SELECT DISTINCT * FROM subscriptions) s LEFT JOIN {_PLANS_SQL} p(plan_id, plan_name) ON s.plan_id = p.plan_id
WHERE s.start_date >= DATE '2023-01-01' GROUP BY 1, 2
"""


def churn_after_trial(subs: DataFrame) -> DataFrame:
    """Customers whose first row is the trial and whose second is churn, and their percentage."""
    h = history(subs).filter(F.col("step") == 1)
    n = h.filter((F.col("plan_id") == TRIAL) & (F.col("next_plan_id") == CHURN)).agg(F.count("*").alias("customers"))
    counted = n.withColumn("_total", _all_customers(subs))
    return counted.select("customers", percent(F.col("customers"), F.col("_total"), 0, 5).alias("rate"))


SUBSCRIPTION_CHURN_AFTER_TRIAL_SQL = f"""
WITH {_HISTORY_CTE},
c AS (SELECT CAST(count(*) AS HUGEINT) AS customers FROM h WHERE step = 1 AND plan_id = 0 AND next_plan_id = 4),
t AS {_ALL_CUSTOMERS}
SELECT CAST(customers AS BIGINT) AS customers,
       CAST((2 * customers * 100 + total) // (2 * total) AS DECIMAL(5,0)) AS rate
FROM c, t
"""


def plan_after_trial(spark: SparkSession, subs: DataFrame) -> DataFrame:
    """The plan following each trial row, with distinct customers and their share of all customers."""
    nxt = (
        history(subs)
        .filter((F.col("plan_id") == TRIAL) & F.col("next_plan_id").isNotNull())
        .groupBy(F.col("next_plan_id").alias("plan_id"))
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    return (
        nxt.join(plans(spark), "plan_id", "left")
        .withColumn("_total", _all_customers(subs))
        .select("plan_id", "plan_name", "customers", percent(F.col("customers"), F.col("_total")).alias("share"))
    )


SUBSCRIPTION_PLAN_AFTER_TRIAL_SQL = f"""
WITH {_HISTORY_CTE},
n AS (SELECT next_plan_id AS plan_id, CAST(count(DISTINCT customer_id) AS HUGEINT) AS customers
      FROM h WHERE plan_id = 0 AND next_plan_id IS NOT NULL GROUP BY 1),
t AS {_ALL_CUSTOMERS}
SELECT n.plan_id, p.plan_name, CAST(customers AS BIGINT) AS customers,
       CAST(CAST((2 * customers * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS share
FROM n LEFT JOIN {_PLANS_SQL} p(plan_id, plan_name) ON n.plan_id = p.plan_id, t
"""


def plan_snapshot(spark: SparkSession, subs: DataFrame, on: dt.date) -> DataFrame:
    """Plan in force on ``on`` per customer, counted per plan, with its share of all customers."""
    in_force = state_at(unique_rows(subs).filter(F.col("start_date").isNotNull()), "customer_id", "start_date", "plan_id", F.lit(on))
    per_plan = in_force.groupBy("plan_id").agg(F.count("*").alias("customers"))
    return (
        per_plan.join(plans(spark), "plan_id", "left")
        .withColumn("_total", _all_customers(subs))
        .select("plan_id", "plan_name", "customers", percent(F.col("customers"), F.col("_total")).alias("share"))
    )


SUBSCRIPTION_PLAN_SNAPSHOT_SQL = f"""
WITH s AS (SELECT customer_id, max({{'d': start_date, 'p': plan_id}}) AS last
           FROM subscriptions WHERE start_date <= DATE '2022-12-31' GROUP BY 1),
n AS (SELECT last.p AS plan_id, CAST(count(*) AS HUGEINT) AS customers FROM s GROUP BY 1),
t AS {_ALL_CUSTOMERS}
SELECT n.plan_id, p.plan_name, CAST(customers AS BIGINT) AS customers,
       CAST(CAST((2 * customers * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS share
FROM n LEFT JOIN {_PLANS_SQL} p(plan_id, plan_name) ON n.plan_id = p.plan_id, t
"""


def annual_upgrades(subs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct customers starting the annual plan between ``start`` and ``end`` inclusive."""
    return subs.filter(
        (F.col("plan_id") == ANNUAL) & F.col("start_date").between(F.lit(start), F.lit(end))
    ).agg(F.count_distinct("customer_id").alias("customers"))


SUBSCRIPTION_ANNUAL_UPGRADES_SQL = """
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM subscriptions
WHERE plan_id = 3 AND start_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
"""


def _trial_to_annual(subs: DataFrame) -> DataFrame:
    return time_between(subs, "customer_id", "plan_id", "start_date", TRIAL, ANNUAL)


def days_to_annual(subs: DataFrame) -> DataFrame:
    """Customers with a trial and an annual plan, and the mean days between their first of each."""
    gaps = _trial_to_annual(subs)
    return gaps.agg(
        F.count("*").alias("customers"), ratio(F.sum("days"), F.count("*"), 0, 12).alias("days")
    )


_GAPS_CTE = """g AS (SELECT customer_id, date_diff('day', min(start_date) FILTER (WHERE plan_id = 0),
                                              min(start_date) FILTER (WHERE plan_id = 3)) AS days
           FROM subscriptions WHERE start_date IS NOT NULL GROUP BY 1
           HAVING count(*) FILTER (WHERE plan_id = 0) > 0 AND count(*) FILTER (WHERE plan_id = 3) > 0)"""
SUBSCRIPTION_DAYS_TO_ANNUAL_SQL = f"""
WITH {_GAPS_CTE},
s AS (SELECT CAST(count(*) AS HUGEINT) AS n, CAST(sum(days) AS HUGEINT) AS s FROM g)
SELECT CAST(n AS BIGINT) AS customers,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(12,0)) END AS days
FROM s
"""


def days_to_annual_buckets(subs: DataFrame, width: int = 30) -> DataFrame:
    """Trial-to-annual gaps in ``width``-day buckets labelled with their true bounds."""
    return histogram(_trial_to_annual(subs), "days", width)


SUBSCRIPTION_DAYS_TO_ANNUAL_BUCKETS_SQL = f"""
WITH {_GAPS_CTE}
SELECT CAST(30 * floor(days / 30) AS INTEGER) AS bucket_start,
       CAST(CAST(30 * floor(days / 30) AS INTEGER) AS VARCHAR) || ' - ' ||
       CAST(CAST(30 * floor(days / 30) + 29 AS INTEGER) AS VARCHAR) || ' days' AS label,
       CAST(count(*) AS BIGINT) AS customers
FROM g GROUP BY 1, 2
"""


def downgrades(subs: DataFrame, year: int) -> DataFrame:
    """Customers with a pro monthly row directly followed by basic monthly starting in ``year``."""
    h = history(subs)
    moved = h.filter(
        (F.col("plan_id") == PRO) & (F.col("next_plan_id") == BASIC) & (F.year("next_start_date") == year)
    )
    return moved.agg(F.count_distinct("customer_id").alias("customers"))


SUBSCRIPTION_DOWNGRADES_SQL = f"""
WITH {_HISTORY_CTE}
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM h
WHERE plan_id = 2 AND next_plan_id = 1 AND year(next_start_date) = 2022
"""


def cohort_retention(subs: DataFrame) -> DataFrame:
    """Per joining month and later month, how many of the cohort's customers are subscribed at the month's end.

    A customer's last plan in a month holds until the next change. Joins and leavings are summed per cohort and month
    first; the running total of these few sums is the number of subscribers.
    """
    dated = subs.filter(F.col("start_date").isNotNull())
    ends = dated.groupBy("customer_id", to_month("start_date").alias("month")).agg(F.max(F.struct("start_date", "plan_id")).alias("last"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    active = (F.col("last.plan_id") != CHURN).cast("bigint")
    steps = ends.select("customer_id", "month", F.first("month").over(by_month).alias("cohort"), active.alias("active"))
    steps = steps.withColumn("net", F.col("active") - F.coalesce(F.lag("active").over(by_month), F.lit(0)))
    sums = steps.groupBy("cohort", "month").agg(F.sum("net").alias("net"), F.count_if(F.col("month") == F.col("cohort")).alias("joined"))
    sized = sums.withColumn("customers", F.sum("joined").over(Window.partitionBy("cohort")))
    months = filled_balance(sized.select("cohort", "month", "customers", "net"), "cohort")
    return months.select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "customers",
        F.col("closing_balance").alias("active"), percent(F.col("closing_balance"), F.col("customers"), 2, 5).alias("retention"))


SUBSCRIPTION_COHORT_RETENTION_SQL = """
WITH s AS (SELECT customer_id, plan_id, start_date, CAST(date_trunc('month', start_date) AS DATE) AS month
           FROM subscriptions WHERE start_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM s GROUP BY 1),
g AS (SELECT customer_id, cohort, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM s), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
e AS (SELECT g.customer_id, g.cohort, g.month, arg_max(s.plan_id, (s.start_date, s.plan_id)) AS plan_id
      FROM g JOIN s ON s.customer_id = g.customer_id AND s.month <= g.month GROUP BY 1, 2, 3),
n AS (SELECT cohort, month, count(*) AS customers, count(*) FILTER (WHERE plan_id <> 4) AS active FROM e GROUP BY 1, 2)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, customers, active,
       CAST(((2 * active * 10000 + customers) // (2 * customers)) * 0.01 AS DECIMAL(5,2)) AS retention
FROM n
"""


# ---------------------------------------------------------------- jobs over a data folder

SINCE = dt.date(2023, 1, 1)
SNAPSHOT_DAY = dt.date(2022, 12, 31)
UPGRADE_RANGE = (dt.date(2022, 1, 1), dt.date(2022, 12, 31))
DOWNGRADE_YEAR = 2022


def history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ordered histories as ``subscription_history``."""
    return TableStore(spark).write(history(subscriptions(spark, data_dir)), "subscription_history")


def churn_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_rate(subscriptions(spark, data_dir))


def trials_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials_by_month(subscriptions(spark, data_dir))


def starts_since_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return starts_since(spark, subscriptions(spark, data_dir), SINCE)


def churn_after_trial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_after_trial(subscriptions(spark, data_dir))


def plan_after_trial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_after_trial(spark, subscriptions(spark, data_dir))


def plan_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_snapshot(spark, subscriptions(spark, data_dir), SNAPSHOT_DAY)


def annual_upgrades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_upgrades(subscriptions(spark, data_dir), *UPGRADE_RANGE)


def days_to_annual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_to_annual(subscriptions(spark, data_dir))


def days_to_annual_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_to_annual_buckets(subscriptions(spark, data_dir))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(subscriptions(spark, data_dir))


def downgrades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return downgrades(subscriptions(spark, data_dir), DOWNGRADE_YEAR)


# Prices of the paid plans, and the months between two payments.
PRICES = [(BASIC, "9.90", 1), (PRO, "19.90", 1), (ANNUAL, "199.00", 12)]


def store_price_list(spark: SparkSession) -> DataFrame:
    """The plans with their prices, stored as ``subscription_plans``; plans without a price are free."""
    store = TableStore(spark)
    store.declare("subscription_plans", "plan_id INT, plan_name STRING, price DECIMAL(5,2), months INT")
    prices = {plan: (Decimal(price), months) for plan, price, months in PRICES}
    rows = [(plan, name, *prices.get(plan, (None, None))) for plan, name in PLANS]
    return store.write(values(spark, rows, "plan_id INT, plan_name STRING, price DECIMAL(5,2), months INT"), "subscription_plans")


def payments(subs: DataFrame, price_list: DataFrame, year: int) -> DataFrame:
    """What each customer's history makes due in ``year``: a row per payment.

    Payments are due on the start date and every so many months counted from it, on the last day where a month lacks that day, while the
    plan runs. The first payment after a cheaper paid plan is lower by that plan's price. A plan that another one follows on the same
    day never runs.
    """
    running = subs.filter("start_date IS NOT NULL").groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
    by_start = Window.partitionBy("customer_id").orderBy("start_date")
    priced = running.join(price_list, "plan_id", "left").withColumns(
        {"_next": F.lead("start_date").over(by_start), "_before": F.lag("price").over(by_start)})
    first, last = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))
    until = F.least(F.date_add("_next", -1), last)
    paid = priced.filter(F.col("price").isNotNull()).withColumn("_until", until).filter("start_date <= _until")
    number = F.sequence(F.lit(0), F.floor(F.months_between(F.last_day("_until"), F.trunc("start_date", "month")) / F.col("months")).cast("int"))
    due = paid.withColumn("_k", F.explode(number)).withColumn("payment_date", F.add_months("start_date", F.col("_k") * F.col("months")))
    due = due.filter(F.col("payment_date").between(first, F.col("_until")))
    credit = F.when((F.col("_k") == 0) & (F.col("_before") < F.col("price")), F.col("_before")).otherwise(F.lit(0))
    by_date = Window.partitionBy("customer_id").orderBy("payment_date")
    return due.select(
        "customer_id", "payment_date", F.row_number().over(by_date).alias("payment_number"), "plan_id", "plan_name",
        (F.col("price") - credit).cast("decimal(5,2)").alias("amount"))


_PRICES_SQL = "(VALUES " + ", ".join(f"({plan}, {price}, {months})" for plan, price, months in PRICES) + ")"
SUBSCRIPTION_PAYMENTS_SQL = f"""
WITH r AS (SELECT customer_id, start_date, max(plan_id) AS plan_id FROM subscriptions WHERE start_date IS NOT NULL GROUP BY 1, 2),
p AS (SELECT r.*, n.plan_name, c.price, c.months, lead(start_date) OVER w AS following, lag(c.price) OVER w AS previous
      FROM r LEFT JOIN {_PRICES_SQL} c(plan_id, price, months) USING (plan_id) LEFT JOIN {_PLANS_SQL} n(plan_id, plan_name) USING (plan_id)
      WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)),
d AS (SELECT p.*, k, CAST(start_date + to_months(CAST(k * months AS INTEGER)) AS DATE) AS payment_date FROM p, range(0, 400) t(k) WHERE price IS NOT NULL)
SELECT customer_id, payment_date, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY payment_date) AS INTEGER) AS payment_number, plan_id, plan_name,
       CAST(price - CASE WHEN k = 0 AND previous < price THEN previous ELSE 0 END AS DECIMAL(5,2)) AS amount
FROM d WHERE year(payment_date) = 2023 AND (following IS NULL OR payment_date < following)
"""


def payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the payments of 2023 as ``subscription_payments``."""
    store, price_list = TableStore(spark), store_price_list(spark)
    store.declare(
        "subscription_payments", "customer_id BIGINT, payment_date DATE, payment_number INT, plan_id INT, plan_name STRING, amount DECIMAL(5,2)")
    return store.write(payments(subscriptions(spark, data_dir), price_list, 2023), "subscription_payments")


def monthly_values(price_list: DataFrame) -> DataFrame:
    """What a paid plan brings in a month, rounded half up to cents."""
    value = F.round(F.col("price") / F.col("months"), 2).cast("decimal(18,2)")
    return price_list.select("plan_id", value.alias("value"))


def revenue_changes(subs: DataFrame, price_list: DataFrame) -> DataFrame:
    """Monthly recurring revenue from each month's end to the next, and what moved it.

    Only months in which a customer's plan changes can move revenue, so a customer has a row for these alone; the balance of all
    customers is then carried over a row per month.
    """
    dated = subs.filter(F.col("start_date").isNotNull())
    ends = dated.groupBy("customer_id", to_month("start_date").alias("month")).agg(F.max(F.struct("start_date", "plan_id"))["plan_id"].alias("plan_id"))
    zero = F.lit(0).cast("decimal(18,2)")
    valued = ends.join(F.broadcast(monthly_values(price_list)), "plan_id", "left").withColumn("value", F.coalesce("value", zero))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    before = F.coalesce(F.lag("value").over(by_month), zero)
    paid_before = F.coalesce(F.max("value").over(by_month.rowsBetween(Window.unboundedPreceding, -1)), zero) > 0
    moved = valued.select("month", "value", before.alias("before"), paid_before.alias("known"), (F.col("value") - before).alias("change"))
    starts, stops = (F.col("before") == 0) & (F.col("value") > 0), (F.col("before") > 0) & (F.col("value") == 0)
    stays = (F.col("before") > 0) & (F.col("value") > 0)
    kinds = {"new_revenue": starts & ~F.col("known"), "returned": starts & F.col("known"), "upgraded": stays & (F.col("change") > 0),
             "downgraded": stays & (F.col("change") < 0), "lost": stops}
    per_month = moved.groupBy("month").agg(
        F.sum(starts.cast("bigint") - stops.cast("bigint")).alias("_more"), *(F.sum(F.when(is_kind, F.col("change"))).alias(name) for name, is_kind in kinds.items()))
    months = dated.agg(F.min(to_month("start_date")).alias("first"), F.max(to_month("start_date")).alias("last")).filter("first IS NOT NULL")
    months = months.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # The calendar bounds the rows of this window.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amounts = {name: F.coalesce(name, zero).cast("decimal(18,2)") for name in kinds}
    report = months.join(per_month, "month", "left").withColumns(amounts).withColumn("_change", sum((F.col(name) for name in kinds), zero))
    report = report.withColumns({"subscribers": F.coalesce(F.sum("_more").over(so_far), F.lit(0)), "closing": F.sum("_change").over(so_far).cast("decimal(18,2)")})
    opening = (F.col("closing") - F.col("_change")).cast("decimal(18,2)")
    return report.select("month", "subscribers", opening.alias("opening"), *kinds, "closing")


SUBSCRIPTION_REVENUE_CHANGES_SQL = f"""
WITH s AS (SELECT * FROM subscriptions WHERE start_date IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
v AS (SELECT m.month, s.customer_id, coalesce(arg_max(CAST(round(CAST(p.price AS DOUBLE) / p.months, 2) AS DECIMAL(18,2)), (s.start_date, s.plan_id)), 0) AS now
      FROM m JOIN s ON s.start_date <= last_day(m.month) JOIN (
        SELECT * FROM {_PRICES_SQL} c(plan_id, price, months) UNION ALL SELECT plan_id, 0, 1 FROM (SELECT DISTINCT plan_id FROM s)
        WHERE plan_id NOT IN (SELECT plan_id FROM {_PRICES_SQL} c(plan_id, price, months))) p ON p.plan_id = s.plan_id GROUP BY 1, 2),
c AS (SELECT *, coalesce(lag(now) OVER w, 0) AS was, coalesce(max(now) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS best
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY month))
SELECT month, CAST(count(*) FILTER (now > 0) AS BIGINT) AS subscribers, CAST(sum(was) AS DECIMAL(18,2)) AS opening,
       CAST(coalesce(sum(now - was) FILTER (was = 0 AND best = 0), 0) AS DECIMAL(18,2)) AS new_revenue,
       CAST(coalesce(sum(now - was) FILTER (was = 0 AND best > 0), 0) AS DECIMAL(18,2)) AS returned,
       CAST(coalesce(sum(now - was) FILTER (was > 0 AND now > was), 0) AS DECIMAL(18,2)) AS upgraded,
       CAST(coalesce(sum(now - was) FILTER (now > 0 AND now < was), 0) AS DECIMAL(18,2)) AS downgraded,
       CAST(coalesce(sum(now - was) FILTER (was > 0 AND now = 0), 0) AS DECIMAL(18,2)) AS lost, CAST(sum(now) AS DECIMAL(18,2)) AS closing
FROM c GROUP BY 1
"""


def revenue_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    price_list = values(spark, [(plan, Decimal(price), months) for plan, price, months in PRICES], "plan_id INT, price DECIMAL(5,2), months INT")
    return revenue_changes(subscriptions(spark, data_dir), price_list)


#: Days ahead for which churn is estimated.
HORIZON = 90
#: Past days, 30 days apart, on whose customers the risk is learned.
LESSONS = 12
#: Customers who have kept their plan this many times 30 days or longer are judged together.
AGE_CLASSES = 8
#: So many customers at the wider group's rate are added to each group, which steadies the rates of small groups.
STEADY = 20.0


def churn_risk(subs: DataFrame, day: dt.date) -> DataFrame:
    """The probability that each customer subscribing on ``day`` churns within ``HORIZON`` days, and whether they did.

    The risk is the share that churned in as many days among past customers on the same plan for about as long. The past days end early
    enough for their outcome to be known on ``day``, so later rows never change a risk.
    """
    by_start = Window.partitionBy("customer_id").orderBy("start_date", "plan_id")
    churn = F.min(F.when(F.col("plan_id") == CHURN, F.col("start_date"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    kept = unique_rows(subs).filter(F.col("start_date").isNotNull()).withColumns({"_next": F.lead("start_date").over(by_start), "_churn": churn})
    days = F.array(F.lit(day), *(F.lit(day - dt.timedelta(HORIZON + 30 * k)) for k in range(LESSONS)))
    held = F.filter(days, lambda d: (F.col("start_date") <= d) & (F.col("_next").isNull() | (d < F.col("_next"))))
    seen = kept.filter(F.col("plan_id") != CHURN).withColumn("_day", F.explode(held)).select(
        "customer_id", "plan_id", "_day", F.least(F.floor(F.date_diff("_day", "start_date") / 30), F.lit(AGE_CLASSES)).alias("_age"),
        F.coalesce(F.col("_churn") <= F.date_add("_day", HORIZON), F.lit(False)).alias("churned"))

    past = F.col("_day") < F.lit(day)
    groups = seen.groupBy("plan_id", "_age").agg(F.count_if(past).alias("_n"), F.count_if(past & F.col("churned")).alias("_lost"))

    def rate(window, wider):
        return (F.sum("_lost").over(window) + STEADY * wider) / (F.sum("_n").over(window) + STEADY)

    # A row per plan and age class.
    everyone = (F.sum("_lost").over(Window.partitionBy()) + 1) / (F.sum("_n").over(Window.partitionBy()) + 2)
    risk = rate(Window.partitionBy("plan_id", "_age"), rate(Window.partitionBy("_age"), everyone))
    risks = groups.select("plan_id", "_age", risk.alias("risk"))
    return seen.filter(~past).join(F.broadcast(risks), ["plan_id", "_age"]).select("customer_id", "plan_id", "risk", "churned")


def churn_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_risk(subscriptions(spark, data_dir), dt.date(2023, 3, 31))
