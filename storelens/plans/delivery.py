"""Delivery reports over pizza order lines and runner assignments.

``pizza_orders`` has one row per item ordered; an exact repeat is a second identical item and
counts. ``runner_orders`` has one row per order assignment; exact repeats are delivery artefacts
and count once. Raw text uses three spellings of "missing" (NULL, empty or blank text, the word
null) and quantities carry unit words (``12.4km``, ``25 mins``), so every report reads them through
the cleaning helpers. An order is delivered when it has a run whose cancellation is missing.

Order lines are the large side. Reports that meet runs first reduce lines to one row per order
(or per order and the attribute they need) with a map-side-combined aggregation, so the join
moves compact rows and an order with very many lines does not skew it. Pizza and topping names
come from the shared ``region`` and ``nation`` tables (pizza id is ``r_regionkey``, topping id is
``n_nationkey``), which are fixed-size lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.dates import sunday_week, to_month
from storelens.functions.numbers import percent, ratio
from storelens.functions.text import explode_list, is_missing, normalize_missing, split_ids, strip_units
from storelens.operators.ranking import best_per_group, top_k
from storelens.operators.shares import pivot_counts
from storelens.sources.tables import TableStore, read_table

PIZZA_IDS = (0, 1, 2, 3, 4)
PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_orders")


def raw_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runner_orders")


def pizza_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizza lookup: ``region`` rows, pizza id ``r_regionkey`` and name ``r_name``."""
    return read_table(spark, data_dir, "region").select(
        F.col("r_regionkey").alias("pizza_id"), F.col("r_name").alias("pizza_name")
    )


def toppings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topping lookup: ``nation`` rows, topping id ``n_nationkey`` and name ``n_name``."""
    return read_table(spark, data_dir, "nation").select(
        F.col("n_nationkey").alias("topping_id"),
        F.col("n_name").alias("topping_name"),
        F.col("n_regionkey").alias("pizza_id"),
    )


# ---------------------------------------------------------------- cleaning


def parse_pickup(c) -> F.Column:
    """``YYYY-MM-DD HH:MM:SS`` text as a zone-free timestamp; NULL when missing or unreadable."""
    text = F.trim(c)
    return F.when(text.rlike(PICKUP_PATTERN), text.try_cast("timestamp_ntz"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Every missing-list marker in ``exclusions`` and ``extras`` becomes empty text; others are trimmed."""
    return normalize_missing(lines, ["exclusions", "extras"], to="").select(
        "order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"
    )


DELIVERY_CLEAN_ORDERS_SQL = r"""
SELECT order_id, customer_id, pizza_id,
       CASE WHEN exclusions IS NULL OR regexp_matches(exclusions, '^\s*(null)?\s*$', 'i') THEN '' ELSE trim(exclusions) END
           AS exclusions,
       CASE WHEN extras IS NULL OR regexp_matches(extras, '^\s*(null)?\s*$', 'i') THEN '' ELSE trim(extras) END AS extras,
       order_time
FROM pizza_orders
"""


def typed_runs(runs: DataFrame, distance_type: str = "decimal(10,2)") -> DataFrame:
    """Missing markers to NULL first, then units stripped and values typed; adds ``delivered``."""
    cleaned = normalize_missing(runs, ["pickup_time", "distance", "duration", "cancellation"])
    return cleaned.select(
        "order_id",
        "runner_id",
        parse_pickup(F.col("pickup_time")).alias("pickup_time"),
        strip_units("distance", distance_type).alias("distance_km"),
        strip_units("duration", "int").alias("duration_min"),
        "cancellation",
        F.col("cancellation").isNull().alias("delivered"),
    )


_TYPED_RUNS_SQL = r"""
SELECT order_id, runner_id,
       CASE WHEN NOT m_pickup AND regexp_matches(trim(pickup_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END AS pickup_time,
       CASE WHEN NOT m_distance THEN TRY_CAST(regexp_replace(distance, '[A-Za-z\s]', '', 'g') AS DECIMAL(10,2)) END
           AS distance_km,
       CASE WHEN NOT m_duration THEN TRY_CAST(regexp_replace(duration, '[A-Za-z\s]', '', 'g') AS INTEGER) END
           AS duration_min,
       CASE WHEN NOT m_cancel THEN trim(cancellation) END AS cancellation,
       m_cancel AS delivered
FROM (SELECT *,
             pickup_time IS NULL OR regexp_matches(pickup_time, '^\s*(null)?\s*$', 'i') AS m_pickup,
             distance IS NULL OR regexp_matches(distance, '^\s*(null)?\s*$', 'i') AS m_distance,
             duration IS NULL OR regexp_matches(duration, '^\s*(null)?\s*$', 'i') AS m_duration,
             cancellation IS NULL OR regexp_matches(cancellation, '^\s*(null)?\s*$', 'i') AS m_cancel
      FROM {source})
"""
DELIVERY_CLEAN_RUNS_SQL = _TYPED_RUNS_SQL.replace("{source}", "runner_orders")
# Runs with exact repeats collapsed, typed: the starting point of most run reports below.
_RUNS_CTE = "runs AS (" + _TYPED_RUNS_SQL.replace("DECIMAL(10,2)", "DECIMAL(18,6)").replace("{source}", "(SELECT DISTINCT * FROM runner_orders)") + ")"


def runs(raw: DataFrame) -> DataFrame:
    """Typed runs with exact repeated rows counted once and distances to the millimetre, for reports that round once."""
    return typed_runs(raw.distinct(), "decimal(18,6)")


def delivered_orders(typed: DataFrame) -> DataFrame:
    """Distinct ids of orders with at least one delivered run."""
    return typed.filter("delivered").select("order_id").distinct()


def _topping_ids(df: DataFrame, keep: list[str]) -> DataFrame:
    """``kind`` ('exclusion' or 'extra') and ``topping_id`` per listed id, with the ``keep`` columns."""
    lists = F.array(
        F.struct(F.lit("exclusion").alias("kind"), split_ids("exclusions").alias("ids")),
        F.struct(F.lit("extra").alias("kind"), split_ids("extras").alias("ids")),
    )
    per_list = df.select(*keep, F.explode(lists).alias("_l"))
    return per_list.select(F.col("_l.kind").alias("kind"), *keep, F.explode("_l.ids").alias("topping_id"))


def topping_bridges(lines: DataFrame) -> DataFrame:
    """One row per topping id in each line's exclusions and extras lists, with ``kind``.

    Lists are split on commas and blanks; non-numeric pieces are dropped; repeats are kept.
    """
    return _topping_ids(lines, ["order_id", "pizza_id"])


DELIVERY_TOPPING_BRIDGES_SQL = r"""
WITH l AS (SELECT 'exclusion' AS kind, order_id, pizza_id, exclusions AS list FROM pizza_orders
           UNION ALL SELECT 'extra', order_id, pizza_id, extras FROM pizza_orders),
p AS (SELECT kind, order_id, pizza_id, unnest(string_split_regex(coalesce(list, ''), '[,\s]+')) AS piece FROM l)
SELECT kind, order_id, pizza_id, TRY_CAST(piece AS INTEGER) AS topping_id
FROM p WHERE regexp_matches(piece, '^[0-9]+$') AND TRY_CAST(piece AS INTEGER) IS NOT NULL
"""


def recipe_bridge(recipes: DataFrame, topping_names: DataFrame) -> DataFrame:
    """One row per pizza and topping of its recipe text (split on commas and blanks), with the name."""
    exploded = explode_list(recipes, "toppings", ["pizza_id"], "topping_id")
    names = topping_names.select("topping_id", "topping_name")
    return exploded.join(names, "topping_id", "left").select("pizza_id", "topping_id", "topping_name")


# ---------------------------------------------------------------- volumes


def volume(lines: DataFrame) -> DataFrame:
    """Items ordered and distinct orders, cancelled ones included."""
    return lines.agg(F.count("*").alias("items"), F.count_distinct("order_id").alias("orders"))


DELIVERY_VOLUME_SQL = """
SELECT CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM pizza_orders
"""


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Items ordered per hour of day."""
    return lines.groupBy(F.hour("order_time").alias("hour")).agg(F.count("*").alias("items"))


DELIVERY_HOURLY_VOLUME_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS items FROM pizza_orders GROUP BY 1
"""


def weekday_volume(lines: DataFrame) -> DataFrame:
    """Items ordered per day of week, with its name and number (Sunday 1 .. Saturday 7)."""
    per_day = lines.groupBy(F.dayofweek("order_time").alias("weekday_number")).agg(F.count("*").alias("items"))
    # Any date with that weekday number names it; 2023-01-01 was a Sunday.
    name = F.date_format(F.date_add(F.lit("2023-01-01").cast("date"), F.col("weekday_number") - 1), "EEEE")
    return per_day.select(name.alias("weekday"), F.col("weekday_number").cast("int"), "items")


DELIVERY_WEEKDAY_VOLUME_SQL = """
SELECT dayname(order_time) AS weekday, CAST(dayofweek(order_time) + 1 AS INTEGER) AS weekday_number,
       CAST(count(*) AS BIGINT) AS items
FROM pizza_orders GROUP BY 1, 2
"""


def customer_item_matrix(lines: DataFrame) -> DataFrame:
    """Per customer, lines of each pizza id 0-4, zero-filled."""
    return pivot_counts(lines, ["customer_id"], "pizza_id", PIZZA_IDS, F.lit(1).cast("bigint"), lambda v: f"pizza_{v}")


DELIVERY_CUSTOMER_ITEM_MATRIX_SQL = """
SELECT customer_id,
""" + ",\n".join(
    f"       CAST(count(*) FILTER (WHERE pizza_id = {p}) AS BIGINT) AS pizza_{p}" for p in PIZZA_IDS
) + """
FROM pizza_orders GROUP BY 1
"""


# ---------------------------------------------------------------- delivered lines


def completed_by_runner(typed: DataFrame) -> DataFrame:
    """Delivered runs per runner, 0 for runners whose every order was cancelled."""
    return typed.groupBy("runner_id").agg(F.count_if("delivered").alias("delivered"))


DELIVERY_COMPLETED_BY_RUNNER_SQL = f"""
WITH {_RUNS_CTE}
SELECT runner_id, CAST(count(*) FILTER (WHERE delivered) AS BIGINT) AS delivered FROM runs GROUP BY 1
"""


def success_rate(typed: DataFrame) -> DataFrame:
    """Percentage of each runner's assigned runs that were delivered."""
    per_runner = typed.groupBy("runner_id").agg(F.count_if("delivered").alias("d"), F.count("*").alias("n"))
    return per_runner.select("runner_id", percent(F.col("d"), F.col("n")).alias("rate"))


DELIVERY_SUCCESS_RATE_SQL = f"""
WITH {_RUNS_CTE},
r AS (SELECT runner_id, CAST(count(*) FILTER (WHERE delivered) AS HUGEINT) AS d, CAST(count(*) AS HUGEINT) AS n
      FROM runs GROUP BY 1)
SELECT runner_id, CAST(CAST((2 * d * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS rate FROM r
"""


def delivered_by_item(lines: DataFrame, typed: DataFrame, names: DataFrame) -> DataFrame:
    """Delivered lines per pizza name."""
    per_order = lines.groupBy("order_id", "pizza_id").agg(F.count("*").alias("n"))
    done = per_order.join(delivered_orders(typed), "order_id", "left_semi")
    return done.join(names, "pizza_id").groupBy("pizza_name").agg(F.sum("n").alias("delivered"))


DELIVERY_DELIVERED_BY_ITEM_SQL = f"""
WITH {_RUNS_CTE},
d AS (SELECT DISTINCT order_id FROM runs WHERE delivered)
SELECT r.r_name AS pizza_name, CAST(count(*) AS BIGINT) AS delivered
FROM pizza_orders l JOIN d ON l.order_id = d.order_id JOIN region r ON l.pizza_id = r.r_regionkey
GROUP BY 1
"""


def largest_order(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """The delivered order with the most lines, smaller order id first on ties."""
    per_order = lines.groupBy("order_id").agg(F.count("*").alias("items"))
    done = per_order.join(delivered_orders(typed), "order_id", "left_semi")
    return top_k(done, [F.col("items").desc(), F.col("order_id").asc()], 1, rank_col=None)


DELIVERY_LARGEST_ORDER_SQL = f"""
WITH {_RUNS_CTE},
d AS (SELECT DISTINCT order_id FROM runs WHERE delivered)
SELECT l.order_id, CAST(count(*) AS BIGINT) AS items
FROM pizza_orders l JOIN d ON l.order_id = d.order_id GROUP BY 1 ORDER BY items DESC, l.order_id LIMIT 1
"""


def changes_by_customer(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """Per customer, delivered lines with no change, with any change, and with both lists."""
    ex, xt = ~is_missing("exclusions"), ~is_missing("extras")
    per_order = lines.groupBy("order_id", "customer_id").agg(
        F.count_if(~ex & ~xt).alias("unchanged"),
        F.count_if(ex | xt).alias("changed"),
        F.count_if(ex & xt).alias("both"),
    )
    done = per_order.join(delivered_orders(typed), "order_id", "left_semi")
    return done.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in ("unchanged", "changed", "both")])


DELIVERY_CHANGES_BY_CUSTOMER_SQL = rf"""
WITH {_RUNS_CTE},
d AS (SELECT DISTINCT order_id FROM runs WHERE delivered),
l AS (SELECT customer_id,
             NOT (exclusions IS NULL OR regexp_matches(exclusions, '^\s*(null)?\s*$', 'i')) AS ex,
             NOT (extras IS NULL OR regexp_matches(extras, '^\s*(null)?\s*$', 'i')) AS xt
      FROM pizza_orders p WHERE p.order_id IN (SELECT order_id FROM d))
SELECT customer_id,
       CAST(count(*) FILTER (WHERE NOT ex AND NOT xt) AS BIGINT) AS unchanged,
       CAST(count(*) FILTER (WHERE ex OR xt) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE ex AND xt) AS BIGINT) AS both
FROM l GROUP BY 1
"""


# ---------------------------------------------------------------- times and distances


def _minutes(start: str, end: str) -> F.Column:
    """Whole minutes elapsed from ``start`` to ``end`` (truncated toward zero, no time zone)."""
    return F.timestamp_diff("MINUTE", F.col(start), F.col(end))


def pickup_minutes(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """Per runner, the mean whole minutes from order to pickup over ordered items."""
    per_time = lines.groupBy("order_id", "order_time").agg(F.count("*").alias("n"))
    picked = typed.filter(F.col("pickup_time").isNotNull()).select("order_id", "runner_id", "pickup_time")
    pairs = per_time.join(picked, "order_id").withColumn("m", _minutes("order_time", "pickup_time"))
    per_runner = pairs.groupBy("runner_id").agg(
        F.sum(F.col("m").cast("bigint") * F.col("n")).alias("s"), F.sum("n").alias("k")
    )
    return per_runner.select("runner_id", ratio(F.col("s"), F.col("k"), 2, 12).alias("minutes"))


DELIVERY_PICKUP_MINUTES_SQL = f"""
WITH {_RUNS_CTE},
p AS (SELECT r.runner_id, date_sub('minute', l.order_time, r.pickup_time) AS m
      FROM pizza_orders l JOIN runs r ON l.order_id = r.order_id WHERE r.pickup_time IS NOT NULL),
s AS (SELECT runner_id, CAST(sum(m) AS HUGEINT) AS s, CAST(count(*) AS HUGEINT) AS k FROM p GROUP BY 1)
SELECT runner_id,
       CAST(CAST(sign(s) * ((2 * abs(s) * 100 + k) // (2 * k)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS minutes
FROM s
"""


def prep_time_by_size(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """Mean preparation minutes of picked-up orders, grouped by the order's line count.

    An order's wait is the mean over its lines and, where several pickups are recorded, over these. Waits are summed in
    parts of a minute that up to 16 pickups divide evenly, so the mean is exact.
    """
    parts = 720_720
    per_time = lines.groupBy("order_id", "order_time").agg(F.count("*").alias("n"))
    picked = typed.filter(F.col("pickup_time").isNotNull()).select("order_id", "pickup_time").distinct()
    pairs = per_time.join(picked, "order_id").withColumn("m", _minutes("order_time", "pickup_time"))
    per_pickup = pairs.groupBy("order_id", "pickup_time").agg(
        F.sum("n").alias("items"), F.sum(F.col("m").cast("bigint") * F.col("n")).alias("s")
    )
    per_order = per_pickup.groupBy("order_id", "items").agg(F.expr(f"sum(s) * {parts} div count(*)").alias("s"))
    per_size = per_order.groupBy("items").agg(F.sum("s").alias("s"), F.count("*").alias("orders"))
    return per_size.select(
        F.col("items").cast("bigint"), ratio(F.col("s"), F.col("items") * F.col("orders") * parts, 2, 12).alias("minutes")
    )


DELIVERY_PREP_TIME_BY_SIZE_SQL = f"""
WITH {_RUNS_CTE},
r AS (SELECT DISTINCT order_id, pickup_time FROM runs WHERE pickup_time IS NOT NULL),
o AS (SELECT r.order_id, r.pickup_time, count(*) AS items,
             CAST(sum(date_sub('minute', l.order_time, r.pickup_time)) AS HUGEINT) AS s
      FROM pizza_orders l JOIN r ON l.order_id = r.order_id GROUP BY 1, 2),
w AS (SELECT order_id, items, sum(s) * 720720 // count(*) AS s FROM o GROUP BY 1, 2),
z AS (SELECT items, sum(s) AS s, CAST(count(*) AS HUGEINT) * items * 720720 AS k FROM w GROUP BY items)
SELECT CAST(items AS BIGINT) AS items,
       CAST(CAST(sign(s) * ((2 * abs(s) * 100 + k) // (2 * k)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS minutes
FROM z
"""


def customer_distance(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """Per customer, the mean run distance over ordered items whose run has a distance."""
    per_order = lines.groupBy("order_id", "customer_id").agg(F.count("*").alias("n"))
    with_km = typed.filter(F.col("distance_km").isNotNull()).select(
        "order_id", (F.col("distance_km") * 1_000_000).cast("bigint").alias("mm")
    )
    pairs = per_order.join(with_km, "order_id")
    per_customer = pairs.groupBy("customer_id").agg(
        F.sum(F.col("mm") * F.col("n")).alias("s"), F.sum("n").alias("k")
    )
    return per_customer.select("customer_id", ratio(F.col("s"), F.col("k") * 1_000_000, 2, 12).alias("km"))


DELIVERY_CUSTOMER_DISTANCE_SQL = f"""
WITH {_RUNS_CTE},
p AS (SELECT l.customer_id, CAST(r.distance_km * 1000000 AS HUGEINT) AS c
      FROM pizza_orders l JOIN runs r ON l.order_id = r.order_id WHERE r.distance_km IS NOT NULL),
s AS (SELECT customer_id, sum(c) AS s, CAST(count(*) AS HUGEINT) * 1000000 AS k FROM p GROUP BY 1)
SELECT customer_id, CAST(CAST((2 * s * 100 + k) // (2 * k) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS km FROM s
"""


def duration_range(typed: DataFrame) -> DataFrame:
    """Longest minus shortest delivery duration in minutes, compared as numbers."""
    return typed.agg((F.max("duration_min") - F.min("duration_min")).cast("int").alias("minutes"))


DELIVERY_DURATION_RANGE_SQL = f"""
WITH {_RUNS_CTE}
SELECT CAST(max(duration_min) - min(duration_min) AS INTEGER) AS minutes FROM runs
"""


def speed(typed: DataFrame) -> DataFrame:
    """Per picked-up run: duration in hours, distance and km/h (from unrounded hours)."""
    picked = typed.filter(F.col("pickup_time").isNotNull())
    mm = (F.col("distance_km") * 1_000_000).cast("bigint")
    minutes = F.col("duration_min").cast("bigint")
    return picked.select(
        "runner_id",
        "order_id",
        ratio(minutes, F.lit(60), 2, 12).alias("hours"),
        F.col("distance_km").cast("decimal(10,2)").alias("km"),
        ratio(mm * 60, minutes * 1_000_000, 2, 12).alias("kmh"),
    )


DELIVERY_SPEED_SQL = f"""
WITH {_RUNS_CTE}
SELECT runner_id, order_id,
       CAST(CAST((2 * CAST(duration_min AS HUGEINT) * 100 + 60) // 120 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))
           AS hours,
       CAST(distance_km AS DECIMAL(10,2)) AS km,
       CASE WHEN duration_min <> 0 THEN
            CAST(CAST(sign(duration_min) * ((2 * CAST(distance_km * 1000000 AS HUGEINT) * 60 * 100 + abs(duration_min) * 1000000)
                      // (2 * abs(CAST(duration_min AS HUGEINT)) * 1000000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS kmh
FROM runs WHERE pickup_time IS NOT NULL
"""


# ---------------------------------------------------------------- toppings


def ingredient_list(names: DataFrame, topping_names: DataFrame) -> DataFrame:
    """Each pizza's recipe toppings as one text, names joined by ', ' in topping id order.

    The recipe of a pizza is the toppings whose ``pizza_id`` is that pizza. Collecting names per
    pizza is bounded by the fixed topping catalogue.
    """
    per_pizza = topping_names.groupBy("pizza_id").agg(
        F.array_sort(F.collect_list(F.struct("topping_id", "topping_name"))).alias("_t")
    )
    return per_pizza.join(names, "pizza_id").select(
        "pizza_id", "pizza_name", F.array_join(F.col("_t.topping_name"), ", ").alias("ingredients")
    )


DELIVERY_INGREDIENT_LIST_SQL = """
SELECT r.r_regionkey AS pizza_id, r.r_name AS pizza_name,
       string_agg(n.n_name, ', ' ORDER BY n.n_nationkey) AS ingredients
FROM region r JOIN nation n ON n.n_regionkey = r.r_regionkey GROUP BY 1, 2
"""


def top_toppings(lines: DataFrame, topping_names: DataFrame) -> DataFrame:
    """Most often added and most often excluded topping, over all ordered items.

    Lines are first counted per distinct pair of list texts, which are few, so the split and
    explode run once per distinct text rather than once per line.
    """
    per_text = lines.groupBy("exclusions", "extras").agg(F.count("*").alias("n"))
    counts = _topping_ids(per_text, ["n"]).groupBy("kind", "topping_id").agg(F.sum("n").alias("times"))
    best = best_per_group(counts, ["kind"], [F.col("times").desc(), F.col("topping_id").asc()])
    names = topping_names.select("topping_id", "topping_name")
    return best.join(names, "topping_id", "left").select("kind", "topping_id", "topping_name", "times")


DELIVERY_TOP_TOPPINGS_SQL = f"""
WITH b AS ({DELIVERY_TOPPING_BRIDGES_SQL}),
c AS (SELECT kind, topping_id, count(*) AS times FROM b GROUP BY 1, 2),
t AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY times DESC, topping_id) AS rn FROM c)
SELECT t.kind, t.topping_id, n.n_name AS topping_name, CAST(t.times AS BIGINT) AS times
FROM t LEFT JOIN nation n ON t.topping_id = n.n_nationkey WHERE rn = 1
"""


def orphan_orders(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Orders with lines but no run row ('no_run'), or a run row but no lines ('no_lines')."""
    line_ids = lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    run_ids = raw.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    no_run = line_ids.join(run_ids, "order_id", "left_anti").withColumn("side", F.lit("no_run"))
    no_lines = run_ids.join(line_ids, "order_id", "left_anti").withColumn("side", F.lit("no_lines"))
    return no_run.unionByName(no_lines)


DELIVERY_ORPHAN_ORDERS_SQL = """
SELECT order_id, 'no_run' AS side FROM (SELECT order_id FROM pizza_orders WHERE order_id IS NOT NULL
                                         EXCEPT SELECT order_id FROM runner_orders)
UNION ALL
SELECT order_id, 'no_lines' FROM (SELECT order_id FROM runner_orders WHERE order_id IS NOT NULL
                                   EXCEPT SELECT order_id FROM pizza_orders)
"""


# ---------------------------------------------------------------- jobs over a data folder


def clean_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw order lines and store them as ``delivery_lines``."""
    return TableStore(spark).write(clean_lines(order_lines(spark, data_dir)), "delivery_lines")


def clean_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw runner assignments and store them as ``delivery_runs``."""
    return TableStore(spark).write(typed_runs(raw_runs(spark, data_dir)), "delivery_runs")


def topping_bridges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the exclusion and extra bridges as ``delivery_exclusions`` and ``delivery_extras``."""
    store = TableStore(spark)
    bridges = topping_bridges(order_lines(spark, data_dir))
    exclusions = store.write(bridges.filter(F.col("kind") == "exclusion"), "delivery_exclusions")
    extras = store.write(bridges.filter(F.col("kind") == "extra"), "delivery_extras")
    return exclusions.unionByName(extras)


def volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume(order_lines(spark, data_dir))


def hourly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_volume(order_lines(spark, data_dir))


def weekday_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_volume(order_lines(spark, data_dir))


def customer_item_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_item_matrix(order_lines(spark, data_dir))


def completed_by_runner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return completed_by_runner(runs(raw_runs(spark, data_dir)))


def success_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate(runs(raw_runs(spark, data_dir)))


def delivered_by_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_by_item(order_lines(spark, data_dir), runs(raw_runs(spark, data_dir)), pizza_names(spark, data_dir))


def largest_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_order(order_lines(spark, data_dir), runs(raw_runs(spark, data_dir)))


def changes_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes_by_customer(order_lines(spark, data_dir), runs(raw_runs(spark, data_dir)))


def pickup_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_minutes(order_lines(spark, data_dir), runs(raw_runs(spark, data_dir)))


def prep_time_by_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep_time_by_size(order_lines(spark, data_dir), runs(raw_runs(spark, data_dir)))


def customer_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_distance(order_lines(spark, data_dir), runs(raw_runs(spark, data_dir)))


def duration_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_range(typed_runs(raw_runs(spark, data_dir)))


def speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed(runs(raw_runs(spark, data_dir)))


def ingredient_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredient_list(pizza_names(spark, data_dir), toppings(spark, data_dir))


def top_toppings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_toppings(order_lines(spark, data_dir), toppings(spark, data_dir))


def orphan_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_orders(order_lines(spark, data_dir), raw_runs(spark, data_dir))


def weekly_signups(runners: DataFrame, anchor) -> DataFrame:
    """Runners registered per Sunday-based week, counted from the week of ``anchor`` as week 1."""
    week = sunday_week("registration_date") - sunday_week(F.lit(anchor)) + 1
    return runners.groupBy(week.cast("int").alias("week")).agg(F.count("*").alias("runners"))


def ingredient_usage(lines: DataFrame, typed: DataFrame, recipes: DataFrame, topping_names: DataFrame) -> DataFrame:
    """Portions of each topping used per month for delivered items: those of the recipe, less removed ones, plus added ones.

    ``recipes`` has a row per pizza and topping. A line removes a topping of its recipe once, however often it names it; each named extra
    is a portion. Lines are counted per month and pizza before they meet recipes.
    """
    delivered = lines.join(delivered_orders(typed).select("order_id"), "order_id", "left_semi").withColumn("month", to_month("order_time"))
    keys, n = ["month", "topping_id"], F.count("*").alias("n")
    recipes = recipes.select("pizza_id", "topping_id")
    standard = delivered.groupBy("month", "pizza_id").agg(n).join(recipes, "pizza_id").select(*keys, F.lit("standard").alias("kind"), "n")
    removed = delivered.select("month", "pizza_id", F.explode(F.array_distinct(split_ids("exclusions"))).alias("topping_id"))
    removed = removed.groupBy("month", "pizza_id", "topping_id").agg(n).join(recipes, ["pizza_id", "topping_id"], "left_semi")
    added = delivered.select("month", F.explode(split_ids("extras")).alias("topping_id")).groupBy(*keys).agg(n)
    every = standard.union(removed.select(*keys, F.lit("removed"), "n")).union(added.select(*keys, F.lit("added"), "n"))
    totals = every.groupBy(*keys).agg(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(k) for k in ("standard", "removed", "added")])
    used = totals.withColumn("used", F.col("standard") - F.col("removed") + F.col("added"))
    return used.join(topping_names.select("topping_id", "topping_name"), "topping_id", "left").select(
        *keys, "topping_name", "standard", "removed", "added", "used")


_IDS_SQL = "list_filter(regexp_split_to_array(coalesce({}, ''), '[,\\s]+'), lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)"
DELIVERY_INGREDIENT_USAGE_SQL = f"""
WITH d AS (SELECT DISTINCT order_id FROM runner_orders WHERE cancellation IS NULL OR regexp_full_match(lower(trim(cancellation)), '(null)?')),
l AS (SELECT row_number() OVER () AS line, CAST(date_trunc('month', order_time) AS DATE) AS month, pizza_id,
             {_IDS_SQL.format('exclusions')} AS gone, {_IDS_SQL.format('extras')} AS more FROM pizza_orders SEMI JOIN d USING (order_id)),
p AS (SELECT month, n_nationkey AS topping_id, 1 AS standard, CASE WHEN list_contains(list_transform(gone, lambda x: CAST(x AS INTEGER)), n_nationkey) THEN 1 ELSE 0 END AS removed, 0 AS added
      FROM l JOIN nation ON n_regionkey = pizza_id
      UNION ALL SELECT month, CAST(unnest(more) AS INTEGER), 0, 0, 1 FROM l)
SELECT month, CAST(topping_id AS INTEGER) AS topping_id, n_name AS topping_name, CAST(sum(standard) AS BIGINT) AS standard, CAST(sum(removed) AS BIGINT) AS removed,
       CAST(sum(added) AS BIGINT) AS added, CAST(sum(standard) - sum(removed) + sum(added) AS BIGINT) AS used
FROM p LEFT JOIN nation ON topping_id = n_nationkey GROUP BY 1, 2, 3
"""


def ingredient_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    names = toppings(spark, data_dir)
    return ingredient_usage(order_lines(spark, data_dir), runs(raw_runs(spark, data_dir)), names, names)


def runner_satisfaction(raw: DataFrame, ratings: DataFrame) -> DataFrame:
    """Runners ranked by the mean rating of the orders they delivered; runners without ratings have no rank.

    An order's rating is its latest from 1 to 5 stars, the lowest if several came at once.
    """
    valid = ratings.filter(F.col("rating").between(1, 5))
    latest = valid.groupBy("order_id").agg(F.max_by("rating", F.struct("rated_at", -F.col("rating"))).alias("rating"))
    orders = raw.select("runner_id", F.when(is_missing("cancellation"), F.col("order_id")).alias("order_id")).distinct()
    per_runner = orders.join(latest, "order_id", "left").groupBy("runner_id").agg(
        F.count("order_id").alias("delivered"), F.count("rating").alias("rated"), F.sum("rating").alias("_sum"))
    mean = F.col("_sum") / F.col("rated")
    # Equal quotients are equal as doubles. The ranking has a row per runner.
    rank = F.rank().over(Window.orderBy(F.when(F.col("rated") > 0, mean).desc_nulls_last())).cast("bigint")
    return per_runner.select(
        "runner_id", "delivered", "rated", ratio("_sum", "rated", 2, 3).alias("average_rating"), F.when(F.col("rated") > 0, rank).alias("satisfaction_rank"))


DELIVERY_RUNNER_SATISFACTION_SQL = """
WITH r AS (SELECT order_id, rating FROM runner_ratings WHERE rating BETWEEN 1 AND 5
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rated_at DESC, rating) = 1),
o AS (SELECT DISTINCT runner_id, order_id FROM runner_orders WHERE cancellation IS NULL OR regexp_full_match(lower(trim(cancellation)), '(null)?')),
s AS (SELECT runner_id, count(o.order_id) AS delivered, count(r.rating) AS rated, CAST(sum(r.rating) AS HUGEINT) AS total
      FROM (SELECT DISTINCT runner_id FROM runner_orders) LEFT JOIN o USING (runner_id) LEFT JOIN r USING (order_id) GROUP BY 1)
SELECT runner_id, CAST(delivered AS BIGINT) AS delivered, CAST(rated AS BIGINT) AS rated,
       CASE WHEN rated > 0 THEN CAST(CAST((200 * total + rated) // (2 * rated) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2)) END AS average_rating,
       CASE WHEN rated > 0 THEN CAST(1 + (SELECT count(*) FROM s t WHERE t.rated > 0 AND t.total * s.rated > s.total * t.rated) AS BIGINT) END AS satisfaction_rank
FROM s
"""


def runner_satisfaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner_satisfaction(raw_runs(spark, data_dir), read_table(spark, data_dir, "runner_ratings"))


def order_facts(lines: DataFrame, raw: DataFrame, ratings: DataFrame) -> DataFrame:
    """All orders with their items, run and rating: a row per run, and one for each order without a run.

    Item lines and ratings are reduced together to a row per order before they meet the runs. An order's rating is its latest from 1 to 5
    stars, the lowest if several came at once.
    """
    ordered = lines.select("order_id", "customer_id", "order_time", F.lit(1).alias("_item"))
    stars = ratings.select("order_id", "rating", F.when(F.col("rating").between(1, 5), F.struct("rated_at", -F.col("rating"))).alias("_rank"))
    orders = ordered.unionByName(stars, allowMissingColumns=True).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("ordered_at"), F.count("_item").alias("items"),
        F.max_by("rating", "_rank").alias("rating"))
    facts = orders.join(typed_runs(raw.distinct()), "order_id", "full")
    return facts.withColumnRenamed("pickup_time", "picked_up_at").select(
        "order_id", "customer_id", "ordered_at", F.coalesce("items", F.lit(0)).alias("items"), "runner_id", "delivered", "picked_up_at",
        _minutes("ordered_at", "picked_up_at").alias("wait_min"), "distance_km", "duration_min", "rating")


DELIVERY_ORDER_FACTS_SQL = f"""
WITH runs AS ({_TYPED_RUNS_SQL.replace("{source}", "(SELECT DISTINCT * FROM runner_orders)")}),
l AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS ordered_at, count(*) AS items FROM pizza_orders GROUP BY 1),
g AS (SELECT order_id, rating FROM runner_ratings WHERE rating BETWEEN 1 AND 5
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rated_at DESC, rating) = 1),
o AS (SELECT order_id FROM pizza_orders UNION SELECT order_id FROM runner_ratings UNION SELECT order_id FROM runner_orders)
SELECT order_id, customer_id, ordered_at, CAST(coalesce(items, 0) AS BIGINT) AS items, runner_id, delivered, pickup_time AS picked_up_at,
       date_sub('minute', ordered_at, pickup_time) AS wait_min, distance_km, duration_min, rating
FROM o LEFT JOIN l USING (order_id) LEFT JOIN runs USING (order_id) LEFT JOIN g USING (order_id)
"""


def order_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the facts of all orders as ``delivery_order_facts``."""
    facts = order_facts(order_lines(spark, data_dir), raw_runs(spark, data_dir), read_table(spark, data_dir, "runner_ratings"))
    return TableStore(spark).write(facts, "delivery_order_facts")
