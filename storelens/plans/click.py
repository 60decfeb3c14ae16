"""Clickstream reports: visits, event mix, purchase rate, checkout drop-off and product funnels.

Input is ``web_events`` (one row per event of a visit; exact repeats are genuine deliveries and
count) and the ``page_hierarchy`` catalogue of 44 pages. Event types: 1 page view, 2 add to cart,
3 purchase, 4 ad impression, 5 ad click. Events on pages missing from the catalogue are ignored
wherever a report looks at pages. The catalogue is a fixed-size lookup, broadcast by Spark's
size-checked automatic broadcast, so events are never shuffled to meet it.

Visits of one heavy crawler cookie make up a large share of all events; every report aggregates by
visit or page with map-side combining, so no task receives a cookie's raw events whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.functions.dates import to_month
from storelens.functions.numbers import percent, ratio
from storelens.operators.funnel import item_funnel, session_flags, session_page_counts
from storelens.operators.ranking import best_per_group, top_k
from storelens.sources.tables import TableStore, read_table, values

VIEW, ADD, PURCHASE = 1, 2, 3
# Event type codes and their names.
EVENT_NAMES = [(1, "Page View"), (2, "Add to Cart"), (3, "Purchase"), (4, "Ad Impression"), (5, "Ad Click")]
CHECKOUT_PAGE = "Checkout"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_hierarchy")


def on_known_pages(ev: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Events of catalogued pages, with page name, category and product id."""
    return ev.join(catalogue, "page_id")


def _steps():
    t = F.col("event_type")
    return {"views": t == VIEW, "adds": t == ADD, "converts": t == PURCHASE}


# ---------------------------------------------------------------- visit-level reports


def visits_by_month(ev: DataFrame) -> DataFrame:
    """Distinct visits per calendar month of the event time (a visit spanning two months counts in both)."""
    return ev.groupBy(to_month("event_time").alias("month")).agg(F.count_distinct("visit_id").alias("visits"))


CLICK_VISITS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, CAST(count(DISTINCT visit_id) AS BIGINT) AS visits
FROM web_events GROUP BY 1
"""


def visits_approx(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visits per month with HyperLogLog++ (relative standard deviation ``rsd``).

    Each task keeps a fixed-size sketch per month and sketches merge on the shuffle, so the cost
    does not grow with the number of distinct visits. Repeated events and heavy visitors do not
    bias a distinct-count sketch; with ``rsd=0.01`` a 5% error is five standard deviations away.
    """
    return ev.groupBy(to_month("event_time").alias("month")).agg(
        F.approx_count_distinct("visit_id", rsd).alias("visits")
    )


def events_by_type(spark: SparkSession, ev: DataFrame) -> DataFrame:
    """Number of events of each named type; unknown codes are left out."""
    names = values(spark, EVENT_NAMES, "event_type INT, event_name STRING")
    counts = ev.groupBy("event_type").agg(F.count("*").alias("events"))
    return counts.join(names, "event_type").select("event_type", "event_name", "events")


CLICK_EVENTS_BY_TYPE_SQL = """
WITH n(event_type, event_name) AS (VALUES (1, 'Page View'), (2, 'Add to Cart'), (3, 'Purchase'),
                                          (4, 'Ad Impression'), (5, 'Ad Click'))
SELECT CAST(e.event_type AS INTEGER) AS event_type, n.event_name, CAST(count(*) AS BIGINT) AS events
FROM web_events e JOIN n ON e.event_type = n.event_type GROUP BY 1, 2
"""


def purchase_rate(ev: DataFrame) -> DataFrame:
    """Visits, visits with a purchase, and their percentage."""
    per_visit = session_flags(ev, "visit_id", {"purchases": F.col("event_type") == PURCHASE})
    return per_visit.agg(
        F.count("*").alias("visits"), F.count_if(F.col("purchases") > 0).alias("purchasing")
    ).withColumn("rate", percent(F.col("purchasing"), F.col("visits")))


CLICK_PURCHASE_RATE_SQL = """
WITH v AS (SELECT visit_id, max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS bought FROM web_events GROUP BY 1),
s AS (SELECT count(*) AS visits, sum(bought) AS purchasing FROM v)
SELECT CAST(visits AS BIGINT) AS visits, CAST(purchasing AS BIGINT) AS purchasing,
       CAST(CAST((2 * CAST(purchasing AS HUGEINT) * 10000 + visits) // (2 * visits) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(5,2)) AS rate
FROM s
"""


def checkout_dropoff(ev: DataFrame, catalogue: DataFrame, checkout_page: str = CHECKOUT_PAGE) -> DataFrame:
    """Visits that viewed checkout without buying, over all visits and over checkout visits."""
    known = on_known_pages(ev, catalogue)
    t = F.col("event_type")
    per_visit = session_flags(
        known,
        "visit_id",
        {"checkouts": (t == VIEW) & (F.col("page_name") == checkout_page), "purchases": t == PURCHASE},
    )
    totals = per_visit.agg(
        F.count_if((F.col("checkouts") > 0) & (F.col("purchases") == 0)).alias("dropped"),
        F.count("*").alias("visits"),
        F.count_if(F.col("checkouts") > 0).alias("checkout_visits"),
    )
    some = F.col("dropped") > 0
    return totals.select(
        "dropped",
        F.when(some, percent(F.col("dropped"), F.col("visits"))).alias("of_visits"),
        F.when(some, percent(F.col("dropped"), F.col("checkout_visits"))).alias("of_checkouts"),
    )


CLICK_CHECKOUT_DROPOFF_SQL = """
WITH v AS (SELECT e.visit_id,
                  max(CASE WHEN e.event_type = 1 AND p.page_name = 'Checkout' THEN 1 ELSE 0 END) AS co,
                  max(CASE WHEN e.event_type = 3 THEN 1 ELSE 0 END) AS bought
           FROM web_events e JOIN page_hierarchy p ON e.page_id = p.page_id GROUP BY 1),
s AS (SELECT CAST(sum(CASE WHEN co = 1 AND bought = 0 THEN 1 ELSE 0 END) AS HUGEINT) AS dropped,
             CAST(count(*) AS HUGEINT) AS visits, CAST(sum(co) AS HUGEINT) AS checkouts FROM v)
SELECT CAST(dropped AS BIGINT) AS dropped,
       CASE WHEN dropped > 0 AND visits > 0 THEN
            CAST(CAST((2 * dropped * 10000 + visits) // (2 * visits) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END
            AS of_visits,
       CASE WHEN dropped > 0 AND checkouts > 0 THEN
            CAST(CAST((2 * dropped * 10000 + checkouts) // (2 * checkouts) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2))
            END AS of_checkouts
FROM s
"""


def top_pages(ev: DataFrame, catalogue: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` pages reached by the most distinct visits, smaller page id first on ties."""
    per_page = (
        ev.select("visit_id", "page_id")
        .groupBy("page_id")
        .agg(F.count_distinct("visit_id").alias("visits"))
        .join(catalogue.select("page_id", "page_name"), "page_id")
    )
    best = top_k(per_page, [F.col("visits").desc(), F.col("page_id").asc()], k)
    return best.select("rank", "page_id", "page_name", "visits")


CLICK_TOP_PAGES_SQL = """
WITH p AS (SELECT e.page_id, p.page_name, count(DISTINCT e.visit_id) AS visits
           FROM web_events e JOIN page_hierarchy p ON e.page_id = p.page_id GROUP BY 1, 2)
SELECT CAST(rn AS INTEGER) AS rank, page_id, page_name, CAST(visits AS BIGINT) AS visits
FROM (SELECT *, row_number() OVER (ORDER BY visits DESC, page_id) AS rn FROM p) WHERE rn <= 3
"""


def category_activity(ev: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Page views and cart adds per product category; NULL instead of 0."""
    known = on_known_pages(ev, catalogue).filter(F.col("product_category").isNotNull())
    t = F.col("event_type")
    return known.groupBy("product_category").agg(
        F.sum(F.when(t == VIEW, F.lit(1))).cast("bigint").alias("views"),
        F.sum(F.when(t == ADD, F.lit(1))).cast("bigint").alias("cart_adds"),
    )


CLICK_CATEGORY_ACTIVITY_SQL = """
SELECT p.product_category,
       CAST(sum(CASE WHEN e.event_type = 1 THEN 1 END) AS BIGINT) AS views,
       CAST(sum(CASE WHEN e.event_type = 2 THEN 1 END) AS BIGINT) AS cart_adds
FROM web_events e JOIN page_hierarchy p ON e.page_id = p.page_id
WHERE p.product_category IS NOT NULL GROUP BY 1
"""


def visit_flags(ev: DataFrame, catalogue: DataFrame, checkout_page: str = CHECKOUT_PAGE) -> DataFrame:
    """Per visit: cookie, event counts per funnel step, checkout views and first and last event time."""
    named = ev.join(catalogue.select("page_id", "page_name"), "page_id", "left")
    t = F.col("event_type")
    # The smallest text of a group makes Spark sort its rows, so it is taken from sums and not from events.
    sums = named.groupBy("visit_id", "cookie_id").agg(
        F.count("*").alias("events"),
        F.count_if(t == VIEW).alias("views"),
        F.count_if(t == ADD).alias("cart_adds"),
        F.count_if(t == PURCHASE).alias("purchases"),
        F.count_if((t == VIEW) & (F.col("page_name") == checkout_page)).alias("checkout_views"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    counts = ["events", "views", "cart_adds", "purchases", "checkout_views"]
    return sums.groupBy("visit_id").agg(
        F.min("cookie_id").alias("cookie_id"), *[F.sum(c).alias(c) for c in counts],
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))


CLICK_VISIT_FLAGS_SQL = """
SELECT e.visit_id, min(e.cookie_id) AS cookie_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE e.event_type = 1) AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE e.event_type = 2) AS BIGINT) AS cart_adds,
       CAST(count(*) FILTER (WHERE e.event_type = 3) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE e.event_type = 1 AND p.page_name = 'Checkout') AS BIGINT) AS checkout_views,
       min(e.event_time) AS first_time, max(e.event_time) AS last_time
FROM web_events e LEFT JOIN page_hierarchy p ON e.page_id = p.page_id GROUP BY 1
"""


def visits_of_cookies(ev: DataFrame) -> DataFrame:
    """Per cookie and visit: first and last event time, seconds between, pages viewed, and whether cart and purchase were reached."""
    t, by = F.col("event_type"), ["cookie_id", "visit_id"]
    pages_seen = ev.groupBy(*by, "page_id").agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"), F.max(t == VIEW).alias("viewed"),
        F.max(t == ADD).alias("reached_cart"), F.max(t == PURCHASE).alias("reached_purchase"))
    return pages_seen.groupBy(*by).agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.timestamp_diff("SECOND", F.min("start_time"), F.max("end_time")).alias("duration_seconds"), F.count_if("viewed").alias("pages"),
        F.max("reached_cart").alias("reached_cart"), F.max("reached_purchase").alias("reached_purchase"))


def numbered_visits(visits: DataFrame) -> DataFrame:
    """``visits`` with visit_number, each visit's place among those of its cookie by start time.

    Visits are numbered within each hour and shifted by the number of visits in earlier hours, so a crawler's visits
    are never sorted in one task. ``visits`` is read twice: pass a stored table.
    """
    hour = [F.to_date("start_time").alias("_day"), F.hour("start_time").alias("_hour")]
    timed = visits.select("*", *hour)
    keys = ["cookie_id", "_day", "_hour"]
    before = Window.partitionBy("cookie_id").orderBy("_day", "_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = timed.groupBy(*keys).agg(F.count("*").alias("_n")).select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("start_time", "visit_id"))
    numbered = timed.withColumn("_place", within).join(earlier, keys)
    return numbered.select(
        "cookie_id", "visit_id", (F.col("_place") + F.col("_earlier")).alias("visit_number"), "start_time", "end_time", "duration_seconds",
        "pages", "reached_cart", "reached_purchase")


CLICK_VISIT_SESSIONS_SQL = """
WITH v AS (SELECT cookie_id, visit_id, min(event_time) AS start_time, max(event_time) AS end_time,
                  count(DISTINCT page_id) FILTER (WHERE event_type = 1) AS pages,
                  bool_or(event_type = 2) AS reached_cart, bool_or(event_type = 3) AS reached_purchase
           FROM web_events GROUP BY 1, 2)
SELECT cookie_id, visit_id, row_number() OVER (PARTITION BY cookie_id ORDER BY start_time, visit_id) AS visit_number,
       start_time, end_time, (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS duration_seconds,
       pages, reached_cart, reached_purchase
FROM v
"""


# ---------------------------------------------------------------- product funnels


def product_funnel(ev: DataFrame, catalogue: DataFrame, exact_once: bool = True) -> DataFrame:
    """Per product page: views, cart adds, and adds that ended abandoned or purchased in their visit.

    With ``exact_once`` (the default) a visit's add is judged only when the visit added
    that product exactly once, and counts as purchased only when the visit has exactly one purchase
    event; other repeats count as neither. Without it, any add is judged: purchased when the visit
    has a purchase at all, abandoned otherwise.
    """
    known = on_known_pages(ev.select("visit_id", "page_id", "event_type"), catalogue.select("page_id"))
    # Most events are views, which need no look at their visit: only adds and purchases are grouped by it.
    steps = known.filter(F.col("event_type").isin(ADD, PURCHASE))
    counts = session_page_counts(steps, "visit_id", "page_id", _steps())
    views = known.select("page_id", F.when(F.col("event_type") == VIEW, F.lit(1)).alias("views"))
    return funnel_of_counts(views, counts, catalogue, exact_once)


def funnel_of_counts(views: DataFrame, counts: DataFrame, catalogue: DataFrame, exact_once: bool = True) -> DataFrame:
    """The product funnel from parts of each page's ``views`` and the adds and purchases (``converts``) per visit and page in ``counts``."""
    judged = item_funnel(counts, "visit_id", "page_id", exact_once=exact_once).drop("views")
    views = views.groupBy("page_id").agg(F.sum("views").alias("views"))
    funnel = views.join(judged, "page_id", "left").fillna(0, ["abandoned", "purchases"])
    product_pages = catalogue.filter(F.col("product_id").isNotNull()).select(
        "page_id", F.col("page_name").alias("product"), "product_category"
    )
    return funnel.join(product_pages, "page_id").select(
        "product",
        "product_category",
        F.col("views").cast("bigint").alias("views"),
        F.col("cart_adds").cast("bigint").alias("cart_adds"),
        "abandoned",
        "purchases",
    )


_PRODUCT_FUNNEL_SQL = """
WITH k AS (SELECT e.visit_id, e.page_id, e.event_type FROM web_events e JOIN page_hierarchy p ON e.page_id = p.page_id),
vp AS (SELECT visit_id, page_id, sum(CASE WHEN event_type = 1 THEN 1 END) AS views,
              sum(CASE WHEN event_type = 2 THEN 1 END) AS adds FROM k GROUP BY 1, 2),
b AS (SELECT visit_id, count(*) AS purchases FROM k WHERE event_type = 3 GROUP BY 1),
j AS (SELECT vp.*, coalesce(b.purchases, 0) AS b FROM vp LEFT JOIN b USING (visit_id))
SELECT p.page_name AS product, p.product_category,
       CAST(sum(j.views) AS BIGINT) AS views, CAST(sum(j.adds) AS BIGINT) AS cart_adds,
       CAST(count(*) FILTER (WHERE {abandoned}) AS BIGINT) AS abandoned,
       CAST(count(*) FILTER (WHERE {purchased}) AS BIGINT) AS purchases
FROM j JOIN page_hierarchy p ON j.page_id = p.page_id
WHERE p.product_id IS NOT NULL
GROUP BY 1, 2
"""
CLICK_PRODUCT_FUNNEL_SQL = _PRODUCT_FUNNEL_SQL.format(abandoned="j.adds = 1 AND j.b = 0", purchased="j.adds = 1 AND j.b = 1")
CLICK_PRODUCT_FUNNEL_AT_LEAST_ONCE_SQL = _PRODUCT_FUNNEL_SQL.format(
    abandoned="j.adds >= 1 AND j.b = 0", purchased="j.adds >= 1 AND j.b >= 1"
)


def category_funnel(funnel: DataFrame) -> DataFrame:
    """The product funnel's four measures summed per category (NULL only when all are NULL)."""
    return funnel.groupBy("product_category").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("views", "cart_adds", "abandoned", "purchases")]
    )


CLICK_CATEGORY_FUNNEL_SQL = f"""
WITH f AS ({CLICK_PRODUCT_FUNNEL_SQL})
SELECT product_category, CAST(sum(views) AS BIGINT) AS views, CAST(sum(cart_adds) AS BIGINT) AS cart_adds,
       CAST(sum(abandoned) AS BIGINT) AS abandoned, CAST(sum(purchases) AS BIGINT) AS purchases
FROM f GROUP BY 1
"""


def product_leaders(funnel: DataFrame) -> DataFrame:
    """The product leading each funnel measure, and on purchases per view.

    The funnel has one row per product page, so ranking its five measures is a small job.
    """
    exact = {
        "views": F.col("views").cast("decimal(38,18)"),
        "cart_adds": F.col("cart_adds").cast("decimal(38,18)"),
        "purchases": F.col("purchases").cast("decimal(38,18)"),
        "abandoned": F.col("abandoned").cast("decimal(38,18)"),
        "conversion": ratio(F.col("purchases"), F.col("views"), 18, 38),
    }
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), e.alias("exact")) for n, e in exact.items()]))
    long = funnel.select("product", pairs.alias("_m")).select("_m.measure", "product", "_m.exact")
    best = best_per_group(
        long.filter(F.col("exact").isNotNull()), ["measure"], [F.col("exact").desc(), F.col("product").asc()]
    )
    return best.select("measure", "product", F.round("exact", 4).cast("decimal(20,4)").alias("value"))


CLICK_PRODUCT_LEADERS_SQL = f"""
WITH f AS ({CLICK_PRODUCT_FUNNEL_SQL}),
m AS (
  SELECT 'views' AS measure, product, CAST(views AS DECIMAL(38,18)) AS v FROM f
  UNION ALL SELECT 'cart_adds', product, CAST(cart_adds AS DECIMAL(38,18)) FROM f
  UNION ALL SELECT 'purchases', product, CAST(purchases AS DECIMAL(38,18)) FROM f
  UNION ALL SELECT 'abandoned', product, CAST(abandoned AS DECIMAL(38,18)) FROM f
  UNION ALL SELECT 'conversion', product,
         CASE WHEN views > 0 THEN CAST(CAST((2 * CAST(purchases AS HUGEINT) * 1000000000000000000 + views)
                                             // (2 * views) AS DECIMAL(38,0)) * 0.000000000000000001 AS DECIMAL(38,18)) END
  FROM f)
SELECT measure, product, CAST(round(v, 4) AS DECIMAL(20,4)) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY v DESC, product) AS rn FROM m WHERE v IS NOT NULL)
WHERE rn = 1
"""


def funnel_rates(funnel: DataFrame) -> DataFrame:
    """Overall view-to-cart and cart-to-purchase percentages over product pages."""
    sums = funnel.agg(F.sum("views").alias("v"), F.sum("cart_adds").alias("a"), F.sum("purchases").alias("p"))
    return sums.select(
        percent(F.col("a"), F.col("v"), 2, 7).alias("view_to_cart"),
        percent(F.col("p"), F.col("a"), 2, 7).alias("cart_to_purchase"),
    )


CLICK_FUNNEL_RATES_SQL = f"""
WITH f AS ({CLICK_PRODUCT_FUNNEL_SQL}),
s AS (SELECT CAST(sum(views) AS HUGEINT) AS v, CAST(sum(cart_adds) AS HUGEINT) AS a,
             CAST(sum(purchases) AS HUGEINT) AS p FROM f)
SELECT CASE WHEN v > 0 THEN CAST(CAST((2 * a * 10000 + v) // (2 * v) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) END
           AS view_to_cart,
       CASE WHEN a > 0 THEN CAST(CAST((2 * p * 10000 + a) // (2 * a) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) END
           AS cart_to_purchase
FROM s
"""


# ---------------------------------------------------------------- jobs over a data folder


def visits_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits_by_month(events(spark, data_dir))


def visits_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits_approx(events(spark, data_dir))


def events_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_by_type(spark, events(spark, data_dir))


def purchase_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_rate(events(spark, data_dir))


def checkout_dropoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkout_dropoff(events(spark, data_dir), pages(spark, data_dir))


def top_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pages(events(spark, data_dir), pages(spark, data_dir))


def category_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_activity(events(spark, data_dir), pages(spark, data_dir))


def visit_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-visit table and store it as ``click_visit_flags``."""
    flags = visit_flags(events(spark, data_dir), pages(spark, data_dir))
    return TableStore(spark).write(flags, "click_visit_flags")


def product_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product funnel, store it as ``click_product_funnel`` and the category roll-up from it."""
    store = TableStore(spark)
    funnel = store.write(product_funnel(events(spark, data_dir), pages(spark, data_dir)), "click_product_funnel")
    store.write(category_funnel(funnel), "click_category_funnel")
    return funnel


def product_funnel_at_least_once_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_funnel(events(spark, data_dir), pages(spark, data_dir), exact_once=False)


def visit_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each cookie's visits in order as ``click_visit_sessions``."""
    store = TableStore(spark)
    visits = store.write(visits_of_cookies(events(spark, data_dir)), "click_visits_of_cookies")
    return store.write(numbered_visits(visits), "click_visit_sessions")


def category_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_funnel(product_funnel(events(spark, data_dir), pages(spark, data_dir)))


def product_leaders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_leaders(product_funnel(events(spark, data_dir), pages(spark, data_dir)))


def funnel_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_rates(product_funnel(events(spark, data_dir), pages(spark, data_dir)))


def users_summary(users: DataFrame) -> DataFrame:
    """Distinct users and the mean number of distinct cookies per user (1 place).

    ``users`` holds ``(user_id, cookie_id)`` rows; repeated pairs count once.
    """
    pairs = users.select("user_id", "cookie_id").distinct()
    totals = pairs.agg(F.count("*").alias("_pairs"), F.count_distinct("user_id").alias("users"))
    return totals.select("users", ratio(F.col("_pairs"), F.col("users"), 1, 10).alias("cookies"))


CAMPAIGN_STEPS = [("viewed", 1), ("carted", 2), ("impressions", 4), ("clicks", 5)]


def campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_identifier")


def campaign_visits(ev: DataFrame, catalogue: DataFrame, running: DataFrame) -> DataFrame:
    """A row per visit and campaign that ran on the day it began, with what the visit did on pages of the campaign's products.

    A visit's events shrink to one row with the pages of each event type, at most the catalogue. Campaigns become a row per day, so
    visits find theirs by equality, and only visits are shuffled.
    """
    pages_of = {f"_{name}": F.collect_set(F.when(F.col("event_type") == kind, F.col("page_id"))) for name, kind in CAMPAIGN_STEPS}
    visits = ev.groupBy("visit_id").agg(
        F.to_date(F.min("event_time")).alias("day"), F.bool_or(F.col("event_type") == 3).alias("_purchase"),
        *[pages.alias(name) for name, pages in pages_of.items()])
    last = ev.agg(F.to_date(F.max("event_time"))).scalar()
    products = catalogue.filter("product_id IS NOT NULL").agg(F.collect_set(F.struct("product_id", "page_id"))).scalar()
    advertised = F.filter("_products", lambda p: p["product_id"].between(
        F.coalesce("first_product_id", p["product_id"]), F.coalesce("last_product_id", p["product_id"])))
    days = running.withColumns({"_end": F.least("end_date", last), "_products": products}).filter("start_date <= _end").select(
        "campaign_id", F.transform(advertised, lambda p: p["page_id"]).alias("_pages"), F.explode(F.sequence("start_date", "_end")).alias("day"))
    found = visits.join(days, "day")
    flags = [F.arrays_overlap(f"_{name}", "_pages").alias(name) for name, _ in CAMPAIGN_STEPS]
    return found.select("visit_id", "campaign_id", "day", *flags, (F.arrays_overlap("_carted", "_pages") & F.col("_purchase")).alias("purchased"))


def campaign_attribution(visits: DataFrame, running: DataFrame) -> DataFrame:
    """Per campaign, its visits and how many of them got to each step with its products; campaigns without visits have zeros."""
    steps = [name for name, _ in CAMPAIGN_STEPS] + ["purchased"]
    counts = visits.groupBy("campaign_id").agg(F.count("*").alias("visits"), *[F.count_if(name).alias(name) for name in steps])
    joined = running.select("campaign_id", "campaign_name").join(counts, "campaign_id", "left").fillna(0, ["visits", *steps])
    return joined.withColumn("purchase_rate", percent("purchased", "visits"))


CLICK_CAMPAIGN_ATTRIBUTION_SQL = """
WITH v AS (SELECT visit_id, CAST(min(event_time) AS DATE) AS day, bool_or(event_type = 3) AS bought FROM web_events GROUP BY 1),
e AS (SELECT DISTINCT w.visit_id, w.event_type, p.product_id FROM web_events w JOIN page_hierarchy p USING (page_id) WHERE p.product_id IS NOT NULL),
c AS (SELECT c.campaign_id, v.visit_id, v.bought,
             coalesce(bool_or(e.event_type = 1), false) AS viewed, coalesce(bool_or(e.event_type = 2), false) AS carted,
             coalesce(bool_or(e.event_type = 4), false) AS impressions, coalesce(bool_or(e.event_type = 5), false) AS clicks
      FROM campaign_identifier c JOIN v ON v.day >= c.start_date AND (c.end_date IS NULL OR v.day <= c.end_date)
      LEFT JOIN e ON e.visit_id = v.visit_id AND (c.first_product_id IS NULL OR e.product_id >= c.first_product_id)
                 AND (c.last_product_id IS NULL OR e.product_id <= c.last_product_id)
      GROUP BY 1, 2, 3),
n AS (SELECT i.campaign_id, i.campaign_name, count(c.visit_id) AS visits, count(*) FILTER (viewed) AS viewed, count(*) FILTER (carted) AS carted,
             count(*) FILTER (impressions) AS impressions, count(*) FILTER (clicks) AS clicks, count(*) FILTER (carted AND bought) AS purchased
      FROM campaign_identifier i LEFT JOIN c USING (campaign_id) GROUP BY 1, 2)
SELECT campaign_id, campaign_name, CAST(visits AS BIGINT) AS visits, CAST(viewed AS BIGINT) AS viewed, CAST(carted AS BIGINT) AS carted,
       CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks, CAST(purchased AS BIGINT) AS purchased,
       CASE WHEN visits > 0 THEN CAST(CAST((2 * CAST(purchased AS HUGEINT) * 10000 + visits) // (2 * visits) AS DECIMAL(38,0)) * 0.01
                                      AS DECIMAL(5,2)) END AS purchase_rate
FROM n
"""


def campaign_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the visits of each campaign as ``click_campaign_visits`` and report on them."""
    running = campaigns(spark, data_dir)
    visits = TableStore(spark).write(campaign_visits(events(spark, data_dir), pages(spark, data_dir), running), "click_campaign_visits")
    return campaign_attribution(visits, running)


def page_flow(ev: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Where visits go from each page: the pages that they view next, or ``exit``, with each one's share of the page's views."""
    views = ev.filter(F.col("event_type") == 1).distinct()
    in_order = Window.partitionBy("visit_id").orderBy("sequence_number", "event_time", "page_id")
    following = F.coalesce(F.lead("page_id").over(in_order).cast("string"), F.lit("exit"))
    moves = views.select("page_id", following.alias("next_page")).groupBy("page_id", "next_page").agg(F.count("*").alias("moves"))
    of_page = F.sum("moves").over(Window.partitionBy("page_id"))  # as many rows as there are pages
    shares = moves.withColumn("share", percent("moves", of_page)).join(catalogue.select("page_id", "page_name"), "page_id", "left")
    return shares.select("page_id", "page_name", "next_page", "moves", "share")


CLICK_PAGE_FLOW_SQL = """
WITH v AS (SELECT page_id, lead(page_id) OVER (PARTITION BY visit_id ORDER BY sequence_number, event_time, page_id) AS following
           FROM (SELECT DISTINCT * FROM web_events WHERE event_type = 1)),
m AS (SELECT page_id, coalesce(CAST(following AS VARCHAR), 'exit') AS next_page, count(*) AS moves FROM v GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(moves) OVER (PARTITION BY page_id) AS HUGEINT) AS total FROM m)
SELECT page_id, page_name, next_page, CAST(moves AS BIGINT) AS moves,
       CAST(CAST((2 * CAST(moves AS HUGEINT) * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS share
FROM t LEFT JOIN page_hierarchy USING (page_id)
"""


def page_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_flow(events(spark, data_dir), pages(spark, data_dir))
