"""Interest reports: monthly metric records, map coverage, creation checks and month coverage curves.

``interest_metrics`` has one row per interest and month (``_month``, ``_year``; ``month_year`` is
text). The cleaning step rebuilds the month as a date from year and month and deletes rows without
an interest id. ``interest_map`` names the interests; its ids may repeat or be NULL, and two ids may
share a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.dates import month_start
from storelens.functions.numbers import ratio
from storelens.operators.quality import orphan_keys
from storelens.operators.shares import cumulative_share, period_coverage
from storelens.sources.tables import TableStore, delete_where, read_table, update_where

METRIC_COLUMNS = [
    "_month", "_year", "month_year", "interest_id", "composition", "index_value", "ranking", "percentile_ranking",
]
MAP_COLUMNS = ["id", "interest_name", "interest_summary", "created_at", "last_modified"]
_MONTH_SQL = "CASE WHEN _month BETWEEN 1 AND 12 THEN make_date(_year, _month, 1) END"


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interest_metrics")


def interest_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interest_map")


def with_month_dates(raw: DataFrame) -> DataFrame:
    """``month_year`` rebuilt as the first day of the month from ``_year`` and ``_month``."""
    return update_where(raw, "month_year", month_start("_year", "_month")).select(*METRIC_COLUMNS)


def clean(raw: DataFrame) -> DataFrame:
    """Month dates rebuilt, rows without an interest id deleted (a NULL month can stay)."""
    return delete_where(with_month_dates(raw), F.col("interest_id").isNull())


INTEREST_CLEAN_SQL = f"""
SELECT _month, _year, {_MONTH_SQL} AS month_year, interest_id, composition, index_value, ranking, percentile_ranking
FROM interest_metrics WHERE interest_id IS NOT NULL
"""


def records_by_month(raw: DataFrame) -> DataFrame:
    """Rows per month date, all rows counted (the missing month is one group)."""
    return with_month_dates(raw).groupBy(F.col("month_year").alias("month")).agg(F.count("*").alias("records"))


INTEREST_RECORDS_BY_MONTH_SQL = f"""
SELECT {_MONTH_SQL} AS month, CAST(count(*) AS BIGINT) AS records FROM interest_metrics GROUP BY 1
"""


def unmapped(cleaned: DataFrame, imap: DataFrame) -> DataFrame:
    """Distinct measured ids missing from the map."""
    return orphan_keys(cleaned, imap, "interest_id", "id").agg(F.count("*").alias("interests"))


INTEREST_UNMAPPED_SQL = """
SELECT CAST(count(*) AS BIGINT) AS interests FROM (
  SELECT DISTINCT interest_id FROM interest_metrics WHERE interest_id IS NOT NULL
  EXCEPT SELECT id FROM interest_map WHERE id IS NOT NULL)
"""


def unmeasured(cleaned: DataFrame, imap: DataFrame) -> DataFrame:
    """Distinct mapped ids never measured."""
    return orphan_keys(imap, cleaned, "id", "interest_id").agg(F.count("*").alias("interests"))


INTEREST_UNMEASURED_SQL = """
SELECT CAST(count(*) AS BIGINT) AS interests FROM (
  SELECT DISTINCT id FROM interest_map WHERE id IS NOT NULL
  EXCEPT SELECT interest_id FROM interest_metrics WHERE interest_id IS NOT NULL)
"""


def map_size(imap: DataFrame) -> DataFrame:
    """Map rows carrying an id, repeats counted."""
    return imap.agg(F.count("id").alias("ids"))


INTEREST_MAP_SIZE_SQL = "SELECT CAST(count(id) AS BIGINT) AS ids FROM interest_map"


def detail(imap: DataFrame, cleaned: DataFrame, interest_id: int) -> DataFrame:
    """Map rows of one id paired with its metric rows (NULL metric columns when it has none)."""
    m = imap.filter(F.col("id") == interest_id)
    x = cleaned.filter(F.col("interest_id") == interest_id)
    return m.join(x, m.id == x.interest_id, "left").select(*MAP_COLUMNS, *METRIC_COLUMNS)


INTEREST_DETAIL_SQL = f"""
WITH x AS ({INTEREST_CLEAN_SQL})
SELECT m.id, m.interest_name, m.interest_summary, m.created_at, m.last_modified,
       x._month, x._year, x.month_year, x.interest_id, x.composition, x.index_value, x.ranking, x.percentile_ranking
FROM interest_map m LEFT JOIN x ON x.interest_id = m.id WHERE m.id = 5000000002
"""


def _dated(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("month_year").isNotNull())


def before_creation(cleaned: DataFrame, imap: DataFrame) -> DataFrame:
    """Metric records whose month starts before the interest's creation time.

    The map is reduced to its distinct rows first; the join is on the id, and the comparison is
    month start at midnight against the creation timestamp.
    """
    x = _dated(cleaned).select("interest_id", F.col("month_year").cast("timestamp_ntz").alias("_start"))
    m = imap.select("id", "created_at").where(F.col("id").isNotNull())
    # Exact repeated map rows count once; keep the columns that make a row distinct.
    m = imap.distinct().select("id", "created_at").where(F.col("id").isNotNull())
    pairs = x.join(m, x.interest_id == m.id).filter(F.col("_start") < F.col("created_at"))
    return pairs.agg(F.count("*").alias("records"))


INTEREST_BEFORE_CREATION_SQL = f"""
WITH x AS ({INTEREST_CLEAN_SQL}), m AS (SELECT DISTINCT * FROM interest_map)
SELECT CAST(count(*) AS BIGINT) AS records FROM x JOIN m ON x.interest_id = m.id
WHERE x.month_year IS NOT NULL AND CAST(x.month_year AS TIMESTAMP) < m.created_at
"""


def always_present(cleaned: DataFrame, imap: DataFrame) -> DataFrame:
    """Interest names (ids sharing a name pooled) present in every month of the metrics."""
    x = _dated(cleaned).select("interest_id", "month_year")
    months = x.agg(F.count_distinct("month_year")).scalar()
    names = imap.select("id", "interest_name").where(F.col("id").isNotNull()).distinct()
    per_name = (
        x.join(names, x.interest_id == names.id)
        .groupBy("interest_name")
        .agg(F.count_distinct("month_year").alias("months"))
    )
    return per_name.filter(F.col("months") == months).select("interest_name", "months")


INTEREST_ALWAYS_PRESENT_SQL = f"""
WITH x AS ({INTEREST_CLEAN_SQL}),
d AS (SELECT * FROM x WHERE month_year IS NOT NULL),
n AS (SELECT count(DISTINCT month_year) AS n FROM d),
p AS (SELECT m.interest_name, count(DISTINCT d.month_year) AS months FROM d JOIN interest_map m ON d.interest_id = m.id
      GROUP BY 1)
SELECT interest_name, CAST(months AS BIGINT) AS months FROM p, n WHERE months = n
"""


def coverage_curve(cleaned: DataFrame) -> DataFrame:
    """Ids per number of months present, with the cumulative percentage from the most months down."""
    per_id = period_coverage(_dated(cleaned), "interest_id", "month_year", out="months")
    counts = per_id.groupBy("months").agg(F.count("*").alias("interests"))
    return cumulative_share(counts, "months", "interests").select("months", "interests", "cumulative")


INTEREST_COVERAGE_CURVE_SQL = f"""
WITH x AS ({INTEREST_CLEAN_SQL}),
i AS (SELECT interest_id, count(DISTINCT month_year) AS months FROM x WHERE month_year IS NOT NULL GROUP BY 1),
c AS (SELECT months, count(*) AS interests FROM i GROUP BY 1),
r AS (SELECT months, interests,
             CAST(sum(interests) OVER (ORDER BY months DESC ROWS UNBOUNDED PRECEDING) AS HUGEINT) AS run,
             CAST(sum(interests) OVER () AS HUGEINT) AS total FROM c)
SELECT CAST(months AS BIGINT) AS months, CAST(interests AS BIGINT) AS interests,
       CAST(CAST((2 * run * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS cumulative
FROM r
"""


def low_coverage(cleaned: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Ids in the month counts whose rounded cumulative share exceeds ``threshold`` (that bucket included)."""
    curve = coverage_curve(cleaned)
    return curve.agg(
        F.coalesce(F.sum(F.when(F.col("cumulative") > threshold, F.col("interests"))), F.lit(0)).alias("interests")
    )


INTEREST_LOW_COVERAGE_SQL = f"""
WITH k AS ({INTEREST_COVERAGE_CURVE_SQL})
SELECT CAST(coalesce(sum(interests) FILTER (WHERE cumulative > 90.00), 0) AS BIGINT) AS interests FROM k
"""


# ---------------------------------------------------------------- jobs over a data folder

DETAIL_ID = 5000000002


def clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned metrics as ``interest_metrics_clean``."""
    return TableStore(spark).write(clean(metrics(spark, data_dir)), "interest_metrics_clean")


def records_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_by_month(metrics(spark, data_dir))


def unmapped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped(clean(metrics(spark, data_dir)), interest_map(spark, data_dir))


def unmeasured_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmeasured(clean(metrics(spark, data_dir)), interest_map(spark, data_dir))


def map_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_size(interest_map(spark, data_dir))


def detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return detail(interest_map(spark, data_dir), clean(metrics(spark, data_dir)), DETAIL_ID)


def before_creation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return before_creation(clean(metrics(spark, data_dir)), interest_map(spark, data_dir))


def always_present_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return always_present(clean(metrics(spark, data_dir)), interest_map(spark, data_dir))


def coverage_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_curve(clean(metrics(spark, data_dir)))


def low_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return low_coverage(clean(metrics(spark, data_dir)))


def top_composition(cleaned: DataFrame, imap: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` interests with the highest peak composition and the ``k`` with the lowest.

    An interest's peak is its largest composition over dated months, taken at the earliest month
    on ties. ``side`` is 'top' (highest peaks first) or 'bottom' (lowest peaks first); ties between
    interests go to the smaller id. The name is the smallest name mapped to the id.
    """
    from storelens.operators.ranking import first_by, top_k

    dated = _dated(cleaned).select("interest_id", "month_year", (-F.col("composition")).alias("_neg"), "composition")
    peaks = first_by(dated, ["interest_id"], ["_neg", "month_year"], ["composition"])
    names = imap.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("interest_id")).agg(
        F.min("interest_name").alias("interest_name")
    )
    best = top_k(peaks, [F.col("composition").desc(), F.col("interest_id").asc()], k).withColumn("side", F.lit("top"))
    worst = top_k(peaks, [F.col("composition").asc(), F.col("interest_id").asc()], k).withColumn(
        "side", F.lit("bottom")
    )
    return best.unionByName(worst).join(names, "interest_id", "left").select(
        "side", "rank", "interest_id", "interest_name", "month_year", "composition"
    )


INTEREST_TOP_COMPOSITION_SQL = f"""
WITH x AS ({INTEREST_CLEAN_SQL}),
p AS (SELECT interest_id, month_year, composition,
             row_number() OVER (PARTITION BY interest_id ORDER BY composition DESC, month_year) AS rn
      FROM x WHERE month_year IS NOT NULL),
k AS (SELECT interest_id, month_year, composition,
             row_number() OVER (ORDER BY composition DESC, interest_id) AS hi,
             row_number() OVER (ORDER BY composition ASC, interest_id) AS lo FROM p WHERE rn = 1),
n AS (SELECT id AS interest_id, min(interest_name) AS interest_name FROM interest_map WHERE id IS NOT NULL GROUP BY 1)
SELECT 'top' AS side, CAST(hi AS INTEGER) AS rank, k.interest_id, n.interest_name, month_year, composition
FROM k LEFT JOIN n USING (interest_id) WHERE hi <= 10
UNION ALL
SELECT 'bottom', CAST(lo AS INTEGER), k.interest_id, n.interest_name, month_year, composition
FROM k LEFT JOIN n USING (interest_id) WHERE lo <= 10
"""


def top_composition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_composition(clean(metrics(spark, data_dir)), interest_map(spark, data_dir))


def low_coverage_rows(cleaned: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Metric rows that removing low-coverage interests would drop.

    ``threshold_months`` is the largest month count whose rounded cumulative share exceeds
    ``threshold`` (the first bucket to pass it, counting from the most months down). Interests
    present in fewer months are low-coverage: ``interests`` counts them and ``records`` their metric
    rows (every row with their id, dated or not). No row when no bucket passes the threshold.
    """
    curve = coverage_curve(cleaned)
    cut = curve.filter(F.col("cumulative") > threshold).agg(F.max("months")).scalar()
    per_id = period_coverage(_dated(cleaned), "interest_id", "month_year", out="months")
    rows_per_id = cleaned.groupBy("interest_id").agg(F.count("*").alias("rows"))
    low = per_id.join(rows_per_id, "interest_id").filter(F.col("months") < cut)
    totals = low.agg(F.count("*").alias("interests"), F.coalesce(F.sum("rows"), F.lit(0)).alias("records"))
    return (
        totals.withColumn("threshold_months", cut)
        .filter(F.col("threshold_months").isNotNull())
        .select("threshold_months", "interests", "records")
    )


INTEREST_LOW_COVERAGE_ROWS_SQL = f"""
WITH x AS ({INTEREST_CLEAN_SQL}),
k AS ({INTEREST_COVERAGE_CURVE_SQL}),
t AS (SELECT max(months) AS threshold_months FROM k WHERE cumulative > 90.00),
m AS (SELECT interest_id, count(DISTINCT month_year) AS months FROM x WHERE month_year IS NOT NULL GROUP BY 1),
r AS (SELECT interest_id, count(*) AS rows FROM x GROUP BY 1)
SELECT t.threshold_months, CAST(count(m.interest_id) AS BIGINT) AS interests, CAST(coalesce(sum(r.rows), 0) AS BIGINT) AS records
FROM t LEFT JOIN m ON m.months < t.threshold_months LEFT JOIN r ON r.interest_id = m.interest_id
WHERE t.threshold_months IS NOT NULL
GROUP BY 1
"""


def low_coverage_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return low_coverage_rows(clean(metrics(spark, data_dir)))


def trends(raw: DataFrame, imap: DataFrame) -> DataFrame:
    """Each interest's composition by month, beside the month before and the mean of three months, ranked by its rise.

    Missing months stay missing: they give no previous value and are left out of the mean. The ranks of a month are counted over its distinct
    changes, which are few, and then joined to the interests.
    """
    dated = clean(raw).filter(F.col("month_year").isNotNull())
    monthly = dated.groupBy("interest_id", F.col("month_year").alias("month")).agg(
        F.round(F.max("composition"), 2).cast("decimal(10,2)").alias("composition"))
    number = F.year("month") * 12 + F.month("month")
    recent = Window.partitionBy("interest_id").orderBy(number)
    last, three = recent.rangeBetween(-1, -1), recent.rangeBetween(-2, Window.currentRow)
    cents = (F.col("composition") * 100).cast("decimal(38,0)")
    moved = monthly.withColumns({
        "previous": F.max("composition").over(last),
        "mean_3": ratio(F.sum(cents).over(three), F.count("*").over(three) * 100, 2, 10),
    }).withColumn("change", (F.col("composition") - F.col("previous")).cast("decimal(10,2)"))
    larger = Window.partitionBy("month").orderBy(F.desc("change")).rowsBetween(Window.unboundedPreceding, -1)
    counted = moved.filter(F.col("change").isNotNull()).groupBy("month", "change").agg(F.count("*").alias("_n"))
    ranks = counted.select("month", "change", (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).alias("rise_rank"))
    names = imap.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("interest_id")).agg(F.min("interest_name").alias("interest_name"))
    return moved.join(ranks, ["month", "change"], "left").join(names, "interest_id", "left").select(
        "interest_id", "month", "interest_name", "composition", "previous", "change", "mean_3", "rise_rank")


INTEREST_TRENDS_SQL = f"""
WITH m AS (SELECT interest_id, month_year AS month, CAST(max(CAST(CAST(composition AS VARCHAR) AS DECIMAL(10,2))) AS DECIMAL(10,2)) AS composition
           FROM ({INTEREST_CLEAN_SQL}) WHERE month_year IS NOT NULL GROUP BY 1, 2),
p AS (SELECT m.*, b.composition AS previous, CAST(m.composition - b.composition AS DECIMAL(10,2)) AS change
      FROM m LEFT JOIN m b ON b.interest_id = m.interest_id AND b.month = m.month - INTERVAL 1 MONTH),
t AS (SELECT m.interest_id, m.month, CAST(sum(b.composition) * 100 AS HUGEINT) AS cents, count(*) AS k
      FROM m JOIN m b ON b.interest_id = m.interest_id AND b.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month GROUP BY 1, 2),
n AS (SELECT id AS interest_id, min(interest_name) AS interest_name FROM interest_map WHERE id IS NOT NULL GROUP BY 1)
SELECT interest_id, month, interest_name, composition, previous, change,
       CAST(CAST((2 * cents + k) // (2 * k) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS mean_3,
       CASE WHEN change IS NOT NULL THEN CAST(rank() OVER (PARTITION BY month ORDER BY change DESC NULLS LAST) AS BIGINT) END AS rise_rank
FROM p JOIN t USING (interest_id, month) LEFT JOIN n USING (interest_id)
"""


def trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends(metrics(spark, data_dir), interest_map(spark, data_dir))
