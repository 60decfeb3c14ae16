"""URL verdicts from a list of rules and, where no rule fits, from path templates.

The templates of a host form a tree by path segment. Segments that vary become wildcards: those with a digit at once, and any other that
few of the host's pages, and few of its labelled ones, share at its depth. Templates that differ only in fixed segments are branches of one shape. A branch is
merged with the rest of its shape if it has labels of its own and their share of blocked pages doesn't differ significantly.
A template is rejected if its smoothed share of blocked pages among labelled ones reaches ``PURITY`` and labelled pages make up
``LABELLED`` of it or more, so that a few labels don't speak for many other pages. Smoothing adds one blocked and
one allowed page, so a handful of labels never blocks a template. A template with fewer than ``LEAST_LABELS`` labels is an inner node
if others go on below it, and is judged by all pages from there on: the index page ``/es`` goes with its section ``/es/*``. One without
labels at or below it is allowed.

Null urls and urls without ``://`` have an empty host and path. Repeated rows are judged alike and count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.sources.tables import TableStore, read_table

#: Verdict, and host with the start of the path.
RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]
#: A segment is fixed if this share of the host's pages, or of its labelled pages, has it at its depth.
FIXED_SHARE = 0.02
PURITY = 0.9
LABELLED = 0.5
#: Labels that a branch needs before it is compared, and the standard errors that make a difference.
LEAST_LABELS = 5
APART = 2.0


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[tuple[str, str]]) -> Column:
    """Rule and verdict that fit ``host`` and ``path``, or null. A rule covers its host's subdomains."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def template_verdicts(urls: DataFrame) -> DataFrame:
    """Host, template and verdict for ``urls`` with host, template (segments, those with digits as ``*``) and blocked (null: no label)."""
    store = TableStore(urls.sparkSession)
    leaves = urls.groupBy("host", "template").agg(
        F.count("*").alias("n"), F.count("blocked").alias("labels"), F.sum(F.col("blocked").cast("long")).alias("blocked"))
    leaves = store.write(leaves.withColumn("blocked", F.coalesce("blocked", F.lit(0))), "url_leaves")

    nodes = leaves.select("host", "n", "labels", F.posexplode("template").alias("depth", "segment"))
    shares = nodes.groupBy("host", "depth", "segment").agg(F.sum("n").alias("n"), F.sum("labels").alias("labels"))
    pages = shares.groupBy("host", "depth").agg(F.sum("n").alias("all"), F.sum("labels").alias("all_labels"))
    common = F.col("n") >= FIXED_SHARE * F.col("all")
    labelled = (F.col("labels") > 0) & (F.col("labels") >= FIXED_SHARE * F.col("all_labels"))
    fixed = shares.join(pages, ["host", "depth"]).filter((common | labelled) & (F.col("segment") != "*")).select("host", "depth", "segment")
    # One entry per depth of a host, with at most 2 / FIXED_SHARE segments.
    fixed = fixed.unionByName(pages.select("host", "depth", F.lit(None).cast("string").alias("segment")))
    fixed = fixed.groupBy("host", "depth").agg(F.collect_set("segment").alias("segments"))
    fixed = fixed.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("depth", "segments")))["segments"].alias("fixed"))
    general = F.transform("template", lambda s, k: F.when(F.array_contains(F.get("fixed", k), s), s).otherwise("*"))
    tree = leaves.join(fixed, "host").select("host", "template", general.alias("general"), "n", "labels", "blocked")
    tree = store.write(tree, "url_tree")

    counts = [F.sum(c).alias(c) for c in ("n", "labels", "blocked")]
    branches = tree.groupBy("host", "general").agg(*counts)
    # A node is known by the hashes of the segments that lead to it, combined, so that long paths need no copy of each of their beginnings.
    node = F.aggregate(F.transform("general", lambda s, k: F.xxhash64(k, s)), F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h))
    branches = branches.select("*", F.size("general").alias("shape"), node.alias("node"))
    branches = store.write(branches, "url_branches")
    steps = branches.select(F.xxhash64("host", "general").alias("branch"), "host", "n", "labels", "blocked", F.posexplode("general").alias("depth", "segment"))
    so_far = Window.partitionBy("branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.select("host", "n", "labels", "blocked", F.bit_xor(F.xxhash64("depth", "segment")).over(so_far).alias("node"))
    below = steps.groupBy("host", "node").agg(*counts)
    below = below.toDF("host", "node", "n_below", "labels_below", "blocked_below")
    shapes = branches.groupBy("host", "shape").agg(F.sum("labels").alias("all_labels"), F.sum("blocked").alias("all_blocked"))
    share, pooled = F.col("blocked") / F.col("labels"), F.col("all_blocked") / F.col("all_labels")
    error = F.sqrt(pooled * (1 - pooled) / F.col("labels"))
    alike = F.abs(share - pooled) <= APART * error

    def impure(blocked: str, labels: str) -> Column:
        return (F.col(blocked) + 1) / (F.col(labels) + 2) >= PURITY

    by_branch = F.when(alike, impure("all_blocked", "all_labels")).otherwise(impure("blocked", "labels")) & (F.col("labels") >= LABELLED * F.col("n"))
    by_node = impure("blocked_below", "labels_below") & (F.col("labels_below") >= LABELLED * F.col("n_below"))
    rejected = F.when(F.col("labels") >= LEAST_LABELS, by_branch).otherwise(by_node)
    branches = branches.join(below, ["host", "node"])
    judged = branches.join(shapes, ["host", "shape"]).select("host", "general", F.when(rejected, "block").otherwise("allow").alias("by_template"))
    return tree.join(judged, ["host", "general"]).select("host", "template", F.array_join("general", "/").alias("general"), "by_template")


def url_verdicts(pages: DataFrame, rules: list[tuple[str, str]] = RULES, url_col: str = "url", labels: Column | None = None) -> DataFrame:
    """``pages`` with host, path, rule (null if none fits), template and verdict (allow or block).

    ``labels`` says of a page whether it is known to be unwanted (null: unknown); by default the rules label the pages that they fit.
    Columns of these names are replaced.
    """
    names = ["host", "path", "rule", "template", "verdict"]
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in names]).alias("row")
    known = F.lit(None).cast("boolean") if labels is None else labels
    rows = pages.select(row, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"), known.alias("known"))
    rows = rows.withColumn("found", longest_rule(rules))
    segments = F.transform(F.split(F.ltrim(F.col("path"), F.lit("/")), "/"), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    rows = rows.withColumn("template", segments)
    blocked = F.coalesce(F.col("known"), F.col("found.verdict") == "block")
    verdicts = TableStore(pages.sparkSession).write(template_verdicts(rows.select("host", "template", blocked.alias("blocked"))), "url_templates")
    judged = rows.join(verdicts, ["host", "template"], "left")
    return judged.select(
        "row.*", "host", "path", F.col("found.rule").alias("rule"), F.col("general").alias("template"),
        F.coalesce("found.verdict", "by_template", F.lit("allow")).alias("verdict"))


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the url of each of ``pages``."""
    return url_verdicts(read_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")
