"""Declared schemas of the raw tables.

Reading with a declared schema (instead of inferring one) fixes column types at the boundary and
lets a stream read the same files. Every column is nullable: the raw tables declare no keys.
"""

from __future__ import annotations



def _schema(ddl: str) -> str:
    return ddl


# Spark DDL strings; ``spark.read.schema`` and ``createDataFrame`` accept them directly.
SCHEMAS: dict[str, str] = {
    # click
    "web_events": _schema(
        "visit_id STRING, cookie_id STRING, page_id INT, event_type INT, sequence_number INT, "
        "event_time TIMESTAMP_NTZ"
    ),
    "page_hierarchy": _schema("page_id INT, page_name STRING, product_category STRING, product_id INT"),
    "campaign_identifier": _schema(
        "campaign_id BIGINT, campaign_name STRING, first_product_id BIGINT, last_product_id BIGINT, start_date DATE, end_date DATE"
    ),
    # basket
    "basket_lines": _schema(
        "prod_id STRING, qty INT, price INT, discount INT, member BOOLEAN, txn_id STRING, "
        "start_txn_time TIMESTAMP_NTZ"
    ),
    "product_details": _schema(
        "product_id STRING, price INT, product_name STRING, category_id INT, segment_id INT, style_id INT, "
        "category_name STRING, segment_name STRING, style_name STRING"
    ),
    # subscription
    "subscriptions": _schema("customer_id BIGINT, plan_id INT, start_date DATE"),
    # ledger
    "customer_nodes": _schema("customer_id BIGINT, region_id INT, node_id INT, start_date DATE, end_date DATE"),
    "customer_transactions": _schema("customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT"),
    # weekly
    "weekly_sales": _schema(
        "week_date STRING, region STRING, platform STRING, segment STRING, customer_type STRING, "
        "transactions BIGINT, sales BIGINT"
    ),
    # interest
    "interest_metrics": _schema(
        "_month INT, _year INT, month_year STRING, interest_id BIGINT, composition DOUBLE, index_value DOUBLE, "
        "ranking INT, percentile_ranking DOUBLE"
    ),
    "interest_map": _schema(
        "id BIGINT, interest_name STRING, interest_summary STRING, created_at TIMESTAMP_NTZ, "
        "last_modified TIMESTAMP_NTZ"
    ),
    # delivery
    "pizza_orders": _schema(
        "order_id BIGINT, customer_id BIGINT, pizza_id INT, exclusions STRING, extras STRING, "
        "order_time TIMESTAMP_NTZ"
    ),
    "runner_orders": _schema(
        "order_id BIGINT, runner_id INT, pickup_time STRING, distance STRING, duration STRING, cancellation STRING"
    ),
    "runner_ratings": _schema("order_id BIGINT, rating INT, rated_at TIMESTAMP_NTZ"),
    # shared lookups
    "region": _schema("r_regionkey INT, r_name STRING"),
    "nation": _schema("n_nationkey INT, n_name STRING, n_regionkey INT"),
}

# The twelve raw business tables, in the order a profile lists them.
RAW_TABLES = (
    "web_events",
    "page_hierarchy",
    "basket_lines",
    "product_details",
    "subscriptions",
    "customer_nodes",
    "customer_transactions",
    "weekly_sales",
    "interest_metrics",
    "interest_map",
    "pizza_orders",
    "runner_orders",
)
