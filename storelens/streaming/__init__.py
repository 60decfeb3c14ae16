"""Incremental jobs on Structured Streaming: the click product funnel and the ledger balances.

Both read their table as a file stream with the declared schema and add each micro-batch to stored sums per key, so all
work is Spark's own aggregation. They set no watermark (no row is ever dropped for being late), and a repeated micro-batch replaces its
own sums, so a restart neither loses nor double counts rows.
"""
