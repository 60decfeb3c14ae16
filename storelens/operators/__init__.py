"""Reusable analytic operators.

They know no domain column names: callers pass the key, time and measure columns. Each returns a
lazy ``DataFrame``. Per-key work is written as aggregations (which Spark combines map-side before
the shuffle, so a hot key does not land whole in one task) followed by joins; windows run only on
frames that an aggregation has already reduced to a bounded number of rows per key.
"""
