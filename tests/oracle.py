"""Compare a Spark result with the same question answered by SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t) for t in rel.types]
    rows = rel.fetchall()
    con.close()
    return cols, types, rows


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def canonical(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: _key(r))


_DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def spark_type(duck_type: str) -> str:
    if duck_type.startswith("DECIMAL"):
        return duck_type.lower().replace(" ", "")
    return _DUCK_TO_SPARK.get(duck_type, duck_type.lower())


def assert_matches(df, data_dir: str, sql: str, ordered: bool = False):
    cols, types, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert got_types == [spark_type(t) for t in types], (got_types, types)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, b = canonical(got), canonical(expected)
        if a != b:
            only_got = [r for r in a if r not in b][:5]
            only_exp = [r for r in b if r not in a][:5]
            raise AssertionError(f"{len(a)} rows vs {len(b)}; only spark: {only_got}; only sql: {only_exp}")
    return got
