"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, str) and v[:1] == "{":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}")
