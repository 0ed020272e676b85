"""Dense surrogate keys across several buckets, and per-group medians on a skewed group."""

import statistics

from pyspark.sql import functions as F

from occuspark.operators import keys
from occuspark.operators.keys import assign_dense_keys
from occuspark.operators.quantiles import exact_median


def test_keys_are_dense_and_ordered_across_buckets(spark):
    ids = [i * 7 + (i % 3) for i in range(5000)]
    df = spark.createDataFrame([(i, i % 2) for i in ids] + [(ids[10], 5)], "id_obs bigint, copy int")
    keyed = assign_dense_keys(df, "id_obs", 100, "k", tiebreak=("copy",), rows_per_bucket=700).collect()
    keys = sorted(r.k for r in keyed)
    assert keys == list(range(101, 101 + len(ids) + 1))
    by_key = sorted(keyed, key=lambda r: r.k)
    assert [r.id_obs for r in by_key] == sorted(r.id_obs for r in keyed)


def test_exact_median_with_one_hot_group(spark):
    rows = [(1, v % 97) for v in range(3001)] + [(2, 5), (2, 7), (3, None)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.m for r in exact_median(df, "g", "v", "m").collect()}
    assert got[1] == statistics.median([v % 97 for v in range(3001)])
    assert got[2] == 6.0
    assert 3 not in got


def test_first_keys_run_on_across_runs_of_ids(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_BUCKET", 100)
    needed = {i * 7 - 300: i % 3 + 1 for i in range(200)}
    counts = spark.createDataFrame(list(needed.items()), "id_obs bigint, _w bigint")
    found, repeated = keys.first_keys(counts, 50)
    total, expected = 50, {}
    for i in sorted(needed):
        expected[i], total = total, total + needed[i]
    assert {r._id: r._before for r in found.collect()} == expected and not repeated
    again, repeated = keys.first_keys(counts.unionByName(counts), 0)
    assert repeated and again.count() == len(needed)
