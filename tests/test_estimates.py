"""Approximate reports within their stated bounds, the audit sample, and the model's held-out AUC."""

import math
import os

import pytest
from pyspark.sql import functions as F

from occuspark.operators.model import score_backlog
from occuspark.plans import reports
from occuspark.plans.records import enriched_records, record_links
from occuspark.sources.tables import SourceTables
from conftest import duck_for

FOLDERS = ["sf0.01", "odd"]


def root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_observers_within_error(spark, folder):
    tables = SourceTables(spark, root(folder))
    recs = enriched_records(tables).filter(F.col("cd_ref").isNotNull()).select("id_obs", "cd_ref")
    exact = {r.cd_ref: r.n for r in record_links(tables).join(recs, "id_obs").groupBy("cd_ref")
             .agg(F.countDistinct("id_personne").alias("n")).collect()}
    for r in reports.approx_distinct_observers_per_taxon(spark, root(folder)).collect():
        true = exact.get(r.cd_ref, 0)
        if true == 0:
            assert r.approx_observers == 0
        elif true < 20:
            assert abs(r.approx_observers - true) <= 1
        else:
            assert abs(r.approx_observers - true) <= 0.05 * true


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_rank_bound(spark, folder):
    tables = SourceTables(spark, root(folder))
    alts = enriched_records(tables).filter(F.col("cd_ref").isNotNull() & F.col("altitude_min").isNotNull())
    values = {}
    for r in alts.select("cd_ref", F.col("altitude_min").cast("double").alias("a")).collect():
        values.setdefault(r.cd_ref, []).append(r.a)
    for r in reports.approx_elevation_quantiles(spark, root(folder)).collect():
        vals = sorted(values[r.cd_ref])
        n = len(vals)
        assert r.n == n and r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            slack = math.ceil(0.01 * n)
            assert lo - slack <= target <= hi + slack, (r.cd_ref, q)
            if n < 100:
                assert lo <= target <= hi


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_places(spark, folder):
    con = duck_for(root(folder))
    counts = dict(con.execute("SELECT id_lieu_dit, count(*) FROM field_observations WHERE id_lieu_dit IS NOT NULL "
                              "GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.id_lieu_dit: r.est_count for r in reports.approx_frequent_places(spark, root(folder)).collect()}
    for place, c in counts.items():
        if c >= 0.01 * n:
            assert place in got
        if c < 0.005 * n:
            assert place not in got
    for place, est in got.items():
        assert abs(est - counts[place]) <= 0.001 * n


def test_audit_sample(spark):
    folder = root("sf0.01")
    a = reports.validation_audit_sample(spark, folder, k=3, seed=11).collect()
    b = reports.validation_audit_sample(spark, folder, k=3, seed=11).collect()
    assert sorted(a) == sorted(b)
    con = duck_for(folder)
    eligible = dict(con.execute(
        "SELECT validateur, count(*) FROM field_observations WHERE validateur IS NOT NULL "
        "AND statut_validation IN ('validée', 'non valide') GROUP BY 1").fetchall())
    per = {}
    for r in a:
        per[r.validateur] = per.get(r.validateur, 0) + 1
        assert r.statut_validation in ("validée", "non valide")
    assert per == {v: min(3, c) for v, c in eligible.items()}
    assert len({r.id_obs for r in a}) == len(a)


def auc(scores_labels):
    ranked = sorted(scores_labels)
    pos = sum(1 for _, y in ranked if y == 1)
    neg = len(ranked) - pos
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1] == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_model_held_out_auc(spark, folder):
    obs = SourceTables(spark, root(folder)).observations
    scores = {r.id_obs: r.p_invalid for r in score_backlog(obs).collect()}
    labels = {r.id_obs: 1 if r.statut_validation == "non valide" else 0 for r in
              obs.filter(F.col("statut_validation").isin("validée", "non valide")
                         & (F.pmod("id_obs", F.lit(5)) == 0)).collect()}
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    assert set(labels) <= set(scores)
    value = auc([(scores[i], y) for i, y in labels.items()])
    assert value >= 0.68, value
