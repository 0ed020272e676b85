"""Reports hold and shuffle little for each row, with exact results."""

import re

import pytest
from occuspark.operators.nearby import near_links
from occuspark.plans import jobs
from builders import observation, reference_tables, write_inputs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    obs = [observation(i, diffusable=i % 2 == 0, observateur="10&11") for i in (1, 2, 30_000, 1_000_001)]
    return write_inputs(spark, str(tmp_path_factory.mktemp("volumes") / "in"), field_observations=obs, **reference_tables())


def exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange (?:hashpartitioning|rangepartitioning|RoundRobin)\S*.*", plan)


@pytest.mark.parametrize("query", [jobs.zone_effort_by_year, jobs.zone_summary])
def test_zone_reports_hold_narrow_rows(spark, folder, query):
    report = query(spark, folder)
    assert [(r.zone_id, r.type_zone, r.code, r.n_records, r.n_taxa) for r in report.collect()] == [(1, "commune", "97101", 4, 1)]
    assert not any("identifiant_origine" in e for e in exchanges(report))


def test_rims_of_cells_are_shuffled_once(spark):
    points = spark.createDataFrame([(1, 0, 0, 0, 50), (2, 0, 30, 0, 50), (3, 0, 900, 0, 50)], "node bigint, g int, x bigint, y bigint, reach int")
    links = near_links(points, ["g"], [50])
    assert {(min(r), max(r)) for r in links.collect()} == {(1, 2)}
    assert not any("line" in e.split("),")[0] for e in exchanges(links))
