"""Plan checks: the load and the reports stay in the JVM, filters and columns reach the scans."""

import os
import re

import pytest

from occuspark.plans import observations, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("fn", [observations.import_observations, reports.taxon_validation_summary,
                                reports.commune_summary, reports.elevation_profile_per_taxon])
def test_no_python_in_plan(spark, fn):
    text = plan_text(fn(spark, root()))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(reports.taxon_validation_summary(spark, root()))
    scan = [line for line in text.splitlines() if "field_observations" in line and "FileScan" in line][0]
    assert "remarque_obs" not in scan and "localisation" not in scan and "geometrie" not in scan


def test_flagship_has_no_nested_loop_join(spark):
    text = plan_text(observations.import_observations(spark, root()))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_flagship_numbers_ids_only(spark):
    """No step of the load runs in one task, and no window sees more of a record than its id."""
    text = plan_text(observations.import_observations(spark, root()))
    assert "Exchange SinglePartition" not in text
    windows = [line for line in text.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows and not any("nom_complet" in line or "remarque_obs" in line or "id_obs" in line for line in windows)
