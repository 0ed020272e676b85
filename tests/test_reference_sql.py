"""Each query with reference SQL returns exactly the rows the SQL states, on the sf0.01 tables."""

import os

import pytest

from occuspark.plans import jobs, observations, people_reports, reports, taxonomy
from occuspark.plans.reference import reference_names, reference_sql

from compare import assert_same
from conftest import duck_for

QUERIES = {
    "observation_taxon": observations.observation_taxon,
    "observation_counts": observations.observation_counts,
    "observation_dates": observations.observation_dates,
    "observation_altitudes": observations.observation_altitudes,
    "observation_validation": observations.observation_validation,
    "observation_subject_descriptor": observations.observation_subject_descriptor,
    "observation_place_geometry": observations.observation_place_geometry,
    "observation_constants": observations.observation_constants,
    "observation_corrected_rules": observations.observation_corrected_rules,
    "taxon_validation_summary": reports.taxon_validation_summary,
    "commune_summary": reports.commune_summary,
    "observer_activity": reports.observer_activity,
    "top_taxa_per_commune": reports.top_taxa_per_commune,
    "first_record_per_taxon": reports.first_record_per_taxon,
    "new_taxa_per_year": reports.new_taxa_per_year,
    "phenology_by_month": reports.phenology_by_month,
    "elevation_profile_per_taxon": reports.elevation_profile_per_taxon,
    "synonym_usage": reports.synonym_usage,
    "yearly_effort_summary": reports.yearly_effort_summary,
    "validator_workload": reports.validator_workload,
    "unresolved_taxon_codes": reports.unresolved_taxon_codes,
    "sensitive_names": reports.sensitive_names,
    "count_by_sensitivity": jobs.count_by_sensitivity,
    "explode_observer_links": jobs.explode_observer_links,
}
for module in (taxonomy, people_reports, reports, jobs):
    for name in reference_names():
        if name not in QUERIES and hasattr(module, name):
            QUERIES[name] = getattr(module, name)


LIBRARY_NAMES = [n for n in reference_names() if n in QUERIES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", LIBRARY_NAMES)
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = QUERIES[name](spark, root)
    assert_same(df, duck_for(root), reference_sql(name))
