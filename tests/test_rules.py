"""Golden cases of the standardisation rules, on rows built here (odd values included)."""

import datetime as dt

import pytest

from occuspark.plans import observations
from builders import observation, write_inputs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up records, several deliberately malformed (bad codes, dates, lists) to exercise the rules.
    rows = [
        observation(1, effectif=3, effectif_min=None, effectif_max=None),
        observation(2, effectif=3, effectif_min=2, effectif_max=8),
        observation(3, effectif=0, effectif_min=None, effectif_max=None),
        observation(4, effectif=None, effectif_min=2, effectif_max=8),
        observation(5, effectif=None, effectif_min=0, effectif_max=8),
        observation(6, effectif=None, effectif_min=2, effectif_max=0),
        observation(7, effectif=12, effectif_min=0, effectif_max=8),
        observation(8, effectif=None, effectif_min=0, effectif_max=None),
        observation(9, effectif=None, effectif_min=None, effectif_max=None),
        observation(10, cd_nom=" 2 ", decision_validation="Avis du 16/03/2016 à 14:43", elevation=9999),
        observation(11, cd_nom="-5", decision_validation="vu 01/02/2020 revu 03/04/2021", elevation=10000),
        observation(12, cd_nom="", decision_validation="16/03/2016", elevation=-3),
        observation(13, cd_nom="abc", decision_validation="le 16/03/16", statut_validation=""),
        observation(14, cd_nom="1.5", decision_validation="oui/non", statut_validation="A valider",
                    observateur="23&"),
        observation(15, cd_nom=None, decision_validation="sans date", statut_validation="à valider",
                    date_obs=None, date_debut_obs=dt.date(2020, 1, 1), date_fin_obs=None, heure_obs="07:30:00"),
        observation(16, cd_nom="9999999", decision_validation="31/02/2020", statut_validation="non valide",
                    phenologie="Femelle", diffusable=None, observateur="23&23", remarque_obs="line\nnext\t"),
    ]
    taxa = [{"cd_nom": 1, "cd_ref": 1, "rang": "ES", "lb_nom": "A", "nom_complet": "A", "nom_valide": "A"},
            {"cd_nom": 2, "cd_ref": 1, "rang": "ES", "lb_nom": "B", "nom_complet": "B", "nom_valide": "A"}]
    path = str(tmp_path_factory.mktemp("rules"))
    return write_inputs(spark, path, field_observations=rows, taxa=taxa,
                        datasets=[{"jdd_id": "ds-main", "jdd_code": "c", "jdd_metadonnee_dee_id": "m"}])


def by_origin(df):
    return {r["identifiant_origine"]: r for r in df.collect()}


def test_counts(spark, folder):
    got = by_origin(observations.observation_counts(spark, folder))
    expected = {
        "1": ("Pr", 3, 3, "IND"), "2": ("Pr", 2, 8, "IND"), "3": ("No", 0, 0, "IND"), "4": ("No", 2, 8, "IND"),
        "5": ("No", 8, 8, "IND"), "6": ("No", 2, 2, "IND"), "7": ("Pr", 12, 8, "IND"), "8": ("No", None, 0, None),
        "9": ("No", None, None, None)}
    for key, (status, lo, hi, obj) in expected.items():
        r = got[key]
        assert (r.statut_observation, r.denombrement_min, r.denombrement_max, r.objet_denombrement) == \
            (status, lo, hi, obj), key


def test_taxon(spark, folder):
    got = by_origin(observations.observation_taxon(spark, folder))
    assert (got["10"].cd_nom, got["10"].cd_ref) == (1, 1)
    assert (got["11"].cd_nom, got["11"].cd_ref) == (-5, -5)
    for key in ("12", "13", "14", "15", "16"):
        assert (got[key].cd_nom, got[key].cd_ref) == (None, None), key


def test_validation(spark, folder):
    got = by_origin(observations.observation_validation(spark, folder))
    assert got["10"].validite_date_validation == dt.date(2016, 3, 16)
    assert got["11"].validite_date_validation == dt.date(2021, 4, 3)
    assert got["12"].validite_date_validation == dt.date(2016, 3, 16)
    for key in ("13", "14", "15", "16"):
        assert got[key].validite_date_validation is None, key
    assert got["13"].validite_niveau == "1" and got["14"].validite_niveau == "1"
    assert got["15"].validite_niveau == "3" and got["16"].validite_niveau == "4"
    assert got["1"].validite_niveau == "6"


def test_altitudes_and_dates(spark, folder):
    alt = by_origin(observations.observation_altitudes(spark, folder))
    assert str(alt["10"].altitude_min) == "9999.00" and alt["11"].altitude_min is None
    assert str(alt["12"].altitude_max) == "-3.00"
    dates = by_origin(observations.observation_dates(spark, folder))
    assert dates["15"].date_debut == dt.date(2020, 1, 1) and dates["15"].date_fin is None
    assert dates["15"].heure_debut == "07:30:00-04:00" and dates["1"].heure_debut is None


def test_sex_is_always_zero_unless_corrected(spark, folder):
    import json
    desc = by_origin(observations.observation_subject_descriptor(spark, folder))
    assert json.loads(desc["16"].descriptif_sujet)["occ_sexe"] == 0
    assert len(json.loads(desc["16"].descriptif_sujet)) == 13
    corrected = by_origin(observations.observation_corrected_rules(spark, folder))
    assert corrected["16"].occ_sexe == 2
    assert corrected["4"].statut_observation == "Pr"
    assert corrected["16"].obs_description == "line\nnext\t"


def test_sensitivity_of_null_flag(spark, folder):
    got = by_origin(observations.observation_sensitivity(spark, folder))
    r = got["16"]
    assert (r.sensible, r.sensi_niveau, r.sensi_referentiel, r.sensi_version_referentiel) == \
        ("NON", "4", "PNG", "PNG V1.0")
    assert r.sensi_date_attribution is not None
    assert got["1"].sensible == "OUI" and got["1"].sensi_date_attribution is None
