"""Text of the queries sent to a remote source; no database takes part."""

from occuspark.sources.tables import remote_query


def test_places_ask_for_their_shape_as_text():
    assert remote_query("entry.places", "place_names") == \
        "(SELECT id, nom, ST_AsText(geometrie) AS geometrie FROM entry.places) src"


def test_observations_ask_for_shape_and_time_as_text():
    query = remote_query("entry.observations", "field_observations")
    assert "ST_AsText(geometrie) AS geometrie" in query and "CAST(heure_obs AS text) AS heure_obs" in query
    assert query.startswith("(SELECT id_obs, date_obs, ") and query.endswith(" FROM entry.observations) src")


def test_secret_columns_are_never_asked_for():
    assert remote_query("entry.people", "observers") == "(SELECT id_personne, prenom, nom, email, id_structure FROM entry.people) src"
