"""Comments are published without mail addresses, phone numbers and known people.  All names and numbers are made up for the tests."""

from occuspark.plans import comments
from builders import observation, reference_tables, write_inputs

CASES = {
    None: (None, 0),
    "": ("", 0),
    "Nid occupé": ("Nid occupé", 0),
    "écrire à a.b@example.org, merci": ("écrire à *** merci", 1),
    "a@ ou @b ou @": ("a@ ou @b ou @", 0),
    "tél. 06 00 00 00 00": ("tél. ***", 1),
    "0600000000/06.00.00.00.00 06-00-00-00-00": ("***/*** ***", 3),
    "06 00.00 00 00, 106 00 00 00 00, 06000000001": ("06 00.00 00 00, 106 00 00 00 00, 06000000001", 0),
    "01 02 03 04 05 06 07": ("***", 1),
    "vu par ELOISE durand.": ("vu par ***.", 1),
    "Durand-Éloïse et Durand, Éloïse": ("*** et Durand, Éloïse", 1),
    "Éloïse Durandeau": ("Éloïse Durandeau", 0),
    "Jean-Pierre d'Arc, d’arc jean pierre": ("***, ***", 2),
    "Léo Martin Léo": ("***", 1),
    "Léo Martin0600000000": ("***", 1),
    "Martin seul": ("Martin seul", 0),
}


def test_comments_are_scrubbed(spark, tmp_path):
    texts = list(CASES) + ["mot " * 20000 + "Léo Martin"]
    registry = [{"id_personne": 1, "prenom": "Jean Pierre", "nom": "D'ARC"}, {"id_personne": 2, "prenom": None, "nom": "NID"},
                {"id_personne": 3, "prenom": "-", "nom": "SEUL"}]
    folder = write_inputs(spark, str(tmp_path), **reference_tables(), person_registry=registry,
                          field_observations=[observation(i, remarque_obs=text) for i, text in enumerate(texts)])
    found = {r.id_obs: (r.commentaire, r.n_hidden) for r in comments.scrub_comments(spark, folder, f"{tmp_path}/out").collect()}
    assert found.pop(len(CASES)) == ("mot " * 20000 + "***", 1)
    assert found == dict(enumerate(CASES.values()))


def test_no_known_people(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), field_observations=[observation(1, remarque_obs="Léo Martin, x@y"), observation(2)])
    found = {r.id_obs: (r.commentaire, r.n_hidden) for r in comments.scrub_comments(spark, folder).collect()}
    assert found == {1: ("Léo Martin, ***", 1), 2: (None, 0)}
