"""Reconciliation of source people with the person registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuspark.functions.text import identity, normalised_given_name, normalised_surname, outer_trim_upper, plain_names
from occuspark.operators.joins import bounded_broadcast
from occuspark.operators.keys import assign_dense_keys
from occuspark.operators.observers import observer_teams
from occuspark.sources import schemas

# Organisation name that stands for a private person, and what it is shown as.
PRIVATE_ORGANISATION = "PERSO"
PRIVATE_ORGANISATION_LABEL = "Indépendant"


def normalised_people(people: DataFrame) -> DataFrame:
    """Source people with their normalised surname ``N``, given name ``P`` and identity."""
    return people.select(
        "id_personne", "email", "id_structure",
        normalised_surname(F.col("nom")).alias("N"),
        normalised_given_name(F.col("prenom")).alias("P")) \
        .withColumn("identite", identity(F.col("N"), F.col("P")))


def with_organisation(people: DataFrame, organisations: DataFrame) -> DataFrame:
    """Inner join with the (fixed, small) organisation table; adds ``organisme``."""
    orgs = bounded_broadcast(organisations.select(F.col("id_structure").alias("_org_id"), "nom_structure"))
    joined = people.join(orgs, people["id_structure"] == orgs["_org_id"], "inner").drop("_org_id")
    return joined.withColumn(
        "organisme",
        F.when(F.col("nom_structure").isin(PRIVATE_ORGANISATION), F.lit(PRIVATE_ORGANISATION_LABEL))
        .otherwise(F.col("nom_structure")))


def next_registry_id(registry: DataFrame) -> int:
    top = registry.agg(F.max("id_personne").alias("m")).first()["m"]
    return int(top or 0)


def _as_registry_rows(candidates: DataFrame, start: int) -> DataFrame:
    keyed = assign_dense_keys(candidates, "id_personne", start, "_new_id")
    return keyed.select(
        F.col("_new_id").alias("id_personne"), "identite", F.col("email").alias("mail"), "organisme",
        F.col("P").alias("prenom"), F.col("N").alias("nom"), F.lit(False).alias("anonymiser"),
        F.col("id_personne").alias("identifiant_origine")).to(schemas.REGISTRY)


def new_registry_people(people: DataFrame, organisations: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows for source people not registered yet.

    A person is known when a registry row carries the same normalised surname
    and given name (NULL never equals), or the same source id and identity.
    Known people are never updated; namesakes each get a row.
    """
    cand = with_organisation(normalised_people(people), organisations)
    by_name = registry.select(F.col("nom").alias("_r_nom"), F.col("prenom").alias("_r_prenom"))
    cand = cand.join(by_name, (cand["N"] == by_name["_r_nom"]) & (cand["P"] == by_name["_r_prenom"]), "left_anti")
    by_origin = registry.select(F.col("identifiant_origine").alias("_r_origin"),
                                F.col("identite").alias("_r_identite"))
    cand = cand.join(by_origin, (cand["id_personne"] == by_origin["_r_origin"])
                     & (cand["identite"] == by_origin["_r_identite"]), "left_anti")
    return _as_registry_rows(cand, next_registry_id(registry))


def person_crosswalk(people: DataFrame, registry: DataFrame) -> DataFrame:
    """Every (source person, registry person) pair with equal normalised names."""
    src = normalised_people(people).select("id_personne", "N", "P")
    reg = registry.select(F.col("id_personne").alias("id_personne_registry"),
                          F.col("nom").alias("_r_nom"), F.col("prenom").alias("_r_prenom"))
    pairs = src.join(reg, (src["N"] == reg["_r_nom"]) & (src["P"] == reg["_r_prenom"]), "inner")
    return pairs.select(F.col("id_personne").alias("id_personne_source"), "id_personne_registry") \
        .dropDuplicates()


def reconcile_by_source_id(people: DataFrame, organisations: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match by stored source id first, then by name, register the rest.

    Returns (matches, new registry rows).  ``matches`` has one row per source
    person: id_personne_source, match_kind, id_personne_registry.
    """
    src = normalised_people(people)
    by_origin = registry.filter(F.col("identifiant_origine").isNotNull()) \
        .groupBy(F.col("identifiant_origine").alias("_o_origin")).agg(F.min("id_personne").alias("_o_id"))
    by_name = registry.groupBy(F.col("nom").alias("_n_nom"), F.col("prenom").alias("_n_prenom")) \
        .agg(F.min("id_personne").alias("_n_id"))
    orgs = bounded_broadcast(organisations.select(F.col("id_structure").alias("_org_id"), "nom_structure"))
    m = src.join(by_origin, src["id_personne"] == by_origin["_o_origin"], "left") \
        .join(by_name, (src["N"] == by_name["_n_nom"]) & (src["P"] == by_name["_n_prenom"]), "left") \
        .join(orgs, src["id_structure"] == orgs["_org_id"], "left")
    kind = (F.when(F.col("_o_id").isNotNull(), F.lit("source_id"))
            .when(F.col("_n_id").isNotNull(), F.lit("name"))
            .when(F.col("_org_id").isNotNull(), F.lit("new"))
            .otherwise(F.lit("skipped")))
    m = m.withColumn("match_kind", kind)
    newcomers = m.filter(F.col("match_kind") == "new").withColumn(
        "organisme",
        F.when(F.col("nom_structure").isin(PRIVATE_ORGANISATION), F.lit(PRIVATE_ORGANISATION_LABEL))
        .otherwise(F.col("nom_structure")))
    added = _as_registry_rows(newcomers.select("id_personne", "identite", "email", "organisme", "N", "P"),
                              next_registry_id(registry))
    new_ids = added.select(F.col("identifiant_origine").alias("_a_origin"), F.col("id_personne").alias("_a_id"))
    matches = m.join(new_ids, m["id_personne"] == new_ids["_a_origin"], "left").select(
        F.col("id_personne").alias("id_personne_source"), "match_kind",
        F.coalesce("_o_id", "_n_id", "_a_id").alias("id_personne_registry"))
    return matches, added


def namesakes(people: DataFrame, registry: DataFrame) -> DataFrame:
    """Normalised names held by two or more source people, with their registry matches."""
    src = normalised_people(people).filter(F.col("N").isNotNull() & F.col("P").isNotNull())
    groups = src.groupBy(F.col("N").alias("nom"), F.col("P").alias("prenom")).agg(
        F.count(F.lit(1)).alias("n_people"),
        F.sort_array(F.collect_list("id_personne")).alias("ids")).filter(F.col("n_people") >= 2)
    reg = registry.groupBy(F.col("nom").alias("_r_nom"), F.col("prenom").alias("_r_prenom")) \
        .agg(F.count(F.lit(1)).alias("n_registry"))
    out = groups.join(reg, (groups["nom"] == reg["_r_nom"]) & (groups["prenom"] == reg["_r_prenom"]), "left")
    return out.select("nom", "prenom", "n_people", "ids",
                      F.coalesce("n_registry", F.lit(0)).cast("bigint").alias("n_registry"))


def registry_drift(people: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry people whose source person's normalised name has changed since."""
    src = normalised_people(people).select(F.col("id_personne").alias("_s_id"), "N", "P")
    reg = registry.filter(F.col("identifiant_origine").isNotNull())
    pairs = reg.join(src, reg["identifiant_origine"] == src["_s_id"], "inner")
    changed = ~(pairs["nom"].eqNullSafe(pairs["N"]) & pairs["prenom"].eqNullSafe(pairs["P"]))
    return pairs.filter(changed).select(
        "id_personne", "identifiant_origine", F.col("nom").alias("registry_nom"),
        F.col("prenom").alias("registry_prenom"), F.col("N").alias("source_nom"),
        F.col("P").alias("source_prenom"))


def same_people(registry: DataFrame) -> DataFrame:
    """(id_personne, id_kept) of every registry row that is the same person as another row.

    Rows are the same person when they share the stored source id, or both the
    mail address and the name, whatever their case, accents and spacing; a third
    row that matches either of them belongs to the person too.  ``id_kept`` is
    the smallest id of the person.  Each key links its rows to the first of
    them, so a key that many rows share costs no pairs.
    """
    mail, name = outer_trim_upper(F.col("mail")), plain_names(F.col("identite"))
    keys = registry.select("id_personne", F.col("identifiant_origine").cast("string").alias("origin"),
                           mail.alias("mail"), name.alias("name"))
    by_origin = keys.filter("origin IS NOT NULL").select(F.struct("origin", F.lit("").alias("name")).alias("id_obs"), "id_personne")
    by_mail = keys.filter("mail IS NOT NULL AND name IS NOT NULL").select(
        F.struct(F.col("mail").alias("origin"), "name").alias("id_obs"), "id_personne")
    return observer_teams(by_origin.unionByName(by_mail)).filter("component_size > 1") \
        .select("id_personne", F.col("component").alias("id_kept"))


def merged_people(registry: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per merged person: the kept id, its rows and source ids, and whether any row asks for anonymity."""
    rows = registry.join(aliases, "id_personne")
    return rows.groupBy("id_kept").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_set("identifiant_origine")).alias("source_ids"),
        F.coalesce(F.bool_or("anonymiser"), F.lit(False)).alias("anonymiser"))


def resolve_aliases(rows: DataFrame, aliases: DataFrame, column: str) -> DataFrame:
    """``rows`` with every merged registry id in ``column`` replaced by the kept one."""
    kept = bounded_broadcast(aliases.select(F.col("id_personne").alias("_alias"), "id_kept"))
    return rows.join(kept, rows[column] == kept["_alias"], "left") \
        .withColumn(column, F.coalesce("id_kept", column)).drop("_alias", "id_kept")
