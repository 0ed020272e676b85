"""The observation load: every source record mapped to the standard occurrence fact.

``record_columns`` applies the per-record rules (no joins); ``build_facts``
adds the dataset, place, taxonomy and ledger lookups, the surrogate key and
the permanent identifier.  The query functions at the bottom expose each
group of fact columns over an input folder.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occuspark.functions import rules
from occuspark.functions.identifiers import mint_uuid, run_salt
from occuspark.functions.text import id_text
from occuspark.operators.joins import bounded_broadcast
from occuspark.operators.keys import first_keys, run_of
from occuspark.operators.taxonomy import resolve_taxa
from occuspark.profile import ImportProfile
from occuspark.sources import schemas
from occuspark.sources.tables import SourceTables

FACT_COLUMNS = [f.name for f in schemas.FACTS.fields]
KEY_COLUMNS = ["cle_obs", "identifiant_permanent", "dee_date_derniere_modification", "dee_date_transformation"]


def record_columns(obs: DataFrame, profile: ImportProfile) -> dict[str, F.Column]:
    """Fact columns that depend on the source record alone, by fact column name.

    The expressions refer to columns by name only, so they are built once per
    profile and reused for every DataFrame.
    """
    return dict(_record_columns(profile))


@lru_cache(maxsize=16)
def _record_columns(profile: ImportProfile) -> dict[str, F.Column]:
    c = F.col
    corrected = profile.corrected_rules
    cols = {
        "identifiant_origine": id_text(c("id_obs")),
        "statut_observation": rules.presence_status(c("effectif"), c("effectif_min"), c("effectif_max"),
                                                    corrected=corrected),
        "version_taxref": F.lit(profile.taxref_version),
        "nom_cite": rules.cited_name(c("nom_complet"), c("nom_vern")),
        "denombrement_min": rules.count_min(c("effectif"), c("effectif_min"), c("effectif_max")),
        "denombrement_max": rules.count_max(c("effectif"), c("effectif_min"), c("effectif_max")),
        "objet_denombrement": rules.count_object(c("effectif"), c("effectif_min"), c("effectif_max")),
        "type_denombrement": F.lit("NSP"),
        "commentaire": c("remarque_obs"),
        "date_debut": rules.start_day(c("date_obs"), c("date_debut_obs")),
        "date_fin": rules.end_day(c("date_obs"), c("date_fin_obs")),
        "heure_debut": rules.time_with_offset(c("heure_obs"), profile.utc_offset),
        "heure_fin": rules.time_with_offset(c("heure_obs"), profile.utc_offset),
        "date_determination": F.lit(None).cast("date"),
        "altitude_min": rules.altitude(c("elevation")),
        "altitude_moy": F.lit(None).cast("decimal(6,2)"),
        "altitude_max": rules.altitude(c("elevation")),
        "profondeur_min": F.lit(None).cast("decimal(6,2)"),
        "profondeur_moy": F.lit(None).cast("decimal(6,2)"),
        "profondeur_max": F.lit(None).cast("decimal(6,2)"),
        "code_idcnp_dispositif": F.lit(profile.device),
        "dee_floutage": F.lit("NON"),
        "diffusion_niveau_precision": F.lit("0"),
        "ds_publique": F.lit("Re"),
        "jdd_source_id": F.lit(None).cast("string"),
        "organisme_gestionnaire_donnees": F.lit(profile.organisation),
        "org_transformation": F.lit(profile.organisation),
        "statut_source": F.lit("Te"),
        "reference_biblio": F.lit(None).cast("string"),
        "validite_niveau": rules.validation_level(c("statut_validation")),
        "validite_date_validation": rules.validation_date(c("decision_validation")),
        "descriptif_sujet": rules.json_text(rules.subject_descriptor(
            c("determination"), c("phenologie"), c("type_effectif"),
            c("localisation"), c("remarque_obs"), corrected=corrected)),
        "precision_geometrie": rules.geometry_precision(c("precision")),
        "nature_objet_geo": F.lit("St"),
        "geom": c("geometrie"),
    }
    cols.update(rules.sensitivity_columns(c("diffusable"), profile.organisation, profile.run_ts,
                                          corrected=corrected))
    return cols


def with_taxon(obs: DataFrame, taxa: DataFrame, taxa_rows: int | None = None) -> DataFrame:
    """Source rows with ``cd_nom``/``cd_ref`` of the fact: the resolved accepted code."""
    resolved = resolve_taxa(obs, taxa, taxa_rows)
    return resolved.withColumn("fact_cd_ref", F.col("cd_ref_resolved"))


def dataset_row(datasets: DataFrame, dataset_id: str) -> DataFrame:
    return datasets.filter(F.col("jdd_id") == F.lit(dataset_id)).select(
        F.col("jdd_id").alias("_ds_id"), "jdd_code", "jdd_metadonnee_dee_id")


def dataset_attributes(datasets: DataFrame, dataset_id: str) -> dict | None:
    """The registry entry of the dataset (one small row), or None when it is absent."""
    row = dataset_row(datasets, dataset_id).orderBy("jdd_code", "jdd_metadonnee_dee_id").first()
    return None if row is None else {"jdd_code": row["jdd_code"], "jdd_metadonnee_dee_id": row["jdd_metadonnee_dee_id"]}


def with_dataset(obs: DataFrame, datasets: DataFrame, dataset_id: str) -> DataFrame:
    """Attach the dataset's id, code and metadata id as constants; no rows when it is unregistered."""
    attrs = dataset_attributes(datasets, dataset_id)
    if attrs is None:
        obs = obs.limit(0)
        attrs = {"jdd_code": None, "jdd_metadonnee_dee_id": None}
    return obs.withColumn("jdd_id", F.lit(dataset_id)) \
        .withColumn("jdd_code", F.lit(attrs["jdd_code"]).cast("string")) \
        .withColumn("jdd_metadonnee_dee_id", F.lit(attrs["jdd_metadonnee_dee_id"]).cast("string"))


def place_lookup(tables: SourceTables, places: DataFrame | None = None) -> DataFrame:
    places = tables.places if places is None else places
    copy = F.row_number().over(Window.partitionBy("id").orderBy("nom", "geometrie"))  # of a place listed several times
    return bounded_broadcast(places.select(F.col("id").alias("_place_id"), F.col("nom").alias("_place_nom"),
                                           copy.alias("_place_copy")),
                             rows=tables.rows("place_names") if places is tables.places else None)


def fact_rows(tables: SourceTables, profile: ImportProfile, obs: DataFrame | None = None,
              datasets: DataFrame | None = None, places: DataFrame | None = None) -> DataFrame:
    """Source rows multiplied into facts: one per matching place row, or one.

    Rows vanish when the dataset is missing from the registry.  The place
    lookup is a fixed-size reference table joined as a size-checked broadcast.
    """
    obs = tables.observations if obs is None else obs
    datasets = tables.datasets if datasets is None else datasets
    with_ds = with_dataset(obs, datasets, profile.dataset_id)
    lookup = place_lookup(tables, places)
    return with_ds.join(lookup, with_ds["id_lieu_dit"] == lookup["_place_id"], "left").drop("_place_id")


def fact_multiplicity(tables: SourceTables, obs: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """(id_obs, _w): how many facts each source row gives, from two scanned columns only."""
    places = tables.places if places is None else places
    copies = bounded_broadcast(places.groupBy(F.col("id").alias("_place_id")).agg(F.count(F.lit(1)).alias("_n")),
                               rows=tables.rows("place_names") if places is tables.places else None)
    narrow = obs.select("id_obs", "id_lieu_dit")
    return narrow.join(copies, narrow["id_lieu_dit"] == copies["_place_id"], "left") \
        .select("id_obs", F.coalesce("_n", F.lit(1)).alias("_w"))


def ledger_of(ledger: DataFrame, dataset_id: str) -> DataFrame:
    """The dataset's ledger by run, one row per source id with its entries in the order of their permanent ids."""
    return ledger.filter(F.col("jdd_id") == F.lit(dataset_id)).withColumn("_led_run", run_of(F.col("identifiant_origine"))) \
        .repartition("_led_run").groupBy("_led_run", F.col("identifiant_origine").alias("_led_origin")).agg(
        F.sort_array(F.collect_list(F.struct("identifiant_permanent", "dee_date_derniere_modification",
                                             "dee_date_transformation"))).alias("_led"))


def ranked_facts(facts: DataFrame, repeated: bool) -> DataFrame:
    """Facts by run of source ids, each with its rank among those of its record (``_place_copy``).

    ``repeated`` tells that records may be given several times; these are ranked among themselves.
    """
    copy = F.coalesce("_place_copy", F.lit(1))
    if repeated:
        copy = F.row_number().over(Window.partitionBy("_fact_run", "id_obs").orderBy("_place_copy", F.xxhash64(*[F.col(c) for c in facts.columns])))
    return facts.withColumn("_fact_run", run_of(F.col("id_obs"))).repartition("_fact_run").withColumn("_place_copy", copy)


def keyed_facts(facts: DataFrame, counts: DataFrame, ledger: DataFrame, profile: ImportProfile, start: int,
                salt: str | None = None) -> DataFrame:
    """Add the surrogate key, the permanent id and the lineage dates.

    Keys are numbered on a narrow table of source ids (``counts``, from
    ``fact_multiplicity``), joined there to the ledger, and both reach the facts in
    one join on the source id, which is never skewed.  A record whose place is listed
    several times has several facts: each takes the ledger entry of its own rank,
    and the last one when there are fewer entries.  ``_repeated`` tells whether any
    record is given several times.
    """
    salt = salt or run_salt(profile.dataset_id, profile.run_ts.isoformat())
    ids, repeated = first_keys(counts, start)
    led = ledger_of(ledger, profile.dataset_id)
    lineage = ids.withColumn("identifiant_origine", id_text(F.col("_id"))) \
        .join(led, (F.col("_run") == F.col("_led_run")) & (F.col("identifiant_origine") == F.col("_led_origin")), "left")
    joined = ranked_facts(facts, repeated).join(lineage, (F.col("_fact_run") == F.col("_run")) & (F.col("id_obs") == F.col("_id")))
    copy = F.col("_place_copy")
    entry = F.get("_led", F.least(copy, F.size("_led")) - 1)
    keyed = joined.select("*", F.lit(repeated).alias("_repeated"), (F.col("_before") + copy).cast("bigint").alias("cle_obs"),
                          entry["identifiant_permanent"].alias("_led_permanent"),
                          entry["dee_date_derniere_modification"].alias("_led_modified"),
                          entry["dee_date_transformation"].alias("_led_transformed"))
    run_ts = F.lit(profile.run_ts).cast("timestamp")
    known = F.col("_led_permanent").isNotNull()
    return keyed.withColumn(
        "identifiant_permanent",
        F.when(known, F.col("_led_permanent")).otherwise(
            mint_uuid(salt, F.lit(profile.dataset_id), F.col("identifiant_origine"), copy=copy))) \
        .withColumn("dee_date_derniere_modification",
                    F.when(known, F.col("_led_modified")).otherwise(run_ts)) \
        .withColumn("dee_date_transformation", F.coalesce(F.col("_led_transformed"), run_ts))


def fact_keys(tables: SourceTables, profile: ImportProfile, start: int, obs: DataFrame, ledger: DataFrame,
              datasets: DataFrame) -> DataFrame:
    """The keys, permanent ids and lineage dates of the dataset's facts, without the rest of the facts."""
    keyed = keyed_facts(fact_rows(tables, profile, obs=obs, datasets=datasets), fact_multiplicity(tables, obs), ledger, profile, start)
    return keyed.select("id_obs", "identifiant_origine", "_place_copy", "_repeated", *KEY_COLUMNS)


def facts_with_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Facts joined to their stored ``fact_keys``."""
    first = keys.select("_repeated").first()
    keys = keys.select(run_of(F.col("id_obs")).alias("_run"), F.col("id_obs").alias("_id"), F.col("_place_copy").alias("_copy"), *KEY_COLUMNS) \
        .repartition("_run")
    return ranked_facts(facts, first is not None and first["_repeated"]).join(
        keys, (F.col("_fact_run") == F.col("_run")) & (F.col("id_obs") == F.col("_id")) & (F.col("_place_copy") == F.col("_copy")))


def build_facts(tables: SourceTables, profile: ImportProfile, start: int = 0,
                obs: DataFrame | None = None, ledger: DataFrame | None = None,
                datasets: DataFrame | None = None, salt: str | None = None, keys: DataFrame | None = None) -> DataFrame:
    """The dataset's 50-column facts, in the standard column order; they lie together by runs of source ids.

    Facts whose ``keys`` are stored already take these.
    """
    obs = tables.observations if obs is None else obs
    ledger = tables.ledger if ledger is None else ledger
    facts = fact_rows(tables, profile, obs=with_taxon(obs, tables.taxa, tables.rows("taxa")), datasets=datasets)
    keyed = facts_with_keys(facts, keys) if keys is not None else \
        keyed_facts(facts, fact_multiplicity(tables, obs), ledger, profile, start, salt)
    cols = record_columns(keyed, profile)
    cols.update({
        "cd_nom": F.col("fact_cd_ref"),
        "cd_ref": F.col("fact_cd_ref"),
        "jdd_code": F.col("jdd_code"),
        "jdd_id": F.col("jdd_id"),
        "jdd_metadonnee_dee_id": F.col("jdd_metadonnee_dee_id"),
        "donnee_complementaire": rules.json_text(rules.complementary_data(F.col("_place_nom"))),
        "cle_obs": F.col("cle_obs"),
        "identifiant_permanent": F.col("identifiant_permanent"),
        "dee_date_derniere_modification": F.col("dee_date_derniere_modification"),
        "dee_date_transformation": F.col("dee_date_transformation"),
    })
    return keyed.select([cols[name].cast(schemas.FACTS[name].dataType).alias(name) for name in FACT_COLUMNS])


# ------------------------------------------------------------------ queries

def _select_record(spark: SparkSession, sf_dir: str, names: list[str],
                   profile: ImportProfile | None = None) -> DataFrame:
    profile = profile or ImportProfile()
    obs = SourceTables(spark, sf_dir).observations
    cols = record_columns(obs, profile)
    return obs.select([cols[n].cast(schemas.FACTS[n].dataType).alias(n) for n in names])


def import_observations(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None,
                        start: int = 0) -> DataFrame:
    """The flagship load: the dataset's 50-column facts from an input folder."""
    return build_facts(SourceTables(spark, sf_dir), profile or ImportProfile(), start=start)


def observation_taxon(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Accepted taxon code and cited name of each source record."""
    profile = profile or ImportProfile()
    tables = SourceTables(spark, sf_dir)
    resolved = with_taxon(tables.observations, tables.taxa, tables.rows("taxa"))
    return resolved.select(
        id_text(F.col("id_obs")).alias("identifiant_origine"),
        F.col("fact_cd_ref").alias("cd_nom"),
        F.col("fact_cd_ref").alias("cd_ref"),
        F.lit(profile.taxref_version).alias("version_taxref"),
        rules.cited_name(F.col("nom_complet"), F.col("nom_vern")).alias("nom_cite"))


def observation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Presence status and head-count range of each source record."""
    return _select_record(spark, sf_dir, ["identifiant_origine", "statut_observation", "denombrement_min",
                                          "denombrement_max", "objet_denombrement", "type_denombrement"])


def observation_dates(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Start and end day and time of day (with the site's UTC offset)."""
    return _select_record(spark, sf_dir, ["identifiant_origine", "date_debut", "date_fin", "heure_debut",
                                          "heure_fin", "date_determination"], profile)


def observation_altitudes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Altitude range from the elevation; refused values become NULL."""
    return _select_record(spark, sf_dir, ["identifiant_origine", "altitude_min", "altitude_moy",
                                          "altitude_max", "profondeur_min", "profondeur_moy",
                                          "profondeur_max"])


def observation_sensitivity(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Provisional sensitivity flag, date, level and referential."""
    return _select_record(spark, sf_dir, ["identifiant_origine", "sensible", "sensi_date_attribution",
                                          "sensi_niveau", "sensi_referentiel", "sensi_version_referentiel"],
                          profile)


def observation_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validation level and validation date of each source record."""
    return _select_record(spark, sf_dir, ["identifiant_origine", "validite_niveau",
                                          "validite_date_validation"])


def observation_subject_descriptor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 13-key subject descriptor of each source record, as JSON text."""
    return _select_record(spark, sf_dir, ["identifiant_origine", "descriptif_sujet"])


def observation_place_geometry(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Named place (as complementary data), geometry and precision of each fact."""
    profile = profile or ImportProfile()
    tables = SourceTables(spark, sf_dir)
    places = bounded_broadcast(tables.places.select(F.col("id").alias("_place_id"),
                                                    F.col("nom").alias("_place_nom")))
    obs = tables.observations
    rows = obs.join(places, obs["id_lieu_dit"] == places["_place_id"], "left")
    return rows.select(
        id_text(F.col("id_obs")).alias("identifiant_origine"),
        rules.json_text(rules.complementary_data(F.col("_place_nom"))).alias("donnee_complementaire"),
        rules.geometry_precision(F.col("precision")).alias("precision_geometrie"),
        F.lit("St").alias("nature_objet_geo"),
        F.col("geometrie").alias("geom"))


def observation_constants(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """Comment, dataset attributes and fixed provenance codes of each record."""
    profile = profile or ImportProfile()
    tables = SourceTables(spark, sf_dir)
    rows = with_dataset(tables.observations, tables.datasets, profile.dataset_id)
    cols = record_columns(rows, profile)
    cols.update({"jdd_code": F.col("jdd_code"), "jdd_id": F.col("jdd_id"),
                 "jdd_metadonnee_dee_id": F.col("jdd_metadonnee_dee_id")})
    names = ["identifiant_origine", "commentaire", "code_idcnp_dispositif", "dee_floutage",
             "diffusion_niveau_precision", "ds_publique", "jdd_code", "jdd_id", "jdd_metadonnee_dee_id",
             "jdd_source_id", "organisme_gestionnaire_donnees", "org_transformation", "statut_source",
             "reference_biblio"]
    return rows.select([cols[n].cast(schemas.FACTS[n].dataType).alias(n) for n in names])


def observation_corrected_rules(spark: SparkSession, sf_dir: str, profile: ImportProfile | None = None) -> DataFrame:
    """The five values whose original rules look mistaken, under corrected rules."""
    profile = (profile or ImportProfile()).with_(corrected_rules=True)
    obs = SourceTables(spark, sf_dir).observations
    c = F.col
    sens = rules.sensitivity_columns(c("diffusable"), profile.organisation, profile.run_ts, corrected=True)
    return obs.select(
        id_text(c("id_obs")).alias("identifiant_origine"),
        rules.presence_status(c("effectif"), c("effectif_min"), c("effectif_max"), corrected=True)
        .alias("statut_observation"),
        rules.sex_code(c("phenologie"), corrected=True).alias("occ_sexe"),
        sens["sensible"].alias("sensible"),
        sens["sensi_niveau"].alias("sensi_niveau"),
        c("localisation").alias("obs_contexte"),
        c("remarque_obs").alias("obs_description"))
