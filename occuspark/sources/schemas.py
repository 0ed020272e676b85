"""Declared schemas of the import's source, state and target tables."""

import re

from pyspark.sql import types as T

_SIMPLE = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(), "DATE": T.DateType(),
           "BOOLEAN": T.BooleanType(), "TIMESTAMP": T.TimestampType(), "DOUBLE": T.DoubleType()}


def _schema(ddl: str) -> T.StructType:
    """A StructType from 'name TYPE, ...' text, without needing a running session."""
    fields = []
    for name, type_text in re.findall(r"(\w+)\s+(\w+(?:\(\d+,\d+\))?)", ddl):
        decimal = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", type_text)
        dtype = T.DecimalType(int(decimal.group(1)), int(decimal.group(2))) if decimal else _SIMPLE[type_text]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)

# Field-entry export, 38 columns in declared order.  Time of day and geometry
# travel as text (HH:MM:SS and WKT).
OBSERVATIONS = _schema(
    "id_obs BIGINT, date_obs DATE, date_debut_obs DATE, date_fin_obs DATE, date_textuelle STRING, "
    "regne STRING, nom_vern STRING, nom_complet STRING, cd_nom STRING, effectif_textuel STRING, "
    "effectif_min INT, effectif_max INT, type_effectif STRING, phenologie STRING, id_waypoint STRING, "
    "longitude DECIMAL(38,18), latitude DECIMAL(38,18), localisation STRING, observateur STRING, "
    "numerisateur BIGINT, validateur BIGINT, structure STRING, remarque_obs STRING, code_insee STRING, "
    "id_lieu_dit STRING, diffusable BOOLEAN, precision STRING, statut_validation STRING, id_etude INT, "
    "id_protocole INT, effectif INT, url_photo STRING, commentaire_photo STRING, "
    "decision_validation STRING, heure_obs STRING, determination STRING, elevation INT, geometrie STRING")

# Source people.  Only these five columns are ever read or written; the
# password, phone, address and remark columns of the source never leave it.
PEOPLE = _schema(
    "id_personne BIGINT, prenom STRING, nom STRING, email STRING, id_structure BIGINT")

ORGANISATIONS = _schema(
    "id_structure BIGINT, nom_structure STRING, detail_nom_structure STRING, statut STRING, "
    "adresse_1 STRING, code_postal STRING, ville STRING, pays STRING, tel STRING, fax STRING, "
    "courriel_1 STRING, courriel_2 STRING, site_web STRING, remarque STRING, createur BIGINT, "
    "diffusable BOOLEAN, date_maj DATE")

PLACES = _schema("id STRING, nom STRING, geometrie STRING")

TAXA = _schema(
    "cd_nom BIGINT, cd_ref BIGINT, cd_sup BIGINT, rang STRING, lb_nom STRING, lb_auteur STRING, "
    "nom_complet STRING, nom_valide STRING, nom_vern STRING, habitat INT")

TAXON_STATUS = _schema(
    "id_statut BIGINT, cd_nom BIGINT, cd_ref BIGINT, cd_type_statut STRING, code_statut STRING, "
    "lb_adm_tr STRING, full_citation STRING")

ZONES = _schema(
    "zone_id BIGINT, type_zone STRING, code STRING, nom STRING, geometrie STRING")

DATASETS = _schema(
    "jdd_id STRING, jdd_code STRING, jdd_description STRING, jdd_metadonnee_dee_id STRING, "
    "jdd_cadre STRING")

REGISTRY = _schema(
    "id_personne BIGINT, identite STRING, mail STRING, organisme STRING, prenom STRING, nom STRING, "
    "anonymiser BOOLEAN, identifiant_origine BIGINT")

LEDGER = _schema(
    "jdd_id STRING, identifiant_origine STRING, identifiant_permanent STRING, "
    "dee_date_derniere_modification TIMESTAMP, dee_date_transformation TIMESTAMP")

CHANGE_FEED = _schema(
    "id_obs BIGINT, modified_at TIMESTAMP, reported_at TIMESTAMP, change_kind STRING")

# The standard occurrence fact, 50 columns.  The two JSON columns are stored
# as JSON text.
FACTS = _schema(
    "cle_obs BIGINT, identifiant_permanent STRING, statut_observation STRING, cd_nom BIGINT, "
    "cd_ref BIGINT, version_taxref STRING, nom_cite STRING, denombrement_min INT, "
    "denombrement_max INT, objet_denombrement STRING, type_denombrement STRING, commentaire STRING, "
    "date_debut DATE, date_fin DATE, heure_debut STRING, heure_fin STRING, date_determination DATE, "
    "altitude_min DECIMAL(6,2), altitude_moy DECIMAL(6,2), altitude_max DECIMAL(6,2), "
    "profondeur_min DECIMAL(6,2), profondeur_moy DECIMAL(6,2), profondeur_max DECIMAL(6,2), "
    "code_idcnp_dispositif STRING, dee_date_derniere_modification TIMESTAMP, "
    "dee_date_transformation TIMESTAMP, dee_floutage STRING, diffusion_niveau_precision STRING, "
    "ds_publique STRING, identifiant_origine STRING, jdd_code STRING, jdd_id STRING, "
    "jdd_metadonnee_dee_id STRING, jdd_source_id STRING, organisme_gestionnaire_donnees STRING, "
    "org_transformation STRING, statut_source STRING, reference_biblio STRING, sensible STRING, "
    "sensi_date_attribution TIMESTAMP, sensi_niveau STRING, sensi_referentiel STRING, "
    "sensi_version_referentiel STRING, validite_niveau STRING, validite_date_validation DATE, "
    "descriptif_sujet STRING, donnee_complementaire STRING, precision_geometrie INT, "
    "nature_objet_geo STRING, geom STRING")

CROSSWALK = _schema("id_personne_source BIGINT, id_personne_registry BIGINT")
ALIASES = _schema("id_personne BIGINT, id_kept BIGINT")
OBSERVER_LINKS = _schema("id_obs BIGINT, id_personne BIGINT")
OBSERVATION_PEOPLE = _schema(
    "jdd_id STRING, identifiant_origine STRING, cle_obs BIGINT, id_personne BIGINT, "
    "role_personne STRING")
SPATIAL_LINKS = _schema(
    "jdd_id STRING, identifiant_origine STRING, zone_id BIGINT, type_zone STRING, code STRING")
KEY_MARKS = _schema("jdd_id STRING, high BIGINT")
PUBLICATION = _schema(
    "identifiant_origine STRING, jdd_id STRING, sensi_niveau STRING, geom STRING")

# Source tables by the name they carry in an input folder.
SOURCE_SCHEMAS = {
    "field_observations": OBSERVATIONS,
    "observers": PEOPLE,
    "structures": ORGANISATIONS,
    "place_names": PLACES,
    "taxa": TAXA,
    "taxon_status": TAXON_STATUS,
    "zones": ZONES,
    "datasets": DATASETS,
    "person_registry": REGISTRY,
    "id_ledger": LEDGER,
    "modified_observations": CHANGE_FEED,
    "previous_publication": PUBLICATION,
}
