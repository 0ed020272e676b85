"""Standardisation rules: each maps source columns to one or more fact columns.

All rules are built-in column expressions, so the whole mapping runs inside
whole-stage code generation with no Python in the hot path.  Comparisons are
exact: case, accents and Unicode form count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from occuspark.functions.text import whole_integer

# ---------------------------------------------------------------- code tables
# Each table is (source value, code) in the order the original rules test them.

# Validation status text -> validation level; NULL gives '6', anything else '1'.
VALIDATION_LEVELS = [("à valider", "3"), ("non valide", "4")]
VALIDATION_NULL_LEVEL = "6"
VALIDATION_OTHER_LEVEL = "1"

# How the organism was seen (determination) -> observation method code.
OBSERVATION_METHODS = [
    ("Vu", "0"), ("Entendu", "1"), ("Indéterminé", "21"),
    ("Indice de présence", "20"), ("Cadavre", "20"), ("Capture", "20")]
OBSERVATION_METHOD_OTHER = "21"

# How the organism was seen -> biological state code.
BIOLOGICAL_STATES = [
    ("Vu", "2"), ("Entendu", "2"), ("Indéterminé", "0"),
    ("Indice de présence", "0"), ("Cadavre", "3"), ("Capture", "2")]
BIOLOGICAL_STATE_OTHER = "1"

# Sex under corrected rules, compared in lower case, both spellings accepted.
SEX_CODES_CORRECTED = [("femelle", 2), ("mâle", 3), ("indeterminé", 1), ("indéterminé", 1)]
SEX_OTHER = 0

# Life stage (type_effectif) -> life stage code.
LIFE_STAGES = [("Adulte", 2), ("Indeterminé", 0), ("Juvénile", 3), ("Oeuf/ponte", 9)]
LIFE_STAGE_OTHER = 0

# Geometric precision class -> precision in metres.
GEOMETRY_PRECISIONS = [("10 à 100m", 100), ("0 à 10m", 10), ("100 à 500m", 500)]


def recode(col: Column, table, default=None, if_null=None) -> Column:
    """Searched CASE over an exact code table, with a default and a NULL branch."""
    expr = None
    if if_null is not None:
        expr = F.when(col.isNull(), F.lit(if_null))
    for value, code in table:
        cond = col == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default))


# ------------------------------------------------------------------- taxon
def taxon_code(cd_nom: Column) -> Column:
    """The record's taxon code read as a whole integer (NULL when it is not one)."""
    return whole_integer(cd_nom)


def resolved_taxon(code: Column, accepted: Column) -> Column:
    """Negative local codes are kept; any other code becomes its accepted code."""
    return F.when(code < 0, code).otherwise(accepted)


def cited_name(nom_complet: Column, nom_vern: Column) -> Column:
    """Scientific name when present (even ''), else the vernacular name."""
    return F.coalesce(nom_complet, nom_vern)


# ------------------------------------------------------------------ counts
def presence_status(effectif: Column, lo: Column = None, hi: Column = None,
                    corrected: bool = False) -> Column:
    """'Pr' when the exact count is positive ('No' otherwise, even with a range).

    Corrected rules give 'Pr' when any of the count and its bounds is positive.
    """
    positive = effectif > 0
    if corrected:
        positive = positive | (lo > 0) | (hi > 0)
    return F.when(F.coalesce(positive, F.lit(False)), F.lit("Pr")).otherwise(F.lit("No"))


def count_min(effectif: Column, lo: Column, hi: Column) -> Column:
    return F.when(lo > 0, lo).otherwise(F.coalesce(effectif, hi))


def count_max(effectif: Column, lo: Column, hi: Column) -> Column:
    return F.when(hi > 0, hi).otherwise(F.coalesce(effectif, lo))


def count_object(effectif: Column, lo: Column, hi: Column) -> Column:
    """NULL when nothing was counted, else 'IND' (individuals)."""
    nothing = effectif.isNull() & (F.coalesce(lo, F.lit(0)) == 0) & (F.coalesce(hi, F.lit(0)) == 0)
    return F.when(nothing, F.lit(None).cast("string")).otherwise(F.lit("IND"))


# ------------------------------------------------------------------- dates
def start_day(date_obs: Column, date_debut_obs: Column) -> Column:
    return F.coalesce(date_obs, date_debut_obs)


def end_day(date_obs: Column, date_fin_obs: Column) -> Column:
    return F.coalesce(date_obs, date_fin_obs)


def time_with_offset(heure_obs: Column, offset: str) -> Column:
    """'HH:MM:SS' followed by the site's UTC offset, e.g. '07:30:00-04:00'."""
    return F.concat(heure_obs, F.lit(offset))


# --------------------------------------------------------------- altitudes
ALTITUDE_LIMIT = 10000


def altitude_fits(elevation: Column) -> Column:
    """DECIMAL(6,2) holds values strictly between -10000 and 10000."""
    return (elevation > -ALTITUDE_LIMIT) & (elevation < ALTITUDE_LIMIT)


def altitude(elevation: Column) -> Column:
    """Elevation as DECIMAL(6,2); refused (NULL) when it does not fit."""
    return F.when(altitude_fits(elevation), elevation.cast("decimal(6,2)")) \
        .otherwise(F.lit(None).cast("decimal(6,2)"))


# ------------------------------------------------------------- sensitivity
def _publishable(diffusable: Column) -> Column:
    return F.coalesce(diffusable == F.lit(True), F.lit(False))


def sensitivity_columns(diffusable: Column, organisation: str, run_ts: dt.datetime,
                        corrected: bool = False) -> dict[str, Column]:
    """Provisional sensitivity: publishable rows get level '0', the others '4'.

    The original flag reads 'OUI' for publishable rows (it looks inverted
    against the level); corrected rules swap the flag only.
    """
    pub = _publishable(diffusable)
    flag_pub, flag_other = ("NON", "OUI") if corrected else ("OUI", "NON")
    return {
        "sensible": F.when(pub, F.lit(flag_pub)).otherwise(F.lit(flag_other)),
        "sensi_date_attribution": F.when(pub, F.lit(None).cast("timestamp"))
        .otherwise(F.lit(run_ts).cast("timestamp")),
        "sensi_niveau": F.when(pub, F.lit("0")).otherwise(F.lit("4")),
        "sensi_referentiel": F.when(pub, F.lit(None).cast("string")).otherwise(F.lit(organisation)),
        "sensi_version_referentiel": F.when(pub, F.lit(None).cast("string"))
        .otherwise(F.lit(f"{organisation} V1.0")),
    }


# -------------------------------------------------------------- validation
def validation_level(statut: Column) -> Column:
    return recode(statut, VALIDATION_LEVELS, default=VALIDATION_OTHER_LEVEL,
                  if_null=VALIDATION_NULL_LEVEL)


# The last dd/mm/yyyy date that starts the text or follows a space.
VALIDATION_DATE_PATTERN = r"(?s)^(?:.* )?([0-9]{2}/[0-9]{2}/[0-9]{4})"


def validation_date(decision: Column) -> Column:
    """Date of the validation decision; NULL without a complete, real date."""
    text = F.regexp_extract(decision, VALIDATION_DATE_PATTERN, 1)
    return F.when(text != F.lit(""), F.try_to_date(text, "dd/MM/yyyy"))


# -------------------------------------------------------- subject descriptor
def observation_method(determination: Column) -> Column:
    return recode(determination, OBSERVATION_METHODS, default=OBSERVATION_METHOD_OTHER)


def biological_state(determination: Column) -> Column:
    return recode(determination, BIOLOGICAL_STATES, default=BIOLOGICAL_STATE_OTHER)


def sex_code(phenologie: Column, corrected: bool = False) -> Column:
    """Always ``SEX_OTHER``, unless the corrected rules are asked for."""
    if not corrected:
        return F.lit(SEX_OTHER)
    return recode(F.lower(phenologie), SEX_CODES_CORRECTED, default=SEX_OTHER).cast("int")


def life_stage(type_effectif: Column) -> Column:
    return recode(type_effectif, LIFE_STAGES, default=LIFE_STAGE_OTHER).cast("int")


def subject_descriptor(determination: Column, phenologie: Column, type_effectif: Column,
                       localisation: Column = None, remarque_obs: Column = None,
                       corrected: bool = False) -> Column:
    """The 13-key subject descriptor as a struct, keys in their standard order."""
    null = F.lit(None).cast("string")
    context = localisation if corrected else F.lit("localisation")
    description = remarque_obs if corrected else F.lit("remarques_obs")
    return F.struct(
        observation_method(determination).alias("obs_methode"),
        biological_state(determination).alias("occ_etat_biologique"),
        F.lit("0").alias("occ_naturalite"),
        sex_code(phenologie, corrected).alias("occ_sexe"),
        life_stage(type_effectif).alias("occ_stade_de_vie"),
        F.lit("1").alias("occ_statut_biogeographique"),
        F.lit("1").alias("occ_statut_biologique"),
        F.lit("0").alias("preuve_existante"),
        null.alias("preuve_numerique"),
        null.alias("preuve_non_numerique"),
        context.cast("string").alias("obs_contexte"),
        description.cast("string").alias("obs_description"),
        null.alias("occ_methode_determination"),
    )


def json_text(struct_col: Column) -> Column:
    """JSON object text that keeps NULL members as JSON null."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def complementary_data(place_name: Column) -> Column:
    """{"lieu-dit": place name}; the key stays when the name is NULL."""
    return F.struct(place_name.cast("string").alias("lieu-dit"))


# ---------------------------------------------------------------- geometry
def geometry_precision(precision: Column) -> Column:
    return recode(precision, GEOMETRY_PRECISIONS, default=None).cast("int")
