"""Scoring of records awaiting validation by their likelihood of being rejected.

Features are built with DataFrame expressions (precision class, kingdom as
typed, how the organism was seen, how often the taxon code is recorded, the
digitiser's volume, count and altitude), then a Spark ML logistic regression
is trained on past decisions.  Training and scoring are distributed; the
model itself is a handful of coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuspark.functions.text import whole_integer
from occuspark.sources.tables import SourceTables

ACCEPTED = "validée"
REJECTED = "non valide"
PENDING = "à valider"
HOLDOUT_MODULUS = 5

CATEGORICAL = ["precision_class", "kingdom_typed", "determination_typed", "rarity"]
NUMERIC = ["log_taxon_records", "log_digitiser_records", "log_count", "has_code", "has_geometry_point",
           "altitude_scaled", "n_observers"]


def features(obs: DataFrame) -> DataFrame:
    """Model features of every record (no validation column is used)."""
    code = whole_integer(F.col("cd_nom"))
    # Aggregates of the records, joined back without a count: adaptive
    # execution broadcasts them from their measured size.
    taxon_counts = obs.groupBy(F.col("cd_nom").alias("_tc_code")).agg(F.count(F.lit(1)).alias("_taxon_records"))
    digitiser_counts = obs.groupBy(F.col("numerisateur").alias("_dc_id")) \
        .agg(F.count(F.lit(1)).alias("_digitiser_records"))
    rows = obs.join(taxon_counts, F.col("cd_nom").eqNullSafe(F.col("_tc_code")), "left") \
        .join(digitiser_counts, F.col("numerisateur").eqNullSafe(F.col("_dc_id")), "left")
    def category(c):
        return F.coalesce(F.nullif(c, F.lit("")), F.lit("<null>"))

    rarity = (F.when(F.col("_taxon_records") < 5, F.lit("rare"))
              .when(F.col("_taxon_records") < 50, F.lit("mid")).otherwise(F.lit("common")))
    return rows.select(
        "id_obs", "statut_validation",
        category(F.lower(F.trim(F.col("precision")))).alias("precision_class"),
        category(F.lower(F.trim(F.col("regne")))).alias("kingdom_typed"),
        category(F.lower(F.col("determination"))).alias("determination_typed"),
        rarity.alias("rarity"),
        F.log1p(F.coalesce(F.col("_taxon_records"), F.lit(0))).alias("log_taxon_records"),
        F.log1p(F.coalesce(F.col("_digitiser_records"), F.lit(0))).alias("log_digitiser_records"),
        F.log1p(F.greatest(F.coalesce(F.col("effectif"), F.lit(0)), F.lit(0))).alias("log_count"),
        code.isNotNull().cast("double").alias("has_code"),
        F.coalesce(F.col("geometrie").startswith("POINT("), F.lit(False)).cast("double").alias("has_geometry_point"),
        (F.coalesce(F.col("elevation"), F.lit(0)).cast("double") / 1000.0).alias("altitude_scaled"),
        F.size(F.split(F.coalesce(F.col("observateur"), F.lit("")), "&")).cast("double").alias("n_observers"))


def score_backlog(obs: DataFrame, seed: int = 17) -> DataFrame:
    """(id_obs, p_invalid) for pending records and for held-out decided records."""
    feats = features(obs)
    labelled = feats.filter(F.col("statut_validation").isin(ACCEPTED, REJECTED)) \
        .withColumn("label", (F.col("statut_validation") == REJECTED).cast("double"))
    train = labelled.filter(F.pmod(F.col("id_obs"), F.lit(HOLDOUT_MODULUS)) != 0)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    model = Pipeline(stages=indexers + [encoder, assembler, lr]).fit(train)
    targets = feats.filter((F.col("statut_validation") == PENDING)
                           | (F.col("statut_validation").isin(ACCEPTED, REJECTED)
                              & (F.pmod(F.col("id_obs"), F.lit(HOLDOUT_MODULUS)) == 0)))
    scored = model.transform(targets)
    return scored.select("id_obs", vector_to_array("probability")[1].alias("p_invalid"))


def validation_outcome_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejection likelihood of records awaiting validation (and of held-out decided ones)."""
    return score_backlog(SourceTables(spark, sf_dir).observations)
