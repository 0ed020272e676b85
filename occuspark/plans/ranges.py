"""Where taxa live and how well that is known: shared sightings, separate populations, completeness of zone lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuspark.functions.geometry import plain_point
from occuspark.functions.rules import GEOMETRY_PRECISIONS, geometry_precision
from occuspark.functions.text import observer_tokens, whole_integer
from occuspark.operators.graph import component_labels
from occuspark.operators.joins import bounded_broadcast
from occuspark.operators.nearby import near_links
from occuspark.operators.spatial import relate_to_zones
from occuspark.plans.records import enriched_records
from occuspark.plans.review import touched_zones
from occuspark.session import cut_lineage, shared_dir
from occuspark.sources.tables import SourceTables


def merge_shared_sightings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per sighting: the records of a taxon on one day that lie within their stated precision.

    Sameness carries over from record to record.  Records without a single day
    or without a point in a reference zone stay alone.
    """
    tables = SourceTables(spark, sf_dir)
    shared_dir(spark)
    records = enriched_records(tables).filter("cd_ref IS NOT NULL")
    is_point, x, y = plain_point(F.col("geometrie"))
    place = ["cd_ref", "day", "x", "y"]
    dated = records.filter("date_debut = date_fin").filter(is_point).select(
        F.struct("id_obs", "cd_ref", F.col("date_debut").alias("day"), F.floor(x).cast("bigint").alias("x"), F.floor(y).cast("bigint").alias("y"),
                 F.coalesce(geometry_precision(F.col("precision")), F.lit(0)).alias("reach")).alias("record"), "geometrie")
    placed = cut_lineage(relate_to_zones(dated, tables.zones, id_col="record").select("record.*").dropDuplicates(["id_obs"]))
    points = cut_lineage(placed.groupBy(*place).agg(F.min("id_obs").alias("node"), F.max("reach").alias("reach")))
    links = near_links(points, ["cd_ref", "day"], [metres for _, metres in GEOMETRY_PRECISIONS])
    sightings = placed.join(points.join(component_labels(points, links), "node").select(*place, "label"), place).select("id_obs", "label")

    people = F.filter(F.transform(observer_tokens(F.col("observateur")), whole_integer), lambda person: person.isNotNull())
    rows = records.join(sightings, "id_obs", "left").select(
        F.coalesce("label", "id_obs").alias("sighting"), "cd_ref", "denombrement_max", F.posexplode_outer(people).alias("place", "person"))
    return rows.groupBy(F.col("sighting").alias("id_obs"), "cd_ref").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_records"), F.countDistinct("person").alias("n_observers"),
        F.max("denombrement_max").alias("individuals"))


def adjoining_cells(cells: DataFrame) -> DataFrame:
    """(zone_id, neighbour) of every two cells that share a point, each pair once."""
    sides = cells.select(F.col("zone_id").alias("cell"), "geometrie")
    return relate_to_zones(sides, cells, id_col="cell").filter("cell < zone_id").select("zone_id", F.col("cell").alias("neighbour"))


def taxon_populations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Populations of each taxon: groups of adjoining 1-km cells with records, and the days of these records."""
    tables = SourceTables(spark, sf_dir)
    shared_dir(spark)
    records = enriched_records(tables).filter("cd_ref IS NOT NULL")
    finds = cut_lineage(touched_zones(records, tables.zones, "maille_1km", "id_obs", "cd_ref", "date_debut").drop("code"))
    occupied = cut_lineage(finds.select("cd_ref", "zone_id").distinct())
    cells = tables.zones.filter("type_zone = 'maille_1km'")
    # a cell has a handful of neighbours, so there are few more pairs than cells
    beside = bounded_broadcast(cut_lineage(adjoining_cells(cells)))
    links = occupied.join(beside, "zone_id").join(occupied.select("cd_ref", F.col("zone_id").alias("neighbour")), ["cd_ref", "neighbour"]) \
        .select(F.struct("cd_ref", "zone_id").alias("src"), F.struct("cd_ref", F.col("neighbour").alias("zone_id")).alias("dst"))
    populations = component_labels(occupied.select(F.struct("cd_ref", "zone_id").alias("node")), links) \
        .select("node.*", F.col("label.zone_id").alias("population"))
    sizes = populations.groupBy("cd_ref", "population").agg(F.count(F.lit(1)).alias("n_cells"))
    return finds.join(populations, ["cd_ref", "zone_id"]).groupBy("cd_ref", "population").agg(
        F.countDistinct("id_obs").alias("n_records"), F.min("date_debut").alias("first_day"), F.max("date_debut").alias("last_day")) \
        .join(sizes, ["cd_ref", "population"]) \
        .select("cd_ref", F.col("population").alias("zone_id"), "n_cells", "n_records", "first_day", "last_day")


def inventory_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Known and estimated number of taxa in each zone, from those recorded there on only one or two days.

    The estimate is Chao's for visits, in its form without division by zero.
    """
    tables = SourceTables(spark, sf_dir)
    records = enriched_records(tables).filter("cd_ref IS NOT NULL AND date_debut = date_fin") \
        .select(F.struct("cd_ref", F.col("date_debut").alias("day")).alias("record"), "geometrie")
    finds = relate_to_zones(records, tables.zones, id_col="record").select("zone_id", "record.*").distinct()
    # one pass gives both the days of each taxon and the days of the zone
    taxa_and_days = finds.groupingSets([("zone_id", "cd_ref"), ("zone_id", "day")], "zone_id", "cd_ref", "day") \
        .agg(F.count(F.lit(1)).alias("n"))
    taxon = F.col("cd_ref").isNotNull()
    counts = taxa_and_days.groupBy("zone_id").agg(
        F.count_if(~taxon).alias("n_days"), F.count_if(taxon).alias("n_taxa"),
        F.count_if(taxon & (F.col("n") == 1)).alias("n_once"), F.count_if(taxon & (F.col("n") == 2)).alias("n_twice"))
    once, days = F.col("n_once"), F.col("n_days")
    missed = (days - 1) / days * once * (once - 1) / (2 * (F.col("n_twice") + 1))
    return counts.withColumn("estimated_taxa", F.when(days > 1, F.col("n_taxa") + missed)) \
        .withColumn("completeness", F.col("n_taxa") / F.col("estimated_taxa"))
