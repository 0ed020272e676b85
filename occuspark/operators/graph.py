"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuspark.session import new_work_dir


def component_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label) of every ``node``; the label is the smallest node that links (``src``, ``dst``) lead to.

    Where the labels of a link's ends differ, the lower one is passed to the
    other end and to that end's label, and every node then takes the label of
    its label.  So long chains close in about as many rounds as their length has
    binary digits.  Every round is written to the shared folder, which also
    gives the next plan true sizes: estimates would multiply from round to round.
    """
    spark = nodes.sparkSession
    folder = new_work_dir(spark, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
    edges = stored(links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).filter("src <> dst").distinct(), "edges")
    labels = stored(nodes.select("node").distinct().withColumn("label", F.col("node")), "labels-0")
    low, high = F.least("src_label", "dst_label"), F.greatest("src_label", "dst_label")
    behind = F.when(F.col("src_label") > F.col("dst_label"), F.col("src")).otherwise(F.col("dst"))
    number = 0
    while True:
        number += 1
        ends = edges.join(labels.toDF("src", "src_label"), "src").join(labels.toDF("dst", "dst_label"), "dst").filter("src_label <> dst_label")
        lower = stored(ends.select(F.inline(F.array(F.struct(behind.alias("node"), low.alias("lower")), F.struct(high.alias("node"), low.alias("lower")))))
                       .groupBy("node").agg(F.min("lower").alias("lower")), f"lower-{number}")
        if lower.isEmpty():
            return labels
        merged = labels.join(lower, "node", "left").select("node", F.least("label", "lower").alias("label"))
        labels = stored(merged.join(merged.toDF("label", "next"), "label", "left").select("node", F.least("label", "next").alias("label")),
                        f"labels-{number}")
