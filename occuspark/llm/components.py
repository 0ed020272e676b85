"""Connected components of a distributed graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuspark.operators.graph import component_labels
from occuspark.session import cut_lineage


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of an edge list held in one task, and the smallest node that each reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, np.concatenate([label[a], label[b]]), np.concatenate([low, low]))
        while (label[label] != label).any():
            label = label[label]
    return nodes, nodes[label]


def components(edges: DataFrame) -> DataFrame:
    """``node, label`` from edges ``a, b``; the label is the component's smallest node.

    Each node keeps one edge, to its smallest smaller neighbour, and passes its
    other edges on to that one; in a dense group this leaves few edges.
    """
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("a")).groupBy("node").agg(
        F.min("a").alias("b"), F.collect_set("a").alias("others"))
    links = cut_lineage(down.select(F.col("b").alias("src"), F.explode(F.concat(F.array("node"), "others")).alias("dst")).filter("src <> dst").distinct())
    return component_labels(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
