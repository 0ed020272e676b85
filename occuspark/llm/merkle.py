"""Merkle manifest of a corpus: one digest for all documents, and proofs for single ones.

A document's leaf is a SHA-256 of its fields.  The leaves of one source, by
ascending id, are the lowest level of a tree in which up to ``FAN_OUT``
consecutive nodes have one parent; the roots of the sources, in the order of
their names, are the leaves of a last tree, whose root stands for the corpus.

Only every ``STORED_EVERY``-th level is written to the shared folder.  A proof
lists the siblings of a node on each level up to the root.  To extract proofs,
each block of stored nodes under one stored ancestor grows its missing levels
again, gives every node its siblings, adds those of the ancestor, and forgets
the levels.  A block has at most ``FAN_OUT ** STORED_EVERY`` nodes, so a source
of any size is spread over many tasks, and no task or driver holds a tree.

Defined results for odd input: a null field is written as ``-``; null ids come
first; documents with equal ids follow each other in the order of their leaves,
and equal rows have equal leaves, so their order does not matter; a null source
is a source of its own, before all others; a corpus of one document has its leaf
as root and an empty proof; an empty table gives no rows.  Columns that are not
named as fields are ignored.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occuspark.llm.text import fold_case
from occuspark.session import new_work_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
STORED_EVERY = 3
BLOCK = FAN_OUT ** STORED_EVERY
ROW_BITS = 33  # of monotonically_increasing_id; the partition number stands above them
CORPUS = ""  # name of the tree over the sources

PATH = "subroot string, left array<string>, right array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 over the fields, each with its length in bytes, so no two rows read the same."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat(*[framed(value) for value in fields.values()]), 256)


def levels_above(nodes: list[str], width: int) -> list[list[str]]:
    """The nodes of a block and the levels over them, up to their stored ancestor.

    ``width`` counts all nodes on the lowest level of the tree.  When they fit one
    block, its last level is the root; otherwise every block has all levels, and a
    node that is alone is hashed alone.
    """
    levels = [nodes]
    while len(levels) <= STORED_EVERY and (width > BLOCK or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])
    return levels


def number_nodes(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """Write ``nodes`` sorted by tree and ``order``; adds each one's ``place`` and its tree's ``width``.

    Rows are numbered in their own partition; the small table of how many rows of
    each tree a partition holds gives the number that it starts with.
    """
    keys = ["tree", *order]
    nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(path)
    nodes = nodes.sparkSession.read.parquet(path).withColumn("part", F.shiftright("row", ROW_BITS))
    tree = Window.partitionBy("tree")
    runs = nodes.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        "tree", "part", (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("width"))
    return nodes.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def _ancestors(nodes: pd.DataFrame) -> pd.DataFrame:
    """The stored ancestor of one block."""
    nodes = nodes.sort_values("place")
    width = int(nodes["width"].iat[0])
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1].tolist(), "node": levels_above(nodes["node"].tolist(), width)[-1],
                         "place": [nodes["place"].iat[0] // BLOCK], "width": [-(-width // BLOCK)]})


def stored_levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Numbered leaves and, from them, every stored level; a tree ends with its level of one node."""
    levels = [leaves]
    while not (below := levels[-1].filter("width > 1")).isEmpty():
        path = f"{folder}/level-{len(levels)}"
        _blocks(below.select("tree", "node", "place", "width")).applyInPandas(
            _ancestors, "tree string, node string, place bigint, width bigint").write.parquet(path)
        levels.append(leaves.sparkSession.read.parquet(path))
    return levels


def _siblings(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Every node of a block with its siblings up to the root: those in its block, then its ancestor's."""
    nodes = nodes.sort_values("place").reset_index(drop=True)
    levels = levels_above(nodes["node"].tolist(), int(nodes["width"].iat[0]))[:-1]
    up_left, up_right = list(above["left"].iat[0]), list(above["right"].iat[0])
    left, right = [], []
    for i in range(len(nodes)):
        before, after = [], []
        for level in levels:
            start = i - i % FAN_OUT
            before.append("".join(level[start:i]))
            after.append("".join(level[i + 1:start + FAN_OUT]))
            i //= FAN_OUT
        left.append(before + up_left)
        right.append(after + up_right)
    return nodes.assign(subroot=above["subroot"].iat[0], left=left, right=right)


def paths(levels: list[DataFrame], over: DataFrame) -> DataFrame:
    """All leaves with ``subroot`` and, level by level up to the corpus root, their siblings.

    ``left`` and ``right`` hold the joined digests before and after the node on
    each level.  ``over`` has one row per tree: its root and that root's own path.
    """
    found = None
    for level in reversed(levels):
        top = level.filter("width = 1").join(over, "tree")
        if found is not None:
            above = found.select("tree", F.col("place").alias("block"), "subroot", "left", "right")
            inner = level.filter("width > 1")
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema) + ", " + PATH
            below = _blocks(inner).cogroup(above.groupBy("tree", "block")).applyInPandas(_siblings, schema)
            top = top.unionByName(below)
        found = top
    return found


def prove_documents(docs: DataFrame, folder: str | None = None, **carried: Column) -> tuple[DataFrame, str | None]:
    """Write the manifest of ``docs`` to a new ``folder``; returns all proofs, and the corpus root.

    A row has ``doc_id``, ``leaf``, ``subroot`` (the root of its source), the
    siblings ``left`` and ``right`` of each level, and the ``carried`` columns,
    which are computed from the document and are not part of the tree.
    """
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "manifest")
    source = F.col("source").cast("string")
    docs.select(F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source)).alias("tree"),
                F.col("doc_id"), leaf_digest({name: F.col(name) for name in FIELDS}).alias("node"),
                *[column.alias(name) for name, column in carried.items()]).write.parquet(f"{folder}/leaves")
    # ids travel as text, which pandas keeps exact beside nulls
    leaves = number_nodes(spark.read.parquet(f"{folder}/leaves"), ["doc_id", "node"], f"{folder}/sources/level-0") \
        .withColumn("doc_id", F.col("doc_id").cast("string"))
    sources = stored_levels(leaves, f"{folder}/sources")
    roots = None
    for level in sources:
        top = level.filter("width = 1").select(F.lit(CORPUS).alias("tree"), F.col("tree").alias("member"), "node")
        roots = top if roots is None else roots.unionByName(top)
    corpus = stored_levels(number_nodes(roots, ["member"], f"{folder}/corpus/level-0"), f"{folder}/corpus")
    root = corpus[-1].filter("width = 1").first()
    nothing = F.array().cast("array<string>")
    over = spark.range(1).select(F.lit(CORPUS).alias("tree"), F.lit("").alias("subroot"), nothing.alias("left"), nothing.alias("right"))
    over = paths(corpus, over).select(F.col("member").alias("tree"), F.col("node").alias("subroot"), "left", "right")
    proofs = paths(sources, over).select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), F.col("node").alias("leaf"), "subroot", "left", "right", *carried)
    return proofs, root and root["node"]


def proof_text(left: str = "left", right: str = "right") -> Column:
    """All siblings of a proof, from the lowest level to the root and from left to right."""
    return F.array_join(F.zip_with(left, right, lambda before, after: F.concat(before, after)), "")


def folded(leaf: Column, left: str = "left", right: str = "right") -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(F.arrays_zip(F.col(left).alias("left"), F.col(right).alias("right")), leaf,
                       lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def tamper_report(docs: DataFrame, every: int = 5) -> DataFrame:
    """Proofs of all documents, checked against a copy in which some texts have lost their capitals.

    The copy differs where ``every`` divides the CRC-32 of the id.  A document
    whose text has no letter A to Z is the same in the copy and is verified.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % every == 0
    copy = {name: F.col(name) for name in FIELDS} | {"text": fold_case(F.col("text"))}
    proofs, root = prove_documents(docs, tampered=F.when(changed, leaf_digest(copy)))
    return proofs.select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"),
                         F.sha2(proof_text(), 256).alias("proof_sha256"),
                         folded(F.coalesce("tampered", "leaf")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
