"""A dataset's manifest as a Merkle tree: one digest for the whole table, and a proof for every row.

Rows of one language form a tree of their own, and the roots of all languages
form the top one.  On every level, the first node of each run is joined with the
nodes at the places of its siblings and emits their parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import shared_dir

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(*values: Column) -> Column:
    """SHA-256 over all values, each as ``<bytes>:<value>``; NULL counts as ``-``."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def place_nodes(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of every ``tree`` from 0 (``place``) and add the tree's ``size``.

    Rows are sorted over all tasks by ranges, so the largest tree may spread
    over any number of them; only the row counts of the ranges are summed up.
    """
    ordered = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
               .withColumn("at", F.monotonically_increasing_id()).checkpoint().withColumn("part", F.shiftright("at", 33)))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
             .select("tree", "part", F.sum("rows").over(whole).alias("size"),
                     (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return ordered.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def text_of(digests: Column) -> Column:
    """Binary digests as the hexadecimal text that is hashed, one after the other."""
    return F.array_join(F.transform(digests, lambda digest: F.lower(F.hex(digest))), "")


def join_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """The parents of placed nodes, each with the digests of its children (``run``).

    The first node of a run asks for the nodes at the places after its own, up
    to the run's last one, and emits the parent.
    """
    last = F.least(F.col("place") + fan_out - 1, F.col("size") - 1)
    asked = nodes.filter(F.col("place") % fan_out == 0).select(
        "tree", (F.col("place") / fan_out).cast("long").alias("parent"), F.ceil(F.col("size") / fan_out).alias("parents"),
        F.explode(F.sequence("place", last)).alias("place"))
    runs = (asked.join(nodes.select("tree", "place", "digest"), ["tree", "place"]).groupBy("tree", "parent", "parents")
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run"))
            .withColumn("run", F.transform("run", lambda node: node["digest"])))
    return runs.select("tree", F.col("parent").alias("place"), F.col("parents").alias("size"), "run",
                       F.unhex(F.sha2(text_of(F.col("run")), 256)).alias("digest"))


def grow_trees(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """Every level of all trees above the placed leaves; a tree's root is the node that has ``size`` 1."""
    most = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while most > 1:
        nodes = join_siblings((levels[-1] if levels else nodes).filter("size > 1"), fan_out).checkpoint()
        levels.append(nodes)
        most = -(-most // fan_out)
    return levels


def with_paths(leaves: DataFrame, levels: list[DataFrame], onward: DataFrame, fan_out: int) -> DataFrame:
    """Placed leaves with their tree's ``subroot`` and the siblings they meet on their way up (``path``).

    ``onward`` holds for each tree its root and the path that continues from there.
    Runs are passed down from parents to children, so siblings are not repeated for every leaf
    before the last join.
    """
    no_runs = F.array().cast("array<array<binary>>")
    above = None
    for level in reversed(levels):
        roots = level.filter("size = 1").join(onward, "tree").select(
            "tree", "place", F.array("run").alias("runs"), "subroot", "onward")
        if above is not None:
            inner = level.filter("size > 1").withColumn("parent", (F.col("place") / fan_out).cast("long"))
            roots = roots.union(inner.join(above.withColumnRenamed("place", "parent"), ["tree", "parent"]).select(
                "tree", "place", F.concat(F.array("run"), "runs").alias("runs"), "subroot", "onward"))
        above = roots
    placed = leaves.filter("size = 1").join(onward, "tree").withColumn("runs", no_runs)
    if above is not None:
        inner = leaves.filter("size > 1").withColumn("parent", (F.col("place") / fan_out).cast("long"))
        placed = placed.unionByName(inner.join(above.withColumnRenamed("place", "parent"), ["tree", "parent"]).drop("parent"))

    def step(run: Column, level: Column) -> Column:
        slot = (F.floor(F.col("place") / F.pow(F.lit(fan_out), level)) % fan_out).cast("int")
        return F.struct(text_of(F.slice(run, 1, slot)).alias("left"), text_of(F.slice(run, slot + 2, fan_out)).alias("right"))

    return placed.withColumn("path", F.concat(F.transform("runs", step), "onward")).drop("runs", "onward")


def dataset_manifest(docs: DataFrame, fan_out: int = 8, received: dict[str, str] | None = None) -> DataFrame:
    """The Merkle tree of a document table: for each row its ``leaf``, ``subroot``, ``root`` and ``path``.

    A leaf is the digest of ``doc_id``, ``source``, ``lang``, ``n_chars`` and
    ``text``; NULL differs from an empty text.  Rows of one language (NULL is one
    too) are ordered by id, NULL ids first, and then by digest, so the root does
    not depend on how the table is stored; repeated rows are leaves of their own.
    ``path`` lists, from the leaf to the root, the digests to the ``left`` and
    ``right``.  ``received`` names columns that hold some fields as they arrived
    elsewhere; the digest of such a row is returned as ``received_leaf``.
    An empty table has no rows and no root.
    """
    shared_dir(docs.sparkSession)
    arrived = {**{name: name for name in FIELDS}, **(received or {})}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("+"), F.col("lang").cast("string")), F.lit("")).alias("tree"), "doc_id",
        F.unhex(row_digest(*(F.col(name) for name in FIELDS))).alias("digest"),
        F.unhex(row_digest(*(F.col(arrived[name]) for name in FIELDS))).alias("received"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    placed = place_nodes(leaves, ["doc_id", "digest", "row"])
    levels = grow_trees(placed.select("tree", "place", "size", "digest"), fan_out)

    # The top tree: one leaf for each language.
    subroots = placed.filter("size = 1").select("tree", "digest")
    for level in levels:
        subroots = subroots.union(level.filter("size = 1").select("tree", "digest"))
    top = place_nodes(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    top_levels = grow_trees(top.select("tree", "place", "size", "digest"), fan_out)
    root = (top_levels[-1] if top_levels else top).select(F.lower(F.hex("digest"))).first()
    end = docs.sparkSession.range(1).select(F.lit("").alias("tree"), F.lit(None).cast("binary").alias("subroot"),
                                            F.array().cast("array<struct<left:string,right:string>>").alias("onward"))
    onward = with_paths(top, top_levels, end, fan_out).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("onward")).checkpoint()
    return with_paths(placed, levels, onward, fan_out).select(
        "doc_id", F.lower(F.hex("digest")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"),
        F.lit(root[0] if root else None).cast("string").alias("root"), "path", F.lower(F.hex("received")).alias("received_leaf"))


def fold(leaf: str, path: str = "path") -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, F.col(leaf), lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def verify_received(docs: DataFrame, received: dict[str, str], fan_out: int = 8) -> DataFrame:
    """Check rows as they were received against the manifest of the original table.

    ``received`` maps fields to the columns of ``docs`` that hold their received
    values.  ``folded_root`` is what a received row leads to along the original
    siblings, and ``verified`` tells whether that is the table's root.
    ``proof_sha256`` is the digest of all siblings on the way.
    """
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return (dataset_manifest(docs, fan_out, received)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold("received_leaf").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
