"""A manifest of a dataset: Merkle trees over its records, and each record's proof of membership.

Records are leaves of one tree per group, in the order of their ids. In a tree, every two neighbours
have a parent, the hash of both; a last node without a neighbour is hashed alone. The groups' roots are
the leaves of one more tree, whose root stands for the whole dataset.

Proofs are made for a partition of neighbouring leaves at a time. A partition can derive most of the
nodes that its proofs need. It asks for the others once: at most one at either end of each level.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from taskstream.workspace import stage

BLOCK_LEVELS = 12  # levels that one group of nodes grows at a time
PARTITION_BITS = 14  # a partition has up to 2^14 leaves
PROOF = "array<struct<before: string, after: string>>"


def record_hash(*columns: Column | str) -> Column:
    """The SHA-256 of a record: ``-`` for each null, else the value's size in bytes, a colon and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))


def parents(nodes: list[str]) -> list[str]:
    """The next level over nodes of which the first has an even place."""
    return [sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def in_order(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The leaves with their ``part`` and ``index`` in the tree, and one row for each tree's part.

    A part holds the tree's leaves ``low`` to ``high``. ``last`` is the tree's last leaf, and
    ``height`` the number of levels above the leaves.
    """
    spark = leaves.sparkSession
    leaves = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    leaves = stage(leaves.withColumn("row", F.monotonically_increasing_id()), spark, "sorted-leaves")
    leaves = leaves.withColumn("part", F.shiftright("row", PARTITION_BITS))
    parts = leaves.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    high = F.sum("size").over(tree.orderBy("part")) - 1
    last = F.sum("size").over(tree) - 1
    parts = parts.select("tree", "part", "first", (high - F.col("size") + 1).alias("low"), high.alias("high"), last.alias("last"))
    height = F.when(F.col("last") > 0, F.length(F.bin("last"))).otherwise(0)
    parts = stage(parts.withColumn("height", height), spark, "parts")
    index = F.col("row") - F.col("first") + F.col("low")
    leaves = leaves.join(parts.select("tree", "part", "first", "low", "height"), ["tree", "part"])
    return leaves.withColumn("index", index).drop("row", "first", "low"), parts


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of all trees: ``tree``, ``height`` of the tree, ``level``, ``index`` and ``hash``."""
    nodes = leaves.select("tree", "height", F.lit(0).alias("level"), "index", F.col("leaf").alias("hash"))
    schema = nodes.schema

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        tree, height, level, index, hashes = (block.column(c) for c in schema.names)
        level, top, first, grown = level[0].as_py(), height[0].as_py(), index[0].as_py(), hashes.to_pylist()
        rows = []
        for level in range(level + 1, min(level + BLOCK_LEVELS, top) + 1):
            grown, first = parents(grown), first >> 1
            rows += [(tree[0].as_py(), top, level, first + i, h) for i, h in enumerate(grown)]
        columns = zip(*rows, strict=True)
        types = (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.string())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

    found, level = nodes, 0
    highest = leaves.agg(F.max("height")).first()[0] or 0
    while level < highest:
        growing = nodes.where((F.col("level") == level) & (F.col("height") > level))
        blocks = growing.groupBy("tree", F.shiftright("index", BLOCK_LEVELS))
        nodes = stage(blocks.applyInArrow(grow, schema), leaves.sparkSession, "tree-nodes")
        found, level = found.union(nodes), level + BLOCK_LEVELS
    return found


def missing_nodes(parts: DataFrame) -> DataFrame:
    """The nodes that each part needs for its proofs and can't derive: ``tree``, ``part``, ``level``, ``index``.

    What a part can derive on a level is one run of nodes. Only the neighbours of its ends are missing:
    before an odd first node, and after an even last one that isn't the level's last.
    """
    levels = parts.where("height > 0").withColumn("level", F.explode(F.expr("sequence(0, height - 1)")))
    low, high, last = (F.expr(f"shiftright({c}, level)") for c in ("low", "high", "last"))
    before, after = F.when(low % 2 == 1, low - 1), F.when((high % 2 == 0) & (high < last), high + 1)
    return levels.select("tree", "part", "level", F.explode(F.array(before, after)).alias("index")).where("index is not null")


def prove(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The leaves with their ``proof`` up to the root of their tree, and each tree's ``root``."""
    columns = leaves.columns
    leaves, parts = in_order(leaves, order)
    nodes = tree_nodes(leaves)
    roots = stage(nodes.where("level = height").select("tree", F.col("hash").alias("root")), leaves.sparkSession, "roots")
    fetched = missing_nodes(parts).join(nodes, ["tree", "level", "index"]).select("tree", "part", "level", "index", "hash")
    # Each part also has a row of its own, which says where its tree ends.
    ends = parts.select("tree", "part", F.lit(-1).alias("level"), F.col("last").alias("index"), F.lit("").alias("hash"))

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        own = own.sort_by("index")
        known = dict(zip(zip(others.column("level").to_pylist(), others.column("index").to_pylist()), others.column("hash").to_pylist()))
        last = next(index for level, index in known if level < 0)
        height, node = own.column("height")[0].as_py(), own.column("index").to_numpy()
        run, first, table = own.column("leaf").to_pylist(), int(node[0]), [""]
        before, after = np.zeros((2, len(node), height), np.int64)  # places in table; 0 is no sibling
        for level in range(height):
            if first & 1:
                first -= 1
                run.insert(0, known[level, first])
            if len(run) & 1 and first + len(run) <= last >> level:
                run.append(known[level, first + len(run)])
            sibling = (node ^ 1) - first
            place = np.where(sibling < len(run), sibling + len(table), 0)
            before[:, level], after[:, level] = np.where(node & 1, place, 0), np.where(node & 1, 0, place)
            table += run
            run, first, node = parents(run), first >> 1, node >> 1
        hashes = pa.array(table, pa.string())
        steps = pa.StructArray.from_arrays([hashes.take(pa.array(x.ravel())) for x in (before, after)], ["before", "after"])
        proof = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * height, pa.int32()), steps)
        return own.select(columns).append_column("proof", proof)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.select(columns).schema), f"proof {PROOF}"])
    parted = leaves.groupBy("tree", "part").cogroup(fetched.union(ends).groupBy("tree", "part"))
    return parted.applyInArrow(expand, schema), roots


def merkle_proofs(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf") -> DataFrame:
    """Adds each record's ``subroot`` (its group's root), the dataset's ``root`` and the ``proof``.

    ``leaf_col`` holds each record's hash, as of ``record_hash``. A proof lists, from the leaf's level
    up to the root, what stands ``before`` and ``after`` the node when its parent is hashed; both are
    empty for a node without a neighbour. ``fold`` computes the root from it.

    Groups are ordered by their names' bytes, null first, and leaves by id, null first; equal ids are
    ordered by leaf. Repeated rows are leaves of their own. Other columns are kept, unless
    they have the name of a new one.
    """
    kept = {c: f"c{i}" for i, c in enumerate(leaves.columns) if c not in ("subroot", "root", "proof")}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))  # "-" sorts before "="
    rows = leaves.select(tree.alias("tree"), F.col(leaf_col).alias("leaf"), *(F.col(c).alias(n) for c, n in kept.items()))
    rows = stage(rows, leaves.sparkSession, "leaves")  # hashed once, though sorting reads them twice
    proven, subroots = prove(rows, [kept[id_col], "leaf"])
    groups = subroots.select(F.lit("").alias("tree"), F.col("root").alias("leaf"), F.col("tree").alias("group"))
    groups, root = prove(groups, ["group"])
    groups = groups.crossJoin(root.select("root")).select(
        F.col("group").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("above")
    )
    found = proven.join(stage(groups, leaves.sparkSession, "subroots"), "tree")
    return found.select(*(F.col(n).alias(c) for c, n in kept.items()), "subroot", "root", F.concat("proof", "above").alias("proof"))
