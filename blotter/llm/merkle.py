"""A manifest of a dataset as a hash tree, with a proof for every row.

Each row is a leaf, the digest of its values.  Within a group, leaves are ranked
by key, every ``fanout`` consecutive nodes become one by the digest of their
digests, and so on until one node is left, the group's.  The groups' nodes, in
the order of their names, lead to the root in the same way.  A row's proof is
what stands beside its path to the root: with it, anyone can tell whether the row
belongs to the dataset of that root, without seeing any other row.

The rank's digits to the base ``fanout`` are columns.  Grouping the last digit away
nests nodes in their parent, and the next digit likewise, up to blocks of at most
``BLOCK_LEAVES`` leaves.  Nested transformations then walk down each block and
explode it into rows with their proofs.  The blocks are the leaves of the next
tree, which is small by comparison; its proofs are joined to the blocks, never
to the rows.  Texts are hashed where they are read and never shuffled, and a large
group is sorted and nested by many tasks.

A digest is the lower-case hexadecimal SHA-256 of its inputs written one after
the other.  A value goes into a leaf as the number of its UTF-8 bytes, a colon
and its text, or as ``-`` if it is null.  Null keys and groups come first, and
rows with the same key are ordered by their digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.config import new_run_dir
from blotter.operators.numbering import number_rows

BLOCK_LEAVES = 1024
_PATH = "array<struct<left: string, right: string>>"


def digest(*inputs: Column) -> Column:
    """SHA-256 of texts written one after the other."""
    return F.sha2(F.concat(*inputs), 256)


def leaf(*values: Column) -> Column:
    """The digest of a row's values."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(written, values))


def _levels(fanout: int) -> int:
    """The levels of a block."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_LEAVES:
        levels += 1
    return levels


def _roll_up(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Nest ``node`` (``hash`` and more) into blocks, one level for each digit of ``rank``.

    ``size`` is the number of a group's nodes.  A level at which the group has a
    single node adds no digest.
    """
    def above(i: int) -> Column:
        return F.floor(F.col("rank") / fanout ** i)

    blocks = nodes.select("tree", "size", above(levels).alias("block"), "node",
                          *((above(i) % fanout).cast("int").alias(f"digit{i}") for i in range(levels)))
    blocks = blocks.repartition("tree", "block")
    for level in range(levels):
        # The partitioning by tree and block serves all levels: none of them shuffles.
        left = [f"digit{i}" for i in range(level + 1, levels)]
        below = F.sort_array(F.collect_list(F.struct(F.col(f"digit{level}").alias("digit"), "node")))
        several = F.col("size") > fanout ** level
        joined = digest(F.concat_ws("", "below.node.hash"))
        blocks = (blocks.groupBy("tree", "size", "block", *left).agg(below.alias("below"))
                  .select("tree", "size", "block", *left, F.struct(
                      F.when(several, joined).otherwise(F.col("below")[0]["node"]["hash"]).alias("hash"),
                      F.col("below.node").alias("below")).alias("node")))
    return blocks


def _walk(node: Column, above: Column, fanout: int, level: int) -> Column:
    """The leaves below a node with their proofs: what stands left and right of each node on the path."""
    def down(child: Column, i: Column) -> Column:
        beside = F.struct(
            F.array_join(F.transform(F.slice(node["below"], 1, i), lambda n: n["hash"]), "").alias("left"),
            F.array_join(F.transform(F.slice(node["below"], i + 2, fanout), lambda n: n["hash"]), "").alias("right"))
        step = F.when(F.col("size") > fanout ** (level - 1), F.array(beside)).otherwise(F.array().cast(_PATH))
        return _walk(child, F.concat(step, above), fanout, level - 1)

    if level == 0:
        return F.array(F.struct(node.alias("node"), above.alias("path")))
    return F.flatten(F.transform(node["below"], down))


def _blocks(nodes: DataFrame, fanout: int, folder: str) -> DataFrame:
    """The blocks of all trees: ``tree``, ``size``, ``node``, the tree's ``top`` and the proof ``above`` the block.

    ``nodes`` has ``tree`` and ``node``, a struct that starts with what nodes are ranked by and has a ``hash``.
    """
    spark, levels = nodes.sparkSession, _levels(fanout)
    numbered = number_rows(nodes, [F.col("tree"), F.col("node")])
    # Written, so that Spark knows how few trees there are when it plans the join.
    numbered.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size")).write.parquet(f"{folder}/trees")
    ranked = numbered.join(spark.read.parquet(f"{folder}/trees"), "tree").withColumn("rank", F.col("position") - F.col("first"))
    _roll_up(ranked, fanout, levels).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    if blocks.where("block > 0").isEmpty():
        return blocks.select("tree", "size", "node", F.col("node.hash").alias("top"), F.array().cast(_PATH).alias("above"))
    higher = _blocks(blocks.select("tree", F.struct("block", "node.hash").alias("node")), fanout, f"{folder}/higher")
    above = _proofs(higher, fanout).select("tree", "node.block", "top", F.col("path").alias("above"))
    return blocks.join(above, ["tree", "block"]).select("tree", "size", "node", "top", "above")


def _proofs(blocks: DataFrame, fanout: int) -> DataFrame:
    """The leaves of blocks: ``tree``, ``top``, ``node`` and ``path``."""
    return blocks.select("tree", "top", F.inline(_walk(F.col("node"), F.col("above"), fanout, _levels(fanout))))


def manifest(rows: DataFrame, values: Sequence[str], group: str, key: str, fanout: int = 2,
             carried: Column | None = None) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root``, ``path`` and ``carried``, one row per input row.

    ``values`` are the columns that a leaf seals, and ``group`` names the subtrees.
    ``carried`` is any value of the row to take along, such as a digest to verify.
    """
    folder = new_run_dir(rows.sparkSession, "manifest")
    name = F.col(f"`{group}`").cast("string")
    node = F.struct(F.col(f"`{key}`").alias("key"), leaf(*(F.col(f"`{value}`") for value in values)).alias("hash"),
                    (F.lit(None).cast("string") if carried is None else carried).alias("carried"))
    # The names of groups sort after the null group's.
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"), node.alias("node"))
    blocks = _blocks(leaves, fanout, f"{folder}/rows")
    groups = blocks.select(F.lit("").alias("tree"), F.struct("tree", F.col("top").alias("hash")).alias("node")).distinct()
    roots = _proofs(_blocks(groups, fanout, f"{folder}/groups"), fanout).select(
        "node.tree", F.col("top").alias("root"), F.col("path").alias("to_root"))
    sealed = blocks.join(roots, "tree").withColumn("above", F.concat("above", "to_root"))
    found = sealed.select("top", "root", F.inline(_walk(F.col("node"), F.col("above"), fanout, _levels(fanout))))
    return found.select(F.col("node.key").alias(key), F.col("node.hash").alias("leaf"), F.col("top").alias("subroot"),
                        "root", "path", "node.carried")


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(path, start, lambda node, beside: digest(beside["left"], node, beside["right"]))


def path_digest(path: Column) -> Column:
    """The digest of everything that stands beside a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), ""), 256)
