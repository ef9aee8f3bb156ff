"""A manifest of a dataset as a hash tree: one root for all rows, and for each row the siblings that prove it."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.llm.mixing import written

PATH = T.ArrayType(T.StringType())


def leaf_hash(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values: each its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the path of its row; another root than the manifest's means a changed row."""

    def up(node, step):
        side, sibling = F.substring(step, 1, 1), F.substring(step, 2, 64)
        return F.sha2(F.concat(F.when(side == "<", sibling).otherwise(""), node, F.when(side == ">", sibling).otherwise("")), 256)

    return F.aggregate(path, leaf, up)


def grow(nodes: list[str], levels: int | None = None) -> tuple[str, list[list[str]]]:
    """Append nodes one after another to a tree; its root and the path of every node.

    Complete subtrees stay open until a neighbour of their height completes. Then the two become one, and every
    node below gets the other's root as the next step of its path: ``<`` and a left sibling or ``>`` and a right
    one. At the end a subtree without neighbour is hashed alone (``=``) until it meets one. With ``levels`` the
    tree gets that height, however few its nodes.
    """
    paths: list[list[str]] = [[] for _ in nodes]
    trees: list[tuple[int, str, int]] = []  # height, root, first node

    def join() -> None:
        (height, right, middle), (_, left, first) = trees.pop(), trees.pop()
        for path in paths[first:middle]:
            path.append(">" + right)
        for path in paths[middle : middle + (1 << height)]:
            path.append("<" + left)
        trees.append((height + 1, _digest(left + right), first))

    for i, node in enumerate(nodes):
        trees.append((0, node, i))
        while len(trees) > 1 and trees[-1][0] == trees[-2][0]:
            join()
    while len(trees) > 1 or trees[0][0] < (levels or 0):
        if len(trees) > 1 and trees[-1][0] == trees[-2][0]:
            join()
            continue
        height, root, first = trees.pop()
        for path in paths[first:]:
            path.append("=")
        trees.append((height + 1, _digest(root), first))
    return trees[0][1], paths


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place``, a row's number in its group from 0, and ``total``, the group's rows, without one task for a group.

    Rows are dealt by range and counted for each range, so a group that holds most rows spans many tasks.
    """
    ranged = written(rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(group, "range").agg(F.count("*").alias("n")).select(
        group, "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(Window.partitionBy(group)).alias("total")
    )
    inside = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order)) - 1
    placed = ranged.withColumn("inside", inside).join(sizes, [group, "range"])
    return placed.withColumn("place", F.col("start") + F.col("inside")).drop("range", "start", "inside")


def with_paths(nodes: DataFrame, top, height: int) -> DataFrame:
    """Add to nodes (group, place, total, node and any others) their ``path``, and what ``top`` gives for their group.

    A block of 2**height nodes is appended in one task. The roots of blocks are nodes of a smaller tree, appended in the
    same way; each adds its own path to those of its block. ``top`` takes one row for each group (group and node,
    the group's root) and returns group, path and more columns.
    """
    blocks = nodes.withColumn("block", F.shiftright("place", height))

    def grown(table: pa.Table) -> tuple[str, list[list[str]]]:
        """Blocks of a group with several get full height; a group's only block ends at its single root."""
        return grow(table["node"].to_pylist(), height if table["total"][0].as_py() > 1 << height else None)

    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        found, _ = grown(table)
        total = -(-table["total"][0].as_py() // (1 << height))
        return pa.table({"group": table["group"][:1], "place": table["block"][:1], "total": [total], "node": [found]})

    roots = written(blocks.groupBy("group", "block").applyInArrow(root, "group string, place long, total long, node string"))
    above = with_paths(roots, top, height) if roots.where("total > 1").limit(1).count() else top(roots.select("group", "node")).withColumn("place", F.lit(0).cast("long"))
    more = [c for c in above.columns if c not in ("place", "total", "node", "group", "path")]

    def attach(table: pa.Table, upper: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        _, paths = grown(table)
        rest = upper["path"][0].as_py()
        out = table.drop_columns(["block"]).append_column("path", pa.array([path + rest for path in paths], pa.list_(pa.string())))
        for name in more:
            out = out.append_column(name, pa.array([upper[name][0].as_py()] * len(table), upper[name].type))
        return out

    fields = [*nodes.schema, T.StructField("path", PATH), *[above.schema[name] for name in more]]
    return blocks.groupBy("group", "block").cogroup(above.groupBy("group", "place")).applyInArrow(attach, T.StructType(fields))


def manifest(rows: DataFrame, leaf: Column, key: str = "doc_id", group: str = "lang", keep: tuple[str, ...] = (), height: int = 12) -> DataFrame:
    """The hash tree over all rows: a tree for each group, in the order of ``key``, and one over the groups' roots.

    Returns the key, leaf, subroot (the group's root), root, path (the row's siblings from leaf to root, see
    :func:`grow`) and the columns ``keep``. A node is the SHA-256 of its two children's hex digests, or of the one
    left over at the end of a level. Groups are ordered by their UTF-8 bytes, null first; so are null keys. Rows of
    one key go by their leaf, repeated rows are leaves of their own, and an empty table gives no rows. A task appends
    2**height nodes at most.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null before all others
    leaves = rows.select(named.alias("group"), F.col(key).alias("key"), leaf.alias("node"), F.struct(F.lit(0), *keep).alias("kept"))

    def over_groups(subroots: DataFrame) -> DataFrame:
        nodes = numbered(subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "node"), "group", "name")
        whole = with_paths(nodes, lambda roots: roots.select("group", F.array().cast(PATH).alias("path"), F.col("node").alias("root")), height)
        return whole.select(F.col("name").alias("group"), "path", F.col("node").alias("subroot"), "root")

    found = with_paths(numbered(leaves, "group", "key", "node"), over_groups, height)
    return found.select(F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "path", *[F.col("kept")[c].alias(c) for c in keep])
