"""A Merkle manifest of a table: one hash for all rows, and for every row a proof that it is part of it.

Rows of one group (such as a language) are the leaves of a tree: every two neighbours are hashed
together, level by level, until one hash is left, the group's subroot.  The subroots are the leaves
of a last tree, whose top is the root.

``Manifest`` stores the trees as node rows, each linked to the node ``span`` levels above it (or, near
the top of a tree, to the tree's place in the last one) and holding the hashes of the siblings it meets
on the way there.  A recursive query then climbs from every row at once, appends the siblings of each
step and folds the row's hash with them.  Every step writes all rows anew, so the steps are few and long,
and the nodes above the first step are few enough to be sent to every task unless the table is huge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.dimensions import small
from feedlake.operators.ordering import positions
from feedlake.plans.snapshots import RunFolder

SPAN = 12  # a block of 4,096 hashes is put together at a time
TOP = -1  # the number of the tree over the subroots


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts as text, joined, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def row_hash(*columns: Column) -> Column:
    """The hash of one row: each value as its length in bytes, a colon and its text; null is a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts))


# The hash above a pair; the last node of a level may have no partner.
_PAIR = "sha2(concat({0}, coalesce({1}, '')), 256)"
_LEVEL = "transform(sequence(0, (size({0}) - 1) div 2), i -> " + _PAIR.format("{0}[2 * i]", "get({0}, 2 * i + 1)") + ")"
# All levels of a block, from its nodes up to the hash that stands for it.
_LEVELS = ("aggregate(slice(sequence(1, {span}), 1, rise), array(nodes.hash), (done, k) -> concat(done, array("
           + _LEVEL.format("element_at(done, -1)") + ")))")
# The nodes of a block, each with its sibling at every level, null where there is none; the first also has the block's hash.
_MEMBERS = """transform(nodes, (n, i) -> named_struct('place', n.place, 'row', n.row, 'block_hash', if(i = 0, element_at(levels, -1)[0], NULL),
    'siblings', transform(slice(sequence(1, {span}), 1, rise), k -> unhex(get(levels[k - 1], shiftright(i, k - 1) ^ 1)))))"""


def _trees(leaves: DataFrame, sizes: DataFrame, above: int | None, span: int, folder: RunFolder, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Node rows of the trees over ``leaves`` (tree, place, hash, row), one table for every ``span`` levels,
    and each tree's top (tree, hash).

    ``sizes`` is (tree, leaves).  A node row is (tree, level, place, row, siblings, next_tree, next_level,
    next_place): the siblings up to the node it is linked to, and that node.  The tops of the trees are
    the leaves of tree ``above``.
    """
    heights = sizes.select("tree", F.when(F.col("leaves") > 1, F.length(F.bin(F.col("leaves") - 1))).otherwise(0).alias("height"))
    tallest = heights.agg(F.max("height")).first()[0] or 0
    current, steps, tops = leaves.join(small(heights), "tree"), [], None
    for level in range(0, max(tallest, 1), span):
        blocks = (current.groupBy("tree", "height", F.shiftright("place", span).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("place", "hash", "row"))).alias("nodes"))
                  .withColumn("rise", F.least(F.lit(span), F.col("height") - level))
                  .withColumn("levels", F.expr(_LEVELS.format(span=span))))
        last = F.col("height") <= level + span
        stored = folder.write(f"{name}_{level}", blocks.select("tree", "height", "block", F.expr(f"inline({_MEMBERS.format(span=span)})")))
        steps.append(stored.select(
            "tree", F.lit(level).alias("level"), "place", "row", "siblings",
            F.when(last, F.lit(above)).otherwise(F.col("tree")).cast("long").alias("next_tree"),
            F.when(last, 0).otherwise(level + span).alias("next_level"), F.when(last, F.col("tree")).otherwise(F.col("block")).alias("next_place")))
        hashed = stored.where("block_hash IS NOT NULL")
        done = hashed.where(last).select("tree", F.col("block_hash").alias("hash"))
        tops = tops.unionByName(done) if tops else done
        current = hashed.where(~last).select("tree", "height", F.col("block").alias("place"), F.col("block_hash").alias("hash"), F.lit(None).cast("int").alias("row"))
    return steps, tops


def _fold(folded: str, place: str, siblings: str) -> str:
    """SQL of the hash that ``folded``, at ``place``, leads to with ``siblings``."""
    return f"""aggregate({siblings}, named_struct('hash', {folded}, 'place', {place}), (at, sibling) -> named_struct(
    'hash', sha2(if(at.place % 2 = 1, concat(lower(hex(sibling)), at.hash), concat(at.hash, coalesce(lower(hex(sibling)), ''))), 256),
    'place', shiftright(at.place, 1))).hash"""


def _path(start: str, siblings: str) -> str:
    """SQL of ``start`` with ``siblings`` appended."""
    return f"aggregate({siblings}, {start}, (path, sibling) -> concat(path, coalesce(sibling, unhex(''))))"


_CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT row, first_tree, folded, path, tree, level, place FROM {{leaves}}
  UNION ALL
  SELECT c.row, c.first_tree, {_fold("c.folded", "c.place", "n.siblings")}, {_path("c.path", "n.siblings")}, n.next_tree, n.next_level, n.next_place
  FROM climb c JOIN {{nodes}} n ON c.tree = n.tree AND c.level = n.level AND c.place = n.place)
SELECT row, first_tree AS tree, folded, path FROM climb WHERE tree IS NULL"""


class Manifest:
    """The stored trees over ``rows``: ``leaf`` is the column with a row's hash, ``group`` that of its tree.

    Leaves stand in the order of ``order``, then of their hashes, so repeated rows are leaves each;
    nulls come first there and among the groups, which stand in bytewise order.  ``root`` is the
    hash of everything, None for an empty table.  All columns of ``rows`` are stored beside the
    leaves, so select those that are needed; they must have types that Spark can sort.
    """

    def __init__(self, rows: DataFrame, group: str, order: str, leaf: str = "leaf", span: int = SPAN):
        self.leaf, folder = leaf, RunFolder(rows.sparkSession, label="manifest")
        stored = folder.write("rows", rows.select(
            F.struct(*rows.columns).alias("row"), F.col(group).alias("_group"), F.col(order).alias("_order")))
        groups = folder.write("groups", positions(
            stored.groupBy("_group").agg(F.count("*").alias("leaves")), [F.col("_group").asc_nulls_first()], name="tree")
            .select(F.col("_group").alias("_name"), (F.col("tree") - 1).alias("tree"), "leaves"))
        leaves = positions(stored, [F.col("_order").asc_nulls_first(), F.col(f"row.{leaf}")], groups=["_group"], name="place")
        leaves = leaves.join(small(groups), F.col("_group").eqNullSafe(F.col("_name"))).select(
            "tree", (F.col("place") - 1).alias("place"), F.col(f"row.{leaf}").alias("hash"), "row")
        (self.leaves, *inner), subroots = _trees(leaves, groups.select("tree", "leaves"), TOP, span, folder, "level")
        self.subroots = folder.write("subroots", subroots)
        above, top = _trees(
            self.subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "hash", F.lit(None).cast("int").alias("row")),
            self.subroots.groupBy(F.lit(TOP).cast("long").alias("tree")).agg(F.count("*").alias("leaves")), None, span, folder, "top")
        nodes = above[0].drop("row")
        for step in (*above[1:], *inner):
            nodes = nodes.unionByName(step.drop("row"))
        self.nodes = folder.write("nodes", nodes)  # on its own, so that Spark knows its size when it joins
        found = top.first()
        self.root = found["hash"] if found else None

    def proofs(self, received: str | None = None) -> DataFrame:
        """Each row with ``subroot``, ``root``, ``siblings`` (the joined hashes of its proof, as bytes, from
        the leaf up) and ``folded_root``, the root that its hash in the column ``received`` leads to
        with those siblings.  It equals ``root`` only if that hash is the row's own.  The column
        ``received`` itself is left out.
        """
        spark = self.leaves.sparkSession
        start = self.leaves.select(
            (F.col("row").dropFields(received) if received else F.col("row")).alias("row"), F.col("tree").alias("first_tree"),
            F.expr(_fold(f"row.`{received or self.leaf}`", "place", "siblings")).alias("folded"), F.expr(_path("unhex('')", "siblings")).alias("path"),
            F.col("next_tree").alias("tree"), F.col("next_level").alias("level"), F.col("next_place").alias("place"))
        limit = "spark.sql.cteRecursionRowLimit"
        before = spark.conf.get(limit)
        spark.conf.set(limit, -1)
        try:
            climbed = RunFolder(spark, label="proofs").write("rows", spark.sql(_CLIMB, leaves=start, nodes=self.nodes))
        finally:
            spark.conf.set(limit, before)
        return climbed.join(small(self.subroots.withColumnRenamed("hash", "subroot")), "tree").select(
            "row.*", "subroot", F.lit(self.root).alias("root"), F.col("path").alias("siblings"), F.col("folded").alias("folded_root"))
