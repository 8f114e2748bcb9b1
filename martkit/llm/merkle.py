"""Merkle manifests: hash trees over the rows of a table, with a proof for every row.

All digests are SHA-256 in lower-case hex. A tree pivots the children of each parent into one column
per slot with conditional aggregates. The joined columns hash to the parent; the same columns without
a child's own slot are its siblings, which a proof consists of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.columns import numbered, staged

BLOCK = 1024  # leaves below one node that are hashed together in one task
PATH = "array<struct<left:string,right:string>>"


def record_digest(*columns: Column | str) -> Column:
    """Digest of a record in which no two different rows look alike: each value as its length in
    bytes, a colon and the value; NULL as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def build_manifest(df: DataFrame, group_by: str, order_by: str, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """Hash the leaves of each group into a subroot and the subroots into one root.

    Leaves ascend by ``order_by`` (equal ones by their digest), groups by ``group_by``, NULLs first.
    While several nodes remain, every ``fanout`` consecutive ones become the digest of their joined
    digests; the last run may be shorter, even one node. A lone leaf is its group's subroot.

    Adds ``path``, ``subroot`` and ``root``, replacing columns of those names. ``path`` has the
    siblings to the left and right on every level from the leaf to the root. Repeated rows are leaves
    of their own. ``leaf`` must not be NULL (``record_digest`` never is). An empty table stays empty.

    Blocks of about a thousand consecutive leaves are hashed in one task each, whatever group they
    belong to, then blocks of blocks. ``df`` is staged once and shuffled twice, so pass ids and
    digests, not texts.
    """
    columns = [c for c in df.columns if c.lower() not in ("path", "subroot", "root")]
    rest, row, start = "__rest", "__row", "__start"
    leaves = numbered(df.select(F.col(group_by).alias("__group"), F.col(order_by).alias("__order"), F.col(leaf).alias("__node"),
                                F.struct(*columns).alias(rest)), ["__group", "__order", "__node"], row)
    groups = staged(numbered(leaves.groupBy("__group").agg(F.min(row).alias(start), F.count(F.lit(1)).alias("__size")),
                             ["__group"], "__tree"), "manifest_groups")
    count, most = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("__size"), F.lit(0))).first()
    placed = (leaves.join(groups.withColumnRenamed("__group", "__same"), F.col("__group").eqNullSafe(F.col("__same")))
              .select(rest, "__tree", (F.col(row) - F.col(start)).alias("__at"), "__size", "__node"))
    return _hashed(placed, most, count, fanout).select(
        *[F.col(rest)[c].alias(c) for c in columns], "path", "subroot", "root")


def _hashed(nodes: DataFrame, most: int, trees: int, fanout: int) -> DataFrame:
    """Add path, subroot and root to the nodes of ``trees`` trees of at most ``most`` nodes each."""
    height = 1
    while fanout ** height < most and fanout ** (height + 1) <= BLOCK:
        height += 1
    block = fanout ** height
    climbed = _climb(nodes, height, fanout)
    heads = climbed.where(F.col("__at") % block == 0).select(
        "__tree", F.col("__block").alias("__at"), F.ceil(F.col("__size") / block).alias("__size"), "__node")
    if most > block:
        above = _hashed(heads, -(-most // block), trees, fanout)
    else:  # one node is left in each tree: its subroot, itself a leaf of the tree above
        top = heads.select(F.lit(0).cast("long").alias("__tree"), F.col("__tree").alias("__at"),
                           F.lit(trees).cast("long").alias("__size"), "__node", F.col("__node").alias("subroot"))
        if trees > 1:
            above = _hashed(top, trees, 1, fanout).drop("__tree").withColumnRenamed("__at", "__tree")
        else:
            above = top.withColumns({"path": F.array().cast(PATH), "root": F.col("__node")})
        above = above.withColumn("__at", F.lit(0).cast("long"))
    above = staged(above.select(F.col("__tree").alias("__t"), F.col("__at").alias("__b"), F.col("path").alias("__above"),
                                F.col("subroot").alias("__subroot"), "root"), "manifest_nodes")
    own = "subroot" if "subroot" in nodes.columns else "__subroot"
    return (climbed.join(above, (F.col("__tree") == F.col("__t")) & (F.col("__block") == F.col("__b")))
            .select(*[c for c in nodes.columns if c != "subroot"], F.concat("path", "__above").alias("path"),
                    F.col(own).alias("subroot"), "root"))


def _climb(nodes: DataFrame, height: int, fanout: int) -> DataFrame:
    """Hash ``height`` levels within blocks of consecutive nodes. Every row keeps the siblings on its
    way up in ``path``, and its ``__node`` becomes the block's.

    Rows are shuffled once, by block; all levels share that partitioning and one sort."""
    parents = [f"__up{level}" for level in range(height, 0, -1)]
    df = nodes.withColumns({p: F.floor(F.col("__at") / fanout ** int(p[4:])) for p in parents} | {
        "path": F.array().cast(PATH), "__block": F.floor(F.col("__at") / fanout ** height)}).repartition("__tree", parents[0])
    for level in range(height):
        run = Window.partitionBy("__tree", *parents[:height - level])
        slot = F.floor(F.col("__at") / fanout ** level) % fanout
        slots = [f"__slot{k}" for k in range(fanout)]
        df = df.withColumns({s: F.coalesce(F.max(F.when(slot == k, F.col("__node"))).over(run), F.lit(""))
                             for k, s in enumerate(slots)})
        several = F.col("__size") > fanout ** level
        left, right = (F.concat(*[F.when(there(k), F.col(s)).otherwise("") for k, s in enumerate(slots)])
                       for there in (lambda k: slot > k, lambda k: slot < k))
        df = df.withColumns({
            "path": F.when(several, F.concat("path", F.array(F.struct(left.alias("left"), right.alias("right"))))).otherwise(F.col("path")),
            "__node": F.when(several, F.sha2(F.concat(*slots), 256)).otherwise(F.col("__node")),
        }).drop(*slots)
    return df.drop(*parents)


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf and its siblings lead to; a changed leaf leads elsewhere."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(path: Column | str = "path") -> Column:
    """Digest of all siblings of a path, level by level from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)
