"""A manifest that proves each row of a dataset: hash trees by group, under one root.

Each row is a leaf, the hash of its fields.  Within a group, every `FANOUT` neighbours in order have one parent, the hash of their
hashes laid end to end, until one node is left; the groups' own roots make a tree of the same kind.  A window over a block of
`FANOUT ** LEVELS` neighbours climbs `LEVELS` levels at once: a node's hash stands in the row of its first leaf, so its siblings lie at
fixed distances before and after, and what belongs to another run is masked.  The blocks' own tops are climbed next, in the same way.
No group has to fit one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.arrow_text import stored

FANOUT = 8
LEVELS = 4
BLOCK = FANOUT ** LEVELS
PROOF = "array<struct<before: string, after: string>>"


def field_code(value: Column) -> Column:
    """A field as text that no other value shares: its length in bytes, a colon and the value, or - for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(*fields: Column) -> Column:
    return F.sha2(F.concat(*map(field_code, fields)), 256)


def fold(start: Column, proof: Column) -> Column:
    """The root that a hash leads to, given what stands before and after it on each level."""
    return F.aggregate(proof, start, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add place (from 0) and size: each row's position in its `owner`, and how many rows that has.

    Rows are dealt by ranges of owner and order, so that a large owner is spread over tasks, and stored before they are counted."""
    ranged = stored(nodes.repartitionByRange("owner", *order).sortWithinPartitions("owner", *order)
                    .withColumn("row", F.monotonically_increasing_id())).withColumn("part", F.shiftright("row", 33))
    parts = ranged.groupBy("owner", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    each = Window.partitionBy("owner")
    before = F.coalesce(F.sum("rows").over(each.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("owner", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(each).alias("size"))
    return ranged.join(parts, ["owner", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def climb(nodes: DataFrame) -> DataFrame:
    """Add block, top (in the first row of each block, its hash after LEVELS levels) and path: the hashes before and after each
    row's own node on every level that has more than one node.  nodes: owner, place, size, hash."""
    near = Window.partitionBy("owner", "block").orderBy("place")
    so_far = near.rowsBetween(Window.unboundedPreceding, 0)
    out, path = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("top", F.col("hash")), []
    for level in range(LEVELS):
        step = FANOUT ** level
        node, count = F.floor(F.col("place") / step), F.ceil(F.col("size") / step)
        first, slot = F.col("place") % step == 0, node % FANOUT
        run = F.least(F.lit(FANOUT), count - node + slot)
        before = [F.when(slot >= k, F.lag("top", k * step).over(near)) for k in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead("top", k * step).over(near)) for k in range(1, FANOUT)]
        out = out.withColumn("sides", F.when(first, F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))))
        parent = F.when(count > 1, F.sha2(F.concat("top", "sides.after"), 256)).otherwise(F.col("top"))
        out = out.withColumns({f"sides{level}": F.last("sides", ignorenulls=True).over(so_far), "top": F.when(first & (slot == 0), parent)})
        path.append(F.when(count > 1, F.array(f"sides{level}")).otherwise(F.array().cast(PROOF)))
    return out.withColumn("path", F.concat(*path)).select(*nodes.columns, "block", "top", "path")


def summits(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the tops of their blocks, the tops of those tops' blocks, and so on until every owner has one node."""
    stages = [leaves]
    while len(stages) == 1 or (stages[-1].agg(F.max("size")).first()[0] or 0) > 1:
        tops = climb(stages[-1].select("owner", "place", "size", "hash")).filter(F.col("place") % BLOCK == 0)
        stages.append(stored(tops.select("owner", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("hash"))))
    return stages


def proofs(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add to leaves what `above` says of their owner (owner, proof, ...), with each leaf's own siblings put before its proof.

    Proofs grow from the top down, so that what a block's leaves share is joined once for the block."""
    told = [c for c in above.columns if c not in ("owner", "proof")]
    over = above.withColumn("block", F.lit(0).cast("long"))
    for nodes in reversed(stages[:-1]):
        joined = climb(nodes).join(over, ["owner", "block"]).withColumn("proof", F.concat("path", "proof"))
        over = joined.select("owner", F.col("place").alias("block"), "proof", *told)
    return joined.select(*stages[0].columns, "proof", *told)


def manifest(docs: DataFrame, fields: list[str], group_col: str, order_col: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row: order_col, leaf, subroot (of its group), root (of the dataset), and proof.

    proof lists, from the leaf up, the hashes before and after its own on each level, so that fold(leaf, proof) gives root.
    `keep` names more columns to compute from each input row and carry along.

    A null field differs from an empty one.  Rows without a group form one of their own, the first; null order values come first,
    and equal ones are ordered by leaf.  Repeated rows are leaves of their own.  A single row is its own root, with an empty proof.
    An empty table gives an empty result."""
    extra = {f"kept_{name}": value for name, value in (keep or {}).items()}
    leaves = docs.select(F.coalesce(F.concat(F.lit("1"), F.col(group_col).cast("string")), F.lit("0")).alias("owner"),
                         F.col(order_col).alias("rank"), leaf_hash(*[F.col(c) for c in fields]).alias("hash"),
                         *[value.alias(name) for name, value in extra.items()])
    leaves = numbered(leaves, "rank", "hash")
    stages = summits(leaves)
    groups = numbered(stages[-1].select(F.lit("").alias("owner"), F.col("owner").alias("group"), "hash"), "group")
    upper = summits(groups)
    root = upper[-1].select("owner", F.col("hash").alias("root"), F.array().cast(PROOF).alias("proof"))
    above = stored(proofs(upper, root).select(F.col("group").alias("owner"), "proof", F.col("hash").alias("subroot"), "root"))
    return proofs(stages, above).select(F.col("rank").alias(order_col), F.col("hash").alias("leaf"), "subroot", "root", "proof",
                                                *[F.col(name).alias(name[5:]) for name in extra])
