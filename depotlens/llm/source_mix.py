"""Mixing sources to target weights: equal-word blocks shared out by highest quotients, with Spark SQL alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.arrow_text import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
SHARD_WORDS = 1 << 15
MOST_SHARDS = 4096


def apportion(parties: DataFrame, votes: str, seats: str, within: list[str], name: str) -> DataFrame:
    """Add whole-number quotas by the highest quotients votes/1, votes/3, votes/5 and so on (Sainte-Laguë).

    Each group of `within` shares out the number in its `seats` column.  A party's quota can differ from its exact share by
    no more than its part of half the parties, so only the quotients around that share are ranked; those above are sure."""
    group = Window.partitionBy(*within)
    share = F.col("_part") * F.col(seats)
    margin = F.ceil(F.col("_part") * F.col("_parties") / 2) + 1
    named = (parties.withColumn("_party", F.struct(*[c for c in parties.columns if c not in within]))
             .withColumn("_parties", F.count("*").over(group))
             .withColumn("_part", F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(group)), F.lit(0.0)))
             .withColumn("_sure", F.greatest(F.lit(0), F.floor(share) - margin).cast("long"))
             .withColumn("_open", F.col(seats) - F.sum("_sure").over(group)))
    ranked = (named.withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.floor(share).cast("long") + margin + 1)))
              .withColumn("_place", F.row_number().over(
                  group.orderBy(F.desc(F.col(votes) / (2 * F.col("_seat") - 1)), "_party", "_seat"))))
    won = F.count_if((F.col("_place") <= F.col("_open")) & (F.col(votes) > 0))
    return (ranked.groupBy(*within, "_party").agg((F.first("_sure") + won).alias(name))
            .select(*within, "_party.*", name))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Add each source's weight and target.

    Weights go round over the sources in code point order, null last.  No target is above `repeats` times its source's
    size; what is cut off there raises the level of all others, in proportion to their weights."""
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    level = ((F.sum("source_size").over(everything) * share - F.sum("_most").over(by_level) + F.col("_most"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")))
    return (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                      ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
            .withColumn("_most", F.col("source_size") * repeats)
            .withColumn("_fills_at", F.col("_most") / F.col("weight"))
            .withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") < F.col("_fills_at"), F.col("_level"))).over(everything))
            .withColumn("target", F.least(F.col("_most").cast("double"),
                                          F.coalesce(F.col("_level") * F.col("weight"), F.col("_most").cast("double"))))
            .drop("_most", "_fills_at", "_level"))


def _seeded(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *map(F.col, columns))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per input row: doc_id, size (words), source_size, target (of its source), taken (words the mix takes).

    The mix has `share` times the words of all documents.  Every source is cut into shards, and its documents are laid end
    to end in seeded order within them.  Blocks of equal length are shared out to sources, then to shards; a shard takes
    its quota as whole rounds plus evenly spaced blocks from a seeded start.  So no document is taken more than `repeats`
    times over, and a rerun gives the same mix.

    A null or empty text has size 0 and takes nothing.  Null sources form one source, which comes last.  Repeated rows are
    laid out one by one; which of two equal rows takes more is left open.  An empty table gives an empty result."""
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD)).cast("long").alias("size")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    sources = stored(apportion(sources.withColumn("_all", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")),
                               "target", "_all", [], "blocks").drop("_all"))
    shards_of = F.least(F.lit(MOST_SHARDS), F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS)))
    # One row per source: Spark broadcasts it only where its size allows.
    placed = (sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("shard", F.pmod(_seeded(seed, "doc_id"), shards_of)))
    quotas = apportion(placed.groupBy("source", "shard", "blocks").agg(F.sum("size").alias("shard_size")),
                       "shard_size", "blocks", ["source"], "quota").drop("blocks")
    quotas = stored(quotas.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", "quota"))
    line = Window.partitionBy("source", "shard").orderBy(_seeded(seed + 1, "doc_id"), "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    laid = (placed.withColumn("hi", F.sum("size").over(line)).withColumn("lo", F.col("hi") - F.col("size"))
            .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))))
    n = F.greatest(F.lit(1), F.ceil(F.col("shard_size") / BLOCK_WORDS))
    laid = (laid.withColumn("n", n).withColumn("quota", F.least("quota", F.col("n") * repeats))
            .withColumn("rest", F.col("quota") % F.col("n"))
            .withColumn("at", F.pmod(_seeded(seed + 2, "source", "shard"), F.col("n")))
            .withColumn("a", F.floor(F.col("lo") / BLOCK_WORDS)).withColumn("b", F.floor((F.col("hi") - 1) / BLOCK_WORDS)))

    def chosen_before(block: Column) -> Column:
        return F.floor((block * F.col("rest") + F.col("at")) / F.col("n"))

    def chosen(block: Column) -> Column:
        return chosen_before(block + 1) - chosen_before(block)

    a, b, lo, hi = (F.col(c) for c in ("a", "b", "lo", "hi"))
    part = (F.when(F.col("size") == 0, F.lit(0)).when(a == b, chosen(a) * (hi - lo))
            .otherwise(chosen(a) * ((a + 1) * BLOCK_WORDS - lo) + (chosen_before(b) - chosen_before(a + 1)) * BLOCK_WORDS
                       + chosen(b) * (hi - b * BLOCK_WORDS)))
    return laid.select("doc_id", "size", "source_size", "target",
                       (F.floor(F.col("quota") / F.col("n")) * F.col("size") + part).cast("long").alias("taken"))


def take_copies(docs: DataFrame, id_col: str = "doc_id", seed: int = 7, **options) -> DataFrame:
    """The mix itself: each document as many times as the mix takes its words, parts of a time drawn by seeded hash.

    Columns stay as they are.  Documents without words cost nothing and stay once."""
    taken = (mix_sources(docs, id_col=id_col, seed=seed, **options).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("_times")))
    draw = F.pmod(_seeded(seed + 3, "_id"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.when(F.col("_times").isNull(), F.lit(1)).otherwise(F.floor(F.col("_times") + draw)).cast("int")
    taken = taken.select("_id", copies.alias("_copies"))
    return (docs.join(taken, docs[id_col].cast("long").eqNullSafe(taken["_id"])).filter("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns]))
