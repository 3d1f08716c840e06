"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them, full shingle sets decide.

Documents with equal shingle sets form a class, and only one of each class is compared.  Within a bucket of candidates, all
are first compared with one of them.  What that leaves in separate components is then compared pair by pair, so no link
between components is lost, while a large group of near copies costs one comparison each."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.arrow_text import NOT_SPACE, id_and_text, probably_in, slices_by_bytes, stored, tidied, utf8, word_hashes, words
from depotlens.llm.components import connected_components

BANDS, ROWS = 40, 5  # two documents at similarity 0.8 miss every band once in eight million times
SKETCH_BITS = 512
SET_BITS = 1024
BLOCK_BYTES = 1 << 23
_RNG = np.random.default_rng(11)
MULTIPLIERS = _RNG.integers(0, 1 << 62, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
BAND_KEYS = _RNG.integers(0, 1 << 62, (ROWS, BANDS), np.uint64) * np.uint64(2) + np.uint64(1)
BAND_MARKS = _RNG.integers(0, 1 << 62, BANDS, np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of `size` words; a text of fewer words is one shingle."""
    found, before = words(texts, NOT_SPACE)
    codes = word_hashes(found)[found.indices.to_numpy()] if len(found) else np.zeros(0, np.uint64)
    n = max(0, len(codes) - size + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined = _mixed(joined + codes[k:k + n])
    out = []
    for a, b in zip(before, before[1:]):
        if b - a >= size:
            out.append(np.unique(joined[a:b - size + 1]))
        elif b > a:
            out.append(np.array([xxhash.xxh3_64_intdigest(codes[a:b].tobytes())], np.uint64))
        else:
            out.append(codes[:0])
    return out


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[a:a + 1024] * MULTIPLIERS[:, None]).min(axis=1), out=least)
    return least


def parity_bitmap(values: np.ndarray, size: int) -> np.ndarray:
    """A bitmap in which a bit is set if an odd number of values fall on it."""
    return np.packbits(np.bincount((values >> np.uint64(33)).astype(np.int64) % size, minlength=size).astype(np.uint8) & 1).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """MinHash samples folded into a parity bitmap."""
    return parity_bitmap(_mixed(samples + np.arange(len(samples), dtype=np.uint64) * MIX), SKETCH_BITS)


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """A whole shingle set folded into a parity bitmap.

    Shingles in both of two sets cancel out, so their bitmaps never differ in more bits than the sets do in shingles."""
    return parity_bitmap(shingles, SET_BITS)


def most_odd_bits(similarity: float) -> int:
    """How many bits two sketches may differ in at this similarity, six standard deviations allowed."""
    samples = BANDS * ROWS
    def expected(differing: float) -> float:
        return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))
    differing = samples * (1 - similarity)
    spread = 6 * np.sqrt(samples * similarity * (1 - similarity))
    return int(np.ceil(expected(differing + spread) + 6 * np.sqrt(expected(differing + spread)) / 2))


def odd_bits(a: Column, b: Column, bits: int) -> Column:
    """In how many bits two bitmaps differ."""
    return reduce(Column.__add__, (F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(bits // 64)))


def _describe(size: int):
    @tidied
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = TaskContext.get().partitionId() << 33
        for batch in batches:
            for a, b in slices_by_bytes(utf8(batch.column(1))[1], BLOCK_BYTES):
                sets = shingle_sets(batch.column(1)[a:b], size)
                samples = [minhash(s) for s in sets]
                bands = [_mixed((s.reshape(ROWS, BANDS) * BAND_KEYS).sum(axis=0, dtype=np.uint64) + BAND_MARKS).view(np.int64) for s in samples]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node + np.arange(b - a)), batch.column(0)[a:b], batch.column(2)[a:b], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                     pa.array([odd_sketch(s) for s in samples], pa.list_(pa.int64())), pa.array([set_sketch(s) for s in sets], pa.list_(pa.int64()))],
                    ["node", "doc_id", "mark", "n_shingles", "set_key", "bands", "sketch", "whole"])
                node += b - a
    return describe


def _spell(size: int):
    @tidied
    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices_by_bytes(utf8(batch.column(1))[1], BLOCK_BYTES):
                sets = [s.view(np.int64) for s in shingle_sets(batch.column(1)[a:b], size)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])
    return spell


def near_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their shingle sets share at least `percent` hundredths of their union.  component_id is the
    smallest doc_id reachable over links, and the document that bears it is kept.

    A null or empty text has no shingles and is linked with nothing.  A null doc_id counts as the smallest, so its group's
    component_id is null.  Rows that repeat an id are separate documents, each kept if its group is named after that id.
    An empty table gives an empty result."""
    rows = id_and_text(docs, id_col, text_col).withColumn("mark", F.xxhash64("text"))
    every = stored(rows.mapInArrow(_describe(shingle_words), "node long, doc_id long, mark long, n_shingles long, set_key binary, bands array<long>, sketch array<long>, whole array<long>"))
    least_id = F.min(F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")))
    classes = stored(every.filter("n_shingles > 0").groupBy("set_key").agg(F.min("node").alias("node"), least_id.alias("least")))

    # Both uses of the placed rows read one shuffle.
    placed = every.join(classes.select("node"), "node").select("node", F.explode("bands").alias("bucket")).repartition("bucket")
    shared = placed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("bucket")
    members = stored(placed.join(shared, "bucket"))
    about = stored(members.select("node").distinct().join(every.select("node", "doc_id", "mark", "n_shingles", "sketch", "whole"), "node")
                   .join(classes.select("node", "least"), "node"))
    wanted = about.select("node", "doc_id", "mark")
    named = probably_in(rows, "mark", wanted, "mark").withColumnRenamed("doc_id", "id").withColumnRenamed("mark", "text_mark")
    sets = stored(named.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_mark") == F.col("mark")))
                  .select("node", "text").mapInArrow(_spell(shingle_words), "node long, shingles array<long>"))
    limit = most_odd_bits(percent / 100)

    def side(name: str) -> DataFrame:
        return about.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"s_{name}"), F.col("whole").alias(f"w_{name}"))

    def may_link() -> Column:
        return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                & ((100 + percent) * odd_bits(F.col("w_a"), F.col("w_b"), SET_BITS) <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
                & (odd_bits(F.col("s_a"), F.col("s_b"), SKETCH_BITS) <= limit))

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.select("a", "b").distinct())
        full = (pairs.join(probably_in(sets, "node", pairs, "a").select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
                .join(probably_in(sets, "node", pairs, "b").select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
                .withColumn("both", F.size(F.array_intersect("x", "y"))))
        return full.filter(100 * F.col("both") >= percent * (F.size("x") + F.size("y") - F.col("both"))).select("a", "b")

    # First against the oldest document of each bucket.
    first = stored(members.join(about.select("node", "least"), "node").groupBy("bucket").agg(F.min(F.struct("least", "node"))["node"].alias("b")))
    pairs = members.join(first, "bucket").select(F.col("node").alias("a"), "b").filter("a <> b").distinct()
    links = stored(confirmed(stored(pairs).join(side("a"), "a").join(side("b"), "b").filter(may_link())))

    def labelled(links: DataFrame) -> DataFrame:
        found = connected_components(links).withColumnRenamed("node", "of")
        return members.join(found, F.col("node") == F.col("of"), "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))

    def still_open(links: DataFrame) -> DataFrame:
        """Members of buckets that hold several components."""
        now = stored(labelled(links))
        heads = now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("bucket")
        return stored(now.join(stored(heads), "bucket"))

    # Then against the document with most links so far.
    now = still_open(links)
    degree = links.select("a").union(links.select("b")).groupBy(F.col("a").alias("linked")).count()
    hubs = stored(now.join(degree, F.col("node") == F.col("linked"), "left").groupBy("bucket")
                  .agg(F.max(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "node", "component")).alias("hub"))
                  .select("bucket", F.col("hub.node").alias("b"), F.col("hub.component").alias("main")))
    pairs = now.join(hubs, "bucket").filter("component <> main").select(F.col("node").alias("a"), "b").distinct()
    links = stored(links.union(confirmed(stored(pairs).join(side("a"), "a").join(side("b"), "b").filter(may_link()))))

    # Last, in buckets with several components left, every document outside the main one against all others.
    now = still_open(links)
    known = stored(now.join(hubs.select("bucket", "b"), "bucket"))
    main = known.filter("node = b").select("bucket", F.col("component").alias("main"))
    left = known.join(main, "bucket").filter("component <> main").select("bucket", F.col("node").alias("a"), F.col("component").alias("c_a"))
    right = known.select("bucket", F.col("node").alias("b"), F.col("component").alias("c_b"))
    pairs = (stored(left.join(side("a"), "a")).join(stored(right.join(side("b"), "b")), "bucket").filter(F.col("c_a") != F.col("c_b")).filter(may_link()))
    links = stored(links.union(confirmed(pairs)))

    found = connected_components(links).withColumnRenamed("node", "of")
    grouped = classes.join(found, F.col("node") == F.col("of"), "left").select("set_key", "least", F.coalesce("component", "node").alias("component"))
    grouped = stored(grouped)
    names = stored(grouped.groupBy("component").agg(F.min("least").alias("name")))
    named = stored(grouped.join(names, "component").select("set_key", "name"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.nullif("name", F.lit(-(1 << 63)).cast("long")))
    return (every.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(named, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
