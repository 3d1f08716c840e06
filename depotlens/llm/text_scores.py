"""How well a corpus predicts each of its documents: a context-tree byte model beside a plain word model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.arrow_text import (NOT_SPACE, from_planes, id_and_text, long_column, lower_ascii, planes, slices_by_bytes, spread,
                                      squeezed, stored, utf8, word_hashes, words)
from depotlens.llm.context_tree import Counts, Nodes, deepest_counts, gram_scores, mixed_nodes, parent_counts, with_ends
from depotlens.llm.language_id import id_remainder

BLOCK_BYTES = 1 << 24
COUNTED_BYTES = 1 << 22
BLOCKS_PER_BUCKET = 4
DEPTH = 5
NEAR = 3
LEAST_SEEN = 2  # contexts seen less often are pooled below their parent
PART_GRAMS = 1 << 18
BUCKET_GRAMS = 1 << 20
LEAST_PARTS = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
PACKED_TEXT = pa.Codec("zstd", 7)  # texts are kept and moved once more, so a tighter level pays
_DEALT = "bucket long, block long, n long, grams binary, scores binary"


def _marks(texts: pa.Array) -> list[int]:
    """A hash of each text: with the id, it tells rows apart that repeat an id."""
    return [xxhash.xxh3_64_intdigest(t) >> 1 for t in texts.cast(pa.binary()).to_pylist()]


def _grams(raw: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and end of the texts with the DEPTH bytes before it, as one number; and where each text's begin."""
    padded, starts = with_ends(lower_ascii(raw), rows, DEPTH)
    grams = np.zeros(len(padded) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        grams <<= 8
        grams |= padded[k:k + len(grams)]
    sizes = np.diff(rows) + 1
    inside = np.zeros(len(grams) + 1, np.int8)
    inside[starts - DEPTH] += 1
    inside[starts - DEPTH + sizes] -= 1
    return grams[np.cumsum(inside[:-1], dtype=np.int8) > 0], np.cumsum(sizes) - sizes


def _packed_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks, each with its distinct grams and how often the texts to learn from have them."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, learn = long_column(batch, "doc_id"), batch.column(2).to_numpy(zero_copy_only=False)
        for a, b in slices_by_bytes(utf8(batch.column(1))[1], BLOCK_BYTES):
            texts = batch.column(1)[a:b]
            raw, rows = utf8(texts)
            parts = []
            for x, y in slices_by_bytes(rows, COUNTED_BYTES):
                every, _ = _grams(raw[rows[x]:rows[y]], rows[x:y + 1] - rows[x])
                # The lowest bit tells whether the text is one to learn from.
                every <<= 1
                every |= np.repeat(learn[a + x:a + y], np.diff(rows[x:y + 1]) + 1)
                every.sort()
                head = np.flatnonzero(np.diff(every, prepend=-1))
                parts.append((every[head] >> 1, np.diff(np.append(head, len(every))) * (every[head] & 1)))
            found, seen = (np.concatenate(c) for c in zip(*parts))
            grams, place = np.unique(found, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "block": [block], "docs": [ids[a:b].tobytes()], "marks": [np.array(_marks(texts), np.int64).tobytes()],
                "before": [rows.astype("<i8").tobytes()], "text": [PACKED_TEXT.compress(raw, asbytes=True)],
                "n": [len(grams)], "grams": [squeezed(grams)], "seen": [squeezed(np.bincount(place, seen, len(grams)))]})
            block += 1


def gram_counts(blocks: DataFrame) -> DataFrame:
    """All distinct grams and how often the texts to learn from have them: gram, n."""
    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, grams, seen in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays([pa.array(spread(c, n)[0]) for c in (grams, seen)], ["gram", "n"])

    return blocks.select("n", "grams", "seen").mapInArrow(listed, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _dealt(block: int, grams: np.ndarray, buckets: int, scores: np.ndarray | None = None) -> pa.RecordBatch:
    """Grams by bucket, in the order that _bucket_order gives."""
    order, bucket = _bucket_order(grams, buckets)
    head = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    split = lambda c: np.split(c[order], head[1:]) if len(head) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[order[head]], pa.int64()), pa.array(np.full(len(head), block), pa.int64()), pa.array(np.diff(np.append(head, len(order))), pa.int64()),
         pa.array(map(squeezed, split(grams)), pa.binary()),
         pa.nulls(len(head), pa.binary()) if scores is None else pa.array(map(planes, split(scores)), pa.binary())],
        ["bucket", "block", "n", "grams", "scores"])


def _bucket_order(grams: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    bucket = ((grams.astype(np.uint64) * MIX >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), bucket


def tree_table(grams: DataFrame, buckets: int, least: int = LEAST_SEEN) -> DataFrame:
    """log10 probability of every gram's last byte, given those before it: bucket, block (-1), grams, scores.

    The tree is cut at contexts of NEAR bytes.  What hangs below one lies in one part of the table of grams.  Only the levels
    above are gathered: their size is set by how many runs of NEAR - 1 bytes there are, not by the corpus."""
    parts = 1 + grams.count() // PART_GRAMS
    near = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * NEAR) - 1).cast("long"))
    dealt = grams.withColumn("part", F.pmod(F.xxhash64(near), F.lit(max(parts, LEAST_PARTS)))).groupBy("part")
    names = ["key", "zeros", "ones", "rare_zeros", "rare_ones", "below"]

    def far_levels(table: pa.Table) -> list[Counts]:
        """Counts at depth DEPTH, DEPTH - 1, ..., NEAR."""
        levels = [deepest_counts(table["gram"].to_numpy(), table["n"].to_numpy())]
        for depth in range(DEPTH, NEAR, -1):
            levels.append(parent_counts(levels[-1], depth, depth == DEPTH, least))
        return levels

    def climb(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(names, parent_counts(far_levels(table)[-1], NEAR, NEAR == DEPTH, least))))

    top = (dealt.applyInArrow(climb, "key long, " + ", ".join(f"{c} double" for c in names[1:]))
           .groupBy("key").agg(*[F.sum(c).alias(c) for c in names[1:]]).orderBy("key").toArrow())
    levels = [Counts(*(top[c].to_numpy() for c in names))]
    for depth in range(NEAR - 1, 0, -1):
        levels.append(parent_counts(levels[-1], depth, False, least))
    nodes: list[Nodes] = []
    for depth, level in enumerate(reversed(levels)):
        nodes.append(mixed_nodes(level, depth, False, least, nodes[-1] if nodes else None))
    shared = grams.sparkSession.sparkContext.broadcast([tuple(n) for n in nodes])

    def descend(table: pa.Table) -> pa.Table:
        nodes = [Nodes(*n) for n in shared.value]
        for depth, level in enumerate(reversed(far_levels(table)), NEAR):
            nodes.append(mixed_nodes(level, depth, depth == DEPTH, least, nodes[-1]))
        found = np.sort(table["gram"].to_numpy())
        return pa.Table.from_batches([_dealt(-1, found, buckets, gram_scores(found, nodes).astype(np.float32))])

    return dealt.applyInArrow(descend, _DEALT)


def byte_scores(rows: DataFrame) -> DataFrame:
    """log10 probability of each whole text and its end: doc_id, mark, score, n_bytes.

    Texts are kept as blocks.  Each block's distinct grams meet the table of the tree, and the answers come back to it."""
    blocks = stored(rows.select("doc_id", "text", "learn").mapInArrow(
        _packed_blocks, "block long, docs binary, marks binary, before binary, text binary, n long, grams binary, seen binary"))
    buckets = LEAST_PARTS + (blocks.agg(F.sum("n")).first()[0] or 0) // BUCKET_GRAMS
    tree = stored(tree_table(stored(gram_counts(blocks)), buckets))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, n, grams in zip(*(c.to_pylist() for c in batch.columns)):
                yield _dealt(block, spread(grams, n)[0], buckets)

    def answer(table: pa.Table) -> pa.Table:
        known = table.filter(pc.equal(table["block"], -1))
        grams = np.concatenate([np.zeros(0, np.int64), *(spread(g, n)[0] for g, n in zip(known["grams"].to_pylist(), known["n"].to_pylist()))])
        found = [from_planes(s, np.float32, n) for s, n in zip(known["scores"].to_pylist(), known["n"].to_pylist())]
        scores = np.concatenate([np.zeros(0, np.float32), *found])
        order = np.argsort(grams)
        grams, scores = grams[order], scores[order]
        asked = table.filter(pc.not_equal(table["block"], -1))
        return pa.table({"block": asked["block"], "bucket": asked["bucket"], "n": asked["n"], "scores": pa.array(
            [planes(scores[np.searchsorted(grams, spread(g, n)[0])]) for g, n in zip(asked["grams"].to_pylist(), asked["n"].to_pylist())],
            pa.binary())})

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                known, rows = spread(r["grams"], r["n"])[0], np.frombuffer(r["before"], "<i8")
                scores = np.empty(len(known))
                scores[_bucket_order(known, buckets)[0]] = np.concatenate(
                    [from_planes(s["scores"], np.float32, s["n"]) for s in sorted(r["answers"], key=lambda s: s["bucket"])])
                raw = np.frombuffer(pa.decompress(r["text"], int(rows[-1]), "zstd", asbytes=True), np.uint8)
                sums = []
                for a, b in slices_by_bytes(rows, COUNTED_BYTES):
                    grams, first = _grams(raw[rows[a]:rows[b]], rows[a:b + 1] - rows[a])
                    sums.append(np.add.reduceat(scores[np.searchsorted(known, grams)], first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(r["docs"], np.int64)), pa.array(np.frombuffer(r["marks"], np.int64)),
                     pa.array(np.concatenate(sums)), pa.array(np.diff(rows))], ["doc_id", "mark", "score", "n_bytes"])

    answers = stored(blocks.select("block", "n", "grams").mapInArrow(ask, _DEALT).unionByName(tree).groupBy("bucket")
                     .applyInArrow(answer, "block long, bucket long, n long, scores binary"))
    own = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "n", "scores")).alias("answers"))
    return (blocks.drop("seen").join(own, "block").select("docs", "marks", "before", "text", "n", "grams", "answers")
            .mapInArrow(score, "doc_id long, mark long, score double, n_bytes long"))


def word_scores(rows: DataFrame) -> DataFrame:
    """Word-model figures of each text: doc_id, mark, n_tokens, n_known, train_tokens, base_score.

    Documents are kept as blocks of word numbers, each with its own vocabulary.  Only vocabularies are shuffled: one entry
    per word and block, however often the word occurs."""
    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, learn = long_column(batch, "doc_id"), batch.column(2).to_numpy(zero_copy_only=False)
            for a, b in slices_by_bytes(utf8(batch.column(1))[1], BLOCK_BYTES):
                texts = batch.column(1)[a:b]
                found, before = words(texts, NOT_SPACE)
                terms = word_hashes(found)
                order = np.argsort(terms)
                rank = np.empty(len(order), np.uint32)
                rank[order] = np.arange(len(order), dtype=np.uint32)
                numbers = rank[found.indices.to_numpy()] if len(order) else np.zeros(0, np.uint32)
                seen = np.bincount(numbers, weights=np.repeat(learn[a:b], np.diff(before)), minlength=len(order)).astype(np.uint32)
                yield pa.RecordBatch.from_pydict({
                    "block": [block], "docs": [ids[a:b].tobytes()], "marks": [np.array(_marks(texts), np.int64).tobytes()],
                    "before": [before.astype("<i8").tobytes()], "numbers": [planes(numbers)], "terms": [terms[order].tobytes()],
                    "seen": [seen.tobytes()], "learned_docs": [int(learn[a:b].sum())]})
                block += 1

    blocks = stored(rows.select("doc_id", "text", "learn").mapInArrow(
        number, "block long, docs binary, marks binary, before binary, numbers binary, terms binary, seen binary, learned_docs long"))
    n_blocks, learned_docs = blocks.agg(F.count("*"), F.coalesce(F.sum("learned_docs"), F.lit(0))).first()
    # As many buckets as keep one bucket's share of all vocabularies the size of a few blocks.
    bits = max(4, int(np.ceil(np.log2(max(1, n_blocks / BLOCKS_PER_BUCKET)))))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, terms, seen in zip(*(c.to_pylist() for c in batch.columns)):
                terms, seen = np.frombuffer(terms, np.uint64), np.frombuffer(seen, np.uint32)
                bucket = (terms >> np.uint64(64 - bits)).astype(np.int64)
                heads = np.flatnonzero(np.diff(bucket, prepend=-1))
                if len(heads):
                    yield pa.RecordBatch.from_pydict({
                        "bucket": bucket[heads], "block": np.full(len(heads), block),
                        "terms": [t.tobytes() for t in np.split(terms, heads[1:])], "seen": [s.tobytes() for s in np.split(seen, heads[1:])]})

    def total(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(t, np.uint64) for t in table["terms"].to_pylist()]
        seen = np.concatenate([np.frombuffer(s, np.uint32) for s in table["seen"].to_pylist()])
        distinct, place = np.unique(np.concatenate(parts), return_inverse=True)
        sums = np.bincount(place, weights=seen, minlength=len(distinct)).astype(np.int64)
        known = np.zeros(len(parts), np.int64)
        known[0] = np.count_nonzero(sums)
        each = np.split(sums[place], np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"bucket": table["bucket"], "block": table["block"], "totals": pa.array([e.tobytes() for e in each], pa.binary()),
                         "known": known, "tokens": np.where(np.arange(len(parts)) == 0, sums.sum(), 0)})

    totals = stored(blocks.select("block", "terms", "seen").mapInArrow(deal, "bucket long, block long, terms binary, seen binary")
                    .groupBy("bucket").applyInArrow(total, "bucket long, block long, totals binary, known long, tokens long"))
    known, tokens = totals.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    # The end of a text is one more token, which every document has once.
    vocabulary, train_tokens = known + (learned_docs > 0), tokens + learned_docs

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = lambda n: np.log10((n + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))
        for batch in batches:
            for r in batch.to_pylist():
                own = [np.frombuffer(t["totals"], np.int64) for t in sorted(r["totals"] or [], key=lambda t: t["bucket"])]
                before = np.frombuffer(r["before"], "<i8")
                counts = np.concatenate([*own, np.zeros(0, np.int64)])[from_planes(r["numbers"], np.uint32, int(before[-1]))]
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[before])
                docs = len(before) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(r["docs"], np.int64)), pa.array(np.frombuffer(r["marks"], np.int64)), pa.array(np.diff(before) + 1),
                     pa.array(sums(counts > 0) + int(learned_docs > 0)), pa.array(np.full(docs, train_tokens, np.int64)),
                     pa.array(sums(chance(counts)) + chance(learned_docs))],
                    ["doc_id", "mark", "n_tokens", "n_known", "train_tokens", "base_score"])

    own = totals.groupBy("block").agg(F.collect_list(F.struct("bucket", "totals")).alias("totals"))
    return (blocks.select("block", "docs", "marks", "before", "numbers").join(own, "block", "left").drop("block")
            .mapInArrow(score, "doc_id long, mark long, n_tokens long, n_known long, train_tokens long, base_score double"))


def score_texts(docs: DataFrame, held_out_remainder: int = 1, divisor: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    Both models learn from the documents that are not held out, with A-Z lower-cased, and score every whole text with its
    end.  base_score sums the words' log10 shares; score is the context-tree model's log10 probability, and bits_per_byte
    the same as a code length.  Contexts have up to DEPTH bytes; those seen less than LEAST_SEEN times count with their parent's others.

    A null or empty text is only an end.  Null ids are never held out.  Repeated rows get equal answers.  Without documents
    to learn from, every byte is equally likely."""
    rows = id_and_text(docs, id_col, text_col)
    rows = rows.withColumn("learn", id_remainder("doc_id", divisor) != held_out_remainder)
    tree = byte_scores(rows).dropDuplicates(["doc_id", "mark"])
    no_id = F.lit(-(1 << 63)).cast("long")
    return (word_scores(rows).join(tree, ["doc_id", "mark"]).withColumn("doc_id", F.nullif("doc_id", no_id))
            .select("doc_id", (id_remainder("doc_id", divisor) == held_out_remainder).alias("held_out"), "n_tokens", "n_known",
                    "train_tokens", "base_score", "score",
                    (-F.col("score") * float(np.log2(10)) / F.greatest(F.lit(1), "n_bytes")).alias("bits_per_byte")))
