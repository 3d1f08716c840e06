"""Benchmark passages in training documents, found through a distributed positional inverted index.

The index has one row per block of documents: the distinct terms, and for each term the positions where it stands.  A phrase
is looked up from its rarest term: that term's positions, shifted to the phrase's start, are intersected with the shifted
positions of the next rarest term, and so on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.arrow_text import (LETTER_OR_DIGIT, id_and_text, long_column, ragged, slices_by_bytes, stored, tidied, utf8,
                                      word_hashes, words)

BLOCK_BYTES = 1 << 23
QUERY_ITEMS = 4096
MOST_CANDIDATES = 1 << 22


@tidied
def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One index row per block.  Positions count the block's words; within a term only their steps are stored."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, rows = long_column(batch, "doc_id"), utf8(batch.column(1))[1]
        for a, b in slices_by_bytes(rows, BLOCK_BYTES):
            found, before = words(batch.column(1)[a:b], LETTER_OR_DIGIT)
            terms = word_hashes(found)
            order = np.argsort(terms)
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order), dtype=np.uint32)
            of_word = rank[found.indices.to_numpy()] if len(order) else np.zeros(0, np.uint32)
            places = np.argsort(of_word, kind="stable").astype(np.int64)
            counts = np.bincount(of_word, minlength=len(order))
            heads = np.cumsum(counts) - counts
            steps = np.diff(places, prepend=0)
            steps[heads] = places[heads] if len(places) else 0
            yield pa.RecordBatch.from_pydict({
                "block": [block], "docs": [ids[a:b].tobytes()], "before": [before.astype("<i8").tobytes()],
                "terms": [terms[order].tobytes()], "counts": [counts.astype("<u4").tobytes()], "steps": [steps.astype("<u4").tobytes()]})
            block += 1


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings of every word of every document."""
    return stored(id_and_text(docs, id_col, text_col).mapInArrow(
        _index, "block long, docs binary, before binary, terms binary, counts binary, steps binary"))


def _phrases(items: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of `length` terms as rows, and their item's number; a shorter item is one run, filled up with 0."""
    runs, owner = [], []
    for k, terms in enumerate(items):
        if len(terms):
            run = np.lib.stride_tricks.sliding_window_view(terms, length) if len(terms) >= length else np.pad(terms, (0, length - len(terms)))[None]
            runs.append(run)
            owner.append(np.full(len(run), k))
    return (np.concatenate(runs), np.concatenate(owner)) if runs else (np.zeros((0, length), np.uint64), np.zeros(0, np.int64))


def find_phrases(terms: np.ndarray, counts: np.ndarray, places: np.ndarray, phrases: np.ndarray, sizes: np.ndarray,
                 slack: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of phrase number and start position.  With `slack`, each term may stand that many words from its place."""
    if not len(terms) or not len(phrases):
        return
    heads = np.cumsum(counts) - counts
    rank = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    real = np.arange(phrases.shape[1]) < sizes[:, None]
    often = np.where(real, counts[rank], np.iinfo(np.int64).max)
    known = np.flatnonzero(((terms[rank] == phrases) | ~real).all(axis=1))
    order = np.argsort(often[known], axis=1, kind="stable")
    sorted_places = (np.repeat(np.arange(len(terms)), counts) << 32) + places
    totals = np.concatenate([[0], np.cumsum(often[known, order[:, 0]])]) if len(known) else np.zeros(1, np.int64)
    for a, b in slices_by_bytes(totals, MOST_CANDIDATES):
        which, by = known[a:b], order[a:b]
        first = by[:, 0]
        at = rank[which, first]
        row = np.repeat(np.arange(b - a), counts[at])
        start = places[ragged(heads[at], counts[at])] - first[row]
        for k in range(1, phrases.shape[1]):
            column = by[row, k]
            low = (rank[which[row], column] << 32) + np.maximum(start + column - slack, 0)
            next_place = np.searchsorted(sorted_places, low)
            held = next_place < len(sorted_places)
            held[held] = sorted_places[next_place[held]] <= low[held] + 2 * slack
            held |= column >= sizes[which[row]]
            row, start = row[held], start[held]
        yield which[row], start


def phrase_matches(index: DataFrame, items: DataFrame, length: int = 10, slack: int = 0, id_col: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """Documents that hold a run of `length` words of an item: block, row, the words' positions, the items' ids.

    Items are the query set.  They are packed into rows of at most QUERY_ITEMS, and each such row meets each block once."""
    @tidied
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, QUERY_ITEMS):
                found, before = words(batch.column(1)[a:a + QUERY_ITEMS], LETTER_OR_DIGIT)
                terms = word_hashes(found)[found.indices.to_numpy()] if len(found) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_pydict({"items": [batch.column(0)[a:a + QUERY_ITEMS].to_pylist()],
                                                  "item_before": [before.astype("<i8").tobytes()], "item_terms": [terms.tobytes()]})

    @tidied
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                read = lambda name, kind: np.frombuffer(r[name], kind)
                counts, before = read("counts", "<u4").astype(np.int64), read("before", "<i8")
                heads = np.cumsum(counts) - counts
                total = np.cumsum(read("steps", "<u4").astype(np.int64))
                places = total - np.repeat(total[heads] - read("steps", "<u4")[heads], counts) if len(total) else total
                item_at = read("item_before", "<i8")
                phrases, owner = _phrases([read("item_terms", np.uint64)[a:b] for a, b in zip(item_at, item_at[1:])], length)
                sizes = np.minimum(np.diff(item_at)[owner], length)
                edge, pairs = np.zeros(before[-1] + 1, np.int64), []
                for which, start in find_phrases(read("terms", np.uint64), counts, places, phrases, sizes, slack):
                    doc = np.searchsorted(before, start, side="right") - 1
                    inside = (start >= 0) & (start + sizes[which] <= before[doc + 1])
                    which, start, doc = which[inside], start[inside], doc[inside]
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + sizes[which], -1)
                    pairs.append(np.unique(np.stack([doc, owner[which]], axis=1), axis=0))
                pairs = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
                if not len(pairs):
                    continue
                hit = np.flatnonzero(np.cumsum(edge) > 0)
                docs, first = np.unique(pairs[:, 0], return_index=True)
                groups = np.split(pairs[:, 1], first[1:])
                yield pa.RecordBatch.from_pydict({
                    "block": [r["block"]] * len(docs), "row": docs.tolist(),
                    "words": [(hit[slice(*np.searchsorted(hit, before[d:d + 2]))] - before[d]).tolist() for d in docs],
                    "items": [[r["items"][k] for k in g] for g in groups]},
                    pa.schema([("block", pa.int64()), ("row", pa.int64()), ("words", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]))

    queries = (items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item_id"),
                            F.coalesce(F.col(text_col), F.lit("")).alias("text"))
               .mapInArrow(pack, "items array<string>, item_before binary, item_terms binary"))
    return index.crossJoin(queries).mapInArrow(search, "block long, row long, words array<long>, items array<string>")


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    Words are runs of letters and digits, with A-Z lower-cased.  A document's word is hit when it lies in a run of `length`
    words of an item; an item of fewer words counts as one run.  items_sha256 covers the ids of the items found, sorted as
    text and joined by commas.

    A null or empty text has no words and no hits, and an item without words is never found.  A null item id counts as an
    empty one.  Repeated documents are searched one by one; repeated item ids count once.  With an empty item table no
    document is hit."""
    index = positional_index(docs, id_col, text_col)

    @tidied
    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, before in zip(*(c.to_pylist() for c in batch.columns)):
                ids, sizes = np.frombuffer(ids, np.int64), np.diff(np.frombuffer(before, "<i8"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), block)), pa.array(np.arange(len(ids))),
                     pa.array(ids, mask=ids == np.iinfo(np.int64).min), pa.array(sizes)], ["block", "row", "doc_id", "n_words"])

    found = (phrase_matches(index, items, length).groupBy("block", "row")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("words")))).cast("long").alias("n_hit"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    every = index.select("block", "docs", "before").mapInArrow(listed, "block long, row long, doc_id long, n_words long")
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return (every.join(found, ["block", "row"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))
