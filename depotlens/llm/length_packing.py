"""Documents packed into as few fixed-length token sequences as possible, by minimum bin slack.

Only lengths matter to a packing, and there are no more of them than a sequence has tokens.  So the packing is planned on how many
pieces have each length, whatever the corpus: for one sequence after the other, a subset-sum search over the lengths that are left
finds the fullest combination, which is then used as often as it lasts.  Spark numbers the pieces of each length, and each finds its
place in the plan by its number."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.arrow_text import id_and_text, ragged, slices_by_bytes, stored, tidied, utf8
from depotlens.llm.word_tokens import word_tokens

TEXT_BYTES = 1 << 23
_PIECES = "task int, nth long, doc_id long, piece int, start long, length long, ids_crc32 long"


def fullest(lengths: list[int], left: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination that fills one sequence best: length -> how many of it.

    lengths: those that are left, longest first.  The longest has to go somewhere, so it is always used.  Bit t of `sums` tells
    whether t tokens can be filled; among equally full combinations, longer pieces win, as short ones are easier to place later."""
    longest, room = lengths[0], capacity - lengths[0]
    sums, mask, steps = 1, (1 << room + 1) - 1, []
    for length in lengths if room else ():
        spare = min(left[length] - (length == longest), room // length)
        times = 1
        while spare > 0 and not sums >> room:
            times = min(times, spare)
            steps.append((length, times, sums))
            sums |= sums << length * times & mask
            spare -= times
            times *= 2
        if sums >> room:
            break
    used, filled = {longest: 1}, sums.bit_length() - 1
    for length, times, before in reversed(steps):
        if not before >> filled & 1:
            used[length] = used.get(length, 0) + times
            filled -= length * times
    return used


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first piece, pieces a sequence, first sequence, offset of the first).

    Sequences are numbered from 0.  Pieces of one length are numbered from 0, and each row holds until the next of its length."""
    left, rows, sequences = dict(counts), [], 0
    given = dict.fromkeys(left, 0)
    lengths = sorted(left, reverse=True)
    while lengths:
        used = fullest(lengths, left, capacity)
        times = min(left[length] // n for length, n in used.items())
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((length, given[length], n, sequences, offset))
            offset += length * n
            given[length] += n * times
            left[length] -= n * times
        sequences += times
        lengths = [length for length in lengths if left[length]]
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool) -> DataFrame:
    """Every document's ids and `end_id`, cut only where they fill whole sequences.  nth numbers pieces of a length within a task."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    @tidied
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for a, b in slices_by_bytes(utf8(batch.column(1))[1], TEXT_BYTES):
                ids, sizes = word_tokens(definition.value).encode(batch.column(1)[a:b])
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4"), sizes + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(b - a), pieces)
                piece = ragged(np.zeros(b - a, np.int64), pieces)
                length = np.minimum(capacity, sizes[doc] - piece * capacity)
                order = np.argsort(length, kind="stable")
                head = np.flatnonzero(np.diff(length[order], prepend=0))
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(order)) - np.repeat(head, np.diff(np.append(head, len(order))))
                nth += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                ends = np.cumsum(length)
                raw = memoryview(ids).cast("B")
                columns = [pa.array(np.full(len(length), task, np.int32)), pa.array(nth), batch.column(0)[a:b].take(pa.array(doc)),
                           pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(length),
                           pa.array([zlib.crc32(raw[4 * x:4 * y]) for x, y in zip(ends - length, ends)], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _PIECES.split(", ")] + ["ids"] * with_ids)

    return docs.mapInArrow(cut, _PIECES + ", ids array<long>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start (the document's ids before it), length, ids_crc32, sequence_id, offset.

    Every document gets `end_id` after its last id.  Only documents longer than `capacity` are cut, into full pieces and a rest.
    No sequence has gaps.  ids_crc32 covers a piece's ids as little-endian unsigned 32-bit integers; `with_ids` adds the ids.

    A null or empty text is only its end id.  Repeated rows and null ids are packed like any other.  An empty table gives an empty
    result."""
    pieces = stored(token_pieces(id_and_text(docs, id_col, text_col), tokenizer_path, end_id, capacity, with_ids))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    plan = docs.sparkSession.sparkContext.broadcast(packing_plan(counts, capacity))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, each, sequences, offsets = plan.value.T
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "number"))
            # Numbers stay far below 2^48, so length and number sort as one.
            row = np.searchsorted((lengths << 48) + firsts, (length << 48) + number, side="right") - 1
            turn, within = np.divmod(number - firsts[row], each[row])
            yield pa.RecordBatch.from_arrays([*[batch.column(batch.schema.get_field_index(c)) for c in names],
                                              pa.array(sequences[row] + turn), pa.array(offsets[row] + within * length)], [*names, "sequence_id", "offset"])

    kinds = dict(c.split(" ", 1) for c in (_PIECES + ", ids array<long>").split(", "))
    return (pieces.join(first, ["length", "task"]).withColumn("number", F.col("first") + F.col("nth")).select(*names, "number")
            .mapInArrow(place, ", ".join(f"{c} {kinds[c]}" for c in names) + ", sequence_id long, offset long"))


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves, from pieces with ids: sequence_id, ids.  Each has at most the packing's capacity."""
    own = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(own, lambda piece: piece["ids"])).alias("ids"))
