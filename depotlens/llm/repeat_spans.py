"""Passages that repeat across documents, removed from all but the first document.

A byte goes when a string of `length` bytes covers it that also starts in a document with a smaller id.  Every such string has
one anchor, the ANCHOR bytes of smallest hash inside it, and neighbouring strings mostly share theirs.  So texts are cut into
overlapping fragments, one per anchor, and equal strings meet wherever fragments of one anchor do.  There, string starts that may
repeat are put in suffix order, and the nearest smaller documents before and after each give its longest previous factor, counted
up to `length`: a string goes if that factor covers it.  Nothing needs to be compared across anchors.  An anchor that very many
different fragments share is not used: their strings meet one by one, by a hash of all their bytes, so that no common phrase
gathers its documents in one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.arrow_text import CODEC, id_and_text, long_column, ragged, slices_by_bytes, spread, squeezed, stored, utf8

ANCHOR = 16
BLOCK_BYTES = 1 << 20
BUCKET_BYTES = 1 << 22
SAMPLE_BYTES = 1 << 25
HOT_FRAGMENTS = 1 << 17
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)
STEP = 0x5851F42D4C957F2D
STEP_BACK = pow(STEP, -1, 1 << 64)
_FRAGMENTS = "bucket long, block long, fragments long, places long, facts binary, text binary, rows binary, spans binary"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def fragments(raw: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and anchor hash of every fragment.  Each string of `length` bytes inside a text lies in exactly one."""
    span = length - ANCHOR + 1
    n = len(raw) - length + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint32),)
    pairs = raw[:-1].astype(np.uint16) | raw[1:].astype(np.uint16) << 8
    fours = pairs[:-2].astype(np.uint32) | pairs[2:].astype(np.uint32) << 16
    eights = fours[:-4].astype(np.uint64) | fours[4:].astype(np.uint64) << np.uint64(32)
    best = eights[:-8] * MIX
    best ^= best >> np.uint64(29)
    best += eights[8:]
    best *= MIX_2
    best &= np.uint64(0xFFFFFFFF00000000)
    best |= np.arange(len(best), dtype=np.uint64)
    width = 1
    while width < span:
        more = min(width, span - width)
        best = np.minimum(best[:-more], best[more:])
        width += more
    inside = np.ones(n, bool)
    for k in range(1, length):  # strings that would run into the next text
        late = rows[1:-1] - k
        inside[late[(late >= 0) & (late < n)]] = False
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (best[1:n] != best[:n - 1])
    starts = np.flatnonzero(new)
    strings = np.diff(np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside)))
    return starts, strings + length - 1, (best[starts] >> np.uint64(32)).astype(np.uint32)


def windows(rows: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where parts of about BLOCK_BYTES begin, and the text borders inside each.  A very long text makes several parts, which
    overlap so that every string of `length` bytes lies in exactly one."""
    for a, b in slices_by_bytes(rows, BLOCK_BYTES):
        low, high = rows[a], rows[b]
        if high - low <= 2 * BLOCK_BYTES:
            yield low, rows[a:b + 1] - low
        else:
            for start in range(low, high - length + 1, BLOCK_BYTES):
                yield start, np.array([0, min(BLOCK_BYTES + length - 1, high - start)])


def _packed(*columns: np.ndarray) -> bytes:
    return np.stack([c.astype(np.int64) for c in columns]).tobytes()


def _fragment_hashes(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray, letters: np.ndarray, forth: np.ndarray, back: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each fragment, the same wherever it stands."""
    sums = letters[raw]
    sums *= forth[:len(raw)]
    np.cumsum(sums, out=sums)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return (sums[starts + sizes - 1] - before) * back[starts]


def hot_anchors(docs: DataFrame, length: int, total: int) -> np.ndarray:
    """Anchors with more than about HOT_FRAGMENTS different fragments, judged by a sample.  They decide only where strings meet."""
    share = min(1.0, SAMPLE_BYTES / max(1, total))

    def anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
        for batch in batches:
            text, rows = utf8(batch.column(0))
            for start, inner in windows(rows, length):
                raw = text[start:start + inner[-1]]
                starts, sizes, anchors = fragments(raw, inner, length)
                same = _fragment_hashes(raw, starts, sizes, letters, _powers(STEP, len(raw)), _powers(STEP_BACK, len(raw)))
                yield pa.RecordBatch.from_arrays([pa.array(anchors.astype(np.int64)), pa.array(same.view(np.int64))], ["anchor", "same"])

    sample = docs.select("text") if share == 1 else docs.select("text").sample(share, seed=1)
    found = (sample.mapInArrow(anchored, "anchor long, same long").distinct().groupBy("anchor").count()
             .filter(F.col("count") > max(8.0, HOT_FRAGMENTS * share)).select("anchor").collect())
    return np.array(sorted(r["anchor"] for r in found), np.uint32)


def _cut(batches: Iterable[pa.RecordBatch], length: int, buckets: int, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per batch and bucket with the fragments to compare, and one with the batch's own documents and findings.

    Of equal fragments in a batch, only those of the first document are sent: the others have found their earlier match."""
    letters = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
    forth, back = _powers(STEP, BLOCK_BYTES), _powers(STEP_BACK, BLOCK_BYTES)
    block = TaskContext.get().partitionId() << 32
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _FRAGMENTS.split(", "))])
    for batch in batches:
        ids, marks = long_column(batch, "doc_id"), long_column(batch, "mark")
        text, rows = utf8(batch.column(1))
        cuts = []
        for start, inner in windows(rows, length):
            raw = text[start:start + inner[-1]]
            if len(raw) > len(forth):
                forth, back = _powers(STEP, len(raw)), _powers(STEP_BACK, len(raw))
            starts, sizes, anchors = fragments(raw, inner, length)
            common = np.isin(anchors, hot)
            if common.any():
                alone = ragged(starts[common], sizes[common] - length + 1)
                whole = np.full(len(alone), length)
                own = (_fragment_hashes(raw, alone, whole, letters, forth, back) * MIX >> np.uint64(32)).astype(np.uint32)
                starts, sizes, anchors = (np.concatenate([c[~common], more]) for c, more in ((starts, alone), (sizes, whole), (anchors, own)))
            cuts.append((starts + start, sizes, anchors, _fragment_hashes(raw, starts, sizes, letters, forth, back)))
        if not cuts:
            continue
        starts, sizes, anchors, same = (np.concatenate(c) for c in zip(*cuts))
        row = np.searchsorted(rows, starts, side="right") - 1
        owner = ids[row]
        order = np.argsort(owner, kind="stable") if (np.diff(ids) < 0).any() else np.arange(len(owner))
        order = order[np.argsort(same[order], kind="stable")]
        head = np.flatnonzero(np.diff(same[order], prepend=~same[order[:1]]) != 0)
        uses = np.diff(np.append(head, len(order)))
        later = owner[order] > np.repeat(owner[order[head]], uses)
        done = order[later]
        inside = starts - rows[row]
        spans = _packed(row[done], inside[done], inside[done] + sizes[done])
        first, uses = order[head], np.add.reduceat(~later, head) if len(head) else uses
        order = order[~later]
        bucket = (anchors[first].astype(np.uint64) * MIX >> np.uint64(32)).astype(np.int64) % buckets
        deal = np.lexsort((starts[first], bucket))
        use_at = np.cumsum(uses) - uses
        empty = dict.fromkeys(schema.names)
        yield pa.RecordBatch.from_pylist([empty | {"bucket": -1 - block % buckets, "block": block, "rows": _packed(ids, marks), "spans": spans}], schema)
        for part in np.split(deal, np.flatnonzero(np.diff(bucket[deal])) + 1):
            if len(part):
                at, every = first[part], order[ragged(use_at[part], uses[part])]
                yield pa.RecordBatch.from_pylist([empty | {
                    "bucket": bucket[part[0]], "block": block, "fragments": len(at), "places": len(every),
                    "facts": squeezed(owner[at], anchors[at] >> np.uint32(8), sizes[at], uses[part], row[every], inside[every]),
                    "text": CODEC.compress(text[ragged(starts[at], sizes[at])], asbytes=True)}], schema)
        block += 1


def previous_factors(shared: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each place in suffix order, how many bytes its text shares with that of a smaller owner.

    shared[i] is what places i - 1 and i have in common.  The nearest smaller owner before a place and the nearest one after it are
    its best matches, for what two places share only shrinks with each place between them."""
    best = np.zeros(len(owner), shared.dtype)
    for common, rank in ((shared, owner), (np.append(shared[1:], shared[:1])[::-1], owner[::-1])):
        common, near = common.copy(), np.arange(len(rank)) - 1
        common[:1] = 0
        seek = np.flatnonzero((common > 0) & (rank[near] >= rank))
        while len(seek):  # step over places that are no smaller, together with all that those stepped over
            over = near[seek]
            common[seek], near[seek] = np.minimum(common[seek], common[over]), near[over]
            seek = seek[(common[seek] > 0) & (rank[near[seek]] >= rank[seek])]
        best = np.maximum(best, common if rank is owner else common[::-1])
    return best


def earlier_strings(text: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For each start, whether the `length` bytes from there also start at one with a smaller owner.

    Strings whose hash no other owner has can't repeat; only the others are put in suffix order."""
    out = np.zeros(len(starts), bool)
    if not len(starts):
        return out
    eights = np.ndarray(len(text) - 7, np.uint64, np.ascontiguousarray(text), strides=1)
    same = np.zeros(len(starts), np.uint64)
    for k in (*range(0, length - 8, 8), length - 8):
        same ^= eights[starts + k]
        same *= MIX
        same ^= same >> np.uint64(29)
    order = np.argsort(same)
    head = np.flatnonzero(np.diff(same[order], prepend=~same[order[:1]]) != 0)
    mixed = np.minimum.reduceat(owner[order], head) < np.maximum.reduceat(owner[order], head)
    live = order[np.repeat(mixed, np.diff(np.append(head, len(order))))]
    found = text[starts[live, None] + np.arange(length)]
    suffixes = np.argsort(found.view(f"S{length}")[:, 0])
    found, live = found[suffixes], live[suffixes]
    differ = np.ones((len(live), length + 1), bool)
    differ[1:, :length] = found[1:] != found[:-1]
    out[live] = previous_factors(differ.argmax(axis=1), owner[live]) == length
    return out


def _compare(table: pa.Table, length: int) -> pa.Table:
    """All fragments of one bucket: where their strings repeat an earlier document, as one row of spans per block."""
    listed = table.filter(pc.is_valid(table["rows"])).select(["block", "rows", "spans"])
    parts = table.filter(pc.is_null(table["rows"])).to_pylist()
    if not parts:
        return listed
    columns = [spread(p["facts"], *[p["fragments"]] * 4, *[p["places"]] * 2) for p in parts]
    text = np.frombuffer(b"".join(CODEC.decompress(p["text"], int(c[2].sum()), asbytes=True) for p, c in zip(parts, columns)), np.uint8)
    blocks = np.repeat([p["block"] for p in parts], [p["fragments"] for p in parts])
    owners, anchors, sizes, uses, *places = (np.concatenate(c) for c in zip(*columns))
    at, use_at = np.cumsum(sizes) - sizes, np.cumsum(uses) - uses

    def shared(group: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Those of `among` whose group has more than one owner."""
        among = among[np.argsort(group[among], kind="stable")]
        head = np.flatnonzero(np.diff(group[among].astype(np.int64), prepend=-1))
        if not len(head):
            return among
        mixed = np.minimum.reduceat(owners[among], head) < np.maximum.reduceat(owners[among], head)
        return among[np.repeat(mixed, np.diff(np.append(head, len(among))))]

    live = shared(anchors, np.arange(len(sizes)))
    if not len(live):
        return listed
    # Equal fragments: only the first document's can hold strings without an earlier match.
    longest = int(sizes[live].max())
    wide = np.zeros((len(live), -(-longest // 8) * 8), np.uint8)
    wide[np.repeat(np.arange(len(live)), sizes[live]), ragged(np.zeros(len(live), np.int64), sizes[live])] = text[ragged(at[live], sizes[live])]
    keys = wide.view(np.uint64)
    order = np.lexsort((owners[live], *keys.T, sizes[live]))
    new = np.ones(len(order), bool)
    new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1) | (np.diff(sizes[live][order]) != 0)
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(new) - 1
    one = live[order[new]]
    whole = owners[live] > owners[one[kind]]
    several = np.isin(one, shared(anchors, one))
    strings = np.where(several, sizes[one] - length + 1, 0)
    string_at, of_kind = np.cumsum(strings) - strings, np.repeat(np.arange(len(one)), strings)
    hit = earlier_strings(text, ragged(at[one], strings), owners[one][of_kind], length)
    # Runs of neighbouring strings that match make one span.
    begin = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1] & (of_kind[1:] == of_kind[:-1])])) if len(hit) else np.zeros(0, np.int64)
    end = np.flatnonzero(hit & ~np.concatenate([hit[1:] & (of_kind[1:] == of_kind[:-1]), [False]])) if len(hit) else begin
    runs = np.bincount(of_kind[begin], minlength=len(one))
    run_at = np.cumsum(runs) - runs
    part = np.flatnonzero(~whole)
    run = ragged(run_at[kind[part]], runs[kind[part]])
    fragment = np.concatenate([live[whole], live[np.repeat(part, runs[kind[part]])]])
    low = np.concatenate([np.zeros(whole.sum(), np.int64), begin[run] - string_at[of_kind[begin[run]]]])
    high = np.concatenate([sizes[live[whole]], end[run] - string_at[of_kind[end[run]]] + length])
    place = ragged(use_at[fragment], uses[fragment])
    again = np.repeat(np.arange(len(fragment)), uses[fragment])
    found = np.stack([places[0][place], places[1][place] + low[again], places[1][place] + high[again]])
    block = blocks[fragment[again]]
    order = np.argsort(block, kind="stable")
    cuts = np.flatnonzero(np.diff(block[order], prepend=-1)) if len(order) else order
    more = pa.table({"block": pa.array(block[order[cuts]], pa.int64()), "rows": pa.nulls(len(cuts), pa.binary()),
                     "spans": pa.array([f.tobytes() for f in np.split(found[:, order], cuts[1:], axis=1)] if len(cuts) else [], pa.binary())})
    return pa.concat_tables([listed.cast(more.schema), more])


def _merge(table: pa.Table) -> pa.Table:
    """All findings of one block: one row per document with its spans, overlapping and touching ones joined."""
    rows = next(np.frombuffer(r, np.int64).reshape(2, -1) for r in table["rows"].to_pylist() if r is not None)
    row, low, high = np.concatenate([np.frombuffer(s, np.int64).reshape(3, -1) for s in table["spans"].to_pylist()], axis=1)
    order = np.lexsort((low, row))
    row, low, high = row[order], low[order], high[order]
    reach = np.maximum.accumulate((row << 40) + high)
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] << 40) + low[1:] > reach[:-1]
    head = np.flatnonzero(new)
    last = np.append(head[1:], len(row)) - 1
    spans = np.stack([low[head], reach[last[:len(head)]] & ((1 << 40) - 1)], axis=1)
    docs, first = np.unique(row[head], return_index=True)
    return pa.table({"id": rows[0][docs], "mark": rows[1][docs],
                     "spans": pa.array([s.tobytes() for s in np.split(spans, first[1:])] if len(docs) else [], pa.binary())})


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans to remove: id, mark (with the id, it names a text), spans.  docs: doc_id, text, mark."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    hot = hot_anchors(docs, length, total)
    found = (docs.mapInArrow(lambda batches: _cut(batches, length, buckets, hot), _FRAGMENTS).groupBy("bucket")
             .applyInArrow(lambda table: _compare(table, length), "block long, rows binary, spans binary"))
    return stored(stored(found).groupBy("block").applyInArrow(_merge, "id long, mark long, spans binary"))


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, spans (from, to: removed bytes), kept (the other bytes).

    Matches are judged on the input texts and never cross documents, so a string may be removed although the document that
    had it first loses it too.

    A null or empty text, and any text shorter than `length`, stays as it is.  Rows that repeat an id never remove each
    other's text.  A null id counts as the smallest.  Very long texts are compared in overlapping parts, with the same result.  An
    empty table gives an empty result."""
    rows = id_and_text(docs, id_col, text_col).withColumn("mark", F.xxhash64("text"))
    spans = repeated_spans(rows, length).dropDuplicates(["id", "mark"])  # rows that repeat an id and text have equal spans

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices_by_bytes(utf8(batch.column(1))[1], BLOCK_BYTES):
                raw, at = utf8(batch.column(1)[a:b])
                out, removed, cuts = [], [], []
                for low, high, s in zip(at, at[1:], batch.column(2)[a:b].to_pylist()):
                    text = raw[low:high]
                    own = np.frombuffer(s or b"", np.int64).reshape(-1, 2)
                    edges = [0, *own.reshape(-1).tolist(), len(text)]
                    out.append(b"".join(text[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2])))
                    removed.append(len(text) - len(out[-1]))
                    cuts.append([{"from": x, "to": y} for x, y in own.tolist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(np.diff(at)), pa.array(removed, pa.int64()),
                     pa.array(cuts, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))), pa.array(out, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    key = F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long"))
    joined = rows.withColumn("id", key).join(spans, ["id", "mark"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, spans array<struct<from: long, to: long>>, kept binary")
