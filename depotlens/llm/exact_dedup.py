"""Exact deduplication by polynomial fingerprints, confirmed on the texts themselves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.arrow_text import id_and_text, lower_ascii, stored, utf8

PRIMES = (2147483629, 2147483587)
BASE = 1_000_003
CHUNK = 1 << 16
PIECE = 1 << 20


def _powers(prime: int) -> np.ndarray:
    """BASE to the powers CHUNK-1 .. 0, modulo the prime, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < CHUNK:
        out = np.concatenate([out * np.uint64(pow(BASE, len(out), prime)) % np.uint64(prime), out])
    return out


POWERS = tuple(_powers(p) for p in PRIMES)


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """Fingerprint of two texts laid end to end: the left one shifted by the right one's length, plus the right one."""
    return tuple((a * pow(BASE, right_length, p) + b) % p for a, b, p in zip(left, right, PRIMES))


def fingerprint(raw: np.ndarray) -> tuple[int, int]:
    """Fingerprint of bytes of any length: chunks are hashed on their own, then combined in order."""
    total = (0, 0)
    for at in range(0, len(raw), CHUNK):
        chunk = raw[at:at + CHUNK].astype(np.uint64)
        total = combine(total, tuple(int(chunk @ w[-len(chunk):]) % p for w, p in zip(POWERS, PRIMES)), len(chunk))
    return total


def _packed(raw: np.ndarray) -> int:
    a, b = fingerprint(raw)
    return a << 31 | b


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, at = utf8(batch.column(1))
        raw = lower_ascii(raw)
        texts = [raw[a:b] for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(at)), pa.array([_packed(t) for t in texts], pa.int64()),
             pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
            ["doc_id", "n_bytes", "fingerprint", "text_sha256"])


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts to compare, in pieces of bounded size; of equal texts in a batch, one."""
    names = ["n_bytes", "fingerprint", "piece_no", "piece"]
    for batch in batches:
        raw, at = utf8(batch.column(1))
        raw = lower_ascii(raw)
        seen: set[bytes] = set()
        rows = []
        for a, b in zip(at[:-1], at[1:]):
            text = raw[a:b].tobytes()
            if text and text not in seen:
                seen.add(text)
                mark = _packed(raw[a:b])
                rows += [(len(text), mark, k // PIECE, text[k:k + PIECE]) for k in range(0, len(text), PIECE)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def _differing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by fingerprint and piece number, the fingerprints under which two pieces differ."""
    key, piece = None, b""
    for batch in batches:
        found = []
        for *now, text in zip(*(batch.column(k).to_pylist() for k in range(4))):
            if now == key and text != piece:
                found.append(now[:2])
            key, piece = now, text
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["n_bytes", "fingerprint"])


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z.  Of equal texts the largest doc_id stays.  Texts with
    equal length and fingerprint are compared piece by piece; should two of them differ, their group is split.

    A null text counts as empty, and empty texts form one group.  A null doc_id never stays while its group has another
    id.  Rows that repeat both id and text count towards group_size, and each of them carries the same answer."""
    rows = id_and_text(docs, id_col, text_col)
    digests = stored(rows.mapInArrow(_digests, "doc_id long, n_bytes long, fingerprint long, text_sha256 string"))
    pieces = rows.mapInArrow(_pieces, "n_bytes long, fingerprint long, piece_no long, piece binary")
    clashes = stored(pieces.repartition("n_bytes", "fingerprint", "piece_no")
                     .sortWithinPartitions("n_bytes", "fingerprint", "piece_no")
                     .mapInArrow(_differing, "n_bytes long, fingerprint long").distinct())
    clashing = F.broadcast(clashes) if clashes.isEmpty() else clashes
    marked = (digests.join(clashing.withColumn("clash", F.lit(True)), ["n_bytes", "fingerprint"], "left")
              .withColumn("variant", F.when(F.col("clash"), F.col("text_sha256")).otherwise(F.lit(""))))
    key = ["n_bytes", "fingerprint", "variant"]
    groups = stored(marked.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return (marked.join(groups, key)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
