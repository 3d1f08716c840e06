"""Helpers shared by the corpus operators: text columns as NumPy buffers, and tables that outlive an executor."""

from __future__ import annotations

import ctypes
import functools
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.session import ensure_checkpoint_dir, ship_package

FILTER_WORDS = 1 << 17
CODEC = pa.Codec("zstd", 1)
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns every operator reads, under fixed names; a null text becomes empty.

    Other columns are dropped here, so none of them can clash with an operator's own names."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def tidied(work: Callable) -> Callable:
    """The same function over Arrow batches, which hands unused memory back to the system when its task ends.

    Spark keeps Python workers from task to task.  Without this, each would hold on to the most that any stage needed."""
    @functools.wraps(work)
    def tidy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)
    return tidy


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column laid end to end, and the row offsets into them (one more than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def planes(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte of equal rank: their high bytes, which hardly differ, then take little room."""
    return CODEC.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), asbytes=True)


def from_planes(packed: bytes, kind: type, size: int) -> np.ndarray:
    """The `size` numbers of type `kind` that planes packed."""
    width = np.dtype(kind).itemsize
    ranks = np.frombuffer(CODEC.decompress(packed, width * size, asbytes=True), np.uint8).reshape(width, size)
    return np.ascontiguousarray(ranks.T).reshape(-1).view(kind)


def squeezed(*columns: np.ndarray) -> bytes:
    """Whole numbers as compressed steps from one to the next, for columns that rise slowly."""
    return planes(np.concatenate([np.diff(c.astype(np.int64), prepend=0) for c in columns]))


def spread(packed: bytes, *sizes: int) -> list[np.ndarray]:
    """The columns that squeezed packed, given their lengths."""
    return [np.cumsum(c) for c in np.split(from_planes(packed, np.int64, sum(sizes)), np.cumsum(sizes)[:-1])]


def byte_set(*values: int | range) -> np.ndarray:
    """Which of the 256 byte values belong to a set of values and ranges."""
    inside = np.zeros(256, bool)
    for v in values:
        inside[v if isinstance(v, int) else list(v)] = True
    return inside


# Word characters, read byte by byte: every byte of a character beyond ASCII counts as one.
NOT_SPACE = ~byte_set(0x20, range(0x09, 0x0E))
LETTER_OR_DIGIT = byte_set(range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100))


def words(column: pa.Array, inside: np.ndarray, lower: bool = True, cuts=None) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of a text column, dictionary-encoded, and for each row the number of words before it.

    A word is a longest run of bytes of `inside`; with `lower`, A-Z are lower-cased first.  `cuts` may tell, from the bytes,
    where else a word ends: one flag between each two bytes."""
    raw, rows = utf8(column)
    raw = lower_ascii(raw) if lower else raw
    inked = inside[raw]
    begins = inked.copy()
    begins[1:] &= ~inked[:-1] if cuts is None else ~inked[:-1] | cuts(raw)
    heads = rows[:-1][np.diff(rows) > 0]
    begins[heads] = inked[heads]
    starts, text = np.flatnonzero(begins), raw[inked]
    offsets = np.append(np.cumsum(inked)[starts] - 1, len(text)).astype(np.int64)
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    return found.dictionary_encode(), np.searchsorted(starts, rows)


def word_hashes(found: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of each distinct word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found.dictionary.to_pylist()), np.uint64, len(found.dictionary))


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes starts[i] .. starts[i] + sizes[i] - 1 of all i, one run after the other."""
    ends = np.cumsum(sizes)
    out = np.repeat(starts - ends + sizes, sizes)
    out += np.arange(len(out))
    return out


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return np.frombuffer(raw.tobytes().lower(), np.uint8)


def long_column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A bigint column as int64; null becomes the smallest value, so null ids sort first."""
    column = batch.column(batch.schema.get_field_index(name))
    return column.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


def slices_by_bytes(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about `most` bytes each; a longer row gets a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        yield start, min(end, rows)
        start = end


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Within this block, Spark deletes an execution's shuffle files when it ends."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def stored(df: DataFrame) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def probably_in(df: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """Rows whose key may be among the wanted ones, with nearly all others gone before they are shuffled.

    Keys are hashed onto a bitmap that is broadcast: at most FILTER_WORDS rows of 64 bits, however many keys there are.
    A row with a wanted key always stays.  Some others stay too, more of them as the bitmap fills, so a join must follow."""
    def word_and_bit(column: str) -> tuple[Column, Column]:
        place = F.xxhash64(column)
        return F.pmod(F.shiftright(place, 6), F.lit(FILTER_WORDS)), place.bitwiseAND(63).cast("int")

    word, bit = word_and_bit(wanted_key)
    bitmap = wanted.groupBy(word.alias("filter_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("filter_bits"))
    word, bit = word_and_bit(key)
    return (df.withColumn("key_word", word).join(F.broadcast(bitmap), F.col("key_word") == F.col("filter_word"))
            .filter(F.getbit("filter_bits", bit) == 1).select(*df.columns))
