"""Token files: the ids of a corpus in document order, Huffman-coded in blocks that decode on their own.

A token file is a folder with two Parquet tables.  `codebook` has the code length of every id in use.  `blocks` has one
folder per shard, in ascending document order, and one row per block: the position of its first id, its document ids and
lengths, the coded bits, and a bit offset for every 256th id, where decoding may start."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm import huffman
from depotlens.llm.arrow_text import id_and_text, slices_by_bytes, stored, tidied, utf8
from depotlens.llm.word_tokens import word_tokens

BLOCK_IDS = 1 << 18
TEXT_BYTES = 1 << 23
_BLOCKS = "shard int, start long, docs binary, sizes binary, bits binary, checkpoints binary"


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text") -> None:
    """Encode every whole text, append `end_id`, and write all ids to `path` in ascending id_col order.

    A null or empty text has only its end id.  Null doc_ids come first and read back as null.  Rows that repeat a doc_id
    are all kept, ordered by text.  An empty table gives a file without blocks."""
    rows = id_and_text(docs, id_col, text_col)
    spark = rows.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @tidied
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in slices_by_bytes(utf8(batch.column(1))[1], TEXT_BYTES):
                ids, sizes = word_tokens(definition.value).encode(batch.column(1)[a:b])
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, end_id)
                at = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                packed = pa.BinaryArray.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(b - a, shard, np.int32)), pa.array(before + at[:-1]), batch.column(0)[a:b], pa.array(sizes + 1), packed],
                    ["shard", "start", "doc_id", "n_ids", "ids"])
                before += int(at[-1])

    coded = stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                   .mapInArrow(tokenize, "shard int, start long, doc_id long, n_ids long, ids binary"))

    @tidied
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(utf8(batch.column(0))[0].view("<u4"), minlength=len(total))
            more[:len(total)] += total
            total = more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    # Both are small whatever the corpus: one row per id of the vocabulary, and one per shard.
    counts = coded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    shards = coded.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").toPandas()
    tally = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    tally[counts["id"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    lengths = huffman.code_lengths(tally)
    first = dict(zip(shards["shard"].tolist(), (shards["n"].cumsum() - shards["n"]).tolist()))

    @tidied
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = huffman.canonical_codes(lengths)
        for batch in batches:
            shard, start, sizes = (batch.column(k).to_numpy() for k in (0, 1, 3))
            docs, texts = batch.column(2), batch.column(4)
            for at in np.split(np.arange(len(shard)), np.flatnonzero(np.diff(shard)) + 1):
                for a, b in slices_by_bytes(np.concatenate([[0], np.cumsum(sizes[at])]), BLOCK_IDS) if len(at) else ():
                    a, b = at[0] + a, at[0] + b
                    bits, checkpoints = huffman.encode(utf8(texts[a:b])[0].view("<u4"), codes, lengths)
                    named = docs[a:b].fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
                    yield pa.RecordBatch.from_pylist([{
                        "shard": int(shard[a]), "start": first[int(shard[a])] + int(start[a]), "docs": named.tobytes(),
                        "sizes": sizes[a:b].tobytes(), "bits": bits, "checkpoints": checkpoints.astype("<i8").tobytes()}],
                        pa.schema([("shard", pa.int32()), ("start", pa.int64()), *((c, pa.binary()) for c in ("docs", "sizes", "bits", "checkpoints"))]))

    coded.mapInArrow(pack, _BLOCKS).write.partitionBy("shard").parquet(f"{path}/blocks")
    book = [(int(k), int(lengths[k])) for k in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "id long, code_length int").coalesce(1).write.parquet(f"{path}/codebook")


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, and ids if asked for.

    ids_crc32 covers the document's ids as little-endian unsigned 32-bit integers."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, np.uint8)
    lengths[book["id"].to_numpy(np.int64)] = book["code_length"].to_numpy(np.uint8)

    @tidied
    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, width = huffman.decoding_table(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.frombuffer(row["sizes"], np.int64)
                ids = huffman.decode(row["bits"], np.frombuffer(row["checkpoints"], "<i8"), int(sizes.sum()), table, width).astype("<u4")
                ends = np.cumsum(sizes)
                texts = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                docs = np.frombuffer(row["docs"], np.int64)
                columns = [pa.array(docs, mask=docs == np.iinfo(np.int64).min), pa.array(row["start"] + ends - sizes),
                           pa.array(sizes), pa.array([zlib.crc32(t) for t in texts], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks").drop("shard")
    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)
