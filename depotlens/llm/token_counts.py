"""Token counts of whole documents, without keeping a single token."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from depotlens.llm.arrow_text import id_and_text, slices_by_bytes, utf8

SPACE = 0x20
SPACE_MARK = "▁"  # how a model writes a space inside its pieces
BATCH_BYTES = 1 << 20


@functools.lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@functools.lru_cache(maxsize=2)
def cuts_before_spaces(model: bytes) -> bool:
    """Whether a text may be cut before a space without changing its tokens.

    That holds if no piece continues past a word into a space, spaces are neither merged nor trimmed,
    and every text is read as if a space stood before it."""
    p = _processor(model)
    inner = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in map(p.id_to_piece, range(p.vocab_size())))
    return not inner and p.encode("a  a ") == p.encode("a") + p.encode(" a") + p.encode("") + p.encode_as_ids("a ")[1:]


def _lengths(texts: list[str], p: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """Tokens per text, encoded in batches of about equal bytes."""
    sizes = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    out = np.zeros(len(texts), np.int64)
    for a, b in slices_by_bytes(sizes, BATCH_BYTES):
        out[a:b] = [len(ids) for ids in p.encode(texts[a:b], num_threads=1)]
    return out


def count_column(column: pa.Array, model: bytes) -> np.ndarray:
    """Tokens of each text of an Arrow column."""
    p = _processor(model)
    raw, rows = utf8(column)
    if not cuts_before_spaces(model):
        return _lengths(column.fill_null("").to_pylist(), p)
    after_mark = np.zeros(len(raw), bool)
    if len(raw) > 3:
        after_mark[3:] = (raw[2:-1] == 0x81) & (raw[1:-2] == 0x96) & (raw[:-3] == 0xE2)
    cut = (raw == SPACE) & ~after_mark
    cut[1:] &= raw[:-1] != SPACE
    cut[rows[1:][np.diff(rows) > 0] - 1] = False  # a last space stays with its word: alone, the model would drop it
    starts = np.unique(np.concatenate([np.flatnonzero(cut), rows[:-1][np.diff(rows) > 0]]))
    if not len(starts):
        return np.zeros(len(rows) - 1, np.int64)
    of_row = np.searchsorted(rows, starts, side="right") - 1
    first = starts == rows[of_row]
    offsets = np.concatenate([starts, [len(raw)]]).astype(np.int64)
    parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(raw)))
    tokens = np.zeros(len(starts), np.int64)
    # Equal parts have equal counts, so each is encoded once.  A later part gives up the space that the model adds again.
    for mask, skip in ((first, 0), (~first, 1)):
        if mask.any():
            coded = parts.filter(pa.array(mask)).dictionary_encode()
            tokens[mask] = _lengths([s[skip:] for s in coded.dictionary.to_pylist()], p)[coded.indices.to_numpy()]
    return np.bincount(of_row, weights=tokens, minlength=len(rows) - 1).astype(np.int64)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_tokens, and whether n_tokens is over `limit`.

    Texts are counted whole, without begin or end tokens.  Long ones are cut before spaces, where no token can cross.
    A null or empty text has 0 tokens; repeated rows and null ids are counted like any other; an empty table gives an
    empty result."""
    rows = id_and_text(docs, id_col, text_col)
    with open(model_path, "rb") as f:
        model = rows.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            tokens = count_column(texts, model.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(utf8(texts)[1])), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
