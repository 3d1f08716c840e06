"""Language identification with a byte-level recurrent network trained on the corpus's own labels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm import byte_gru
from depotlens.llm.arrow_text import id_and_text, slices_by_bytes, tidied, utf8

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
SNIPPET = 512
GROUP_BYTES = 1 << 20
GROUP_WINDOWS = 1024


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo `divisor`: splits documents the same way wherever they are read.  Null counts as empty."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor


def training_snippets(docs: DataFrame, learn: Column, per_language: int, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Up to `per_language` snippets of each language: the documents with the smallest id hash, cut at a hashed place."""
    mark = F.xxhash64(id_col)
    place = F.pmod(mark, F.greatest(F.lit(1), F.length(text_col) - SNIPPET + 1)).cast("int") + 1
    first = Window.partitionBy("lang").orderBy("mark", "snippet")
    return (docs.filter(learn & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
            .select(F.col(lang_col).alias("lang"), mark.alias("mark"), F.substring(F.col(text_col), place, F.lit(SNIPPET)).alias("snippet"))
            .withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= per_language).select("lang", "snippet"))


def label_texts(texts: list[bytes], net: dict) -> np.ndarray:
    """Class probabilities per text: the mean over all of its byte positions."""
    x, lengths, owner = byte_gru.cut_windows(texts)
    sums = np.zeros((len(texts), len(net["bias"])))
    for a in range(0, x.shape[1], GROUP_WINDOWS):
        part = slice(a, a + GROUP_WINDOWS)
        scores = byte_gru.position_scores(net, x[:, part])
        scores *= np.arange(len(x))[:, None] < lengths[part]
        np.add.at(sums, owner[part], scores.sum(axis=1).T)
    return sums / np.maximum(1, np.array([len(t) for t in texts]))[:, None]


def identify_languages(docs: DataFrame, held_out_remainder: int = 2, divisor: int = 4, per_language: int = 400,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per input row: doc_id, held_out, lang_pred, score.

    The network learns from at most `per_language` snippets of each label, taken from documents that are not held out, and
    then reads every byte of every text.  score is the mean probability of the predicted language over all positions.

    A null text, or one without any letter, is `und` with score 0.  So is every text if no document has a label.  Repeated
    rows get equal answers; an empty table gives an empty result."""
    held_out = id_remainder(id_col, divisor) == held_out_remainder
    sample = training_snippets(docs, ~held_out, per_language, id_col, text_col, lang_col).toPandas().sort_values(["lang", "snippet"])
    languages = sorted(sample["lang"].unique())
    net = byte_gru.train([s.encode() for s in sample["snippet"]], sample["lang"].map(languages.index).to_numpy(np.int64),
                         len(languages)) if languages else None

    @tidied
    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices_by_bytes(utf8(batch.column(1))[1], GROUP_BYTES):
                texts = batch.column(1)[a:b].to_pylist()
                known = np.array([net is not None and LETTER.search(t) is not None for t in texts])
                names, score = np.full(b - a, UNDETERMINED, object), np.zeros(b - a)
                if known.any():
                    share = label_texts([t.encode() for t, k in zip(texts, known) if k], net)
                    names[known], score[known] = np.array(languages, object)[share.argmax(axis=1)], share.max(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))],
                                                 ["doc_id", "lang_pred", "score"])

    return (id_and_text(docs, id_col, text_col).mapInArrow(label, "doc_id long, lang_pred string, score double")
            .select("doc_id", (id_remainder("doc_id", divisor) == held_out_remainder).alias("held_out"), "lang_pred", "score"))
