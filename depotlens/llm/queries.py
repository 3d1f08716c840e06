"""Ready-made corpus jobs: each reads the tables of a folder and applies one operator to all of its documents."""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm import (exact_dedup, language_id, length_packing, license_scan, merkle_manifest, near_dedup, phrase_index, repeat_spans,
                           source_mix, text_scores, token_counts, token_files, whitening)
from depotlens.session import ensure_checkpoint_dir
from depotlens.sources.tables import read_table

END_ID = 1
PADDING_ID = 0


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it overflows a 4,096-token window."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays among its exact copies."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as a token file, read back: where each document's ids start, how many there are, and their checksum."""
    return token_file_digest(spark, read_table(spark, data_dir, "documents"))


def token_file_digest(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write documents to a new token file below the shared checkpoint folder, and list what it holds."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_file(docs, path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_file(spark, path, with_ids=False)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: plain phrases with their places, and labels of the signature rules."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of them."""
    return phrase_index.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def compression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well four fifths of the documents predict every document, as words and as bytes."""
    return text_scores.score_texts(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once passages of 50 bytes or more that an earlier document has are removed."""
    kept = repeat_spans.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies by shared pairs of words, and the one document that stays of each."""
    return near_dedup.near_groups(read_table(spark, data_dir, "documents"), shingle_words=2)


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four components that tell embeddings apart most, one row per vector and component."""
    placed = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return (placed.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "place"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("place").alias("whitened"),
                    F.get("explained", "at").alias("explained"), "identity_error"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie when all are packed into as few sequences of 2,048 tokens as possible."""
    return length_packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), PADDING_ID, 2048)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash-tree manifest of all documents, and whether it finds out about copies whose text was lower-cased on the way."""
    docs, fields = read_table(spark, data_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    received = merkle_manifest.leaf_hash(*[lowered if c == "text" else F.col(c) for c in fields])
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    listed = merkle_manifest.manifest(docs, fields, "lang", "doc_id", keep={"received": F.when(changed, received)})
    siblings = F.aggregate("proof", F.lit(""), lambda text, level: F.concat(text, level["before"], level["after"]))
    folded = merkle_manifest.fold(F.coalesce("received", "leaf"), F.col("proof"))
    return (listed.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
