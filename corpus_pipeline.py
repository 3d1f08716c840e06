"""From raw documents to a training-ready token file, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table that is written before the next one reads it.  All but the last
return the columns of the documents.  Each row is a document of its own, also where doc_id is missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm import language_id, near_dedup, phrase_index, queries, source_mix
from depotlens.llm.arrow_text import stored
from depotlens.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.4
KEY = "document_key"


def _with_keys(docs: DataFrame) -> DataFrame:
    """Add a key that tells rows apart and sorts like doc_id.

    That is doc_id itself where every row has one of its own.  Otherwise rows are numbered, and stored so that the numbers stay."""
    ids = docs.groupBy("doc_id").count()
    if ids.filter("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(KEY, F.col("doc_id").cast("long"))
    # The first number only spreads rows of one id over several tasks.
    return stored(docs.withColumn(KEY, F.monotonically_increasing_id()).orderBy("doc_id", KEY).withColumn(KEY, F.monotonically_increasing_id()))


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents whose key is not listed.  The list is stored first, so that Spark knows its size when it plans the join."""
    listed = stored(found.select(found["doc_id"].alias("listed")))
    return docs.join(listed, docs[KEY] == listed["listed"], "left_anti").drop(KEY)


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose bytes do not agree on any language."""
    docs = _with_keys(docs)
    found = language_id.identify_languages(docs, id_col=KEY)
    return _without(docs, found.filter((found["lang_pred"] == language_id.UNDETERMINED) | (found["score"] < LEAST_LANGUAGE_SCORE)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (80% of five-word shingles shared)."""
    docs = _with_keys(docs)
    return _without(docs, near_dedup.near_groups(docs, id_col=KEY).filter("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    docs = _with_keys(docs)
    return _without(docs, phrase_index.contamination(docs, read_table(spark, data_dir, "benchmark"), id_col=KEY).filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its target share of words."""
    return source_mix.take_copies(_with_keys(docs), id_col=KEY).drop(KEY)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token file, and list what it holds."""
    return queries.token_file_digest(spark, docs)


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token file", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
