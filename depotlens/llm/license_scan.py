"""Licence notices in documents, found by ordered signature rules with Spark SQL alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.license_rules import Rule, rules

# A-Z count as word characters beside a-z, and patterns ignore case for ASCII letters only.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _let(value: Column, use) -> Column:
    """use(value), with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, n_words: Column, phrase: str, label: str) -> Column:
    """A phrase's label, the number of places where it stands, and its first and last word there."""
    return _let(F.split(words, F.lit(rf"(?i)(?<= ){phrase}(?= )"), -1), lambda parts: F.struct(
        F.lit(label).alias("label"), (F.size(parts) - 1).cast("long").alias("n"),
        (_spaces(parts[0]) - 1).cast("long").alias("first"),
        (n_words - _spaces(F.element_at(parts, -1)) + 1 - len(phrase.split())).cast("long").alias("last")))


def _running_totals(numbers: Column) -> Column:
    """numbers[0], numbers[0] + numbers[1], ...  In blocks, because every step copies the list that it makes longer."""
    width = F.ceil(F.sqrt(F.size(numbers))).cast("int")

    def totals(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))

    blocks = F.transform(F.sequence(F.lit(1), F.size(numbers), width), lambda at: F.slice(numbers, at, width))
    return _let(blocks, lambda parts: _let(
        totals(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, n: total + n)), F.lit(0)),
        lambda before: F.flatten(F.transform(parts, lambda part, k: F.slice(totals(part, F.get(before, k)), F.lit(2), F.size(part))))))


def _matches(words: Column, rule: Column) -> Column:
    """Start and end of every place where a rule matches, in the order in which `_detections` sorts them."""
    parts = F.split(F.regexp_replace(words, rule["pattern"], F.lit("|$0|")), F.lit("[|]"), -1)  # every second part is a match
    return _let(_running_totals(F.transform(parts, F.length)), lambda ends: F.filter(F.transform(ends, lambda end, k: F.struct(
        F.get(ends, k - 1).alias("start"), (-end).alias("minus_end"), rule["place"].alias("place"), rule["label"].alias("label"),
        rule["confidence"].alias("confidence"))), lambda _, k: k % 2 == 1))


def _detections(words: Column, lowered: Column, ordered: list[Rule]) -> Column:
    """Labels and highest confidence of the rules that hold.

    Only rules whose keyword occurs are tried.  A match that lies within another one is dropped; where two rules match the very same
    words, the earlier rule stays.  Matches that overlap only in part both stay.  Sorted by start and then by length, a match lies
    within another one exactly if an earlier match reaches as far."""
    table = F.array(*[F.struct(F.lit(k).alias("place"), F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                               F.lit(f"(?i)(?<= )(?:{r.pattern.strip()})(?= )").alias("pattern"),
                               F.lit(r.confidence).alias("confidence")) for k, r in enumerate(ordered)])
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in ordered})])
    start = F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def keep(state: Column, match: Column) -> Column:
        return F.when(-match["minus_end"] > state["reach"], F.struct(
            (-match["minus_end"]).alias("reach"), F.array_union(state["labels"], F.array(match["label"])).alias("labels"),
            F.greatest(state["score"], match["confidence"]).alias("score"))).otherwise(state)

    def holding(present: Column) -> Column:
        return F.filter(table, lambda r: F.array_contains(present, r["keyword"]) & F.rlike(words, r["pattern"]))

    return _let(F.filter(keywords, lambda k: F.contains(lowered, k)), lambda present: F.aggregate(
        F.array_sort(F.flatten(F.transform(holding(present), lambda r: _matches(words, r)))), start, keep,
        lambda s: F.struct(s["labels"].alias("labels"), s["score"].alias("score"))))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ordered: list[Rule] | None = None) -> DataFrame:
    """One row per input row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of the three plain phrases, first_word and last_word are their smallest and largest start, and
    base_labels names them.  labels adds what the signature rules find; score is the best rule's confidence.

    A null or empty text has no words, no labels (empty strings) and score 0; its positions are null.  Repeated rows are
    scanned one by one, and an empty table gives an empty result."""
    ordered = ordered or rules()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    n_words = F.regexp_count("text", F.lit(WORD)).cast("long")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace("text", NOT_WORD, " ")), F.lit(" "))
    found = _let(F.struct(words.alias("words"), F.lower("text").alias("lowered"), n_words.alias("n_words")), lambda t: F.struct(
        t["n_words"].alias("n_words"), F.filter(
            F.array(*[_places(t["words"], t["n_words"], phrase, label) for phrase, label in PHRASES.items()]),
            lambda p: p["n"] > 0).alias("base"),
        _detections(t["words"], t["lowered"], ordered).alias("rules")))
    base = F.col("found.base")
    label_list = F.transform(base, lambda p: p["label"])
    return (rows.select("doc_id", F.explode(F.array(found)).alias("found"))
            .select("doc_id", "found.n_words",
                    F.aggregate(base, F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
                    F.array_min(F.transform(base, lambda p: p["first"])).alias("first_word"),
                    F.array_max(F.transform(base, lambda p: p["last"])).alias("last_word"),
                    F.array_join(F.array_sort(label_list), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(label_list, F.col("found.rules.labels"))), ",").alias("labels"),
                    F.greatest(F.col("found.rules.score"), F.when(F.size(base) > 0, F.lit(0.5)).otherwise(F.lit(0.0))).alias("score")))
