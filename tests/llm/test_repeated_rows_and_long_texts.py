"""Repeated rows, last spaces and very long texts, on rows made up for the tests."""

import random
import zlib

import numpy as np
import pytest
import sentencepiece

from depotlens.llm import (exact_dedup, language_id, license_scan, near_dedup, phrase_index, repeat_spans, source_mix, text_scores, token_counts,
                           token_files)
from depotlens.llm.queries import tokenizer_file

PASSAGE = "a passage of more than fifty bytes that several of these documents hold, word for word; "
ROWS = [(1, PASSAGE + "first", "en", "s"), (2, PASSAGE + "second", "en", "s"), (2, PASSAGE + "second", "en", "s"), (3, "other words", "de", None),
        (None, None, None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").repartition(4).cache()


def test_every_operator_returns_repeated_rows_alike(spark, docs, tmp_path):
    items = spark.createDataFrame([("q", PASSAGE)], "item_id string, text string")
    token_files.write_token_file(docs, str(tmp_path / "ids"), tokenizer_file("word_bpe_49k.json"), 1)
    # Places in a token file and the words a mix takes differ between equal rows; all other columns agree.
    results = {
        "tokens": token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")), "passages": repeat_spans.remove_repeats(docs),
        "exact": exact_dedup.exact_groups(docs), "near": near_dedup.near_groups(docs), "file": token_files.read_token_file(spark, str(tmp_path / "ids")).drop("start"),
        "language": language_id.identify_languages(docs), "scores": text_scores.score_texts(docs), "mix": source_mix.mix_sources(docs).drop("taken"),
        "licences": license_scan.scan_licenses(docs), "overlap": phrase_index.contamination(docs, items)}
    for name, result in results.items():
        found = [r for r in result.collect()]
        assert sorted(str(r["doc_id"]) for r in found) == ["1", "2", "2", "3", "None", "None"], name
        one, other = (r.asDict() for r in found if r["doc_id"] == 2)
        assert all(v == pytest.approx(other[k], rel=1e-4) if isinstance(v, float) else v == other[k] for k, v in one.items()), name


def test_last_spaces_count_as_the_library_counts_them(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["hello ", "hello  ", " ", "  ", "a b ", "a  b   ", " a", "é ", "▁ ", "a ▁", "a\n ", "<s> "]
    got = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), path)
    assert [r["n_tokens"] for r in got.orderBy("doc_id").collect()] == [len(whole.encode(t)) for t in texts]


def test_passages_of_a_text_that_is_compared_in_parts(spark):
    pick = np.random.default_rng(3)
    long = bytes(pick.integers(97, 123, 5 * repeat_spans.BLOCK_BYTES // 2).astype(np.uint8)).decode()
    edge = repeat_spans.BLOCK_BYTES
    rows = [(1, long), (2, "<" + long[edge - 30:edge + 40] + ">"), (3, long[-60:] + "!"), (4, long[100:149]), (5, "?" + long)]
    got = {r["doc_id"]: r["kept"].decode() for r in repeat_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: long, 2: "<>", 3: "!", 4: long[100:149], 5: "?"}


def test_sentences_score_alike_however_texts_are_dealt(spark):
    pick = random.Random(2)
    rows = [(k, " ".join(pick.choice(["one", "two", "three"]) for _ in range(pick.randint(0, 40)))) for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = ({r["doc_id"]: r for r in text_scores.score_texts(table.repartition(n)).collect()} for n in (1, 7))
    assert all(one[k]["score"] == pytest.approx(many[k]["score"], rel=1e-5) for k in one)
    held = [k for k in one if one[k]["held_out"]]
    assert held == [k for k in one if zlib.crc32(str(k).encode()) % 5 == 1]
    known = {w for k, text in rows if k not in held for w in text.split()}
    assert all(one[k]["n_known"] == 1 + sum(w in known for w in text.split()) for k, text in rows)


def test_previous_factors_equal_a_search_over_all_places():
    rng = np.random.default_rng(0)
    for n in [0, 1, *rng.integers(2, 12, 300)]:
        shared, owner = rng.integers(0, 5, n), rng.integers(0, 5, n)
        best = [max([shared[min(i, j) + 1:max(i, j) + 1].min() for j in range(n) if owner[j] < owner[i]], default=0) for i in range(n)]
        assert repeat_spans.previous_factors(shared, owner).tolist() == best
