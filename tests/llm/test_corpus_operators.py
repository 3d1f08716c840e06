"""Corpus operators against plain brute-force versions, on rows made up for the tests."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotlens.llm import (byte_gru, context_tree, exact_dedup, huffman, language_id, license_rules, license_scan, near_dedup, phrase_index,
                           repeat_spans, source_mix, text_scores, token_counts, token_files)
from depotlens.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, start long, block long, mark string"


def made_up_rows():
    """Invented texts: repeats, near copies, odd spacing, empty and null ones, and a long one."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choice("abcdefé") for _ in range(pick.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    shared, rows = text(40), []
    for k in range(60):
        body = pick.choice([text(pick.randint(1, 60)), text(20) + "  " + shared + "\n" + text(5), shared, "a" * 120, "It's 42, ok.\t<|endoftext|> x"])
        rows.append(body)
    near = text(200).split()
    rows += [" ".join(near[:k] + ["changed"] + near[k + 1:]) for k in (3, 50, 120)] + [rows[1].upper(), None, "", " \n", "...", text(6000)]
    return [(k, t, "one" if k % 2 else None, ("s1", "s2", None)[k % 3], 1, 2, "x") for k, t in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def low(text):
    return (text or "").encode().lower()


def test_token_counts_equal_whole_text_encoding(docs, rows):
    path = tokenizer_file("piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        assert token_counts.cuts_before_spaces(f.read())
    got = by_id(token_counts.count_tokens(docs, path))
    assert {k: r["n_tokens"] for k, r in got.items()} == {r[0]: len(whole.encode(r[1] or "")) for r in rows}


def test_exact_groups(docs, rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[low(r[1])].append(r[0])
    got = by_id(exact_dedup.exact_groups(docs))
    for r in rows:
        assert (got[r[0]]["keep_id"], got[r[0]]["group_size"]) == (max(groups[low(r[1])]), len(groups[low(r[1])]))


def test_fingerprints_combine():
    raw = np.random.default_rng(0).integers(0, 256, 200_000).astype(np.uint8)
    for cut in (0, 1, 70_000, 199_999):
        assert exact_dedup.combine(exact_dedup.fingerprint(raw[:cut]), exact_dedup.fingerprint(raw[cut:]), len(raw) - cut) == exact_dedup.fingerprint(raw)


def test_repeats_go_from_all_but_the_first_document(docs, rows):
    first = {}
    for k, text, *_ in rows:
        raw = (text or "").encode()
        for s in range(len(raw) - 49):
            first.setdefault(raw[s:s + 50], k)
    got = by_id(repeat_spans.remove_repeats(docs))
    for k, text, *_ in rows:
        raw, gone = (text or "").encode(), set()
        for s in range(len(raw) - 49):
            if first[raw[s:s + 50]] < k:
                gone |= set(range(s, s + 50))
        assert bytes(got[k]["kept"]) == bytes(b for i, b in enumerate(raw) if i not in gone)


def test_a_common_phrase_does_not_gather_its_documents(spark, monkeypatch):
    pick = random.Random(5)
    noise = lambda: "".join(pick.choice("abcdefghij") for _ in range(60))
    rows = [(k, noise() + " a phrase that they all hold, between " + noise()) for k in range(300)]
    rows += [(300 + k, rows[k][1][20:130]) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(repeat_spans, "HOT_FRAGMENTS", 100)
    hot = repeat_spans.hot_anchors(docs, 50, 0)
    dealt = (docs.withColumn("mark", F.xxhash64("text")).mapInArrow(lambda b: repeat_spans._cut(b, 50, 64, hot), repeat_spans._FRAGMENTS)
             .filter("bucket >= 0").groupBy("bucket").agg(F.sum("fragments").alias("n")).toPandas()["n"])
    assert len(hot) and dealt.max() < 3 * dealt.mean()
    got = by_id(repeat_spans.remove_repeats(docs))
    assert all(got[k]["n_removed"] == (0 if k < 300 else 110) for k, _ in rows)


def test_near_groups(docs, rows):
    sets, parent = {}, {}
    for k, text, *_ in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", low(text))
        sets[k], parent[k] = {tuple(w[i:i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()), k

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = by_id(near_dedup.near_groups(docs, shingle_words=2))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in got.items()} == {k: (len(sets[k]), root(k)) for k in sets}


def test_token_file_round_trip(spark, docs, rows, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_file(docs, str(tmp_path / "tokens"), path, 1)
    got, start, whole = by_id(token_files.read_token_file(spark, str(tmp_path / "tokens"))), 0, Tokenizer.from_file(path)
    for k, text, *_ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[k]["start"], got[k]["ids"]) == (start, ids)
        start += len(ids)


def test_huffman_limits_length_and_decodes():
    counts = np.array([2 ** k for k in range(24)] + [0, 3])
    lengths = huffman.code_lengths(counts, 8)
    assert lengths.max() <= 8 and lengths[24] == 0 and sum(2.0 ** -int(n) for n in lengths if n) == 1
    ids = np.random.default_rng(2).choice(np.flatnonzero(counts), 3000)
    bits, checkpoints = huffman.encode(ids, huffman.canonical_codes(lengths), lengths)
    assert (huffman.decode(bits, checkpoints, len(ids), *huffman.decoding_table(lengths)) == ids).all()


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in byte_gru.new_network(3, 4).items()}
    x, labels, weight = rng.integers(0, 256, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0]), rng.random((6, 5))
    _, grad = byte_gru.gradients(net, x, labels, weight)
    for name, at in (("fz", (x[2, 1], 1)), ("bun", (0, 2)), ("out", (3, 1))):
        net[name][at] += 1e-3
        above, _ = byte_gru.gradients(net, x, labels, weight)
        net[name][at] -= 2e-3
        below, _ = byte_gru.gradients(net, x, labels, weight)
        net[name][at] += 1e-3
        assert grad[name][at] == pytest.approx((above - below) / 2e-3, rel=2e-2, abs=1e-5)


def test_languages_of_held_out_documents(spark):
    pick = random.Random(1)
    words = {"x": ["the", "and", "thing"], "y": ["que", "ción", "los"]}  # two invented languages
    rows = [(k, " ".join(pick.choices(words["xy"[k % 2]], k=40)), "xy"[k % 2]) for k in range(200)] + [(200, None, "x"), (201, "12 3", "y")]
    got = by_id(language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    held = [k for k in range(200) if zlib.crc32(str(k).encode()) % 4 == 2]
    assert all(got[k]["held_out"] for k in held) and np.mean([got[k]["lang_pred"] == "xy"[k % 2] for k in held]) > 0.95
    assert got[200]["lang_pred"] == got[201]["lang_pred"] == "und"


def test_context_tree_is_a_distribution():
    rng = np.random.default_rng(4)
    levels = [(np.zeros(1, np.int64), rng.integers(0, 9, (1, 256))), (np.array([97]), np.zeros((1, 256), np.int64))]
    levels[1][1][0, :5] = levels[0][1][0, :5]
    assert np.allclose((10.0 ** context_tree.ContextTree(levels).log10[1:].astype(float)).sum(axis=1), 1, atol=1e-4)


def test_byte_scores_use_every_context_seen_twice(spark, docs, rows):
    """A long text of one letter makes all other contexts a tiny share of the corpus; they must count all the same."""
    every = rows + [(1000, "z" * 3_000_000, None, None, 1, 2, "x")]
    depth, levels = text_scores.DEPTH, [collections.defaultdict(collections.Counter) for _ in range(text_scores.DEPTH + 1)]
    for k, text, *_ in rows + [(1000, "z" * 20, None)]:
        raw = bytes(depth) + low(text) + b"\0"
        if zlib.crc32(str(k).encode()) % 5 != 1:
            for i in range(depth, len(raw)):
                for d in range(depth + 1):
                    levels[d][raw[i - d:i]][raw[i]] += 3_000_000 - 19 if k == 1000 and i == 2 * depth else 1
    dense = []
    for level in levels:
        kept = sorted((int.from_bytes(c), n) for c, n in level.items() if not c or n.total() >= 2)
        dense.append((np.array([c for c, _ in kept]), np.array([[n[b] for b in range(256)] for _, n in kept])))
    tree = context_tree.ContextTree(dense)
    got = by_id(text_scores.score_texts(docs.unionByName(spark.createDataFrame(every[-1:], SCHEMA))))
    for k, text, *_ in rows:
        want = tree.score(np.frombuffer(bytes(depth) + low(text) + b"\0", np.uint8)).astype(float).sum()
        assert got[k]["score"] == pytest.approx(want, rel=1e-4)


def test_word_scores(docs, rows):
    split = lambda t: re.findall(rb"[^\x20\x09-\x0D]+", low(t)) + [None]
    counts = collections.Counter(w for k, t, *_ in rows if zlib.crc32(str(k).encode()) % 5 != 1 for w in split(t))
    total, chance = sum(counts.values()), lambda w: math.log10((counts[w] + 0.5) / (sum(counts.values()) + 0.5 * (len(counts) + 1)))
    got = by_id(text_scores.score_texts(docs))
    for k, text, *_ in rows:
        assert (got[k]["n_tokens"], got[k]["train_tokens"]) == (len(split(text)), total) and got[k]["score"] < 0
        assert got[k]["base_score"] == pytest.approx(sum(map(chance, split(text))), rel=1e-9)


def test_source_mix_meets_targets(docs):
    got = source_mix.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
    assert got.filter("taken > 2 * size or taken < 0").isEmpty()
    for r in got.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 2 * source_mix.BLOCK_WORDS


def test_license_notices(spark):
    texts = ["Released under CC BY-SA 4.0. All rights\nreserved.", "the GNU General Public License, version 3 or later", "plain", None]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert (got[0]["base_labels"], got[0]["first_word"], got[0]["last_word"], got[0]["n_base"]) == ("cc-by,reserved", 2, 7, 2)
    assert "cc-by-sa-4.0" in got[0]["labels"] and "gpl-3.0-or-later" in got[1]["labels"] and got[2]["labels"] == "" and got[3]["n_words"] == 0


def test_matches_within_others_are_dropped(spark):
    rule = license_rules.Rule
    ordered = [rule("short", "b", "b c", 0.9), rule("long", "a", "a b c d", 0.4), rule("same", "b", "b c", 0.8), rule("partly", "d", "d e", 0.3)]
    texts = ["a b c d", "a b c d. B c", "b c", "a b c d e", "b " * 3000 + "c", "d e " * 3000 + "a b c d"]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ordered=ordered))
    assert [got[k]["labels"] for k in range(6)] == ["long", "long,short", "short", "long,partly", "short", "long,partly"]
    assert [got[k]["score"] for k in range(3)] == [0.4, 0.9, 0.9]


def shortest_text(pattern):
    """The shortest text that a rule's pattern describes, with the last of its alternatives."""
    def spell(parts):
        out = ""
        for kind, value in parts:
            name = str(kind)
            out += (chr(value) if name == "LITERAL" else "x" if name == "ANY" else spell(value[2]) * value[0] if name == "MAX_REPEAT"
                    else spell(value[1][-1]) if name == "BRANCH" else spell(value[-1]) if name == "SUBPATTERN"
                    else chr(value[0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0]))
        return out
    return spell(re._parser.parse(pattern))


def test_every_license_rule_finds_its_own_text(spark):
    ordered = license_rules.rules()
    texts = [(k, f"a {shortest_text(r.pattern)} b") for k, r in enumerate(ordered)]
    # Sentences of real notices, and one made up for each way to forbid copies.
    more = {"licensed": "Licensed under the terms of x", "apache": "the Apache License", "bsd": "a BSD License",
            "curl": "Copyright (c) 1996, Daniel Stenberg", "no-reproduction": "It may not be copied.",
            "mit-0": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
                     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
                     "persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED",
            "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
                    "THE SOFTWARE IS PROVIDED"}
    texts += [(len(ordered) + k, t) for k, t in enumerate(more.values())]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")))
    missed = [(label, texts[k][1], got[k]["labels"]) for k, label in enumerate([r.label for r in ordered] + list(more))
              if label not in got[k]["labels"].split(",")]
    assert not missed


def test_benchmark_phrases(spark, docs, rows):
    items = [(1, " ".join(rows[60][1].split()[5:30])), (2, "no such words here"), (3, None), (4, "a" * 120)]
    got = by_id(phrase_index.contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t))
    runs = {tuple(w[i:i + 10]) for w in (split(t) for _, t in items) if w for i in range(max(1, len(w) - 9))}
    for k, text, *_ in rows:
        w, hit = split(text), set()
        for n in {len(r) for r in runs}:
            hit |= {j for i in range(len(w) - n + 1) if tuple(w[i:i + n]) in runs for j in range(i, i + n)}
        assert (got[k]["n_words"], got[k]["n_hit"]) == (len(w), len(hit))


@pytest.mark.parametrize("run", [
    lambda d: token_counts.count_tokens(d, tokenizer_file("piece_bpe_32k.model")), exact_dedup.exact_groups, repeat_spans.remove_repeats,
    near_dedup.near_groups, language_id.identify_languages, text_scores.score_texts, source_mix.mix_sources, license_scan.scan_licenses])
def test_empty_table_gives_empty_result(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
