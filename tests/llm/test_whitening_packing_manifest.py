"""Whitening, sequence packing and manifests against plain brute-force versions, on rows made up for the tests."""

import hashlib
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotlens.llm import contour_eigen, length_packing, merkle_manifest, queries, whitening
from depotlens.llm.queries import tokenizer_file


@pytest.mark.parametrize("values", [np.linspace(1, 9, 40), np.ones(12), np.r_[5, 5, 5, np.zeros(9)], np.logspace(6, -6, 30), [1, 1 - 1e-8, .5], [2]])
def test_contour_integration_finds_the_leading_eigenpairs(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    matrix = (turn * np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = contour_eigen.leading_eigenpairs(matrix, 4)
    assert np.allclose(found, np.sort(values)[::-1][:4], rtol=1e-12, atol=1e-12 * max(values))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-12)


def test_whitening_equals_a_dense_solution(spark, tmp_path):
    pick = np.random.default_rng(5)
    vectors = (pick.standard_normal((90, 6)) * [9, 5, 3, 2, 1, .5] + 1e6).astype(np.float64).tolist()
    odd = [None, [], [None] * 6, [math.inf] * 6, [math.nan] + [0.0] * 5, [1.0, 2.0]]
    rows = [(k, v, 1) for k, v in enumerate(vectors + vectors[:7] + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long").repartition(3)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.whitened_components(spark, str(tmp_path)).toPandas()
    x = np.floor(np.array(vectors) * 256).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * 97 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for part in range(1, 5):
        own = got[got["component"] == part].sort_values("vec_id")
        wanted = (x[own["vec_id"] % 90] - sums / n) @ axes[:, -part] / math.sqrt(values[-part])
        assert np.allclose(own["whitened"] * np.sign(own["whitened"].iloc[0]), wanted * np.sign(wanted[0]), atol=1e-7)
        assert np.allclose(own["explained"], values[-part] / values.sum())
        assert own["deviation"].tolist() == [sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[k % 90], sums)) for k in own["vec_id"]]


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(3)], "vec_id long, embedding array<double>")
    assert [r["whitened"] for r in whitening.whiten(same).collect()] == [[]] * 3
    assert whitening.whiten(same.limit(0)).collect() == []
    far = spark.createDataFrame([(1, [1e300]), (2, [0.0])], "vec_id long, embedding array<double>")
    assert [r["deviation"] for r in whitening.whiten(far).collect()] == [None, None]


def made_up_documents(spark):
    pick = random.Random(8)
    text = lambda n: " ".join(pick.choice(["one", "Two", "straße", "4", "x,y"]) for _ in range(n))
    rows = [(k, text(pick.choice([1, 3, 9, 30, 45, 80, 200])), pick.choice(["en", "en", "en", "de", None, ""]), pick.choice(["s", None]), 7) for k in range(150)]
    rows += [rows[3], rows[3], (None, None, None, None, None), (None, "", "zz", "s", 0), (900, text(3000), "one", "s", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("hash", F.lit(1)).repartition(3)


def test_every_token_is_packed_once_without_gaps(spark):
    rows, docs = made_up_documents(spark)
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 64
    wanted = [(r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in rows]
    pieces = length_packing.pack_documents(docs, path, 0, capacity, with_ids=True)
    got = pieces.collect()
    cut = [(doc, k, k * capacity, len(part := ids[k * capacity:(k + 1) * capacity]), zlib.crc32(np.array(part, "<u4").tobytes()))
           for doc, ids in wanted for k in range(-(-len(ids) // capacity))]
    key = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(cut, key=key)
    sequences = {r["sequence_id"]: r["ids"] for r in length_packing.packed_sequences(pieces).collect()}
    for number, ids in sequences.items():
        own = sorted((r for r in got if r["sequence_id"] == number), key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        assert ids == [i for r in own for i in r["ids"]] and len(ids) <= capacity
    assert length_packing.pack_documents(docs.limit(0), path, 0).collect() == []


@pytest.mark.parametrize("seed", range(4))
def test_packings_come_close_to_the_fewest_sequences(seed):
    pick = np.random.default_rng(seed)
    lengths = np.clip(pick.lognormal(5, 1 + seed / 3, 5000).astype(int), 1, 2048)
    counts = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True))}
    plan = length_packing.packing_plan(counts, 2048)
    ends = plan[:, 3] + -(-np.array([counts[k] - first for k, first in plan[:, :2].tolist()]) // plan[:, 2])
    least = max(-(-int(lengths.sum()) // 2048), int((lengths > 1024).sum()))
    last = {row[0]: k for k, row in enumerate(plan.tolist())}
    assert max(ends[k] for k in last.values()) <= least * 1.01 + 1


def brute_manifest(rows, lowered):
    """Leaf, subroot, root, proof hash and folded root of every row, built on lists."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    code = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda doc_id, text, lang, source, n: sha("".join(map(code, (doc_id, source, lang, n, text))))

    def climb(nodes):
        paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
        while len(level) > 1:
            for k, p in enumerate(at):
                run = p // 8 * 8
                paths[k].append((level[run:p], level[p + 1:run + 8]))
            level, at = [sha("".join(level[k:k + 8])) for k in range(0, len(level), 8)], [p // 8 for p in at]
        return level[0], paths

    groups, out = {}, []
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees[g] = climb([leaf(*r) for r in groups[g]])
    root, upper = climb([trees[g][0] for g in order])
    for g, over in zip(order, upper):
        for r, path in zip(groups[g], trees[g][1]):
            path, node = path + over, leaf(r[0], lowered(r), *r[2:])
            for before, after in path:
                node = sha("".join(before) + node + "".join(after))
            out.append((r[0], leaf(*r), trees[g][0], root, sha("".join(h for level in path for side in level for h in side)), node, node == root))
    return out


@pytest.mark.parametrize("levels", [1, merkle_manifest.LEVELS])
def test_manifest_equals_trees_built_on_lists(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", merkle_manifest.FANOUT ** levels)
    rows, docs = made_up_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = lambda r: r[1].translate(lower) if r[0] is not None and r[1] and zlib.crc32(str(r[0]).encode()) % 3 == 0 else r[1]
    got = [tuple(r) for r in queries.dataset_manifest(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(brute_manifest(rows, tampered), key=str)
    assert {r[-1] for r in got} == {True, False}


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "en", "text")], "doc_id long, lang string, text string")
    only = merkle_manifest.manifest(docs, ["text"], "lang", "doc_id").first()
    assert only["leaf"] == only["subroot"] == only["root"] == hashlib.sha256(b"4:text").hexdigest() and only["proof"] == []
    assert merkle_manifest.manifest(docs.limit(0), ["text"], "lang", "doc_id").collect() == []
