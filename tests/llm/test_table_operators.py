"""Hash trees, repeated lines and whitening against brute force, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import line_runs, merkle, whitening

DOCS = "doc_id long, source string, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The root over ``nodes`` and the siblings' hashes of each leaf, run together."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = k // 16 * 16
            beside[i] += "".join(nodes[run:k] + nodes[k + 1:run + 16])
        nodes, at = [sha(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)], [k // 16 for k in at]
    return nodes[0], beside


def null_first(value):
    return value is not None, value


def test_hash_tree_equals_brute_force(spark):
    rows = [(i, "hot", f"text {i}") for i in range(300)] + [(1000 + i, f"é{i}", None) for i in range(20)]
    rows += [(2000, None, ""), (2001, None, "漢字"), (None, "hot", "no id"), (5, "hot", "text 5"), (5, "hot", "other")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, DOCS).withColumn("Root", F.lit("clash"))
    leaf = merkle.row_hash(F.col("doc_id"), F.col("source"), F.col("text"))
    proved = merkle.prove(df.withColumn("leaf", leaf), "leaf", "source", ["doc_id"])
    got = sorted((r.leaf, r.subroot, r.root, r.beside) for r in proved.withColumn(
        "beside", merkle.path_text(F.col("path"))).collect())
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((null_first(row[0]), sha(*map(field, row))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [h for _, h in sorted(groups[s])] for s in order}
    trees = {s: tree(leaves[s]) for s in order}
    root, tops = tree([trees[s][0] for s in order])
    assert got == sorted((h, trees[s][0], root, beside + top) for s, top in zip(order, tops)
                         for h, beside in zip(leaves[s], trees[s][1]))
    wrong = F.when(F.col("doc_id") == 7, F.lit("0" * 64)).otherwise(F.col("leaf"))
    failed = proved.where(merkle.fold(wrong, F.col("path")) != F.col("root"))
    assert [r.doc_id for r in failed.collect()] == [7]


@pytest.mark.parametrize("n", [0, 1])
def test_smallest_hash_trees(spark, n):
    df = spark.createDataFrame([(1, "s", "t")][:n], DOCS).withColumn("leaf", F.sha2("text", 256))
    rows = merkle.prove(df, "leaf", "source", ["doc_id"]).collect()
    assert [(r.leaf, r.subroot, r.root, r.path) for r in rows] == [(sha("t"), sha("t"), sha("t"), [])][:n]


def expected_lines(rows, least_documents, least_chars):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})

    holders = defaultdict(list)
    for doc, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            if len(k) >= least_chars:
                holders[k].append(-1 if doc is None else doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc is None or len(holders[key(line)]) < least_documents
                or max(holders[key(line)]) == doc]
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("batches", [1, 9])
def test_repeated_lines_equal_brute_force(spark, batches):
    r = random.Random(3)
    pool = ["short", "Ünïcode of ten", " a line that many hold ", "A LINE that many hold\r", "漢字漢字漢字漢字漢字", ""]
    pool += [f"line number {i}" for i in range(60)]
    rows = [(i, "\n".join(r.choices(pool, k=r.randrange(1, 12)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "\n\n"), (None, "a line that many hold"), (503, "line number 1\n" * 2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("N_Lines", F.lit("clash"))
    out = line_runs.drop_repeated_lines(df, least_chars=10, batches=batches)
    got = [(x.doc_id, x.n_lines, x.n_dropped, x.kept_text) for x in out.collect()]
    assert sorted(got, key=repr) == sorted(expected_lines(rows, 3, 10), key=repr)
    assert line_runs.drop_repeated_lines(df.limit(0)).count() == 0


def test_runs_are_compacted(spark):
    runs = line_runs.LineRuns(spark, 3)
    for i in range(9):
        runs.add(spark.createDataFrame([(100 - i, b"x"), (100 - i, bytes([i]))], "doc_id long, line binary"))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert [tuple(r) for r in runs.repeated().collect()] == [(b"x", 100)]


def covariance(rows, scale=256):
    grid = np.unique([np.floor(np.array(v) * scale) for v in rows], axis=0)
    centred = grid - grid.mean(0)
    return grid, centred.T @ centred / len(grid)


def test_whitening_equals_eigenvectors(spark):
    r = np.random.default_rng(5)
    vectors = (r.standard_normal((300, 7)) * [3, 2.9, 1, 1, .5, .1, 0] + 5).tolist()
    odd = [None, [], [1.0] * 3, [math.nan] * 7, [None] * 7, [math.inf] + [1.0] * 6]
    rows = list(enumerate(vectors + vectors[:40] * 5 + odd))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("Whitened", F.lit("clash"))
    model = whitening.fit_whitening(df, "embedding")
    grid, v = covariance(vectors)
    values = np.linalg.eigvalsh(v)[::-1]
    assert model.n == len(grid) and model.sums == grid.sum(0).astype(int).tolist()
    assert np.allclose(model.variances, values[:4], rtol=1e-12) and model.identity_error < 1e-9
    assert np.abs(v @ model.components.T - model.components.T * model.variances).max() < 1e-9 * values[0]
    got = {x.vec_id: x for x in whitening.whiten(df, "embedding", model).collect()}
    assert sorted(got) == list(range(500))
    x = np.floor(np.array(vectors[3]) * 256)
    assert got[3].deviation == int(((len(grid) * x - grid.sum(0)) ** 2).sum())
    assert np.allclose(got[3].whitened, (x - grid.mean(0)) @ model.components.T / np.sqrt(model.variances))


def test_whitening_of_few_and_equal_directions(spark):
    schema = "vec_id long, embedding array<double>"
    empty = spark.createDataFrame([(1, None)], schema)
    nothing = whitening.fit_whitening(empty, "embedding")
    assert nothing.n == 0 and whitening.whiten(empty, "embedding", nothing).count() == 0
    one = whitening.fit_whitening(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema), "embedding")
    assert one.n == 1 and len(one.variances) == 0
    # Eight equal variances: every step closes a subspace, and four components still come out.
    ends = [(i, [s if i == j else 0.0 for j in range(8)]) for i in range(8) for s in (1.0, -1.0)]
    model = whitening.fit_whitening(spark.createDataFrame(ends, schema), "embedding")
    assert np.allclose(model.variances, 256 ** 2 / 8) and model.identity_error < 1e-9
    large = whitening.fit_whitening(spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 1.0])], schema), "embedding")
    far = whitening.whiten(spark.createDataFrame([(1, [1e300, 0.0])], schema), "embedding", large).first()
    assert far.deviation is None
