"""Whitened embeddings and vector codes against plain exact computations with Python integers."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from churnwise.llm.vector_codes import vector_codes
from churnwise.llm.whitening import exact_covariance, whitened_components

SCHEMA = "vec_id long, embedding array<float>, label int, n int, code string"


def made_vectors(count, width, seed=5):
    """Correlated vectors made up for the test, each with a label and columns whose names the operators use too."""
    draw = np.random.default_rng(seed)
    x = (draw.normal(size=(count, width)) @ draw.normal(size=(width, width)) * 0.1).astype(np.float32)
    return [(i, [float(v) for v in row], [None, 1, 1, 1, 2][i % 5], 7, "x") for i, row in enumerate(x)]


ODD = [(900, None, 1, 1, "x"), (901, [], 1, 1, "x"), (902, [0.5] * 3, 1, 1, "x"), (903, [None] + [0.1] * 19, 1, 1, "x"),
       (904, [math.nan] + [0.1] * 19, 1, 1, "x"), (905, [math.inf] + [0.1] * 19, 2, 1, "x")]


def as_integers(rows, scale, shift=0):
    return [[math.floor(scale * v) + shift for v in r[1]] for r in rows]


@pytest.mark.parametrize("outlier", [0.0, 3e7, 1e16])
def test_whitening_matches_exact_sums(spark, outlier):
    rows = made_vectors(400, 20)
    rows[3] = (None, *rows[3][1:])
    rows += [rows[7], (500, [outlier] + rows[9][1][1:], None, 7, "x")]
    if outlier:
        rows[-1] = (500, [float(np.float32(outlier)), *rows[9][1][1:]], None, 7, "x")
    got = whitened_components(spark.createDataFrame(rows + ODD, SCHEMA).repartition(3)).collect()
    x = as_integers(rows, 1024, 100_000)
    n, sums = len(x), [sum(c) for c in zip(*x)]
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    cov = np.array([[float(Fraction(sum((n * r[i] - sums[i]) * (n * r[j] - sums[j]) for r in x), n**3)) for j in range(20)] for i in range(20)])
    values, vectors = np.linalg.eigh(cov)
    mine = {(r.vec_id, r.component): r for r in got}
    for i in (0, 100, 500):
        row = x[-1] if i == 500 else x[i]
        exact = sum((n * v - s) ** 2 for v, s in zip(row, sums))
        away = np.array([float(Fraction(n * v - s, n)) for v, s in zip(row, sums)])
        for c in range(1, 9):
            assert mine[i, c].deviation == (exact if exact < 2**63 else None)
            assert mine[i, c].explained == pytest.approx(values[-c] / np.trace(cov), rel=1e-9, abs=1e-15)
            if outlier < 1e9:
                assert abs(mine[i, c].whitened) == pytest.approx(abs(away @ vectors[:, -c]) / values[-c] ** 0.5, rel=1e-5, abs=1e-6)
    assert got[0].identity_error < 1e-4 or outlier > 1e9


def test_covariance_of_two_dimensions(spark):
    n, total, cov = exact_covariance(spark.createDataFrame([(0, [0.0, 1.0]), (1, [1.0, 3.0])], "vec_id long, embedding array<float>"), 2)
    assert (n, total) == (2, [201024, 204096]) and cov.tolist() == [[512.0**2, 2 * 512.0**2], [2 * 512.0**2, 4 * 512.0**2]]


def test_vectors_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert {(r.component, r.deviation, r.whitened, r.identity_error) for r in whitened_components(same).collect()} == {(1, 0, None, None), (2, 0, None, None)}
    none = spark.createDataFrame(ODD[:1], SCHEMA)
    assert whitened_components(none).count() == vector_codes(none).count() == 0


def plain_codes(rows, parts, entries, rounds):
    x = as_integers(rows, 256)
    width = -(-len(x[0]) // parts)
    cut = [[(v + [0] * (parts * width - len(v)))[p * width:(p + 1) * width] for p in range(parts)] for v in x]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, rows[i][1]))
    books = [[list(cut[i][p]) for i in order[:entries]] for p in range(parts)]
    far = lambda a, b: sum((u - v) ** 2 for u, v in zip(a, b))
    choose = lambda: [[min((far(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for v in cut]
    for _ in range(rounds):
        chosen = choose()
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [v[p] for v, c in zip(cut, chosen) if c[p][1] == k]
                if mine:
                    books[p][k] = [sum(c) // len(mine) for c in zip(*mine)]
    named = hashlib.sha256(",".join(str(v) for b in books for e in b for v in e).encode()).hexdigest()
    return [("".join(f"{k:02x}" for _, k in c), sum(d for d, _ in c)) for c in choose()], named


@pytest.mark.parametrize("outlier", [0.5, 1e6, 1e12])
def test_codes_match_plain_search(spark, outlier):
    draw = random.Random(3)
    rows = made_vectors(300, 20)
    draw.shuffle(rows)
    rows += [rows[0], (None, rows[1][1], 9, 7, "x"), (-5, [float(np.float32(outlier)), *rows[2][1][1:]], None, 7, "x")]
    got = vector_codes(spark.createDataFrame(rows + ODD, SCHEMA).repartition(3)).collect()
    codes, named = plain_codes(rows, 16, 64, 2)
    by_label = {}
    for r, (_, error) in zip(rows, codes):
        by_label[r[2]] = by_label.get(r[2], 0) + error
    fits = lambda v: v if v < 2**63 else None
    expected = [(r[0], code, fits(error), fits(by_label[r[2]]), named) for r, (code, error) in zip(rows, codes)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_rare_labels_get_their_own_sum(spark):
    """More labels than may be joined as hot ones."""
    rows = [(i, [i * 0.01, (i * 37 % 101) * 0.1], i // 2 if i > 1000 else 0) for i in range(4000)]
    got = vector_codes(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), parts=2, entries=8).collect()
    sums = {}
    for r in got:
        sums[rows[r.vec_id][2]] = sums.get(rows[r.vec_id][2], 0) + r.error
    assert len(got) == 4000 and all(r.label_error == sums[rows[r.vec_id][2]] for r in got)
