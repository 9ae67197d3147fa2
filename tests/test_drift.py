"""Quantile cuts and the stability index against their definitions."""

import math
import random
from collections import Counter

import pytest

from churnwise.operators.drift import population_stability, quantile_cuts
from churnwise.plans.monitoring import scoring_feature_drift
from churnwise.plans.requests import validated_requests
from churnwise.sources.customers import read_customers
from churnwise.sources.tables import FEATURE_FIELDS


def plain_cuts(values, parts=10):
    known = sorted(v for v in values if v is not None)
    return [known[-(-k * len(known) // parts) - 1] for k in range(1, parts)] if known else []


def test_cuts_are_exact(spark):
    draw = random.Random(4)
    rows = [(draw.choice([None, 0, 0, 0, 1]), draw.gauss(0, 1e6) if i % 7 else None, None) for i in range(977)]
    got = quantile_cuts(spark.createDataFrame(rows, "few int, many double, none double"), ["few", "many", "none"])
    assert got == {"few": plain_cuts(r[0] for r in rows), "many": plain_cuts(r[1] for r in rows), "none": []}


def test_known_index_and_missing_bins(spark):
    base = spark.createDataFrame([("a", 1.0), ("b", None)] * 50, "level string, number double")
    rows = [(1, "a", 1.0)] * 90 + [(1, "b", None)] * 10 + [(2, "a", 1.0), (2, "b", None), (3, "new", None), (3, None, 2.0)]
    got = {(r.month, r.feature): (r.num_rows, r.psi) for r in population_stability(
        base, spark.createDataFrame(rows, "month int, level string, number double"), "month", ["level"], ["number"]).collect()}
    assert got[1, "level"] == (100, pytest.approx(0.878890, abs=1e-6)) == got[1, "number"]
    assert got[2, "level"] == got[2, "number"] == (2, 0.0)
    part = lambda p, q: (q - p) * math.log(q / p)
    assert got[3, "level"] == (2, pytest.approx(2 * part(0.5, 1e-4) + 2 * part(1e-4, 0.5)))
    assert got[3, "number"] == (2, pytest.approx(part(0.5, 0.5) + part(0.5, 1e-4) + part(1e-4, 0.5)))


def test_nobody_scored_or_learned_from(spark):
    some, none = (spark.createDataFrame(rows, "month int, level string") for rows in ([(1, "a")], []))
    assert population_stability(some, none, "month", ["level"], []).count() == 0
    assert population_stability(none, some, "month", ["level"], []).first().psi == pytest.approx((1 - 1e-4) * math.log(1e4))


def test_drift_of_stored_requests(spark, data_root):
    """All features and months, recomputed row by row."""
    data_dir = f"{data_root}/sf0.001"
    base = [r.asDict() for r in read_customers(spark, data_dir).collect()]
    months = {}
    for r in validated_requests(spark, data_dir).filter("valid").collect():
        months.setdefault(r.received_at.date().replace(day=1), []).append(r.asDict())
    expected = {}
    for name, dtype in FEATURE_FIELDS:
        cuts = None if dtype.typeName() == "string" else plain_cuts(r[name] for r in base)
        bin_of = lambda v: v if v is None or cuts is None else sum(c < v for c in cuts)
        p = Counter(bin_of(r[name]) for r in base)
        for month, rows in months.items():
            q = Counter(bin_of(r[name]) for r in rows)
            shares = [(p[b] / len(base) or 1e-4, q[b] / len(rows) or 1e-4) for b in {*p, *q}]
            expected[month, name] = len(rows), sum((b - a) * math.log(b / a) for a, b in shares)
    got = {(r.month, r.feature): (r.num_requests, r.psi) for r in scoring_feature_drift(spark, data_dir).collect()}
    assert got.keys() == expected.keys() and len(got) >= 19
    for key, (size, psi) in expected.items():
        assert got[key] == (size, pytest.approx(psi, abs=1e-9)) and got[key][1] >= 0
