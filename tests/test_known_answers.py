"""Small inputs built by the tests, with answers worked out by hand."""

import pytest
from pyspark.sql import functions as F

from churnwise.functions.cleaning import binarize_label, coerce_numeric
from churnwise.functions.rounding import pct_rounded
from churnwise.operators import experiments as X
from churnwise.operators import features as FE
from churnwise.operators import metrics as M
from churnwise.operators import reports as R


def test_coerce_numeric_and_label(spark):
    texts = [" ", "", None, "abc", "NaN", "1d", " 1.5 ", "1e3", "1,925.85", "\t42\n", "-3", "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_numeric(F.col("t"))).collect()]
    assert got == [0, 0, 0, 0, 0, 0, 1.5, 1000, 0, 42, -3, 0]
    labels = spark.createDataFrame([(t,) for t in ["Yes", "No", "yes", " Yes", None]], "t string")
    assert [r[0] for r in labels.select(binarize_label(F.col("t"))).collect()] == [1, 0, 0, 0, 0]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5)], "a long, n long")
    got = [r[0] for r in df.select(pct_rounded(F.col("a"), F.col("n"))).collect()]
    assert got == [12.5, 33.33, 66.67, 0.0]
    half = spark.createDataFrame([(1, 16)], "a long, n long")
    assert half.select(pct_rounded(F.col("a"), F.col("n"), 1)).first()[0] == 6.3


def test_tenure_cohorts(spark):
    tenures = [0, 6, 7, 12, 13, 24, 25, 48, 49, None]
    df = spark.createDataFrame([(f"c{i}", t, 0, 10.0) for i, t in enumerate(tenures)],
                               "customerID string, tenure int, Churn int, MonthlyCharges double")
    got = [(r.tenure_cohort, r.num_customers) for r in R.cohort_rate(df).collect()]
    assert got == [("0-6 months", 2), ("7-12 months", 2), ("13-24 months", 2), ("25-48 months", 2),
                   ("49+ months", 2)]


def test_rank_running_total_and_tiles(spark):
    charges = spark.createDataFrame([("a", "M", 90.0), ("b", "M", 90.0), ("c", "M", 80.0), ("d", "M", None)],
                                    "customerID string, Contract string, MonthlyCharges double")
    ranks = [r.charge_rank_in_contract for r in R.rank_within(charges).collect()]
    assert ranks == [1, 1, 3, 4]
    rows = [("a", 1, 1), ("b", 1, 0), ("c", 1, 1), ("d", 2, 1), ("e", 3, 0), ("f", 3, 1)]
    df = spark.createDataFrame([(k, t, y, None) for k, t, y in rows],
                               "customerID string, tenure int, Churn int, exported_at timestamp")
    assert [r.cumulative_churned for r in R.running_total(df).collect()] == [2, 2, 2, 3, 4, 4]
    tiles = R.assign_tiles(df).orderBy("customerID").collect()
    assert [r.tenure_quartile for r in tiles] == [1, 1, 2, 2, 3, 4]


def _trial(spark):
    rows = ([("control", 1)] * 20 + [("control", 0)] * 30 + [("treatment", 1)] * 10 + [("treatment", 0)] * 40)
    return spark.createDataFrame([(f"c{i}", a, y, 50.0 + i % 7) for i, (a, y) in enumerate(rows)],
                                 "customerID string, arm string, churned int, MonthlyCharges double")


def test_experiment_statistics(spark):
    df = _trial(spark)
    chi = X.chi_square(X.contingency(df)).first()
    assert chi.chi_square == pytest.approx(3.857143, abs=1e-6)
    assert chi.p_value == pytest.approx(0.049535, abs=1e-6)
    assert chi.dof == 1 and chi.significant
    stats = X.two_arm_stats(df).first()
    assert stats["diff"] == pytest.approx(-0.2)
    assert stats.ci_low == pytest.approx(-0.375308, abs=1e-6)
    assert stats.ci_high == pytest.approx(-0.024692, abs=1e-6)
    assert stats.chi_square == pytest.approx(3.857143, abs=1e-6)
    t = X.t_test(df).first()
    assert t.t_stat == pytest.approx(-2.213594, abs=1e-6)
    assert t.dof == 98
    assert t.p_value == pytest.approx(0.029176, abs=1e-6)


def test_contingency_keeps_empty_cells(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 0)], "arm string, churned int")
    cells = {(r.arm, r.churned): (r.observed, r.expected) for r in X.contingency(df).collect()}
    assert cells[("a", 0)][0] == 0 and cells[("b", 1)][0] == 0
    assert sum(o for o, _ in cells.values()) == 3


def test_arm_assignment_is_reproducible(spark):
    ids = spark.range(4000).select(F.format_string("%04d-ABCDE", "id").alias("customerID"))
    one = {r.customerID: r.arm for r in X.assign_arms(ids, seed=42).collect()}
    two = {r.customerID: r.arm for r in X.assign_arms(ids.repartition(7).orderBy(F.rand(3)), seed=42).collect()}
    other = {r.customerID: r.arm for r in X.assign_arms(ids, seed=7).collect()}
    assert one == two and one != other
    share = sum(a == "treatment" for a in one.values()) / len(one)
    assert abs(share - 0.5) <= 4 * (0.25 / len(one)) ** 0.5


def test_classification_metrics_and_auc(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (1, 0, 0.6), (1, 1, 0.6), (1, 1, 0.9)],
                               "run_id long, Churn int, churn_probability double")
    m = M.classification_metrics(df).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == pytest.approx((0.75, 2 / 3, 1.0, 0.8))
    assert M.roc_auc(df).first().auc == pytest.approx(0.875)
    assert M.binned_roc_auc(df).first().auc_approx == pytest.approx(0.875)


def test_decisions(spark):
    df = spark.createDataFrame([(p,) for p in [0.39996, 0.4, 0.46125, 0.5, 0.7]], "churn_probability double")
    got = [(r.churn_probability, r.churn_prediction, r.risk_tier) for r in M.decide(df).collect()]
    assert got == [(0.4, 0, "low"), (0.4, 0, "medium"), (0.4613, 0, "medium"), (0.5, 1, "medium"), (0.7, 1, "high")]


def test_layout_and_encoding(spark):
    train = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "x string, v double")
    layout = FE.fit_layout(train, exclude=())
    assert layout.names == ["v", "x_b", "x_c"]
    rows = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0), ("z", 1.0), (None, None)], "x string, v double")
    got = [r.features for r in FE.encode(rows, layout, keep=()).collect()]
    assert got == [[1.0, 0.0, 0.0], [1.0, 1.0, 0.0], [1.0, 0.0, 1.0], [1.0, 0.0, 0.0], [None, 0.0, 0.0]]


def test_stratified_split_counts(spark):
    rows = [(f"n{i}", None, 0) for i in range(73)] + [(f"p{i}", None, 1) for i in range(27)]
    df = spark.createDataFrame(rows, "customerID string, exported_at timestamp, Churn int")
    split = FE.stratified_split(df)
    counts = {(r.Churn, r.split): r["count"] for r in split.groupBy("Churn", "split").count().collect()}
    assert counts[(0, "test")] == 15 and counts[(1, "test")] == 5
    again = FE.stratified_split(df.repartition(5))
    assert sorted(split.collect()) == sorted(again.collect())


def test_standardize(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("b", None, 2.0), ("c", None, 3.0)],
                               "customerID string, exported_at timestamp, v double")
    got = [r.v_z for r in FE.standardize(df, df, ["v"]).orderBy("customerID").collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_expected_revenue_of_three_customers(spark):
    from churnwise.operators.outlook import expected_revenue
    rows = [("a", None, 1, 10.0, 0), ("b", None, 2, 10.0, 1), ("c", None, 2, 10.0, 0), ("d", "x", None, 10.0, 0), ("e", "x", 3, None, 0)]
    got = expected_revenue(spark.createDataFrame(rows, "customerID string, Contract string, tenure int, MonthlyCharges double, Churn int"))
    assert sorted(map(tuple, got.collect())) == [("a", 0.5, 60.0), ("c", 1.0, 120.0), ("d", None, None), ("e", 1.0, None)]
