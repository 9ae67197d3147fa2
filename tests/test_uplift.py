"""Offer effects learned from a made-up trial whose offer works for new customers only."""

import numpy as np

from churnwise.operators.uplift import expected_reduction
from churnwise.plans.customers import UPSERT_LATEST_CUSTOMERS_SQL
from churnwise.plans.experiments import offer_response_targets

FEATURES = ["tenure", "MonthlyCharges"]


def test_effect_is_found_where_it_is(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(20_000):
        arm, tenure = ("treatment", "control")[i % 2], i // 2 % 73
        rate = 0.2 if arm == "treatment" and tenure < 12 else 0.5
        rows.append((f"{i:05d}", arm, int(rng.random() < rate), tenure, float(rng.uniform(20, 110))))
    trial = spark.createDataFrame(rows, "customerID string, arm string, churned int, tenure int, MonthlyCharges double")
    customers = spark.createDataFrame([(f"{t}-{c}", t, float(c)) for t in range(73) for c in (20, 50, 80, 110)] + [("x", None, 5.0), ("y", 3, None)],
                                      "customerID string, tenure int, MonthlyCharges double")
    found = {(r.tenure, r.MonthlyCharges): r.expected_reduction for r in expected_reduction(trial, customers, FEATURES).collect()}
    assert found.pop((None, 5.0)) is None and found.pop((3, None)) is None
    new, old = ([v for (t, _), v in found.items() if (t < 12) == is_new] for is_new in (True, False))
    assert 0.2 <= np.mean(new) <= 0.4 and -0.1 <= np.mean(old) <= 0.1
    again = expected_reduction(trial.orderBy("churned").repartition(5), customers, FEATURES)
    assert {(r.tenure, r.MonthlyCharges): r.expected_reduction for r in again.dropna().collect()} == found
    one_arm = expected_reduction(trial.where("arm = 'control'"), customers, FEATURES)
    assert one_arm.where("expected_reduction IS NOT NULL").count() == 0 and one_arm.count() == customers.count()


def test_targets_are_the_active_monthly_customers(spark, duck, data_root):
    folder = f"{data_root}/sf0.01"
    rows = offer_response_targets(spark, folder).collect()
    assert all(a.expected_reduction > b.expected_reduction or (a.expected_reduction == b.expected_reduction and a.customerID < b.customerID)
               for a, b in zip(rows, rows[1:]) if b.expected_reduction is not None)
    wanted = duck(folder).execute(f"""SELECT customerID FROM ({UPSERT_LATEST_CUSTOMERS_SQL})
        WHERE Contract = 'Month-to-month' AND Churn = 0""").fetchall()
    assert sorted(r.customerID for r in rows) == sorted(c for c, in wanted)
