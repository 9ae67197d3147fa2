"""The customer history against a plain replay of all exports, however they are merged."""

import random
from datetime import datetime, timedelta

import pytest

from churnwise.sources.customers import EXPORT_TIME, KEY, clean_schema, latest_per_key, read_customers
from churnwise.sources.history import STATE_COLUMNS, build_customer_history, customers_as_of, merge_history

START = datetime(2025, 3, 1)


def made_exports():
    """Exports made up for the test: few states that return, missing values, copies, and one customer with most rows."""
    draw, rows = random.Random(11), []
    for customer in ["hot"] * 12 + ["a", "A", " a", "b", "c"]:
        for _ in range(6):
            state = {c: None for c in STATE_COLUMNS} | {"Contract": draw.choice(["One year", "", None]), "tenure": draw.choice([1, None]),
                                                        "Churn": draw.choice([0, 0, 1]), "TotalCharges": 1.5}
            rows.append((customer, START + timedelta(hours=len(rows), microseconds=draw.randrange(99)), state))
    rows += rows[::7]
    return rows


def replayed(rows):
    states = {}
    for customer, at, state in sorted(rows, key=lambda r: (r[0], r[1])):
        mine = states.setdefault(customer, [])
        if not mine or mine[-1][0] != state:
            if mine:
                mine[-1][2] = at
            mine.append([state, at, None])
    return sorted((c, since, until, *[s[k] for k in STATE_COLUMNS]) for c, found in states.items() for s, since, until in found)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_batches_in_any_order_give_the_same_history(spark, tmp_path, seed):
    rows, draw = made_exports(), random.Random(seed)
    expected = replayed(rows)
    draw.shuffle(rows)
    cuts = sorted(draw.sample(range(1, len(rows)), 3))
    batches = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
    for batch in [*batches, batches[0]]:
        frame = spark.createDataFrame([{KEY: c, EXPORT_TIME: t, **s} for c, t, s in batch], clean_schema())
        history = merge_history(spark, frame, str(tmp_path / "history"))
    got = sorted(history.select(KEY, "valid_from", "valid_to", *STATE_COLUMNS).collect(), key=lambda r: (r[0], r[1]))
    assert [tuple(r) for r in got] == expected
    moment = START + timedelta(hours=40)
    then = {r[KEY]: r.tenure for r in customers_as_of(history, moment).collect()}
    assert then == {c: row[STATE_COLUMNS.index("tenure")] for c, since, until, *row in expected if since <= moment and (not until or until > moment)}


def test_open_states_are_the_current_customers(spark, tmp_path, data_root):
    data_dir = f"{data_root}/sf0.001"
    history = build_customer_history(spark, data_dir, str(tmp_path / "history"))
    now = history.filter("valid_to is null").select(KEY, *STATE_COLUMNS)
    current = latest_per_key(read_customers(spark, data_dir)).select(KEY, *STATE_COLUMNS)
    assert now.exceptAll(current).isEmpty() and current.exceptAll(now).isEmpty()
