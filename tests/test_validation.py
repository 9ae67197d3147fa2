"""Request-body validation on bodies made up for the test."""

import json

import pytest

from churnwise.operators.validation import validate_records
from churnwise.sources.tables import FEATURE_FIELDS, FEATURE_NAMES

SENT = {"string": "some text", "integer": 5, "double": 2.5}


def body(_indent=None, _without=(), **changes):
    """A request made up for the test: a value of the right kind in every field, but for the changes."""
    fields = {name: SENT[dtype.typeName()] for name, dtype in FEATURE_FIELDS if name not in _without}
    return json.dumps(fields | changes, indent=_indent)


def checked(spark, text):
    return validate_records(spark.createDataFrame([(text,)], "body string")).first()


ACCEPTED = {
    "as sent": (body(), {"tenure": 5, "gender": "some text", "TotalCharges": 2.5}),
    "over several lines": (body(_indent=3) + "\n", {"tenure": 5}),
    "whole numbers as text": (body(tenure="+7", SeniorCitizen="\t0 "), {"tenure": 7, "SeniorCitizen": 0}),
    "a zero fraction, and true": (body(tenure=9.0, SeniorCitizen=True), {"tenure": 9, "SeniorCitizen": 1}),
    "no range, level or extra field is checked": (body(tenure=-3, Contract=" \u2011 ", more=["x" * 300]), {"tenure": -3, "Contract": " \u2011 "}),
    "numbers as text, and false": (body(MonthlyCharges="-0.5", TotalCharges=" 2E2 "), {"MonthlyCharges": -0.5, "TotalCharges": 200.0}),
    "a switch for a charge": (body(MonthlyCharges=False), {"MonthlyCharges": 0.0}),
}
FAILING = {
    "words and separators": (body(tenure="nine", TotalCharges="9,9"), ["TotalCharges", "tenure"]),
    "a fraction, and a number for text": (body(tenure=0.5, Partner=0), ["Partner", "tenure"]),
    "missing and null": (body(_without=["Contract"], gender=None), ["Contract", "gender"]),
    "not finite, and empty": (body(MonthlyCharges="Infinity", SeniorCitizen=" "), ["MonthlyCharges", "SeniorCitizen"]),
}
UNREADABLE = {"cut off": body()[:-9], "a list": "[3]", "a word": "true", "nothing": None, "empty": "", "text after it": body() + " xyz",
              "a bracket too many": body() + "}", "two objects": body() + body(), "two with a comma": body() + "," + body(),
              "the end of a list": body() + "] " + body(), "text before it": "x " + body()}


@pytest.mark.parametrize("case", ACCEPTED)
def test_accepted_bodies(spark, case):
    text, values = ACCEPTED[case]
    row = checked(spark, text)
    assert row.valid and row.errors == [] and {name: row[name] for name in values} == values


@pytest.mark.parametrize("case", [*FAILING, *UNREADABLE])
def test_rejected_bodies(spark, case):
    text, errors = FAILING.get(case) or (UNREADABLE[case], ["body"])
    row = checked(spark, text)
    assert not row.valid and row.errors == errors and all(row[name] is None for name in FEATURE_NAMES)


def test_rejection_reasons_sum_to_failures(spark, data_root):
    from churnwise.plans.requests import rejection_reasons_by_field, validated_requests
    data_dir = f"{data_root}/sf0.001"
    reasons = {r.field: r.num_requests for r in rejection_reasons_by_field(spark, data_dir).collect()}
    validated = validated_requests(spark, data_dir).select("valid", "errors").collect()
    expected = {}
    for row in validated:
        assert row.valid == (len(row.errors) == 0)
        for field in row.errors:
            expected[field] = expected.get(field, 0) + 1
    assert reasons == expected and reasons


def test_split_valid_plans_and_partitions(spark, data_root):
    from churnwise.operators.validation import split_valid
    from churnwise.plans.requests import validated_requests
    validated = validated_requests(spark, f"{data_root}/sf0.001")
    valid, rejected = split_valid(validated)
    total = validated.count()
    assert valid.count() + rejected.count() == total
    assert rejected.where("size(errors) = 0").count() == 0
