"""Declared schemas of the raw input tables and their readers.

Reading with a declared schema keeps a scan from inferring types from the
data, so a dirty file cannot silently change a column's type, and lets the
Parquet reader prune columns and push filters for each query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 19 request features, in the order of the scoring request model.
FEATURE_FIELDS = [
    ("gender", T.StringType()), ("SeniorCitizen", T.IntegerType()), ("Partner", T.StringType()),
    ("Dependents", T.StringType()), ("tenure", T.IntegerType()), ("PhoneService", T.StringType()),
    ("MultipleLines", T.StringType()), ("InternetService", T.StringType()),
    ("OnlineSecurity", T.StringType()), ("OnlineBackup", T.StringType()),
    ("DeviceProtection", T.StringType()), ("TechSupport", T.StringType()),
    ("StreamingTV", T.StringType()), ("StreamingMovies", T.StringType()), ("Contract", T.StringType()),
    ("PaperlessBilling", T.StringType()), ("PaymentMethod", T.StringType()),
    ("MonthlyCharges", T.DoubleType()), ("TotalCharges", T.DoubleType()),
]
FEATURE_NAMES = [name for name, _ in FEATURE_FIELDS]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SUBSCRIBERS = _struct(
    [("customerID", T.StringType())]
    + [(n, T.StringType() if n == "TotalCharges" else t) for n, t in FEATURE_FIELDS]
    + [("Churn", T.StringType()), ("exported_at", T.TimestampType())]
)

SCORE_REQUESTS = _struct([
    ("request_id", T.LongType()), ("customerID", T.StringType()), ("channel", T.StringType()),
    ("sent_at", T.TimestampType()), ("received_at", T.TimestampType()), ("body", T.StringType()),
])

SUPPORT_TICKETS = _struct([
    ("ticket_id", T.LongType()), ("customerID", T.StringType()), ("opened_at", T.TimestampType()),
    ("channel", T.StringType()), ("body", T.StringType()),
])

TICKET_EMBEDDINGS = _struct([
    ("ticket_id", T.LongType()), ("encoder", T.StringType()), ("embedded_at", T.TimestampType()),
    ("embedding", T.ArrayType(T.FloatType())),
])

OFFER_TRIALS = _struct([
    ("customerID", T.StringType()), ("experiment", T.StringType()), ("arm", T.StringType()),
    ("assigned_at", T.TimestampType()), ("Contract", T.StringType()), ("tenure", T.IntegerType()),
    ("MonthlyCharges", T.DoubleType()), ("churned", T.IntegerType()),
])

MODEL_RUNS = _struct([
    ("run_id", T.LongType()), ("experiment", T.StringType()), ("run_name", T.StringType()),
    ("model_type", T.StringType()), ("status", T.StringType()), ("started_at", T.TimestampType()),
    ("params", T.MapType(T.StringType(), T.StringType())),
    ("metrics", T.MapType(T.StringType(), T.DoubleType())),
    ("artifact_uri", T.StringType()),
])

HOLDOUT_SCORES = _struct([
    ("run_id", T.LongType()), ("customerID", T.StringType()), ("scored_at", T.TimestampType()),
    ("Churn", T.IntegerType()), ("churn_probability", T.DoubleType()),
])

SCHEMAS = {
    "subscribers": SUBSCRIBERS,
    "score_requests": SCORE_REQUESTS,
    "support_tickets": SUPPORT_TICKETS,
    "ticket_embeddings": TICKET_EMBEDDINGS,
    "offer_trials": OFFER_TRIALS,
    "model_runs": MODEL_RUNS,
    "holdout_scores": HOLDOUT_SCORES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema; stored column names may be padded with white space."""
    path = table_path(data_dir, name)
    padded = {c.strip(): c for c in spark.read.parquet(path).columns if c != c.strip()}
    if not padded:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    found = T.StructType([T.StructField(padded.get(f.name, f.name), f.dataType) for f in SCHEMAS[name].fields])
    return spark.read.schema(found).parquet(path).toDF(*SCHEMAS[name].names)
