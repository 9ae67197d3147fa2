"""Stored tables outlast a session, and imports and training give the same result however the rows lie."""

import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from churnwise.operators import experiments as X
from churnwise.operators import features as FE
from churnwise.operators import models as MO
from churnwise.operators.validation import validate_records
from churnwise.plans.training import train_model
from churnwise.sources.customers import clean_customers, read_customers
from churnwise.sources.tables import read_table

ONE_PROCESS = """
import sys
from churnwise.session import build_session
from churnwise.plans.customers import query_stored_customers, upsert_latest_customers
from churnwise.plans.requests import stream_validate_score_requests
from churnwise.session import source_tag, work_path
from churnwise.sources.customers import current_version
shared, data = sys.argv[1:]
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": shared})
table = work_path(spark, "tables", source_tag(spark, data), "current_customers")
print("before", (current_version(spark, table) or "none").rsplit("/", 1)[-1])
print("rows", upsert_latest_customers(spark, data).count(), stream_validate_score_requests(spark, data).count(),
      query_stored_customers(spark, data, "SELECT count(*) FROM customers").first()[0])
"""


def test_second_process_finds_stored_tables_and_streams(tmp_path, data_root):
    said = [subprocess.run([sys.executable, "-c", ONE_PROCESS, str(tmp_path), f"{data_root}/sf0.001"], text=True, check=True,
                           capture_output=True, cwd=Path(__file__).resolve().parents[1]).stdout.split("\n") for _ in range(2)]
    assert said[0][0] == "before none" and said[1][0] == "before version=000001"
    assert said[0][1] == said[1][1]


def test_padded_columns_of_a_parquet_table(spark, tmp_path, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "subscribers")
    raw.withColumnRenamed("Contract", " Contract ").write.parquet(str(tmp_path / "subscribers.parquet"))
    assert read_customers(spark, str(tmp_path)).exceptAll(clean_customers(raw)).isEmpty()


def test_repeated_field_takes_its_last_value(spark):
    row = validate_records(spark.createDataFrame([('{"tenure": "x", "gender": 1, "gender": "a", "tenure": 3}',)], "body string"),
                           sent=("gender", "tenure")).first()
    assert (row.sent_gender, row.sent_tenure, len(row.errors)) == ("a", 3, 17)


def _people(spark, levels):
    return spark.range(20_000).select(
        F.col("id").cast("string").alias("customerID"), F.lit(None).cast("timestamp").alias("exported_at"),
        F.concat(F.lit("level "), F.col("id") % levels).alias("plan"), (F.col("id") % 97).cast("double").alias("charge"),
        (F.xxhash64("id") % 100 + F.col("id") % 97 > 60).cast("int").alias("Churn"))


def test_five_thousand_levels_encode_and_train(spark):
    people = _people(spark, 5000)
    model, layout = train_model(people, "random_forest", {"numTrees": 2, "maxDepth": 2})
    assert len(layout.names) == 5000
    row = FE.encode(people.where("customerID = '7'"), layout).first()
    assert row.features[0] == 7.0 and sum(row.features[1:]) == 1.0
    assert MO.score(people.limit(5), model).where("churn_probability between 0 and 1").count() == 5


def test_training_does_not_depend_on_partitions(spark):
    people = _people(spark, 4)
    scores = []
    for parts in (2, 7):
        model, _ = train_model(people.repartition(parts), "boosted_trees", {"maxIter": 5})
        scores.append({r.customerID: r.churn_probability for r in MO.score(people, model).select("customerID", "churn_probability").collect()})
    assert scores[0] == scores[1]


def test_split_cuts_through_copies_of_one_row(spark):
    df = spark.createDataFrame([("same", None, 0)] * 50 + [("other", None, 1)] * 30, "customerID string, exported_at timestamp, Churn int")
    counts = {(r.Churn, r.split): r["count"] for r in FE.stratified_split(df).groupBy("Churn", "split").count().collect()}
    assert counts == {(0, "test"): 10, (0, "train"): 40, (1, "test"): 6, (1, "train"): 24}


def test_balance_check_of_nobody(spark):
    row = X.balance_check(spark.createDataFrame([], "arm string, MonthlyCharges double")).collect()
    assert len(row) == 1 and row[0].covariate == "MonthlyCharges" and row[0].t_stat is None and row[0].dof is None
