"""CSV round trip and the streaming validator's restart behaviour."""

import datetime as dt
import os
import time

import pandas as pd
from pyspark.sql import functions as F

from churnwise.sources.customers import latest_per_key
from churnwise.streaming.requests import validate_request_stream
from churnwise.operators.validation import validate_records
from churnwise.sources.tables import SCORE_REQUESTS


def test_latest_per_key(spark):
    rows = [("a", 1, dt.datetime(2025, 1, 1)), ("a", 2, dt.datetime(2025, 2, 1)), ("A", 3, dt.datetime(2024, 1, 1)),
            ("a", 2, dt.datetime(2025, 2, 1))]
    df = spark.createDataFrame(rows, "customerID string, tenure int, exported_at timestamp")
    got = sorted((r.customerID, r.tenure) for r in latest_per_key(df).collect())
    assert got == [("A", 3), ("a", 2)]


def _row_key(row):
    return tuple((k, repr(v)) for k, v in row.asDict().items())


def test_stream_restart_gives_batch_rows(spark, tmp_path, data_root):
    raw = pd.read_parquet(f"{data_root}/sf0.001/score_requests.parquet")
    source = tmp_path / "requests"
    source.mkdir()
    for i, part in enumerate(range(0, len(raw), 200)):
        raw.iloc[part:part + 200].to_parquet(source / f"part-{i:03d}.parquet")
        os.utime(source / f"part-{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    # First run stops after two files; the second resumes from the checkpoint.
    from churnwise.streaming import requests as S
    stream = S.validated_stream(S.read_request_stream(spark, str(source), files_per_batch=1))
    query = S.run_to_sink(stream, sink, checkpoint, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 1):
        time.sleep(0.5)
    query.stop()
    got = validate_request_stream(spark, str(source), sink, checkpoint, files_per_batch=2)
    batch = validate_records(spark.read.schema(SCORE_REQUESTS).parquet(str(source)).dropDuplicates(["request_id"]),
                             keep=("request_id", "customerID", "channel", "received_at"))
    assert got.count() == batch.count() == got.select("request_id").distinct().count()
    assert set(map(_row_key, got.collect())) == set(map(_row_key, batch.collect()))
    assert got.where(~F.col("valid")).count() == batch.where(~F.col("valid")).count()


def test_stream_state_lies_on_disk(spark, tmp_path):
    """Ids are remembered in RocksDB files, and the session's own settings stay as they were."""
    from churnwise.sources.tables import SCORE_REQUESTS
    key, before = "spark.sql.streaming.stateStore.providerClass", spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for name in ("first", "second"):  # the same made-up requests are delivered twice
        spark.createDataFrame([(i, None, "web", None, None, "{}") for i in range(50)], SCORE_REQUESTS).write.parquet(str(tmp_path / "in" / name))
        got = validate_request_stream(spark, str(tmp_path / "in" / "*"), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
        assert got.count() == 50
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog")) and not list((tmp_path / "checkpoint" / "state").rglob("*.delta"))
    assert spark.conf.get(key) == before
