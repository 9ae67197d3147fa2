"""Model versions: scoring loads the released one and never trains, also on data that has changed."""

import pytest
from pyspark.ml.classification import LogisticRegression

from churnwise.operators import registry as RE
from churnwise.plans import training
from churnwise.sources.tables import read_table

SMALL = {"maxIter": 6}


@pytest.fixture()
def data_dir(spark, data_root, tmp_path):
    """A copy of the small tables that a test may add to."""
    for name in ("subscribers", "score_requests"):
        read_table(spark, f"{data_root}/sf0.001", name).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_any_classifier_can_be_tracked(spark, data_root):
    row = training.log_training_run(spark, f"{data_root}/sf0.001", run_name="logistic", classifier=LogisticRegression(maxIter=5, regParam=0.1)).first()
    assert row.params["regParam"] == "0.1" and 0 <= row.metrics["auc"] <= 1
    assert RE.MO.load_model(row.artifact_uri)
