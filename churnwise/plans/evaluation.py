"""Jobs over tracked runs and their holdout scores.

Holdout rows are deduplicated per (run_id, customerID), since redelivered
rows are exact copies, and rows without a probability are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import metrics as M
from churnwise.sources.customers import current_customers
from churnwise.sources.tables import read_table

COMPARISON_EXPERIMENT = "churn-model-comparison"


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (run_id, customerID) with a probability."""
    scores = read_table(spark, data_dir, "holdout_scores").where(F.col("churn_probability").isNotNull())
    return scores.select("run_id", "customerID", "Churn", "churn_probability").distinct()


_SCORES_CTE = """S AS (SELECT DISTINCT run_id, customerID, Churn, churn_probability
               FROM holdout_scores WHERE churn_probability IS NOT NULL)"""


def holdout_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the churn class at 0.5 per run."""
    return M.classification_metrics(holdout_scores(spark, data_dir))


_METRICS_SQL_BODY = """M AS (
  SELECT run_id, count(*) AS num_rows,
         count(*) FILTER (WHERE churn_probability >= 0.5 AND Churn = 1) AS tp,
         count(*) FILTER (WHERE churn_probability >= 0.5 AND Churn <> 1) AS fp,
         count(*) FILTER (WHERE churn_probability < 0.5 AND Churn = 1) AS fn,
         count(*) FILTER (WHERE churn_probability < 0.5 AND Churn <> 1) AS tn
  FROM S GROUP BY run_id),
P AS (
  SELECT run_id, num_rows,
         CASE WHEN num_rows > 0 THEN (tp + tn) / num_rows ELSE 0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
  FROM M),
F AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
  FROM P)"""

HOLDOUT_CLASSIFICATION_METRICS_SQL = f"""WITH {_SCORES_CTE}, {_METRICS_SQL_BODY}
SELECT run_id, num_rows, accuracy, precision, recall, f1 FROM F"""


def holdout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per run, tied scores counting half."""
    return M.roc_auc(holdout_scores(spark, data_dir))


_AUC_SQL_BODY = """G AS (SELECT run_id, churn_probability AS p, sum(Churn) AS pos, sum(1 - Churn) AS neg
      FROM S GROUP BY run_id, churn_probability),
W AS (SELECT run_id, pos, neg,
             coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY p
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
      FROM G),
A AS (SELECT run_id, sum(pos) AS num_positive, sum(neg) AS num_negative,
             CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                  THEN (sum(pos * nb) + 0.5 * sum(pos * neg)) / (sum(pos) * sum(neg)) END AS auc
      FROM W GROUP BY run_id)"""

HOLDOUT_ROC_AUC_SQL = f"""WITH {_SCORES_CTE}, {_AUC_SQL_BODY}
SELECT run_id, CAST(num_positive AS BIGINT) AS num_positive, CAST(num_negative AS BIGINT) AS num_negative, auc
FROM A"""


def compare_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five holdout metrics per tracked run, with its name and model type."""
    scores = holdout_scores(spark, data_dir)
    metrics = M.classification_metrics(scores)
    auc = M.roc_auc(scores).select("run_id", "auc")
    runs = read_table(spark, data_dir, "model_runs").select("run_id", "run_name", "model_type")
    joined = metrics.join(runs, "run_id").join(auc, "run_id", "left")
    return joined.select("run_id", "run_name", "model_type", "accuracy", "precision", "recall", "f1", "auc")


COMPARE_MODEL_METRICS_SQL = f"""WITH {_SCORES_CTE}, {_METRICS_SQL_BODY}, {_AUC_SQL_BODY}
SELECT F.run_id, R.run_name, R.model_type, F.accuracy, F.precision, F.recall, F.f1, A.auc
FROM F JOIN model_runs R ON F.run_id = R.run_id LEFT JOIN A ON F.run_id = A.run_id"""


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC area per run from a bounded number of score bins."""
    return M.binned_roc_auc(holdout_scores(spark, data_dir))


def _metric(key: str):
    """A logged metric, null when the run's map lacks it."""
    return F.try_element_at("metrics", F.lit(key))


def run_leaderboard(spark: SparkSession, data_dir: str, experiment: str = COMPARISON_EXPERIMENT) -> DataFrame:
    """Runs of one experiment with a logged AUC, best AUC first."""
    runs = read_table(spark, data_dir, "model_runs")
    kept = runs.where((F.col("experiment") == experiment) & _metric("auc").isNotNull())
    return kept.select("run_id", "run_name", _metric("auc").alias("auc"), _metric("f1").alias("f1"),
                       _metric("precision").alias("precision"), _metric("recall").alias("recall")) \
        .orderBy(F.desc("auc"), F.asc("run_id"))


RUN_LEADERBOARD_SQL = """SELECT run_id, run_name, metrics['auc'] AS auc, metrics['f1'] AS f1,
       metrics['precision'] AS precision, metrics['recall'] AS recall
FROM model_runs WHERE experiment = 'churn-model-comparison' AND metrics['auc'] IS NOT NULL
ORDER BY auc DESC, run_id"""


def risk_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and risk tier for every scored holdout row."""
    decided = M.decide(holdout_scores(spark, data_dir))
    return decided.select("run_id", "customerID", "churn_probability", "churn_prediction", "risk_tier")


RISK_DECISIONS_SQL = f"""WITH {_SCORES_CTE}
SELECT run_id, customerID, round(churn_probability, 4) AS churn_probability,
       CAST(CASE WHEN churn_probability >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS churn_prediction,
       CASE WHEN churn_probability >= 0.7 THEN 'high' WHEN churn_probability >= 0.4 THEN 'medium' ELSE 'low' END
           AS risk_tier
FROM S"""


def top_risk_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k highest churn probabilities in each run's scores."""
    ranked = M.top_k_per_group(holdout_scores(spark, data_dir), ["run_id"],
                               [F.desc("churn_probability"), F.asc("customerID")], k)
    return ranked.select("run_id", "rank", "customerID", "churn_probability").orderBy("run_id", "rank")


TOP_RISK_CUSTOMERS_SQL = f"""WITH {_SCORES_CTE},
R AS (SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY churn_probability DESC, customerID)
                          AS INTEGER) AS rank, customerID, churn_probability FROM S)
SELECT * FROM R WHERE rank <= 5 ORDER BY run_id, rank"""


def revenue_at_risk_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and risk tier: customers, mean probability and their current monthly charges."""
    scores = holdout_scores(spark, data_dir)
    decided = M.decide(scores.withColumn("_p", F.col("churn_probability")), prob="_p")
    current = current_customers(spark, data_dir).select("customerID", F.col("MonthlyCharges").alias("_charge"))
    joined = decided.join(current, "customerID", "left")
    grouped = joined.groupBy("run_id", "risk_tier").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.avg("churn_probability").alias("avg_probability"),
        F.coalesce(F.sum(F.col("_charge").cast("decimal(20,6)")), F.lit(0)).cast("double")
        .alias("monthly_charges_at_risk"))
    return grouped.orderBy("run_id", "risk_tier")


REVENUE_AT_RISK_BY_TIER_SQL = f"""WITH {_SCORES_CTE},
L AS (SELECT customerID, MonthlyCharges AS charge FROM subscribers
      QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY exported_at DESC) = 1),
D AS (SELECT run_id, churn_probability,
             CASE WHEN churn_probability >= 0.7 THEN 'high' WHEN churn_probability >= 0.4 THEN 'medium'
                  ELSE 'low' END AS risk_tier, L.charge
      FROM S LEFT JOIN L ON S.customerID = L.customerID)
SELECT run_id, risk_tier, count(*) AS num_customers, avg(churn_probability) AS avg_probability,
       coalesce(CAST(sum(CAST(round(charge * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000, 0)
           AS monthly_charges_at_risk
FROM D GROUP BY run_id, risk_tier ORDER BY run_id, risk_tier"""


def lift_by_risk_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the churners held by each tenth of the customers, riskiest first."""
    return M.lift_by_decile(holdout_scores(spark, data_dir))


LIFT_BY_RISK_DECILE_SQL = f"""WITH {_SCORES_CTE},
D AS (SELECT *, CAST(1 + (10 * (row_number() OVER (PARTITION BY run_id ORDER BY churn_probability DESC, customerID) - 1))
                         // count(*) OVER (PARTITION BY run_id) AS INT) AS decile FROM S),
G AS (SELECT run_id, decile, count(*) AS n, sum(Churn) AS c, avg(churn_probability) AS p FROM D GROUP BY ALL)
SELECT run_id, decile, n AS num_customers, CAST(c AS BIGINT) AS num_churned, p AS avg_probability, c / n AS churn_rate,
       sum(c) OVER (PARTITION BY run_id ORDER BY decile) / nullif(sum(c) OVER (PARTITION BY run_id), 0) AS captured_share,
       (c / n) / nullif(sum(c) OVER (PARTITION BY run_id) / sum(n) OVER (PARTITION BY run_id), 0) AS lift
FROM G"""
