"""Retention-offer experiment jobs.

The analysed population of an experiment is its month-to-month rows with an
arm spelled exactly 'treatment' or 'control' and an observed outcome; each
customer counts once (repeated rows are exact copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import experiments as X
from churnwise.operators.uplift import expected_reduction
from churnwise.sources.customers import current_customers, read_customers
from churnwise.sources.tables import read_table

EXPERIMENT = "winback_offer_a"
MONTH_TO_MONTH = "Month-to-month"
SEED = 42


def trial_population(spark: SparkSession, data_dir: str, experiment: str | None = EXPERIMENT) -> DataFrame:
    """Eligible, observed trial rows, one per (experiment, customer)."""
    trials = read_table(spark, data_dir, "offer_trials")
    keep = ((F.col("Contract") == MONTH_TO_MONTH) & F.col("arm").isin(X.TREATMENT, X.CONTROL)
            & F.col("churned").isNotNull())
    if experiment is not None:
        keep = keep & (F.col("experiment") == experiment)
    return trials.where(keep).select("experiment", "customerID", "arm", "churned", "tenure", "MonthlyCharges").distinct()


_POPULATION_CTE = """P AS (SELECT DISTINCT experiment, customerID, arm, churned, MonthlyCharges FROM offer_trials
      WHERE experiment = 'winback_offer_a' AND Contract = 'Month-to-month'
        AND arm IN ('treatment', 'control') AND churned IS NOT NULL)"""


def assign_offer_arms(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Treatment or control for every customer with a month-to-month row, from the seed."""
    eligible = read_customers(spark, data_dir).where(F.col("Contract") == MONTH_TO_MONTH) \
        .select("customerID").distinct()
    return X.assign_arms(eligible, "customerID", seed)


def arm_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean churn outcome and customer count per arm."""
    return X.arm_summary(trial_population(spark, data_dir))


ARM_OUTCOME_SUMMARY_SQL = f"""WITH {_POPULATION_CTE}
SELECT arm, avg(churned) AS mean_churned, count(*) AS num_customers FROM P GROUP BY arm ORDER BY arm"""


def arm_outcome_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and expected arm × outcome counts, empty cells included."""
    return X.contingency(trial_population(spark, data_dir))


ARM_OUTCOME_CONTINGENCY_SQL = f"""WITH {_POPULATION_CTE},
A AS (SELECT arm, count(*) AS n FROM P GROUP BY arm),
O AS (SELECT churned, count(*) AS n FROM P GROUP BY churned),
G AS (SELECT A.arm, O.churned, A.n * O.n / (SELECT count(*) FROM P) AS expected FROM A, O)
SELECT G.arm, CAST(G.churned AS INTEGER) AS churned,
       (SELECT count(*) FROM P WHERE P.arm = G.arm AND P.churned = G.churned) AS observed, G.expected
FROM G ORDER BY G.arm, G.churned"""


def arm_outcome_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of arm against outcome with Yates' correction."""
    return X.chi_square(X.contingency(trial_population(spark, data_dir)))


def churn_reduction_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment minus control churn rate with a 95% unpooled Wald interval."""
    stats = X.two_arm_stats(trial_population(spark, data_dir))
    return stats.select("treatment_rate", "treatment_n", "control_rate", "control_n", "diff", "ci_low", "ci_high")


CHURN_REDUCTION_INTERVAL_SQL = f"""WITH {_POPULATION_CTE},
S AS (SELECT avg(churned) FILTER (WHERE arm = 'treatment') AS p1, count(*) FILTER (WHERE arm = 'treatment') AS n1,
             avg(churned) FILTER (WHERE arm = 'control') AS p2, count(*) FILTER (WHERE arm = 'control') AS n2
      FROM P)
SELECT p1 AS treatment_rate, n1 AS treatment_n, p2 AS control_rate, n2 AS control_n, p1 - p2 AS diff,
       p1 - p2 - 1.96 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2) AS ci_low,
       p1 - p2 + 1.96 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2) AS ci_high
FROM S"""


def arm_outcome_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled two-sample t test of the churn outcome, treatment minus control."""
    return X.t_test(trial_population(spark, data_dir)).select("t_stat", "dof", "p_value")


def covariate_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled t test of monthly charges between arms, to check the randomisation."""
    return X.balance_check(trial_population(spark, data_dir), ["MonthlyCharges"])


def offer_effect_by_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: arm sizes and rates, difference with interval, chi-square p-value."""
    stats = X.two_arm_stats(trial_population(spark, data_dir, experiment=None), by=["experiment"])
    return stats.select("experiment", "treatment_n", "control_n", "treatment_rate", "control_rate",
                        "diff", "ci_low", "ci_high", "chi_p").orderBy("experiment")


def retention_experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row summarising the experiment: outcomes, interval, tests and balance."""
    stats = X.two_arm_stats(trial_population(spark, data_dir), covariate="MonthlyCharges")
    return stats.select("control_n", "control_rate", "treatment_n", "treatment_rate", "diff", "ci_low",
                        "ci_high", "chi_square", "chi_p", "t_stat", "t_p", "balance_t", "balance_p")


def offer_response_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active month-to-month customers by how much the offer would lower their probability of leaving, as its trial shows."""
    active = current_customers(spark, data_dir).where((F.col("Churn") == 0) & (F.col("Contract") == MONTH_TO_MONTH))
    ranked = expected_reduction(trial_population(spark, data_dir), active.select("customerID", "tenure", "MonthlyCharges"),
                                ["tenure", "MonthlyCharges"])
    return ranked.select("customerID", "expected_reduction").orderBy(F.desc_nulls_last("expected_reduction"), "customerID")
