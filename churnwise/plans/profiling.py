"""Profile jobs over the clean customer table (repeats included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import profiling as P
from churnwise.plans.sqltext import CLEAN_CUSTOMERS_CTE as _C
from churnwise.plans.sqltext import rounded_ratio as _ratio
from churnwise.session import source_tag, work_path
from churnwise.sources.customers import read_customers, write_table

CATEGORY_COLUMNS = ["Contract", "InternetService", "PaymentMethod", "TechSupport"]
NUMERIC_COLUMNS = ["tenure", "MonthlyCharges", "TotalCharges", "Churn"]


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, column types and churn share of the clean table."""
    return P.table_summary(read_customers(spark, data_dir))


TABLE_SUMMARY_SQL = f"""WITH {_C}
SELECT count(*) AS num_rows, CAST(22 AS INTEGER) AS num_columns,
       MAP {{'customerID': 'string', 'gender': 'string', 'SeniorCitizen': 'int', 'Partner': 'string',
            'Dependents': 'string', 'tenure': 'int', 'PhoneService': 'string', 'MultipleLines': 'string',
            'InternetService': 'string', 'OnlineSecurity': 'string', 'OnlineBackup': 'string',
            'DeviceProtection': 'string', 'TechSupport': 'string', 'StreamingTV': 'string',
            'StreamingMovies': 'string', 'Contract': 'string', 'PaperlessBilling': 'string',
            'PaymentMethod': 'string', 'MonthlyCharges': 'double', 'TotalCharges': 'double',
            'Churn': 'int', 'exported_at': 'timestamp'}} AS column_types,
       {_ratio('sum(Churn)', 'count(*)', 4)} AS churn_mean
FROM C"""


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the clean table, only columns that have any."""
    return P.missing_counts(read_customers(spark, data_dir))


def _missing_sql() -> str:
    from churnwise.sources.customers import CUSTOMER_COLUMNS
    doubles = {"MonthlyCharges", "TotalCharges"}
    parts = []
    for c in CUSTOMER_COLUMNS:
        cond = f"{c} IS NULL OR isnan({c})" if c in doubles else f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing_count FROM C")
    return f"WITH {_C}\nSELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE missing_count > 0"


MISSING_VALUE_COUNTS_SQL = _missing_sql()


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of churned and retained rows, most frequent first."""
    return P.class_balance(read_customers(spark, data_dir))


CLASS_BALANCE_SQL = f"""WITH {_C}
SELECT Churn, count(*) AS num_customers, count(*) / (SELECT count(*) FROM C) AS share
FROM C GROUP BY Churn ORDER BY num_customers DESC"""


def charge_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curves of tenure, monthly and total charges per class."""
    return P.density_by_class(read_customers(spark, data_dir))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of tenure, charges and churn in long form."""
    return P.correlation_matrix(read_customers(spark, data_dir), NUMERIC_COLUMNS)


def churn_rate_by_category_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded churn rate per level of four categorical columns."""
    return P.rate_by_categories(read_customers(spark, data_dir), CATEGORY_COLUMNS)


CHURN_RATE_BY_CATEGORY_LEVEL_SQL = f"""WITH {_C},
L AS (SELECT 'Contract' AS column_name, Contract AS level, Churn FROM C
      UNION ALL SELECT 'InternetService', InternetService, Churn FROM C
      UNION ALL SELECT 'PaymentMethod', PaymentMethod, Churn FROM C
      UNION ALL SELECT 'TechSupport', TechSupport, Churn FROM C)
SELECT column_name, level, count(*) AS num_customers, 100.0 * sum(Churn) / count(*) AS churn_rate_pct
FROM L WHERE level IS NOT NULL GROUP BY column_name, level
ORDER BY column_name, churn_rate_pct DESC, level"""

PROFILES = {
    "table_summary": table_summary,
    "missing_value_counts": missing_value_counts,
    "class_balance": class_balance,
    "charge_density_by_class": charge_density_by_class,
    "numeric_correlations": numeric_correlations,
    "churn_rate_by_category_level": churn_rate_by_category_level,
}


def profile_customer_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write every profile of the clean table as its own Parquet table.

    Returns one row per profile: name, rows stored and location.
    """
    base = output or work_path(spark, "profiles", source_tag(spark, data_dir))
    parts = []
    for name, job in PROFILES.items():
        path = f"{base}/{name}"
        write_table(job(spark, data_dir), path)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("num_rows"))
                     .select(F.lit(name).alias("profile"), "num_rows", F.lit(path).alias("location")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
