"""Jobs that store, export and keep current the clean customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators.outlook import expected_revenue
from churnwise.plans.sqltext import CLEAN_CUSTOMERS_CTE as _C
from churnwise.session import source_tag, work_path
from churnwise.sources import customers as CU
from churnwise.sources import history as HI
from churnwise.sources.export import read_csv_table, write_csv_table


def load_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw snapshot and store it as the ``customers`` table (replacing it)."""
    return CU.load_customer_snapshot(spark, data_dir)


LOAD_CUSTOMER_SNAPSHOT_SQL = f"WITH {_C}\nSELECT * FROM C"


def export_customer_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the clean rows as CSV files with a header and return them read back."""
    clean = CU.read_customers(spark, data_dir)
    path = output or work_path(spark, "exports", source_tag(spark, data_dir), "customers_csv")
    write_csv_table(clean, path)
    return read_csv_table(spark, path, clean.schema)


EXPORT_CUSTOMER_CSV_SQL = LOAD_CUSTOMER_SNAPSHOT_SQL


def upsert_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot into the current-customer table, the later export winning."""
    return CU.upsert_latest_customers(spark, data_dir)


UPSERT_LATEST_CUSTOMERS_SQL = f"""WITH {_C}
SELECT * FROM C QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY exported_at DESC) = 1"""


def build_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot into the stored history: each customer's states with the period in which they were valid."""
    return HI.build_customer_history(spark, data_dir)


_STATE = ", ".join(HI.STATE_COLUMNS)
BUILD_CUSTOMER_HISTORY_SQL = f"""WITH {_C},
seen AS (SELECT DISTINCT * FROM C),
compared AS (SELECT *, row({_STATE}) AS state, lag(row({_STATE})) OVER w AS earlier, row_number() OVER w AS place
             FROM seen WINDOW w AS (PARTITION BY customerID ORDER BY exported_at))
SELECT customerID, {_STATE}, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY customerID ORDER BY exported_at) AS valid_to
FROM compared WHERE place = 1 OR state IS DISTINCT FROM earlier"""


def expected_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each active customer is expected to pay over the next twelve months, given how long others on the contract stay."""
    needed = CU.read_customers(spark, data_dir).select("customerID", "Contract", "tenure", "MonthlyCharges", "Churn", "exported_at")
    return expected_revenue(CU.latest_per_key(needed))


EXPECTED_CUSTOMER_REVENUE_SQL = f"""WITH {_C},
U AS (SELECT * FROM C QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY exported_at DESC) = 1),
T AS (SELECT Contract, tenure, count(*) AS n, sum(Churn) AS d FROM U WHERE tenure IS NOT NULL GROUP BY ALL),
H AS (SELECT a.Contract, a.tenure, 1 - any_value(a.d) / sum(b.n) AS keep
      FROM T a JOIN T b ON a.Contract IS NOT DISTINCT FROM b.Contract AND b.tenure >= a.tenure GROUP BY a.Contract, a.tenure),
K AS (SELECT T.Contract, T.tenure, k, coalesce(product(H.keep), 1) AS stays
      FROM T CROSS JOIN range(1, 13) r(k)
      LEFT JOIN H ON H.Contract IS NOT DISTINCT FROM T.Contract AND H.tenure > T.tenure AND H.tenure <= T.tenure + k GROUP BY ALL),
S AS (SELECT Contract, tenure, max(stays) FILTER (k = 12) AS stay_probability, sum(stays) AS months FROM K GROUP BY ALL)
SELECT customerID, stay_probability, MonthlyCharges * months AS expected_revenue
FROM U LEFT JOIN S ON S.Contract IS NOT DISTINCT FROM U.Contract AND S.tenure = U.tenure WHERE Churn = 0"""


HOUSEHOLDS_SQL = """SELECT Partner, Dependents, count(*) AS num_customers, sum(Churn) AS num_churned,
       avg(TotalCharges) AS avg_total_charges
FROM customers GROUP BY Partner, Dependents"""


def query_stored_customers(spark: SparkSession, data_dir: str, statement: str = HOUSEHOLDS_SQL) -> DataFrame:
    """The result of an analyst's own SQL over the stored ``customers`` table."""
    CU.stored_customers(spark, data_dir).createOrReplaceTempView("customers")
    return spark.sql(statement)


QUERY_STORED_CUSTOMERS_SQL = f"WITH {_C}, customers AS (SELECT * FROM C) {HOUSEHOLDS_SQL}"
