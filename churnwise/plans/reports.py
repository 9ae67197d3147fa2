"""The twenty churn reports over the clean customer table, and the suite that
stores them.

Each job reads ``subscribers`` from an input folder, cleans it with one
projection (so the scan still prunes columns and pushes filters) and runs one
report. Every row of the snapshot counts, repeats and re-exports included,
as the stored clean table keeps them. The ``*_SQL`` constants state the same
results in DuckDB SQL and serve as the jobs' tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.rounding import pct_rounded
from churnwise.operators import reports as R
from churnwise.plans.sqltext import CLEAN_CUSTOMERS_CTE as _C
from churnwise.plans.sqltext import mean as _mean
from churnwise.plans.sqltext import micro as _micro
from churnwise.plans.sqltext import pct as _pct
from churnwise.plans.sqltext import rounded_ratio as _ratio
from churnwise.session import source_tag, work_path
from churnwise.sources.customers import current_customers, read_customers, write_table
from churnwise.sources.tables import read_table

MONTH_TO_MONTH = "Month-to-month"


def overall_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total customers, churned customers and the churn rate in percent."""
    return R.overall_rate(read_customers(spark, data_dir))


OVERALL_CHURN_RATE_SQL = f"""WITH {_C}
SELECT count(*) AS total_customers, sum(Churn) AS churned_customers,
       {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct
FROM C"""


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and churn rate per contract, highest rate first."""
    return R.segment_rate(read_customers(spark, data_dir), "Contract", with_churned=True)


CHURN_BY_CONTRACT_SQL = f"""WITH {_C}
SELECT Contract, count(*) AS num_customers, sum(Churn) AS num_churned,
       {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct
FROM C GROUP BY Contract ORDER BY churn_rate_pct DESC"""


def churn_by_internet_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churn rate and mean monthly charge per internet service type."""
    return R.segment_rate(read_customers(spark, data_dir), "InternetService",
                          means={"avg_monthly_charges": ("MonthlyCharges", 2)})


CHURN_BY_INTERNET_SERVICE_SQL = f"""WITH {_C}
SELECT InternetService, count(*) AS num_customers, {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct,
       {_mean('MonthlyCharges', 2)} AS avg_monthly_charges
FROM C GROUP BY InternetService ORDER BY churn_rate_pct DESC"""


def revenue_lost_to_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly charges of churned customers and their twelve-month amount."""
    return R.revenue_lost(read_customers(spark, data_dir))


REVENUE_LOST_TO_CHURN_SQL = f"""WITH {_C}
SELECT coalesce(CAST(sum({_micro('MonthlyCharges')}) FILTER (WHERE Churn = 1) AS DOUBLE) / 1000000, 0)
           AS monthly_revenue_lost,
       coalesce({_ratio(f"12 * sum({_micro('MonthlyCharges')}) FILTER (WHERE Churn = 1)", '1000000', 2)}, 0)
           AS annualized_revenue_lost
FROM C"""


def churn_by_contract_and_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per contract and payment pair with at least 30 customers."""
    return R.segment_rate(read_customers(spark, data_dir), ["Contract", "PaymentMethod"], min_count=30)


CHURN_BY_CONTRACT_AND_PAYMENT_SQL = f"""WITH {_C}
SELECT Contract, PaymentMethod, count(*) AS num_customers, {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct
FROM C GROUP BY Contract, PaymentMethod HAVING count(*) >= 30 ORDER BY churn_rate_pct DESC"""


def churn_by_support_and_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per tech support and online security combination."""
    return R.segment_rate(read_customers(spark, data_dir), ["TechSupport", "OnlineSecurity"])


CHURN_BY_SUPPORT_AND_SECURITY_SQL = f"""WITH {_C}
SELECT TechSupport, OnlineSecurity, count(*) AS num_customers, {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct
FROM C GROUP BY TechSupport, OnlineSecurity ORDER BY churn_rate_pct DESC"""

_COHORT = """CASE WHEN tenure <= 6 THEN '0-6 months' WHEN tenure <= 12 THEN '7-12 months'
                  WHEN tenure <= 24 THEN '13-24 months' WHEN tenure <= 48 THEN '25-48 months'
                  ELSE '49+ months' END"""
_COHORT_ORDER = """CASE WHEN tenure <= 6 THEN 0 WHEN tenure <= 12 THEN 1 WHEN tenure <= 24 THEN 2
                        WHEN tenure <= 48 THEN 3 ELSE 4 END"""


def churn_by_tenure_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and mean charge per tenure cohort, newest customers first."""
    return R.cohort_rate(read_customers(spark, data_dir))


CHURN_BY_TENURE_COHORT_SQL = f"""WITH {_C}
SELECT {_COHORT} AS tenure_cohort, count(*) AS num_customers, sum(Churn) AS num_churned,
       {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct, {_mean('MonthlyCharges', 2)} AS avg_monthly_charges
FROM C GROUP BY 1 ORDER BY min({_COHORT_ORDER})"""


def new_customer_churn_by_contract_and_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among customers with tenure of six months or less, churn per contract and payment pair."""
    return R.segment_rate(read_customers(spark, data_dir), ["Contract", "PaymentMethod"],
                          where=F.col("tenure") <= 6)


NEW_CUSTOMER_CHURN_BY_CONTRACT_AND_PAYMENT_SQL = f"""WITH {_C}
SELECT Contract, PaymentMethod, count(*) AS num_customers, {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct
FROM C WHERE tenure <= 6 GROUP BY Contract, PaymentMethod ORDER BY churn_rate_pct DESC"""


def churned_vs_retained_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tenure and monthly charge of churned versus retained customers."""
    return R.outcome_profile(read_customers(spark, data_dir))


CHURNED_VS_RETAINED_PROFILE_SQL = f"""WITH {_C}
SELECT CASE WHEN Churn = 1 THEN 'Churned' ELSE 'Retained' END AS status, count(*) AS num_customers,
       {_ratio('sum(CAST(tenure AS HUGEINT))', 'count(tenure)', 1)} AS avg_tenure_months,
       {_mean('MonthlyCharges', 2)} AS avg_monthly_charges
FROM C GROUP BY 1 ORDER BY 1"""


def charge_rank_in_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by monthly charge within contract; the first 30 rows in contract and rank order."""
    return R.rank_within(read_customers(spark, data_dir))


CHARGE_RANK_IN_CONTRACT_SQL = f"""WITH {_C}
SELECT customerID, Contract, MonthlyCharges,
       CAST(rank() OVER (PARTITION BY Contract ORDER BY MonthlyCharges DESC NULLS LAST) AS INTEGER)
           AS charge_rank_in_contract
FROM C ORDER BY Contract ASC NULLS FIRST, charge_rank_in_contract, customerID LIMIT 30"""


def cumulative_churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of churned customers in tenure order; the first 50 rows."""
    return R.running_total(read_customers(spark, data_dir))


CUMULATIVE_CHURN_BY_TENURE_SQL = f"""WITH {_C}
SELECT tenure, customerID, Churn,
       sum(Churn) OVER (ORDER BY tenure ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_churned
FROM C ORDER BY tenure ASC NULLS FIRST, customerID, exported_at LIMIT 50"""


def charge_gap_to_segment_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly charge against the contract and internet segment mean; the 20 largest gaps."""
    return R.segment_deviation(read_customers(spark, data_dir))


CHARGE_GAP_TO_SEGMENT_AVERAGE_SQL = f"""WITH {_C},
S AS (SELECT Contract, InternetService, sum({_micro('MonthlyCharges')}) AS s, count(MonthlyCharges) AS n
      FROM C GROUP BY Contract, InternetService)
SELECT customerID, C.Contract, C.InternetService, MonthlyCharges,
       {_ratio('S.s', 'S.n * 1000000', 2)} AS segment_avg_charges,
       CASE WHEN MonthlyCharges IS NOT NULL THEN
            {_ratio(f"({_micro('MonthlyCharges')} * S.n - S.s)", 'S.n * 1000000', 2)} END AS diff_from_segment_avg
FROM C JOIN S ON C.Contract IS NOT DISTINCT FROM S.Contract
             AND C.InternetService IS NOT DISTINCT FROM S.InternetService
ORDER BY diff_from_segment_avg DESC NULLS LAST, customerID, exported_at LIMIT 20"""


def tenure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row in one of four equal-count tenure quartiles."""
    return R.assign_tiles(read_customers(spark, data_dir).select("customerID", "tenure", "exported_at")) \
        .select("customerID", "tenure", "tenure_quartile")


TENURE_QUARTILES_SQL = f"""WITH {_C}
SELECT customerID, tenure,
       CAST(ntile(4) OVER (ORDER BY tenure ASC NULLS FIRST, customerID, exported_at) AS INTEGER) AS tenure_quartile
FROM C"""


def churn_by_tenure_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn rate per tenure quartile."""
    return R.tile_rate(read_customers(spark, data_dir))


CHURN_BY_TENURE_QUARTILE_SQL = f"""WITH {_C},
Q AS (SELECT Churn, ntile(4) OVER (ORDER BY tenure ASC NULLS FIRST, customerID, exported_at) AS q FROM C)
SELECT CAST(q AS INTEGER) AS tenure_quartile, count(*) AS num_customers,
       {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct
FROM Q GROUP BY q ORDER BY q"""


def above_average_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-paying customers among those above the mean monthly charge."""
    return R.above_average(read_customers(spark, data_dir))


_ABOVE_MEAN = f"""{_micro('MonthlyCharges')} * (SELECT count(MonthlyCharges) FROM C)
                  > (SELECT sum({_micro('MonthlyCharges')}) FROM C)"""

ABOVE_AVERAGE_CHARGES_SQL = f"""WITH {_C}
SELECT customerID, MonthlyCharges, Contract, Churn FROM C
WHERE {_ABOVE_MEAN}
ORDER BY MonthlyCharges DESC, customerID, exported_at LIMIT 20"""


def segments_above_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract and internet segments whose churn rate exceeds the overall rate."""
    return R.segments_above_baseline(read_customers(spark, data_dir))


SEGMENTS_ABOVE_BASELINE_SQL = f"""WITH {_C}
SELECT Contract, InternetService, count(*) AS num_customers, {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct
FROM C GROUP BY Contract, InternetService
HAVING CAST(sum(Churn) AS HUGEINT) * (SELECT count(*) FROM C) > (SELECT sum(Churn) FROM C) * CAST(count(*) AS HUGEINT)
ORDER BY sum(Churn) / count(*) DESC"""


def high_value_active_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active month-to-month customers above the overall mean charge; the 25 highest payers."""
    where = (F.col("Churn") == 0) & (F.col("Contract") == MONTH_TO_MONTH)
    return R.above_average(read_customers(spark, data_dir), where=where, k=25,
                           columns=("customerID", "MonthlyCharges", "tenure", "Contract", "TechSupport"))


HIGH_VALUE_ACTIVE_AT_RISK_SQL = f"""WITH {_C}
SELECT customerID, MonthlyCharges, tenure, Contract, TechSupport FROM C
WHERE Churn = 0 AND Contract = 'Month-to-month' AND {_ABOVE_MEAN}
ORDER BY MonthlyCharges DESC, customerID, exported_at LIMIT 25"""


def churn_by_addon_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by the number of protective add-on services held (0 to 4)."""
    return R.adoption_rate(read_customers(spark, data_dir))


_ADDONS = " + ".join(f"CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END" for c in R.ADDON_COLUMNS)

CHURN_BY_ADDON_COUNT_SQL = f"""WITH {_C}
SELECT CAST({_ADDONS} AS INTEGER) AS num_addon_services, count(*) AS num_customers,
       {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct
FROM C GROUP BY 1 ORDER BY 1"""


def payment_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among month-to-month customers, churn per payment method ranked from riskiest."""
    return R.rank_segments(read_customers(spark, data_dir), where=F.col("Contract") == MONTH_TO_MONTH)


PAYMENT_RISK_RANK_SQL = f"""WITH {_C}
SELECT PaymentMethod, count(*) AS num_customers, {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct,
       CAST(rank() OVER (ORDER BY sum(Churn) / count(*) DESC) AS INTEGER) AS risk_rank
FROM C WHERE Contract = 'Month-to-month' GROUP BY PaymentMethod ORDER BY risk_rank"""


def top_segments_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 riskiest contract, internet and payment segments of at least 20 customers."""
    return R.segment_report(read_customers(spark, data_dir))


TOP_SEGMENTS_REVENUE_AT_RISK_SQL = f"""WITH {_C}
SELECT Contract, InternetService, PaymentMethod, count(*) AS num_customers,
       {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct,
       {_ratio('sum(CAST(tenure AS HUGEINT))', 'count(tenure)', 1)} AS avg_tenure,
       {_mean('MonthlyCharges', 2)} AS avg_monthly_charges,
       coalesce({_ratio(f"sum({_micro('MonthlyCharges')}) FILTER (WHERE Churn = 1)", '1000000', 2)}, 0)
           AS monthly_revenue_at_risk
FROM C GROUP BY Contract, InternetService, PaymentMethod HAVING count(*) >= 20
ORDER BY churn_rate_pct DESC, Contract ASC NULLS FIRST, InternetService ASC NULLS FIRST,
         PaymentMethod ASC NULLS FIRST
LIMIT 15"""


def churn_by_cohort_and_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate for every pair of tenure cohort and contract."""
    return R.cohort_rate(read_customers(spark, data_dir), extra_by=["Contract"], with_mean=False)


CHURN_BY_COHORT_AND_CONTRACT_SQL = f"""WITH {_C}
SELECT {_COHORT} AS tenure_cohort, Contract, count(*) AS num_customers, sum(Churn) AS num_churned,
       {_pct('sum(Churn)', 'count(*)')} AS churn_rate_pct
FROM C GROUP BY 1, 2 ORDER BY min({_COHORT_ORDER}), Contract NULLS FIRST"""


# The suite: report name → job.
SUITE = {
    "overall_churn_rate": overall_churn_rate,
    "churn_by_contract": churn_by_contract,
    "churn_by_internet_service": churn_by_internet_service,
    "revenue_lost_to_churn": revenue_lost_to_churn,
    "churn_by_contract_and_payment": churn_by_contract_and_payment,
    "churn_by_support_and_security": churn_by_support_and_security,
    "churn_by_tenure_cohort": churn_by_tenure_cohort,
    "new_customer_churn_by_contract_and_payment": new_customer_churn_by_contract_and_payment,
    "churned_vs_retained_profile": churned_vs_retained_profile,
    "charge_rank_in_contract": charge_rank_in_contract,
    "cumulative_churn_by_tenure": cumulative_churn_by_tenure,
    "charge_gap_to_segment_average": charge_gap_to_segment_average,
    "tenure_quartiles": tenure_quartiles,
    "churn_by_tenure_quartile": churn_by_tenure_quartile,
    "above_average_charges": above_average_charges,
    "segments_above_baseline": segments_above_baseline,
    "high_value_active_at_risk": high_value_active_at_risk,
    "churn_by_addon_count": churn_by_addon_count,
    "payment_risk_rank": payment_risk_rank,
    "top_segments_revenue_at_risk": top_segments_revenue_at_risk,
}


def churn_report_suite(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the twenty reports and store each as its own Parquet table.

    Returns one row per report: its name, the rows stored and the table's
    location, read back from the stored tables.
    """
    base = output or work_path(spark, "reports", source_tag(spark, data_dir))
    parts = []
    for name, job in SUITE.items():
        path = f"{base}/{name}"
        write_table(job(spark, data_dir), path)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("num_rows"))
                     .select(F.lit(name).alias("report"), "num_rows", F.lit(path).alias("location")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def monthly_export_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per calendar month (UTC) of export, each customer's latest export in the month counting."""
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / 86_400_000_000).cast("int")), "month")
    latest = (read_customers(spark, data_dir).groupBy("customerID", month.alias("month"))
              .agg(F.max_by("Churn", "exported_at").alias("Churn")))
    return (latest.groupBy("month").agg(F.count(F.lit(1)).alias("num_customers"), F.sum("Churn").alias("num_churned"))
            .withColumn("churn_rate_pct", pct_rounded(F.col("num_churned"), F.col("num_customers"))).orderBy("month"))


MONTHLY_EXPORT_CHURN_TREND_SQL = f"""WITH {_C},
L AS (SELECT customerID, CAST(date_trunc('month', exported_at) AS DATE) AS month, arg_max(Churn, exported_at) AS Churn
      FROM C GROUP BY ALL)
SELECT month, count(*) AS num_customers, CAST(sum(Churn) AS BIGINT) AS num_churned, {_pct("sum(Churn)", "count(*)")} AS churn_rate_pct
FROM L GROUP BY month"""


def churn_by_ticket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by how many support tickets a customer had opened by the time of their latest export."""
    current = current_customers(spark, data_dir).select("customerID", "exported_at", "Churn")
    opened = read_table(spark, data_dir, "support_tickets").groupBy("customerID", "opened_at").agg(F.count(F.lit(1)).alias("n"))
    counts = (opened.join(current, "customerID").where("opened_at <= exported_at")
              .groupBy("customerID").agg(F.sum("n").alias("num_tickets")))
    return (current.join(counts, "customerID", "left").groupBy(F.coalesce("num_tickets", F.lit(0)).alias("num_tickets"))
            .agg(F.count(F.lit(1)).alias("num_customers"), F.sum("Churn").alias("num_churned"))
            .withColumn("churn_rate_pct", pct_rounded(F.col("num_churned"), F.col("num_customers"))).orderBy("num_tickets"))


CHURN_BY_TICKET_COUNT_SQL = f"""WITH {_C},
U AS (SELECT * FROM C QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY exported_at DESC) = 1),
N AS (SELECT U.customerID, any_value(U.Churn) AS Churn, count(t.ticket_id) AS num_tickets
      FROM U LEFT JOIN support_tickets t ON t.customerID = U.customerID AND t.opened_at <= U.exported_at GROUP BY U.customerID)
SELECT num_tickets, count(*) AS num_customers, CAST(sum(Churn) AS BIGINT) AS num_churned, {_pct("sum(Churn)", "count(*)")} AS churn_rate_pct
FROM N GROUP BY num_tickets"""
