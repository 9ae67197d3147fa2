"""Pieces of DuckDB check SQL that state what the jobs return.

The jobs' tests run these statements in DuckDB over the same Parquet tables,
registered as views under their table names, and compare the results.
Rates are rounded half away from zero from exact integer arithmetic; money
is summed in exact micro-units.
"""

# The clean customer rows: TotalCharges parsed (invalid → 0), Churn as 0/1.
CLEAN_CUSTOMERS_CTE = r"""
C AS (
  SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines,
         InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV,
         StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges,
         CASE WHEN regexp_matches(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
                   AND isfinite(CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE))
              THEN CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END AS TotalCharges,
         CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS Churn,
         exported_at
  FROM subscribers
)"""


def pct(num: str, den: str, digits: int = 2) -> str:
    """round(100·num/den, digits) half away from zero, for non-negative integers."""
    scale = 100 * 10 ** digits
    return (f"(CASE WHEN ({den}) > 0 THEN CAST((2 * {scale} * CAST({num} AS HUGEINT) + ({den})) "
            f"// (2 * ({den})) AS DOUBLE) / {10 ** digits} END)")


def micro(col: str) -> str:
    return f"CAST(round({col} * 1000000) AS HUGEINT)"


def rounded_ratio(num: str, den: str, digits: int) -> str:
    """round(num/den, digits) half away from zero for integers (any sign)."""
    scale = 10 ** digits
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * CAST((2 * abs({num}) * {scale} + ({den})) "
            f"// (2 * ({den})) AS DOUBLE) / {scale} END)")


def mean(col: str, digits: int) -> str:
    """Mean of the non-null values rounded half away from zero (money in micro-units)."""
    return rounded_ratio(f"sum({micro(col)})", f"(count({col}) * 1000000)", digits)
