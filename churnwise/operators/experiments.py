"""Two-arm experiment statistics: assignment, arm outcomes, contingency,
chi-square, difference of proportions and pooled t tests.

Every statistic is one aggregation (grouped by experiment where asked);
p-values are computed on the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.distributions import chi2_upper_tail, t_two_sided

TREATMENT = "treatment"
CONTROL = "control"
Z_95 = 1.96


def assign_arms(df: DataFrame, key: str = "customerID", seed: int = 42, treatment_share: float = 0.5,
                labels: tuple[str, str] = (TREATMENT, CONTROL)) -> DataFrame:
    """Assign each row's key to an arm, independently, from a hash of (seed, key).

    The draw depends only on the seed and the key, never on partitioning or
    row order, so re-running or reordering the input gives the same arms.
    """
    draw = F.xxhash64(F.lit(f"arm:{seed}"), F.col(key))
    uniform = F.pmod(draw, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.withColumn("arm", F.when(uniform < treatment_share, labels[0]).otherwise(labels[1]))


def arm_summary(df: DataFrame, arm: str = "arm", outcome: str = "churned") -> DataFrame:
    """Mean outcome and count per arm."""
    return df.groupBy(arm).agg(F.avg(outcome).alias(f"mean_{outcome}"),
                               F.count(F.lit(1)).alias("num_customers")).orderBy(arm)


def contingency(df: DataFrame, row: str = "arm", col: str = "churned") -> DataFrame:
    """Observed and expected counts of every (row value, column value) pair
    present in the data, empty cells included.

    ``pivot`` lays the counts out per row value with a zero for each empty
    cell; the margins are windows over that small table.
    """
    wide = df.groupBy(row).pivot(col).count().na.fill(0)
    levels = [c for c in wide.columns if c != row]
    if not levels:
        return df.sparkSession.createDataFrame([], f"{row} string, {col} int, observed bigint, expected double")
    stacked = ", ".join(f"{lvl}, `{lvl}`" for lvl in levels)
    long = wide.selectExpr(row, f"stack({len(levels)}, {stacked}) AS ({col}, observed)")
    everything = Window.partitionBy()
    row_total = F.sum("observed").over(Window.partitionBy(row))
    col_total = F.sum("observed").over(Window.partitionBy(col))
    total = F.sum("observed").over(everything)
    out = long.withColumn("expected", row_total * col_total / total)
    return out.select(row, F.col(col).cast("int").alias(col), F.col("observed").cast("long").alias("observed"),
                      "expected").orderBy(row, col)


def chi_square(cells: DataFrame, row: str = "arm", col: str = "churned", alpha: float = 0.05) -> DataFrame:
    """Chi-square test of independence over contingency cells, with Yates'
    correction when there is one degree of freedom."""
    gap = F.abs(F.col("observed") - F.col("expected"))
    yates = gap - F.least(F.lit(0.5), gap)
    agg = cells.agg(
        F.count_distinct(row).alias("_r"), F.count_distinct(col).alias("_c"),
        F.min("expected").alias("_min_expected"),
        F.sum(gap * gap / F.col("expected")).alias("_plain"),
        F.sum(yates * yates / F.col("expected")).alias("_yates"))
    dof = ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("int")
    with_dof = agg.withColumn("dof", dof)
    defined = (F.col("dof") > 0) & (F.col("_min_expected") > 0)
    chi = F.when(defined, F.when(F.col("dof") == 1, F.col("_yates")).otherwise(F.col("_plain")))
    out = with_dof.select(chi.alias("chi_square"), "dof")
    p = chi2_upper_tail(F.col("chi_square"), F.col("dof"))
    return out.select("chi_square", "dof", p.alias("p_value"),
                      F.coalesce(p < alpha, F.lit(False)).alias("significant"))


def two_arm_stats(df: DataFrame, by: Sequence[str] = (), arm: str = "arm", outcome: str = "churned",
                  covariate: str | None = None, treatment: str = TREATMENT, control: str = CONTROL,
                  z: float = Z_95) -> DataFrame:
    """All two-arm statistics of a 0/1 outcome per group, from one aggregation.

    treatment and control counts and rates; diff (treatment − control) with
    an unpooled Wald interval; the 2×2 chi-square with Yates' correction and
    its p-value; the pooled two-sample t test of the outcome; and, with
    ``covariate``, the same t test on it as a balance check.
    """
    is_t = F.col(arm) == treatment
    is_c = F.col(arm) == control
    y = F.col(outcome).cast("double")
    aggs = [F.count_if(is_t).alias("treatment_n"), F.count_if(is_c).alias("control_n"),
            F.sum(F.when(is_t, y)).alias("_t_sum"), F.sum(F.when(is_c, y)).alias("_c_sum"),
            F.var_samp(F.when(is_t, y)).alias("_t_var"), F.var_samp(F.when(is_c, y)).alias("_c_var")]
    if covariate:
        x = F.col(covariate).cast("double")
        aggs += [F.avg(F.when(is_t, x)).alias("_t_cov"), F.avg(F.when(is_c, x)).alias("_c_cov"),
                 F.var_samp(F.when(is_t, x)).alias("_t_cov_var"), F.var_samp(F.when(is_c, x)).alias("_c_cov_var")]
    agg = df.where(is_t | is_c).groupBy(*by).agg(*aggs)
    n1, n2 = F.col("treatment_n"), F.col("control_n")
    p1 = F.when(n1 > 0, F.col("_t_sum") / n1)
    p2 = F.when(n2 > 0, F.col("_c_sum") / n2)
    out = agg.withColumns({"treatment_rate": p1, "control_rate": p2})
    p1, p2 = F.col("treatment_rate"), F.col("control_rate")
    se = F.sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2)
    out = out.withColumns({"diff": p1 - p2, "_se": se})
    out = out.withColumns({"ci_low": F.col("diff") - z * F.col("_se"), "ci_high": F.col("diff") + z * F.col("_se")})
    # 2×2 table of arm × outcome; rows and columns that are empty drop out of the test.
    t1, c1 = F.col("_t_sum"), F.col("_c_sum")
    cells = {"a": t1, "b": n1 - t1, "c": c1, "d": n2 - c1}
    total = n1 + n2
    col1 = t1 + c1
    col0 = total - col1
    chi = None
    for observed, row_n, col_n in ((cells["a"], n1, col1), (cells["b"], n1, col0),
                                   (cells["c"], n2, col1), (cells["d"], n2, col0)):
        expected = row_n * col_n / total
        gap = F.abs(observed - expected)
        term = F.pow(gap - F.least(F.lit(0.5), gap), 2) / expected
        chi = term if chi is None else chi + term
    defined = (n1 > 0) & (n2 > 0) & (col1 > 0) & (col0 > 0)
    out = out.withColumn("chi_square", F.when(defined, chi))
    out = out.withColumn("chi_p", chi2_upper_tail(F.col("chi_square"), F.lit(1)))
    t, dof = _pooled_t(n1, n2, p1, p2, F.col("_t_var"), F.col("_c_var"))
    out = out.withColumns({"t_stat": t, "t_dof": dof}).withColumn("t_p", t_two_sided(F.col("t_stat"), F.col("t_dof")))
    if covariate:
        bt, bdof = _pooled_t(n1, n2, F.col("_t_cov"), F.col("_c_cov"), F.col("_t_cov_var"), F.col("_c_cov_var"))
        out = out.withColumns({"balance_t": bt, "treatment_mean": F.col("_t_cov"), "control_mean": F.col("_c_cov")})
        out = out.withColumn("balance_p", t_two_sided(F.col("balance_t"), bdof))
    return out


def _pooled_t(n1: Column, n2: Column, m1: Column, m2: Column, v1: Column, v2: Column):
    """Pooled-variance two-sample t statistic and its degrees of freedom."""
    dof = n1 + n2 - 2
    ss = F.coalesce((n1 - 1) * v1, F.lit(0.0)) + F.coalesce((n2 - 1) * v2, F.lit(0.0))
    pooled = ss / dof
    defined = (n1 > 0) & (n2 > 0) & (dof >= 1) & (pooled > 0)
    t = F.when(defined, (m1 - m2) / F.sqrt(pooled * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    return t, dof


def t_test(df: DataFrame, arm: str = "arm", col: str = "churned", treatment: str = TREATMENT,
           control: str = CONTROL) -> DataFrame:
    """Pooled two-sample t test of ``col``, treatment minus control: t, dof and p."""
    is_t = F.col(arm) == treatment
    is_c = F.col(arm) == control
    x = F.col(col).cast("double")
    agg = df.agg(F.count_if(is_t).alias("_n1"), F.count_if(is_c).alias("_n2"),
                 F.avg(F.when(is_t, x)).alias("_m1"), F.avg(F.when(is_c, x)).alias("_m2"),
                 F.var_samp(F.when(is_t, x)).alias("_v1"), F.var_samp(F.when(is_c, x)).alias("_v2"))
    t, dof = _pooled_t(F.col("_n1"), F.col("_n2"), F.col("_m1"), F.col("_m2"), F.col("_v1"), F.col("_v2"))
    out = agg.select(t.alias("t_stat"), dof.cast("long").alias("dof"), "_m1", "_m2")
    return out.withColumn("p_value", t_two_sided(F.col("t_stat"), F.col("dof")))


def balance_check(df: DataFrame, covariates: Sequence[str] = ("MonthlyCharges",), arm: str = "arm",
                  alpha: float = 0.05, treatment: str = TREATMENT, control: str = CONTROL) -> DataFrame:
    """The pooled t test of each pre-treatment covariate between arms;
    ``balanced`` when its p-value is at least ``alpha``."""
    is_t = F.col(arm) == treatment
    is_c = F.col(arm) == control

    def figures(name: str) -> Column:
        x = F.col(name).cast("double")
        return F.struct(F.lit(name).alias("covariate"),
                        F.count_if(is_t & x.isNotNull()).alias("n1"), F.count_if(is_c & x.isNotNull()).alias("n2"),
                        F.avg(F.when(is_t, x)).alias("treatment_mean"), F.avg(F.when(is_c, x)).alias("control_mean"),
                        F.var_samp(F.when(is_t, x)).alias("v1"), F.var_samp(F.when(is_c, x)).alias("v2"))

    # One aggregation without groups, so that a covariate has its row even if no customer is left.
    agg = df.agg(F.array(*[figures(c) for c in covariates]).alias("all")).select(F.inline("all"))
    t, dof = _pooled_t(F.col("n1"), F.col("n2"), F.col("treatment_mean"), F.col("control_mean"), F.col("v1"), F.col("v2"))
    dof = F.when((F.col("n1") > 0) & (F.col("n2") > 0), dof)
    out = agg.select("covariate", "treatment_mean", "control_mean", t.alias("t_stat"), dof.cast("long").alias("dof"))
    p = t_two_sided(F.col("t_stat"), F.col("dof"))
    return out.withColumn("p_value", p).withColumn("balanced", F.coalesce(F.col("p_value") >= alpha, F.lit(False)))
