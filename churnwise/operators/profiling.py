"""Profiles of a table: summary, missing values, class balance, kernel
densities, correlations and label rate per category level.

Each profile is one or two aggregations over the table; chart inputs are
returned as long-form tables rather than drawn.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.rounding import ratio_rounded


def table_summary(df: DataFrame, label: str = "Churn", digits: int = 4) -> DataFrame:
    """Row and column counts, column types and the label mean."""
    types = F.create_map(*[x for name, dtype in df.dtypes for x in (F.lit(name), F.lit(dtype))])
    agg = df.agg(F.count(F.lit(1)).alias("num_rows"), F.sum(label).alias("_positive"))
    return agg.select("num_rows", F.lit(len(df.columns)).cast("int").alias("num_columns"),
                      types.alias("column_types"),
                      ratio_rounded(F.col("_positive"), F.col("num_rows"), digits).alias("churn_mean"))


def _missing(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.count_if(col.isNull() | F.isnan(col))
    return F.count_if(col.isNull())


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per column, keeping
    only columns that have any, in table order. One scan of the table."""
    agg = df.agg(*[_missing(df, c).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    pairs = ", ".join(f"'{c}', _m{i}, {i}" for i, c in enumerate(df.columns))
    long = agg.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column_name, missing_count, _position)")
    return long.where(F.col("missing_count") > 0).orderBy("_position").select(
        "column_name", F.col("missing_count").cast("long").alias("missing_count"))


def class_balance(df: DataFrame, col: str = "Churn") -> DataFrame:
    """Count and share of each value, most frequent first; nulls are left out."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("num_customers"))
    total = df.where(F.col(col).isNotNull()).agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("num_customers") / total).orderBy(F.desc("num_customers"), col)


def _long_values(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = df.selectExpr(label, f"stack({len(cols)}, {pairs}) AS (column_name, value)")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def density_by_class(df: DataFrame, cols: Sequence[str] = ("tenure", "MonthlyCharges", "TotalCharges"),
                     label: str = "Churn", grid: int = 200) -> DataFrame:
    """Gaussian kernel density of each column per class, each class normalised alone.

    Bandwidth h = s·n^(-1/5) (s the sample deviation); ``grid`` points from
    min − 3h to max + 3h. Rows are first reduced to (column, class, value)
    counts; each count meets the small grid of its column and class
    (``grid`` rows per pair, so a bounded broadcast), and the kernel sums are
    aggregated map-side per grid point.
    """
    long = _long_values(df, cols, label)
    stats = long.groupBy("column_name", label).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("_s"),
        F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    start = F.col("_lo") - 3 * F.col("_h")
    stop = F.col("_hi") + 3 * F.col("_h")
    points = stats.select("column_name", label, "_n", "_h", start.alias("_start"), stop.alias("_stop"),
                          F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point_index"))
    points = points.withColumn(
        "x", F.when(F.col("point_index") == grid - 1, F.col("_stop"))
        .otherwise(F.col("_start") + F.col("point_index") * (F.col("_stop") - F.col("_start")) / (grid - 1)))
    counts = long.groupBy("column_name", label, "value").agg(F.count(F.lit(1)).alias("_c"))
    joined = counts.join(F.broadcast(points.select("column_name", label, "_n", "_h", "point_index", "x")),
                         ["column_name", label])
    z = (F.col("x") - F.col("value")) / F.col("_h")
    summed = joined.groupBy("column_name", label, "point_index", "x", "_n", "_h").agg(
        F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_k"))
    norm = 1.0 / math.sqrt(2 * math.pi)
    density = F.col("_k") * norm / (F.col("_n") * F.col("_h"))
    return summed.select("column_name", F.col(label).cast("int").alias(label),
                         F.col("point_index").cast("int").alias("point_index"), "x",
                         density.alias("density")).orderBy("column_name", label, "point_index")


def correlation_matrix(df: DataFrame, cols: Sequence[str] = ("tenure", "MonthlyCharges", "TotalCharges", "Churn")
                       ) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Null with fewer than two such rows or a constant column. All pairs come
    from one aggregation (``regr_*`` skip rows where either value is null).
    """
    def x(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v), v)

    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            tag = f"{i}_{j}"
            ya, yb = x(a), x(b)
            aggs += [F.regr_count(ya, yb).alias(f"n{tag}"), F.regr_sxy(ya, yb).alias(f"sxy{tag}"),
                     F.regr_sxx(ya, yb).alias(f"sxx{tag}"), F.regr_syy(ya, yb).alias(f"syy{tag}")]
            pairs.append((i, j))
    agg = df.agg(*aggs)
    exprs = []
    for i, j in pairs:
        tag = f"{i}_{j}"
        ok = (F.col(f"n{tag}") >= 2) & (F.col(f"sxx{tag}") > 0) & (F.col(f"syy{tag}") > 0)
        r = F.col(f"sxy{tag}") / F.sqrt(F.col(f"sxx{tag}") * F.col(f"syy{tag}"))
        value = F.when(ok, F.lit(1.0) if i == j else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
        exprs.append((i, j, value))
    stacked = ", ".join(f"'{cols[i]}', '{cols[j]}', r{i}_{j}, {i * len(cols) + j}"
                        + ("" if i == j else f", '{cols[j]}', '{cols[i]}', r{i}_{j}, {j * len(cols) + i}")
                        for i, j, _ in exprs)
    count = sum(1 if i == j else 2 for i, j, _ in exprs)
    wide = agg.select(*[v.alias(f"r{i}_{j}") for i, j, v in exprs])
    long = wide.selectExpr(f"stack({count}, {stacked}) AS (column_a, column_b, correlation, _pos)")
    return long.orderBy("_pos").select("column_a", "column_b", "correlation")


def rate_by_categories(df: DataFrame, cols: Sequence[str] = ("Contract", "InternetService", "PaymentMethod",
                                                            "TechSupport"),
                       label: str = "Churn") -> DataFrame:
    """Unrounded churn rate (percent) per non-null level of each column, in one scan."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    long = df.selectExpr(label, f"stack({len(cols)}, {pairs}) AS (column_name, level)").where(
        F.col("level").isNotNull())
    grouped = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("num_customers"),
                                                       F.sum(label).alias("_churned"))
    return grouped.select("column_name", "level", "num_customers",
                          (F.lit(100.0) * F.col("_churned") / F.col("num_customers")).alias("churn_rate_pct")) \
        .orderBy("column_name", F.desc("churn_rate_pct"), "level")
