"""Churn reports: rates by segment, cohorts, revenue, ranks and running totals.

All rates come from integer counts and are rounded once, half away from
zero (see ``churnwise.functions.rounding``). Grouping columns are compared as
exact text and a null value forms its own group, as SQL GROUP BY does.
Global limits run as Spark's top-k (``TakeOrderedAndProject``), which keeps
only k rows per task before anything moves to one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.rounding import MONEY, exact_mean, exact_sum, pct_rounded, round_half_away
from churnwise.operators.ordering import global_positions, tile_of_position
from churnwise.session import small_side

# Tenure cohorts: inclusive upper bounds in months and their labels.
TENURE_BOUNDS = [6, 12, 24, 48]
TENURE_LABELS = ["0-6 months", "7-12 months", "13-24 months", "25-48 months", "49+ months"]
# The protective add-on services counted per customer.
ADDON_COLUMNS = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport"]


def _by(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def _with_rate(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("churn_rate_pct", pct_rounded(F.col("_churned"), F.col("num_customers")))


def overall_rate(df: DataFrame, label: str = "Churn") -> DataFrame:
    """One row: total_customers, churned_customers and churn_rate_pct."""
    agg = df.agg(F.count(F.lit(1)).alias("total_customers"),
                 F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("churned_customers"))
    return agg.withColumn("churn_rate_pct",
                          pct_rounded(F.col("churned_customers"), F.col("total_customers")))


def segment_rate(df: DataFrame, by: str | Sequence[str], label: str = "Churn", *,
                 with_churned: bool = False, min_count: int | None = None,
                 means: dict[str, tuple[str, int]] | None = None,
                 where: Column | None = None) -> DataFrame:
    """Customers and churn rate per segment, highest rate first.

    ``means`` maps an output name to (column, digits): the rounded mean of the
    column's non-null values. ``min_count`` keeps segments with at least that
    many rows; ``where`` restricts the rows first.
    """
    keys = _by(by)
    if where is not None:
        df = df.where(where)
    aggs = [F.count(F.lit(1)).alias("num_customers"),
            F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("_churned")]
    for name, (col, _) in (means or {}).items():
        aggs.append(exact_mean(F.col(col)).alias(name))
    grouped = df.groupBy(*keys).agg(*aggs)
    if min_count is not None:
        grouped = grouped.where(F.col("num_customers") >= min_count)
    out = _with_rate(grouped, label)
    for name, (_, digits) in (means or {}).items():
        out = out.withColumn(name, round_half_away(F.col(name), digits))
    if with_churned:
        out = out.withColumn("num_churned", F.col("_churned"))
    cols = [*keys, "num_customers"] + (["num_churned"] if with_churned else []) + ["churn_rate_pct", *(means or {})]
    ordered = out.orderBy(F.desc("churn_rate_pct"), *[F.asc_nulls_first(k) for k in keys])
    return ordered.select(*cols)


def revenue_lost(df: DataFrame, label: str = "Churn", amount: str = "MonthlyCharges",
                 periods: int = 12) -> DataFrame:
    """Churners' summed charges (unrounded) and ``periods`` times it, rounded to 2 places."""
    lost = F.coalesce(exact_sum(F.when(F.col(label) == 1, F.col(amount))), F.lit(0).cast(MONEY))
    agg = df.agg(lost.alias("_lost"))
    return agg.select(F.col("_lost").cast("double").alias("monthly_revenue_lost"),
                      round_half_away(F.col("_lost") * periods, 2).alias("annualized_revenue_lost"))


def bucket_label(col: Column, bounds: Sequence[int], labels: Sequence[str]) -> Column:
    """Label of the bucket with inclusive upper bounds; values above all bounds,
    and nulls, fall in the last bucket."""
    expr = None
    for bound, text in zip(bounds, labels):
        expr = F.when(col <= bound, text) if expr is None else expr.when(col <= bound, text)
    return expr.otherwise(labels[-1])


def bucket_index(col: Column, bounds: Sequence[int]) -> Column:
    expr = None
    for i, bound in enumerate(bounds):
        expr = F.when(col <= bound, i) if expr is None else expr.when(col <= bound, i)
    return expr.otherwise(len(bounds))


def cohort_rate(df: DataFrame, col: str = "tenure", bounds: Sequence[int] = TENURE_BOUNDS,
                labels: Sequence[str] = TENURE_LABELS, label: str = "Churn",
                name: str = "tenure_cohort", extra_by: Sequence[str] = (),
                with_mean: bool = True) -> DataFrame:
    """Churn per cohort of ``col`` (inclusive upper bounds), shortest cohort first."""
    keyed = df.withColumns({name: bucket_label(F.col(col), bounds, labels),
                            "_cohort_order": bucket_index(F.col(col), bounds)})
    aggs = [F.count(F.lit(1)).alias("num_customers"),
            F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("num_churned")]
    if with_mean:
        aggs.append(exact_mean(F.col("MonthlyCharges")).alias("avg_monthly_charges"))
    grouped = keyed.groupBy(name, "_cohort_order", *extra_by).agg(*aggs)
    out = grouped.withColumn("churn_rate_pct", pct_rounded(F.col("num_churned"), F.col("num_customers")))
    cols = [name, *extra_by, "num_customers", "num_churned", "churn_rate_pct"]
    if with_mean:
        out = out.withColumn("avg_monthly_charges", round_half_away(F.col("avg_monthly_charges"), 2))
        cols.append("avg_monthly_charges")
    return out.orderBy("_cohort_order", *[F.asc_nulls_first(c) for c in extra_by]).select(*cols)


def outcome_profile(df: DataFrame, label: str = "Churn") -> DataFrame:
    """Churned versus retained: count, mean tenure (1 place) and mean charge (2 places)."""
    status = F.when(F.col(label) == 1, "Churned").otherwise("Retained")
    grouped = df.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("num_customers"),
        exact_mean(F.col("tenure")).alias("_tenure"),
        exact_mean(F.col("MonthlyCharges")).alias("_charges"))
    return grouped.select("status", "num_customers",
                          round_half_away(F.col("_tenure"), 1).alias("avg_tenure_months"),
                          round_half_away(F.col("_charges"), 2).alias("avg_monthly_charges")).orderBy("status")


def segments_above_baseline(df: DataFrame, by: Sequence[str] = ("Contract", "InternetService"),
                            label: str = "Churn") -> DataFrame:
    """Segments whose exact churn rate is strictly above the whole table's.

    The baseline is an uncorrelated scalar subquery, computed once; the
    comparison cross-multiplies integer counts, so it is exact.
    """
    keys = _by(by)
    total = df.agg(F.count(F.lit(1)).cast("decimal(38,0)")).scalar()
    churned = df.agg(F.coalesce(F.sum(label), F.lit(0)).cast("decimal(38,0)")).scalar()
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("num_customers"),
                                    F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("_churned"))
    above = grouped.where(F.col("_churned").cast("decimal(38,0)") * total
                          > churned * F.col("num_customers").cast("decimal(38,0)"))
    out = _with_rate(above, label)
    return (out.orderBy(F.desc(F.col("_churned") / F.col("num_customers")), *[F.asc_nulls_first(k) for k in keys])
            .select(*keys, "num_customers", "churn_rate_pct"))


def count_flags(cols: Sequence[str], value: str = "Yes") -> Column:
    """Per row, how many of ``cols`` equal ``value`` exactly."""
    total = None
    for c in cols:
        term = F.when(F.col(c) == value, 1).otherwise(0)
        total = term if total is None else total + term
    return total.cast("int")


def adoption_rate(df: DataFrame, flag_cols: Sequence[str] = ADDON_COLUMNS, label: str = "Churn",
                  name: str = "num_addon_services") -> DataFrame:
    """Churn rate by how many of ``flag_cols`` a customer holds, fewest first."""
    grouped = df.groupBy(count_flags(flag_cols).alias(name)).agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("_churned"))
    return _with_rate(grouped, label).orderBy(name).select(name, "num_customers", "churn_rate_pct")


def segment_report(df: DataFrame, by: Sequence[str] = ("Contract", "InternetService", "PaymentMethod"),
                   label: str = "Churn", min_count: int = 20, k: int = 15) -> DataFrame:
    """The k riskiest segments of at least ``min_count`` rows, with tenure,
    charges and the monthly revenue of their churners."""
    keys = _by(by)
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("_churned"),
        exact_mean(F.col("tenure")).alias("_tenure"),
        exact_mean(F.col("MonthlyCharges")).alias("_charges"),
        F.coalesce(exact_sum(F.when(F.col(label) == 1, F.col("MonthlyCharges"))),
                   F.lit(0).cast(MONEY)).alias("_at_risk"))
    kept = _with_rate(grouped.where(F.col("num_customers") >= min_count), label)
    out = kept.select(*keys, "num_customers", "churn_rate_pct",
                      round_half_away(F.col("_tenure"), 1).alias("avg_tenure"),
                      round_half_away(F.col("_charges"), 2).alias("avg_monthly_charges"),
                      round_half_away(F.col("_at_risk"), 2).alias("monthly_revenue_at_risk"))
    return out.orderBy(F.desc("churn_rate_pct"), *[F.asc_nulls_first(k_) for k_ in keys]).limit(k)


def above_average(df: DataFrame, col: str = "MonthlyCharges", key: str = "customerID",
                  columns: Sequence[str] = ("customerID", "MonthlyCharges", "Contract", "Churn"),
                  where: Column | None = None, k: int = 20, tiebreak: Sequence[str] = ("exported_at",)) -> DataFrame:
    """The k highest values of ``col`` among rows strictly above its exact mean.

    The mean is taken over all rows of ``df``, before ``where`` restricts them.
    """
    mean = df.agg(exact_mean(F.col(col))).scalar()
    kept = df.where(F.col(col).cast(MONEY) > mean)
    if where is not None:
        kept = kept.where(where)
    order = [F.desc(col), F.asc(key), *[F.asc(c) for c in tiebreak]]
    return kept.orderBy(*order).limit(k).select(*columns)


def rank_within(df: DataFrame, by: str = "Contract", col: str = "MonthlyCharges", key: str = "customerID",
                limit: int = 30, name: str = "charge_rank_in_contract") -> DataFrame:
    """Rank by descending ``col`` within each ``by`` value (ties share a rank,
    nulls last); the first ``limit`` rows in (by, rank, key) order.

    Rank order within a group is descending value order, and every row with
    a higher value in the group precedes a kept row, so the ranks can be taken
    over the ``limit`` kept rows alone: a global top-k, then a tiny window.
    """
    top = df.orderBy(F.asc_nulls_first(by), F.desc_nulls_last(col), F.asc(key)).limit(limit)
    window = Window.partitionBy(by).orderBy(F.desc_nulls_last(col))
    ranked = top.select(key, by, col, F.rank().over(window).cast("int").alias(name))
    return ranked.orderBy(F.asc_nulls_first(by), name, key)


def running_total(df: DataFrame, order: str = "tenure", col: str = "Churn", key: str = "customerID",
                  tiebreak: Sequence[str] = ("exported_at",), limit: int = 50,
                  name: str = "cumulative_churned") -> DataFrame:
    """Running sum of ``col`` in ``order``, rows with equal order values sharing
    one total (a RANGE frame; null orders first); the first ``limit`` rows.

    The totals are taken over one row per distinct order value and joined to
    the ``limit`` rows of the global top-k, so no window sees customer rows.
    """
    per_value = df.groupBy(order).agg(F.coalesce(F.sum(col), F.lit(0)).cast("long").alias("_sum"))
    frame = Window.orderBy(F.asc_nulls_first(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_value.select(F.col(order).alias("_value"), F.sum("_sum").over(frame).alias(name))
    top = df.orderBy(F.asc_nulls_first(order), F.asc(key), *[F.asc(c) for c in tiebreak]).limit(limit)
    joined = top.join(totals, top[order].eqNullSafe(totals["_value"]), "left")
    return joined.orderBy(F.asc_nulls_first(order), F.asc(key), *[F.asc(c) for c in tiebreak]).select(
        order, key, col, name)


def segment_deviation(df: DataFrame, by: Sequence[str] = ("Contract", "InternetService"),
                      col: str = "MonthlyCharges", key: str = "customerID",
                      tiebreak: Sequence[str] = ("exported_at",), k: int = 20) -> DataFrame:
    """Each row's value against its segment's exact mean; the k largest gaps.

    Segment means are one aggregated row per segment, broadcast to the rows if
    they are few, so that a segment with a large share of the rows is not shuffled.
    """
    keys = _by(by)
    means = df.groupBy(*keys).agg(exact_mean(F.col(col)).alias("_mean"))
    renamed = means.withColumnsRenamed({k_: f"_m_{k_}" for k_ in keys})
    renamed = small_side(renamed)
    joined = df.join(renamed, [df[k_].eqNullSafe(renamed[f"_m_{k_}"]) for k_ in keys], "inner")
    out = joined.select(
        key, *keys, col, *tiebreak,
        round_half_away(F.col("_mean"), 2).alias("segment_avg_charges"),
        round_half_away(F.col(col).cast(MONEY) - F.col("_mean"), 2).alias("diff_from_segment_avg"))
    top = out.orderBy(F.desc_nulls_last("diff_from_segment_avg"), F.asc(key), *[F.asc(c) for c in tiebreak]).limit(k)
    return top.select(key, *keys, col, "segment_avg_charges", "diff_from_segment_avg")


def assign_tiles(df: DataFrame, col: str = "tenure", key: str = "customerID",
                 tiebreak: Sequence[str] = ("exported_at",), n: int = 4,
                 name: str = "tenure_quartile") -> DataFrame:
    """Equal-count tiles over (col nulls first, key, tiebreak), as SQL ``ntile``.

    Rows are counted per value of ``col``. Only the values at which one tile ends
    and the next begins have their rows put in order; all others lie in one tile.
    """
    total = df.count()
    every = Window.orderBy(F.asc_nulls_first("_value"))
    spans = (df.groupBy(F.col(col).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_end", F.sum("_n").over(every))
             .withColumn("_first", tile_of_position(F.col("_end") - F.col("_n") + 1, F.lit(total), n))
             .withColumn("_last", tile_of_position(F.col("_end"), F.lit(total), n))
             # Rows before this value that are not put in order.
             .withColumn("_passed", F.sum(F.when(F.col("_first") == F.col("_last"), F.col("_n")).otherwise(0)).over(every)))
    spans = small_side(spans.drop("_n", "_end"))
    placed = df.join(spans, df[col].eqNullSafe(spans["_value"])).drop("_value")
    whole = placed.where("_first = _last").withColumn(name, F.col("_first"))
    order = [F.asc_nulls_first(col), F.asc(key), *[F.asc(c) for c in tiebreak]]
    cut = global_positions(placed.where("_first <> _last"), order, "_position")
    cut = cut.withColumn(name, tile_of_position(F.col("_position") + F.col("_passed"), F.lit(total), n))
    return whole.select(*df.columns, name).unionByName(cut.select(*df.columns, name))


def tile_rate(df: DataFrame, col: str = "tenure", key: str = "customerID", label: str = "Churn",
              tiebreak: Sequence[str] = ("exported_at",), n: int = 4, name: str = "tenure_quartile") -> DataFrame:
    """Customers and churn rate per tile, in tile order."""
    tiled = assign_tiles(df.select(col, key, label, *tiebreak), col, key, tiebreak, n, name)
    grouped = tiled.groupBy(name).agg(F.count(F.lit(1)).alias("num_customers"),
                                      F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("_churned"))
    return _with_rate(grouped, label).orderBy(name).select(name, "num_customers", "churn_rate_pct")


def rank_segments(df: DataFrame, by: str = "PaymentMethod", label: str = "Churn",
                  where: Column | None = None, name: str = "risk_rank") -> DataFrame:
    """Churn rate per segment with a rank by descending exact rate (ties share,
    the next rank skips). The rank runs over the aggregated segments only."""
    if where is not None:
        df = df.where(where)
    grouped = df.groupBy(by).agg(F.count(F.lit(1)).alias("num_customers"),
                                 F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("_churned"))
    exact = F.col("_churned") / F.col("num_customers")
    ranked = _with_rate(grouped, label).withColumn(name, F.rank().over(Window.orderBy(F.desc(exact))).cast("int"))
    return ranked.orderBy(name, F.asc_nulls_first(by)).select(by, "num_customers", "churn_rate_pct", name)
