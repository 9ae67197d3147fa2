"""Classifier evaluation on scored rows: threshold metrics, ROC areas,
risk decisions and per-group top-k.

All metrics are aggregations grouped by a model or run column, so many
models are evaluated in one pass over their scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.ordering import global_positions, running_totals
from churnwise.session import small_side

# Decision thresholds on the unrounded probability.
PREDICTION_THRESHOLD = 0.5
TIER_HIGH = 0.7
TIER_MEDIUM = 0.4


def _safe_ratio(num: Column, den: Column) -> Column:
    """num/den as a double, 0 when the denominator is 0."""
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def classification_metrics(df: DataFrame, by: Sequence[str] = ("run_id",), label: str = "Churn",
                           score: str = "churn_probability",
                           threshold: float = PREDICTION_THRESHOLD) -> DataFrame:
    """Rows, accuracy, and precision, recall and F1 of class 1 per group.

    A row predicts 1 when its score is at least ``threshold``; a metric whose
    denominator is 0 is 0. The four confusion cells are counted in one pass.
    """
    predicted = F.col(score) >= threshold
    actual = F.col(label) == 1
    cells = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(predicted & actual).alias("_tp"),
        F.count_if(predicted & ~actual).alias("_fp"),
        F.count_if(~predicted & actual).alias("_fn"),
        F.count_if(~predicted & ~actual).alias("_tn"))
    precision = _safe_ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = _safe_ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    out = cells.withColumns({
        "accuracy": _safe_ratio(F.col("_tp") + F.col("_tn"), F.col("num_rows")),
        "precision": precision,
        "recall": recall,
    })
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1).select(*by, "num_rows", "accuracy", "precision", "recall", "f1")


def _score_groups(df: DataFrame, by: Sequence[str], label: str, score: Column) -> DataFrame:
    return df.groupBy(*by, score.alias("_score")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) != 1).alias("_neg"))


def _auc_from_groups(groups: DataFrame, by: Sequence[str], before: str) -> DataFrame:
    """Mann-Whitney area from per-score counts: Σ pos·(neg below + neg/2) / (P·N).

    ``before`` holds the negatives counted before each score group in the
    (by, score) order over all groups; subtracting the smallest such value of a
    group's run gives the negatives below it within the run.
    """
    agg = groups.groupBy(*by).agg(
        F.sum("_pos").alias("num_positive"),
        F.sum("_neg").alias("num_negative"),
        F.sum(F.col("_pos").cast("double") * F.col(before)).alias("_pos_x_before"),
        F.min(before).alias("_start"),
        F.sum(F.col("_pos").cast("double") * F.col("_neg")).alias("_ties"))
    pairs = F.col("num_positive").cast("double") * F.col("num_negative")
    wins = F.col("_pos_x_before") - F.col("num_positive").cast("double") * F.col("_start") + 0.5 * F.col("_ties")
    auc = F.when((F.col("num_positive") > 0) & (F.col("num_negative") > 0), wins / pairs)
    return agg.select(*by, "num_positive", "num_negative", auc.alias("auc"))


def roc_auc(df: DataFrame, by: Sequence[str] = ("run_id",), label: str = "Churn",
            score: str = "churn_probability") -> DataFrame:
    """Exact area under the ROC curve per group; tied scores count half.

    Rows are first reduced to one row per (group, score). The negatives below
    each score come from range-partitioned running totals, so one large group
    with many distinct scores is spread over many tasks.
    """
    groups = _score_groups(df, by, label, F.col(score))
    order = [*[F.asc(c) for c in by], F.asc("_score")]
    counted = running_totals(groups, order, {"_neg_run": F.col("_neg")})
    return _auc_from_groups(counted, by, "_neg_run_before")


def binned_roc_auc(df: DataFrame, by: Sequence[str] = ("run_id",), label: str = "Churn",
                   score: str = "churn_probability", bins: int = 1 << 16) -> DataFrame:
    """Approximate ROC area per group from at most ``bins`` score bins.

    Scores in one bin count as tied, so the error is at most half the share of
    (positive, negative) pairs that share a bin. Each group's work is bounded
    by the bin count however many rows it scores.
    """
    clipped = F.least(F.greatest(F.col(score), F.lit(0.0)), F.lit(1.0))
    binned = F.least(F.floor(clipped * bins), F.lit(bins - 1)).cast("int")
    groups = _score_groups(df, by, label, binned)
    frame = (Window.partitionBy(*by).orderBy("_score")
             .rowsBetween(Window.unboundedPreceding, -1))
    counted = groups.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(frame), F.lit(0)))
    agg = counted.groupBy(*by).agg(
        (F.sum("_pos") + F.sum("_neg")).alias("num_rows"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
        F.sum(F.col("_pos").cast("double") * F.col("_neg_before")
              + 0.5 * F.col("_pos").cast("double") * F.col("_neg")).alias("_wins"))
    kept = agg.where((F.col("_p") > 0) & (F.col("_n") > 0))
    return kept.select(*by, "num_rows",
                       (F.col("_wins") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc_approx"))


def decide(df: DataFrame, prob: str = "churn_probability", threshold: float = PREDICTION_THRESHOLD,
           tiers: tuple[float, float] = (TIER_MEDIUM, TIER_HIGH), digits: int = 4) -> DataFrame:
    """Prediction (1 at ``threshold`` or above) and tier (high, medium, low),
    both from the unrounded probability; the probability is then rounded."""
    p = F.col(prob)
    medium, high = tiers
    return df.withColumns({
        "churn_prediction": F.when(p >= threshold, 1).when(p.isNotNull(), 0).cast("int"),
        "risk_tier": F.when(p >= high, "high").when(p >= medium, "medium").when(p.isNotNull(), "low"),
    }).withColumn(prob, F.round(p, digits))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first k rows of each group in ``order`` with their 1-based rank.

    The ``row_number() <= k`` filter lets Spark keep only k rows per group in
    each task before the shuffle, so a large group never moves whole.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window).cast("int")).where(F.col(name) <= k)


def lift_by_decile(df: DataFrame, by: str = "run_id", label: str = "Churn", score: str = "churn_probability",
                   key: str = "customerID") -> DataFrame:
    """Per group and tenth of its rows by descending score: size, churners, mean score, rate, captured share and lift."""
    sizes = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_before", F.sum("_n").over(Window.orderBy(by)) - F.col("_n"))
    placed = global_positions(df, [F.asc(by), F.desc(score), F.asc(key)], "_position").join(small_side(sizes), by)
    decile = F.call_function("div", (F.col("_position") - F.col("_before") - 1) * 10, F.col("_n")) + 1
    grouped = placed.groupBy(by, decile.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("num_customers"), F.sum(label).alias("num_churned"), F.avg(score).alias("avg_probability"))
    run = Window.partitionBy(by)
    churned = F.sum("num_churned").over(run)
    rate = F.col("num_churned") / F.col("num_customers")
    return grouped.select(
        by, "decile", "num_customers", "num_churned", "avg_probability", rate.alias("churn_rate"),
        F.try_divide(F.sum("num_churned").over(run.orderBy("decile")), churned).alias("captured_share"),
        F.try_divide(rate, churned / F.sum("num_customers").over(run)).alias("lift"))
