"""How far a population has moved from the one a model learned from.

The population stability index compares the shares p and q that two populations have in
the same bins: the sum of (q - p) * ln(q / p). Each category level is a bin, so are
the ranges between a numeric column's quantiles, and so is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ordering import running_totals
from churnwise.session import checkpoint_dir

EMPTY_SHARE = 0.0001  # stands for a share of 0, whose logarithm has no value


def quantile_cuts(df: DataFrame, columns: Sequence[str], parts: int = 10) -> dict[str, list[float]]:
    """For each column and k from 1 to ``parts`` - 1, the smallest value with at least k/``parts`` of the values at or below it.

    Exact, for all columns at once. Equal values are counted before anything is
    put in order, and the order is spread over ranges, so no task holds a column. Null
    values don't count; a column without values has no cuts.
    """
    if not columns:
        return {}
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    counts = (df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)").filter("value is not null")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    placed = running_totals(counts, [F.asc("column_name"), F.asc("value")], {"run": F.col("n")})
    of_column = placed.groupBy("column_name").agg(F.min("run_before").alias("start"), F.sum("n").alias("total"))
    ranked = placed.join(F.broadcast(of_column), "column_name").withColumn("below", F.col("run_before") - F.col("start"))
    # Ranks are whole numbers: ceil(k * total / parts).
    rank = lambda k: F.expr(f"({k} * total + {parts - 1}) div {parts}")
    reached = F.filter(F.array(*[F.when((F.col("below") < rank(k)) & (rank(k) <= F.col("below") + F.col("n")), k) for k in range(1, parts)]),
                       lambda k: k.isNotNull())
    found = ranked.withColumn("reached", reached).filter(F.size("reached") > 0).select("column_name", "value", F.size("reached").alias("times"))
    cuts: dict[str, list[float]] = {c: [] for c in columns}
    for r in sorted(found.collect(), key=lambda r: (r.column_name, r.value)):
        cuts[r.column_name] += [r.value] * r.times
    return cuts


def _binned(df: DataFrame, levels: Sequence[str], cuts: Mapping[str, list[float]], keep: Sequence[str]) -> DataFrame:
    """A count for each of the ``keep`` values, feature and bin."""
    below = lambda c, values: reduce(Column.__add__, [(F.col(c) > v).cast("int") for v in values], F.lit(0))
    bins = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("bin")) for c in levels]
    bins += [F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNotNull(), below(c, values)).cast("string").alias("bin"))
             for c, values in cuts.items()]
    return (df.select(*keep, F.inline(F.array(*bins))).groupBy(*keep, "feature", "bin").agg(F.count(F.lit(1)).alias("n")))


def population_stability(baseline: DataFrame, current: DataFrame, by: str, levels: Sequence[str], numbers: Sequence[str],
                         parts: int = 10) -> DataFrame:
    """For each value of ``by`` in ``current`` and each feature: ``num_rows`` and ``psi`` against ``baseline``.

    ``levels`` are compared value by value, ``numbers`` by the ranges between the baseline's quantiles.
    The distinct values of ``by`` are listed on the Spark driver, so take a period, not an id. An empty
    baseline has a share of 0 in every bin.
    """
    cuts = quantile_cuts(baseline, numbers, parts)
    expected = _binned(baseline, levels, cuts, []).withColumnRenamed("n", "expected")
    total = baseline.count()
    checkpoint_dir(current.sparkSession)
    found = _binned(current, levels, cuts, [by]).checkpoint()  # the periods are needed first, and ``current`` may be dear to compute
    sizes = found.filter(F.col("feature") == [*levels, *numbers][0]).groupBy(by).agg(F.sum("n").alias("num_rows"))
    periods = [r[by] for r in sizes.collect()]
    if not periods:
        return sizes.select(by, F.lit("").alias("feature"), "num_rows", F.lit(0.0).alias("psi"))
    # Bins that a period lacks count too, so every period takes all bins of the baseline.
    every = expected.withColumn(by, F.explode(F.array(*[F.lit(p) for p in periods]))).withColumn("n", F.lit(0).cast("long"))
    both = (every.unionByName(found.withColumn("expected", F.lit(0).cast("long")))
            .groupBy(by, "feature", "bin").agg(F.sum("expected").alias("expected"), F.sum("n").alias("n")).join(F.broadcast(sizes), by))
    share = lambda count, of: F.when(count > 0, count / of).otherwise(F.lit(EMPTY_SHARE))
    p, q = share(F.col("expected"), F.lit(total)), share(F.col("n"), F.col("num_rows"))
    return both.groupBy(by, "feature").agg(F.first("num_rows").alias("num_rows"), F.sum((q - p) * F.log(q / p)).alias("psi"))
