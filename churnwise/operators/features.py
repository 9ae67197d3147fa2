"""Feature preparation: roles, the one-hot layout, encoding, the stratified
split and standardisation.

The layout (numeric columns, then one indicator per categorical level with
each column's first level dropped) is learned from the training rows and
applied to any later rows, so training, batch scoring and streaming scoring
encode a row identically and unseen levels simply give zeros. A column's levels
are one list in the plan, however many there are.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators.ordering import global_positions

EXCLUDED = ("customerID", "Churn", "exported_at")

def feature_roles(schema: T.StructType, exclude: Sequence[str] = EXCLUDED) -> list[tuple[str, str, int]]:
    """(column, 'categorical' or 'numeric', position) for every feature column."""
    roles = []
    for f in schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.StringType):
            roles.append((f.name, "categorical"))
        elif isinstance(f.dataType, T.NumericType):
            roles.append((f.name, "numeric"))
    return [(name, role, i + 1) for i, (name, role) in enumerate(roles)]


@dataclass
class Layout:
    """Ordered model inputs: numeric columns, then (column, level) indicators."""
    numeric: list[str]
    indicators: list[tuple[str, str]]
    fill: dict[str, float] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return self.numeric + [f"{c}_{lvl}" for c, lvl in self.indicators]

    def rows(self) -> list[tuple[int, str, str, str | None]]:
        out = [(i + 1, c, c, None) for i, c in enumerate(self.numeric)]
        base = len(out)
        out += [(base + i + 1, f"{c}_{lvl}", c, lvl) for i, (c, lvl) in enumerate(self.indicators)]
        return out

    def levels(self) -> dict[str, list[str]]:
        """The levels with an indicator, by column."""
        found: dict[str, list[str]] = {}
        for column, level in self.indicators:
            found.setdefault(column, []).append(level)
        return found

    def features(self) -> Column:
        """The array of doubles in layout order; missing numbers stay null."""
        parts = [F.array(*[F.col(c).cast("double") for c in self.numeric]).cast("array<double>")]
        for column, levels in self.levels().items():
            parts.append(_indicators(column, levels))
        return F.concat(*parts)


def _indicators(column: str, levels: list[str]) -> Column:
    return F.transform(F.lit(levels), lambda level: F.when(F.col(column) == level, 1.0).otherwise(0.0))


def fit_layout(train: DataFrame, exclude: Sequence[str] = EXCLUDED, with_fill: bool = True) -> Layout:
    """Learn the layout from training rows: sorted distinct non-null levels
    per categorical column, first level dropped; means of numerics for filling.

    Levels are found with one distributed ``distinct`` over the unpivoted
    categorical columns; only the level lists reach the Spark driver.
    """
    roles = feature_roles(train.schema, exclude)
    numeric = [c for c, r, _ in roles if r == "numeric"]
    categorical = [c for c, r, _ in roles if r == "categorical"]
    indicators: list[tuple[str, str]] = []
    if categorical:
        pairs = ", ".join(f"'{c}', `{c}`" for c in categorical)
        long = train.selectExpr(f"stack({len(categorical)}, {pairs}) AS (column_name, level)")
        levels = long.where(F.col("level").isNotNull()).distinct()
        found: dict[str, list[str]] = {}
        for r in levels.collect():
            found.setdefault(r["column_name"], []).append(r["level"])
        for c in categorical:
            ordered = sorted(found.get(c, []), key=_code_points)
            indicators += [(c, lvl) for lvl in ordered[1:]]
    fill = {}
    if with_fill and numeric:
        means = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in numeric]).first()
        fill = {c: (means[c] if means[c] is not None else 0.0) for c in numeric}
    return Layout(numeric, indicators, fill)


def _code_points(text: str) -> list[int]:
    return [ord(ch) for ch in text]


def layout_table(spark, layout: Layout) -> DataFrame:
    """The layout as rows: position, feature, source_column, level."""
    schema = "position int, feature string, source_column string, level string"
    return spark.createDataFrame(layout.rows(), schema)


def encode(df: DataFrame, layout: Layout, keep: Sequence[str] = ("customerID", "exported_at", "Churn"),
           name: str = "features") -> DataFrame:
    """Each row as an array of doubles in layout order (null numerics stay null)."""
    return df.select(*keep, layout.features().alias(name))


def stratified_split(df: DataFrame, label: str = "Churn", key: Sequence[str] = ("customerID", "exported_at"),
                     test_fraction: float = 0.2, seed: int = 42, name: str = "split") -> DataFrame:
    """Seeded split with exact test counts per class.

    T = ceil(test_fraction·N) test rows; class c gets floor(T·n_c/N) plus one
    of the leftover rows when its fractional part is among the largest. Within
    each class the rows with the smallest seeded draw, a hash of their key, are
    the test rows. The draw at which a class's quota is reached is found by
    counting, so rows are neither sorted nor shuffled. Only rows that share this
    very draw, such as copies of one row, are put in order if some of them must stay.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    total = sum(counts.values())
    quotas = _largest_remainder(counts, math.ceil(Fraction(str(test_fraction)) * total), total)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(f"split:{seed}"), *[F.col(k) for k in key]), 1)
    drawn = df.withColumn("_draw", draw)
    cuts = _draws_at(drawn, label, {c: q for c, q in quotas.items() if q})
    test, shared = F.lit(False), F.lit(False)
    for cls, (at, wanted, tied) in cuts.items():
        same = F.col(label).eqNullSafe(F.lit(cls))
        whole = wanted == tied
        test = test | (same & (F.col("_draw") <= at if whole else F.col("_draw") < at))
        if not whole:
            shared = shared | (same & (F.col("_draw") == at))
    out = drawn.withColumn(name, F.when(test, "test").otherwise("train"))
    partly = {cls: wanted for cls, (_, wanted, tied) in cuts.items() if wanted < tied}
    if partly:
        parts = [out.where(~shared)]
        for cls, wanted in partly.items():
            ties = drawn.where(F.col(label).eqNullSafe(F.lit(cls)) & (F.col("_draw") == cuts[cls][0]))
            placed = global_positions(ties, [F.asc(k) for k in key], "_position")
            parts.append(placed.withColumn(name, F.when(F.col("_position") <= wanted, "test").otherwise("train")).drop("_position"))
        out = reduce(DataFrame.unionByName, parts)
    return out.drop("_draw")


def _draws_at(drawn: DataFrame, label: str, quotas: dict, bits: int = 63, step: int = 16) -> dict:
    """Per class: the draw of its quota-th row, how many rows with this draw fall within the quota, and how many have it.

    Each pass counts the rows by the next bits of their draw, at most 2**step
    counts a class, and goes on within the group that holds the quota-th row.
    """
    found = {cls: (0, quota, 0) for cls, quota in quotas.items()}
    while bits and found:
        lower = max(0, bits - step)
        inside = reduce(Column.__or__, [F.col(label).eqNullSafe(F.lit(c)) & (F.shiftright("_draw", bits) == prefix)
                                        for c, (prefix, _, _) in found.items()])
        groups = drawn.where(inside).groupBy(label, F.shiftright("_draw", lower).alias("prefix")).count().collect()
        for cls, (_, wanted, _) in list(found.items()):
            for prefix, count in sorted((r["prefix"], r["count"]) for r in groups if r[label] == cls):
                if wanted <= count:
                    found[cls] = (prefix, wanted, count)
                    break
                wanted -= count
        bits = lower
    return found


def _largest_remainder(counts: dict, test_total: int, total: int) -> dict:
    if total == 0:
        return {c: 0 for c in counts}
    exact = {c: test_total * n / total for c, n in counts.items()}
    quotas = {c: int(math.floor(v)) for c, v in exact.items()}
    left = test_total - sum(quotas.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), str(c)))[:left]:
        quotas[c] += 1
    return quotas


def standardize(train: DataFrame, others: DataFrame, cols: Sequence[str],
                keep: Sequence[str] = ("customerID", "exported_at"), suffix: str = "_z") -> DataFrame:
    """Z-scores with the training table's mean and population deviation
    (scale 1 for a constant column); nulls stay null."""
    stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        mean = stats[f"m_{c}"]
        scale = stats[f"s_{c}"]
        scale = 1.0 if not scale else scale
        mean = 0.0 if mean is None else mean
        out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)).alias(f"{c}{suffix}"))
    return others.select(*keep, *out)
