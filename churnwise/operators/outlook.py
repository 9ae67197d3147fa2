"""How long customers stay, from those who have stayed or left so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import small_side


def staying_chances(customers: DataFrame, group: str, time: str = "tenure", left: str = "Churn", ahead: int = 12) -> DataFrame:
    """For each group and time that occurs: ``stays``, the chances of still being there 1 to ``ahead`` steps later.

    The Kaplan-Meier estimate: at each time, those who left then are compared with all who
    got that far, present customers included. Rows without a time don't count; a null group is one of its own.
    """
    times = customers.filter(F.col(time).isNotNull()).groupBy(group, time).agg(F.count(F.lit(1)).alias("n"), F.sum(left).alias("gone"))
    of_group = Window.partitionBy(group).orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, 0)
    kept = times.withColumn("keep", 1 - F.col("gone") / F.sum("n").over(of_group))
    later = F.collect_list(F.struct(F.col(time).alias("at"), "keep")).over(Window.partitionBy(group).orderBy(time).rangeBetween(1, ahead))
    until = lambda k: F.aggregate(F.col("later"), F.lit(1.0), lambda p, s: F.when(s["at"] <= F.col(time) + k, p * s["keep"]).otherwise(p))
    return kept.withColumn("later", later).select(group, time, F.transform(F.sequence(F.lit(1), F.lit(ahead)), until).alias("stays"))


def expected_revenue(customers: DataFrame, group: str = "Contract", charge: str = "MonthlyCharges", ahead: int = 12) -> DataFrame:
    """Each present customer's chance of staying ``ahead`` more months and the revenue expected until then, null where unknown."""
    chances = small_side(staying_chances(customers, group, ahead=ahead).select(F.col(group).alias("of"), F.col("tenure").alias("at"), "stays"))
    found = customers.filter("Churn = 0").join(chances, F.col(group).eqNullSafe(F.col("of")) & (F.col("tenure") == F.col("at")), "left")
    return found.select("customerID", F.col("stays")[ahead - 1].alias("stay_probability"),
                        (F.col(charge) * F.aggregate("stays", F.lit(0.0), lambda a, b: a + b)).alias("expected_revenue"))
