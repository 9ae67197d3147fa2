"""Tail probabilities of the chi-square and Student t distributions.

Spark SQL has no distribution functions, so the p-values call the special
functions of Apache Commons Math, which ships with Spark, through the SQL
``reflect`` function. They run once per aggregated row, never per input row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def chi2_upper_tail(statistic: Column, dof: Column) -> Column:
    """P(X ≥ statistic) for X ~ chi-square(dof): Q(dof/2, statistic/2)."""
    call = F.call_function("reflect", F.lit(_GAMMA), F.lit("regularizedGammaQ"),
                           (dof.cast("double") / 2), (statistic.cast("double") / 2))
    return F.when(statistic.isNotNull() & (dof > 0), call.cast("double"))


def t_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: I_{ν/(ν+t²)}(ν/2, 1/2)."""
    nu = dof.cast("double")
    x = nu / (nu + t * t)
    call = F.call_function("reflect", F.lit(_BETA), F.lit("regularizedBeta"), x, nu / 2, F.lit(0.5))
    return F.when(t.isNotNull() & (dof > 0), call.cast("double"))
