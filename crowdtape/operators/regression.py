"""Ridge regression on a few numeric features, with an unpenalized intercept."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def fit_ridge(
    df: DataFrame, features: Sequence[Column], target: Column, penalty: float = 1.0
) -> Column:
    """Minimize the squared error plus `penalty` times the squared coefficients, and return the prediction column.

    A single aggregation computes the normal equations, so the fit is exact after one pass. If the input is
    empty, the prediction is 0. Features and target must not be null.
    """
    terms = [lit(1.0), *(feature.cast("double") for feature in features)]
    factors = [*terms, target]
    upper_indices = np.triu_indices(len(terms), m=len(factors))
    moments = np.zeros((len(terms), len(factors)))
    sums = df.agg(
        *(F.sum(factors[i] * factors[j]) for i, j in zip(*upper_indices))
    ).first()
    moments[upper_indices] = [value or 0.0 for value in sums]
    if not moments[0, 0]:
        return lit(0.0)
    gram = (
        moments[:, :-1]
        + np.triu(moments[:, :-1], 1).T
        + np.diag([0.0] + [penalty] * len(features))
    )
    return sum(
        float(weight) * term
        for weight, term in zip(np.linalg.solve(gram, moments[:, -1]), terms)
    )
