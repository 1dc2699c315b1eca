"""Model metrics as aggregate expressions, so a single ``groupBy`` evaluates every split, fold or group.

Rows with a null label are ignored, and a group with no labels scores null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_explain.functions.columns import ColumnOrName, col

MIN_DENOMINATOR = 2.0**-52


def n_correct(truth: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Count the correct predictions."""
    return F.count_if(col(truth) == col(prediction))


def accuracy(truth: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Compute the fraction of correct predictions."""
    return F.try_divide(n_correct(truth, prediction), F.count(col(truth)))


def recall(truth: ColumnOrName, prediction: ColumnOrName, label: object) -> Column:
    """Compute recall for class ``label``; null if the class is absent from the group."""
    return accuracy(F.when(col(truth) == label, label), prediction)


def balanced_accuracy(
    truth: ColumnOrName, prediction: ColumnOrName, classes: Sequence[object]
) -> Column:
    """Compute the mean recall over the ``classes`` present in ``truth``."""
    recalls = F.array_compact(
        F.array(*(recall(truth, prediction, label) for label in classes))
    )
    return F.try_divide(
        F.aggregate(recalls, F.lit(0.0), lambda acc, x: acc + x), F.size(recalls)
    )


def abs_error(truth: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Compute the per-row absolute error."""
    return F.abs(col(truth) - col(prediction))


def mean_abs_error(truth: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Compute the mean absolute error (MAE), in the target's units."""
    return F.avg(abs_error(truth, prediction))


def mean_abs_pct_error(
    truth: ColumnOrName, prediction: ColumnOrName, floor: float = MIN_DENOMINATOR
) -> Column:
    """Compute the mean absolute percentage error (MAPE), in percent.

    The denominator is ``max(abs(truth), floor)``. No floor is needed if ``truth`` is never zero.
    """
    return 100 * F.avg(
        abs_error(truth, prediction) / F.greatest(F.abs(col(truth)), F.lit(floor))
    )


def approx_median_abs_error(
    truth: ColumnOrName, prediction: ColumnOrName, rank_error: float = 1e-4
) -> Column:
    """Approximate the median absolute error using a mergeable sketch of bounded size.

    See ``operators.scoring`` for the exact median.
    """
    return F.percentile_approx(abs_error(truth, prediction), 0.5, round(1 / rank_error))


def is_non_constant(column: ColumnOrName) -> Column:
    """Check for at least two distinct values. Uses min and max, as rounding can make a constant's variance nonzero."""
    return F.min(col(column)) < F.max(col(column))


def r2(truth: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Compute the coefficient of determination (R-squared); null if ``truth`` is constant."""
    error = col(truth) - col(prediction)
    return F.when(
        is_non_constant(truth),
        1 - F.try_divide(F.avg(error * error), F.var_pop(col(truth))),
    )


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation; null if either column is constant, where ``corr`` would divide by zero."""
    x, y = col(x), col(y)
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))),
    )


def least_squares_line(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Compute the slope and intercept of the least-squares line of ``y`` on ``x``; null if ``x`` is constant."""
    x, y = col(x), col(y)
    covariance = F.when(is_non_constant(y), F.covar_pop(x, y)).otherwise(0.0)
    slope = F.when(is_non_constant(x), F.try_divide(covariance, F.var_pop(x)))
    return slope, F.avg(y) - slope * F.avg(x)
