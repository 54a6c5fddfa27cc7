"""Conversions between energy use and the log scale used for training, and log-scale error metrics."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expm1, lit, log1p, sqrt, when


def clip_at_zero(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def blend_log_predictions(log_predictions: Sequence[Column]) -> Column:
    """Convert log-scale predictions back to energy use, average them, then clip at zero."""
    return clip_at_zero(reduce(add, map(expm1, log_predictions)) / len(log_predictions))


def log_error(forecast: Column, actual: Column) -> Column:
    """Return the log-scale error, treating negative forecasts as 0."""
    return log1p(clip_at_zero(forecast)) - log1p(actual)


def root_mean_square(error: Column) -> Column:
    """Aggregate errors into an RMSE, or into an RMSLE if they come from ``log_error``."""
    return sqrt(avg(error * error))


def total(count: Column | str) -> Column:
    """Sum counts, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(count), lit(0))
