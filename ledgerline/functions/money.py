"""Money: decimal(18,2) amounts, exact sums, and half-up rounded means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MONEY


def to_money(amount: Column) -> Column:
    """A raw double amount as decimal(18,2), rounded half up.

    The cast goes through the shortest decimal text of the double, so
    385.820000001 becomes 385.82 and 2.675 becomes 2.68.  Values that do not
    fit (or NaN and infinities) become NULL rather than failing the job.
    """
    return amount.cast(T.DoubleType()).try_cast(MONEY)


def mean(total: Column, n: Column) -> Column:
    """Unrounded mean of a decimal sum as a double; NULL when n is 0."""
    return F.when(n > 0, total.cast(T.DoubleType()) / n)


def mean_2dp(total: Column, n: Column) -> Column:
    """Mean of a decimal sum rounded half up to 2 places, as a double."""
    return F.when(n > 0, F.round(total / n, 2).cast(T.DoubleType()))


def round_2dp(x: Column) -> Column:
    """Half-up rounding of a double to 2 places (goes through decimal)."""
    return F.round(x.try_cast(T.DecimalType(38, 12)), 2).cast(T.DoubleType())
