"""Array-of-float vector expressions (norms, unit scaling, dot products)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def l2_norm(vec: Column) -> Column:
    """Euclidean norm computed in double precision."""
    return F.sqrt(
        F.aggregate(vec, F.lit(0.0).cast(T.DoubleType()), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    )


def scale_to_unit(vec: Column, norm: Column) -> Column:
    """Each value divided by ``norm`` (a precomputed column) and stored as float.

    A zero vector stays all zeros; NULL stays NULL.
    """
    return F.transform(
        vec,
        lambda x: F.when(norm > 0, (x.cast("double") / norm)).otherwise(F.lit(0.0)).cast(T.FloatType()),
    )


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast(T.DoubleType()),
        lambda acc, x: acc + x,
    )
