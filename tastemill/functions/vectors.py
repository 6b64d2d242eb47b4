"""Vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.scores import is_finite

# Expressions are unrolled up to this vector length so that they stay in whole-stage codegen.
MAX_UNROLLED_RANK = 64


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the double-precision dot product of two vectors of length ``rank``, or null if either is null."""
    if rank > MAX_UNROLLED_RANK:
        return F.expr(
            f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0d, (sum, x) -> sum + x)"
        )
    return F.expr(
        " + ".join(
            [
                "0d",
                *(
                    f"double(get({left}, {dim})) * get({right}, {dim})"
                    for dim in range(rank)
                ),
            ]
        )
    )


def l2_norm(vector: str, rank: int) -> Column:
    """Compute the Euclidean norm."""
    return F.sqrt(dot(vector, vector, rank))


def divide_vector(vector: str, divisor: str, rank: int) -> Column:
    """Divide each element of the vector by the scalar column ``divisor``."""
    if rank > MAX_UNROLLED_RANK:
        return F.expr(
            f"zip_with({vector}, array_repeat({divisor}, {rank}), (value, by) -> value / by)"
        )
    return F.expr(
        f"array({', '.join(f'get({vector}, {dim}) / {divisor}' for dim in range(rank))})"
    )


def is_valid_vector(vector: str, rank: int) -> Column:
    """Check that the vector has exactly ``rank`` elements and that none is null, NaN or infinite."""
    return (F.size(vector) == rank) & is_finite(dot(vector, vector, rank))


def add_scaled(
    left: Column | str, right: Column | str, weight: Column | float = 1.0
) -> Column:
    """Compute ``left + weight * right`` element-wise."""
    return F.zip_with(left, right, lambda a, b: a + b * weight)


def mean_vector(vector: str, rank: int) -> Column:
    """Aggregate a group's vectors into their element-wise mean, in double precision."""
    return F.expr(
        f"array({', '.join(f'avg(get({vector}, {dim}))' for dim in range(rank))})"
    )


def hashed_vector(key: str, rank: int, seed: int) -> Column:
    """Hash the key and seed into a deterministic vector with values uniform between -0.5 and 0.5."""
    element_exprs = (
        f"xxhash64({seed}, {key}, {dim}) / {2.0**64}d" for dim in range(rank)
    )
    return F.expr(f"array({', '.join(element_exprs)})").cast("array<double>")
