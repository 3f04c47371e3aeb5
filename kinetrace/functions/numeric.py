"""Numeric expressions for sensor measurements. Arguments are column names or SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinetrace.schema import SENSORS


def finite_test(value: str) -> str:
    """Build a SQL predicate for finite values. Spark orders NaN above infinity, so one comparison is enough."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if({finite_test(value)}, {value}, null)")


def all_finite(values: Iterable[str]) -> Column:
    """Return true if no value is null, NaN or infinite; otherwise false or null."""
    return F.expr(" and ".join(map(finite_test, values)))


def norm(values: Iterable[str]) -> Column:
    """Return the Euclidean norm, or null if any component is null."""
    return F.expr(f"sqrt({' + '.join(f'{value} * {value}' for value in values)})")


def raw_magnitude() -> Column:
    """Return the g-force magnitude. Compute this before standardizing the axes."""
    return norm(SENSORS["gf"])


def step_distance() -> Column:
    """Return the distance in metres since the previous sample."""
    return F.expr("speed * sampling_interval")


def deviation(value: str) -> str:
    """Build a SQL expression for the sample standard deviation that is exactly zero for constant input.

    Merging partial aggregates can give a constant column a standard deviation of about 1e-17, and dividing by
    that would produce large z-scores for a stuck sensor.
    """
    is_constant = f"count({value}) > 1 and min({value}) = max({value})"
    return f"if({is_constant}, 0d, stddev_samp({value}))"
