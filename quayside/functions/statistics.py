"""Statistical functions that are not built into Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, atan, cos, lit, sequence, sin, sqrt, when


def student_t_p_value(t_stat: Column, dof: Column) -> Column:
    """Compute the two-sided Student's t p-value. The degrees of freedom, ``dof``, must be a positive integer.

    Uses the finite series in powers of ``cos(theta)`` from Abramowitz and Stegun, Handbook of Mathematical
    Functions, 26.7.3 and 26.7.4, evaluated with Horner's method.
    """
    theta = atan(F.abs(t_stat) / sqrt(dof))
    cos_theta = cos(theta)
    powers = F.filter(
        sequence(dof, lit(0), lit(-2)), lambda power: power.between(2, dof - 2)
    )
    series = aggregate(
        powers,
        lit(1.0),
        lambda acc, power: 1 + acc * cos_theta**2 * (power - 1) / power,
    )
    central_probability = (
        when(dof == 1, theta * 2 / math.pi)
        .when(dof % 2 == 1, (theta + sin(theta) * cos_theta * series) * 2 / math.pi)
        .otherwise(sin(theta) * series)
    )
    # Floating-point error can push the probability slightly above 1 for extreme t-statistics.
    return F.abs(1 - central_probability)
