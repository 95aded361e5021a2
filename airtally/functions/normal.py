"""The standard normal survival function, for which Spark has no built-in.

With ``t = 2 / (2 + z)``, the complementary error function is ``t * exp(g(t) - z**2)`` for a very
smooth ``g`` (Press et al., *Numerical Recipes*, section 6.2). Interpolating ``g`` gives an
expression accurate to about 13 digits until the tail probability underflows a double.
"""

import math

import numpy as np
from numpy.polynomial import Chebyshev, chebyshev
from pyspark.sql import Column
from pyspark.sql import functions as F


def _log_scaled_erfc(t: float) -> float:
    z = 2 / t - 2
    return math.log(math.erfc(z) / t) + z * z


_CHEBYSHEV_FIT = Chebyshev.interpolate(
    np.vectorize(_log_scaled_erfc), deg=20, domain=[2 / 28, 1]
)


def log_normal_tail(score: Column) -> Column:
    """Return the log probability that a standard normal variable exceeds ``score``."""
    t = 2 / (2 + F.abs(score) / math.sqrt(2))
    offset, scale = map(float, _CHEBYSHEV_FIT.mapparms())
    descending_coeffs = F.lit(chebyshev.cheb2poly(_CHEBYSHEV_FIT.coef)[::-1].tolist())
    g = F.aggregate(
        descending_coeffs, F.lit(0.0), lambda acc, c: acc * (offset + scale * t) + c
    )
    log_tail = F.log(t / 2) + g - score * score / 2
    return F.when(score >= 0, log_tail).otherwise(F.log1p(-F.exp(log_tail)))
