"""Coordinate lookup keys.

The geo lookup is keyed by coordinates with four decimals. A coordinate becomes a key by
rounding its exact binary value to four decimals, half to even on exact ties, as Python's
``round(x, 4)`` does: 38.24665 is stored as 38.2466499999..., so it goes down, while
0.00005 is stored as 0.0000500000000000000024, so it goes up.

Spark's ``round`` and ``bround`` round the shortest decimal text of the double instead,
and ``format_number`` (``java.text.DecimalFormat``) misses some cases too, so they
disagree near the midpoints. ``quantize`` decides exactly with plain double arithmetic:
an error-free product (Dekker's split) gives ``|x| * 10^digits`` as the unevaluated sum
``p + e`` of two doubles, which says on which side of the midpoint the exact value lies.
All of it stays JVM-side inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2^27 + 1: splits a double into two 26-bit halves.
_SPLIT = 134217729.0

# Below this magnitude a coordinate rounds to (signed) zero; from the upper bound on the
# double has too few fraction bits for the split to matter, and text formatting is used.
_TINY = 1e-7
_HUGE = 1e11


def quantize(x: Column, digits: int = 4) -> Column:
    """Round a DOUBLE column to ``digits`` decimals by its exact binary value.

    Half to even on exact ties; the result is the double nearest the rounded decimal.
    NaN stays NaN, infinities give null, the sign of zero is kept, null stays null.
    """
    scale = float(10 ** digits)
    a = F.abs(x)
    p = a * F.lit(scale)
    c = a * F.lit(_SPLIT)
    hi = c - (c - a)
    lo = a - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)  # exact: a * scale == p + err
    k = F.floor(p).cast("double")
    d = (p - k) - F.lit(0.5)  # exact: p - k is in [0, 1)
    up = (
        F.when(d > 0, F.lit(True))
        .when(d < 0, F.lit(False))
        .when(err > 0, F.lit(True))
        .when(err < 0, F.lit(False))
        .otherwise(F.pmod(k, F.lit(2.0)) == 1)
    )
    magnitude = (k + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(scale)
    magnitude = F.when(a < F.lit(_TINY), F.lit(0.0)).otherwise(magnitude)
    negative = (x < 0) | ((x == 0) & x.cast("string").startswith("-"))
    exact = F.when(negative, -magnitude).otherwise(magnitude)
    text = F.regexp_replace(F.format_number(x, digits), ",", "").try_cast("double")
    return (
        F.when(F.isnan(x), F.lit(float("nan")))
        .when(a == F.lit(float("inf")), F.lit(None).cast("double"))
        .when(a >= F.lit(_HUGE), text)
        .otherwise(exact)
    )


def join_key(x: Column) -> Column:
    """A key for equality joins: -0.0 folded into 0.0 and NaN turned into null, so that
    NaN matches nothing."""
    return F.when(F.isnan(x), F.lit(None).cast("double")).when(x == 0, F.lit(0.0)).otherwise(x)
