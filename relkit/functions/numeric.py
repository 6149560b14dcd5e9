"""Exact decimal arithmetic for averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total, n, scale: int = 16, precision: int = 30) -> Column:
    """``total / n`` rounded half up (away from zero) to ``scale`` decimal places,
    as ``decimal(precision, scale)``; NULL when ``n`` is 0 or NULL.

    Spark's decimal ``avg`` divides at a reduced scale before widening, so the
    last places are not exact; here the quotient is split into its integer part
    and a remainder, and the remainder is scaled with integer division only.
    """
    total = F.col(total) if isinstance(total, str) else total
    n = F.col(n) if isinstance(n, str) else n
    mag = F.abs(total.cast("decimal(38,0)"))
    n_dec = n.cast("decimal(38,0)")
    whole = F.floor(mag / n_dec).cast("decimal(38,0)")
    # floor of a decimal quotient can round up at the last kept place; correct it.
    whole = F.when(whole * n_dec > mag, whole - 1).otherwise(whole)
    rem = mag - whole * n_dec
    unit = F.lit(10 ** scale).cast("decimal(38,0)")
    frac = F.floor((rem * unit * 2 + n_dec) / (n_dec * 2)).cast("decimal(38,0)")
    # floor((2*rem*unit + n) / (2n)) by integer division: correct a rounded-up quotient.
    frac = F.when(frac * n_dec * 2 > rem * unit * 2 + n_dec, frac - 1).otherwise(frac)
    carry = frac >= unit
    whole = F.when(carry, whole + 1).otherwise(whole)
    frac = F.when(carry, frac - unit).otherwise(frac)
    sign = F.when(total < 0, F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), scale, "0"))
    return F.when(n > 0, text.cast(f"decimal({precision},{scale})"))
