"""Text helpers: fixed-width labels and declared length limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_width_number(c, width: int) -> Column:
    """An integer in at most ``width`` digit positions: its plain decimal text
    (no padding, a leading '-' when negative), or ``width`` '#' marks when it
    needs more digits."""
    text = _col(c).cast("string")
    digits = F.length(F.regexp_replace(text, "-", ""))
    return F.when(digits <= width, text).otherwise(F.lit("#" * width))


def label(prefix: str, c, width: int) -> Column:
    """``prefix`` followed by the fixed-width number, e.g. test_login_42."""
    return F.concat(F.lit(prefix), fixed_width_number(c, width))


def breaks_length(c, limit: int) -> Column:
    """True when the value is longer than ``limit`` characters and the excess
    is not only spaces (an excess of spaces is cut, not refused); NULL never breaks."""
    c = _col(c)
    return F.coalesce((F.char_length(c) > limit) & (F.char_length(F.rtrim(c)) > limit), F.lit(False))


def cut_to_length(c, limit: int) -> Column:
    """Cut an excess made only of spaces down to ``limit`` characters."""
    c = _col(c)
    return F.when(F.char_length(c) > limit, F.substring(c, 1, limit)).otherwise(c)
