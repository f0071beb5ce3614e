"""Typing of feed text.

Feed fields arrive as text. Ids, seasons and win flags use strict integer
rules; optional integers (arena capacity) treat empty text as NULL; scores
are decimal numbers truncated toward zero. Each rule is a pattern check plus
a ``try_cast``, so typing stays inside whole-stage code generation and a value
outside 64 bits comes back NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, as $ would also match before a final line break.
# Strict integer text: optional surrounding spaces, optional sign, ASCII digits.
STRICT_INT_PATTERN = r"^ *([+-]?[0-9]+) *\z"

# Plain decimal number text: optional surrounding spaces, optional sign,
# digits with an optional point and fraction (or a leading point), optional
# exponent. Excludes nan, inf, hex and Spark's own suffixes such as 12d.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


# 2**63 as a double: truncated scores must lie in [-2**63, 2**63).
TWO_POW_63 = 9.223372036854775808e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bare(c: Column) -> Column:
    """Whether text begins as a number and ends in a digit, so that the cast has nothing to drop at its ends.

    Nearly all numbers are so, and are typed without a pattern test, which costs more than the cast.
    """
    return (c >= F.lit("+")) & (c < F.lit(":")) & F.substring(c, -1, 1).isin(*"0123456789")


def strict_int(c: Column | str) -> Column:
    """Strict integer text to bigint; NULL when malformed, empty or beyond 64 bits.

    One pattern test guards text with anything around the number; the cast itself takes the sign and
    leading zeros and returns NULL past 64 bits.
    """
    c = _col(c)
    spaced = F.when(c.rlike(STRICT_INT_PATTERN), F.trim(c, F.lit(" ")).try_cast("bigint"))
    return F.when(_bare(c), c.try_cast("bigint")).otherwise(spaced).cast("bigint")


def optional_int(c: Column | str) -> Column:
    """'' or NULL gives NULL; otherwise strict integer rules."""
    return strict_int(c)


def optional_int_malformed(c: Column | str) -> Column:
    """True when the text is non-empty and not a strict integer."""
    c = _col(c)
    return F.coalesce((c != F.lit("")) & strict_int(c).isNull(), F.lit(False))


def truncated_int(c: Column | str) -> Column:
    """Decimal number text truncated toward zero; '' and malformed text give NULL."""
    c = _col(c)
    as_double = F.trim(c, F.lit(" ")).try_cast("double")
    in_range = (as_double >= F.lit(-TWO_POW_63)) & (as_double < F.lit(TWO_POW_63))
    # The cast also takes hexadecimal numbers.
    plain = (_bare(c) & ~c.contains("x") & ~c.contains("X")) | c.rlike(DECIMAL_PATTERN)
    return F.when(plain & in_range, as_double.cast("bigint")).cast("bigint")


def truncated_int_malformed(c: Column | str) -> Column:
    """True when the text is non-empty and does not give a 64-bit value."""
    c = _col(c)
    return F.coalesce((c != F.lit("")) & truncated_int(c).isNull(), F.lit(False))


def date_prefix(c: Column | str) -> Column:
    """Text before the first space, unvalidated; the whole text when there is none."""
    return F.substring_index(_col(c), " ", 1)
