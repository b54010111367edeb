"""Reading cell text: trimming, lenient integers and doubles, and sums that keep missing values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits with an optional point, optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Most counts are written like this, and are read without any further steps.
PLAIN_COUNT_PATTERN = r"^[0-9]{1,9}$"

# Text that has nothing to trim: printable ASCII without a space at either end.
TRIMMED_PATTERN = r"^[!-~]([ -~]*[!-~])?$"

# Every white-space character, among them tabs, line breaks and no-break spaces.
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Counts are 32-bit integers; the most negative one is treated as missing.
COUNT_LIMIT = 2147483647
DOUBLE_MAX = 1.7976931348623157e308


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """The text without surrounding white space of any kind."""
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` names it.

    It also keeps long expressions out of the generated code of a stage, which the JVM compiles only up to a
    certain size.
    """
    return F.get(F.transform(F.array(value), use), 0)


def clean_text(c) -> Column:
    """Trim surrounding white space; empty text becomes null."""
    c = as_col(c)
    t = trimmed(c)
    return F.when(c.rlike(TRIMMED_PATTERN), c).when(t != "", t)


def to_count(c) -> Column:
    """Read text as a 32-bit count: truncate decimals toward zero; anything else is null.

    Text must be a plain numeral after trimming (no thousands separators, hex, ``NaN`` or
    ``Inf``), and the truncated value must lie within +-2147483647.
    """
    c = as_col(c)
    return (F.when(c.rlike(PLAIN_COUNT_PATTERN), c.try_cast("int"))
            .when(c.isNotNull(), evaluated_once(trimmed(c), lambda t: F.when(t.rlike(NUMERAL_PATTERN), _whole_count(t)))))


def _whole_count(t: Column) -> Column:
    """The whole part of a numeral, or null beyond the range of counts."""
    # Casts round what they can't hold. So the fraction is cut off as text; $10 is the sign and a zero.
    plain = F.regexp_replace(t, r"^([+-]?)([0-9]*)[.][0-9]*$", "$10$2")
    exact = F.when(F.contains(F.lower(t), F.lit("e")), _moved_point(t)).otherwise(plain).try_cast("decimal(38,0)")
    return evaluated_once(exact, lambda n: F.when((n > -(COUNT_LIMIT + 1)) & (n < COUNT_LIMIT + 1), n.cast("int")))


def _moved_point(t: Column) -> Column:
    """The whole part of a numeral with an exponent, as text without one.

    Exponents beyond what a count can hold give 0 or a number that is out of range.
    """
    def part(n: int) -> Column:
        return F.regexp_extract(t, r"^([+-]?)([0-9]*)[.]?([0-9]*)[eE]([+-]?[0-9]+)$", n)

    digits = F.concat(part(2), part(3))
    # Without its leading zeros, a number of more than ten digits before the point is too large anyway.
    significant = F.regexp_replace(digits, "^0+", "")
    before = F.length(significant) - F.length(part(3)) + part(4).try_cast("decimal(38,0)")
    size = F.least(F.greatest(F.coalesce(before, F.when(part(4).startswith("-"), F.lit(0)).otherwise(F.lit(11))), F.lit(0)),
                   F.lit(11)).cast("int")
    whole = F.rpad(F.substring(significant, F.lit(1), size), size, F.lit("0"))
    return F.when(significant == "", F.lit("0")).otherwise(F.concat(part(1), F.lit("0"), whole))


def to_double(c) -> Column:
    """Read a plain numeral as the nearest double; empty, malformed or overflowing text is null."""
    t = trimmed(c)
    value = t.try_cast("double")
    return F.when(t.rlike(NUMERAL_PATTERN) & (F.abs(value) <= F.lit(DOUBLE_MAX)), value)


def strict_sum(c) -> Column:
    """Sum that is null as soon as one member is null, as a statistician's total should be."""
    c = as_col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def null_safe_sum(c) -> Column:
    """Sum of the non-null members, 0 when there are none."""
    return F.coalesce(F.sum(as_col(c)), F.lit(0).cast("bigint"))
