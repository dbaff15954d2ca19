"""Text cleaning and validation of numbers delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters that count as white space around a value, line ends and no-break spaces included.
WHITE_SPACE = (" \t\n\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
               "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# A plain decimal numeral: optional sign, then digits with an optional fraction,
# or a fraction alone.  "N/A", "1O", "$49.90", "45,10", "NaN" and "#VALUE!" are not.
PLAIN_NUMERAL = r"\A[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)(?![\s\S])"


def delivered_numeral(digits: int) -> str:
    """Pattern of a plain numeral as delivered, with at most ``digits`` before the point.

    Leading zeros don't count.  White space around it is allowed, and empty or blank text (a
    missing number) matches too: one match replaces trim, empty check and numeral check.
    """
    return rf"\A[{WHITE_SPACE}]*([+-]?(0*[0-9]{{1,{digits}}}(\.[0-9]+)?|\.[0-9]+))?[{WHITE_SPACE}]*(?![\s\S])"


# No subscription lasts 100,000 months: a longer numeral is a typing error.
DELIVERED_TENURE = delivered_numeral(5)

# The most a decimal(12,2) holds.
DELIVERED_MONEY = delivered_numeral(10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without white space of any kind around it."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Trim surrounding white space; empty text becomes NULL."""
    return F.nullif(trimmed(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or only white space (NULL is not blank)."""
    return trimmed(c) == F.lit("")


def fold_yes_no(c: Column | str) -> Column:
    """'Yes' or 'No' for any casing of yes or no; other values stay as they are."""
    c = _col(c)
    low = F.lower(c)
    return (F.when(low == "yes", F.lit("Yes"))
            .when(low == "no", F.lit("No"))
            .otherwise(c))


def is_plain_numeral(c: Column | str) -> Column:
    """True when the trimmed text is NULL, empty or a plain decimal numeral.

    NULL and blank count as valid here: they stand for a missing number, not a
    malformed one.
    """
    t = clean_text(c)
    return t.isNull() | t.rlike(PLAIN_NUMERAL)
