"""Parsing of the raw text columns of a link file, as JVM-side expressions.

Every function returns a :class:`pyspark.sql.Column`; nothing here calls
Python per row.  Behaviour does not depend on the session's ANSI setting:
casts use ``try_cast`` and every rule is checked explicitly.

Grammar (shared with the SQL used in tests):

* sign: after trimming white space, an optional ``+``/``-`` and ASCII digits,
  within the 32-bit integer range.
* number token: after trimming white space, an optional sign, digits with an
  optional point (or a point and digits) and an optional exponent.  The value
  must be finite: ``nan``/``inf`` (any case) and overflow such as ``1e400``
  are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One number token, without surrounding white space.
NUMBER_TOKEN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A token that spells a non-finite value; case does not matter.
NONFINITE_TOKEN = r"[+-]?(?:[nN][aA][nN]|[iI][nN][fF](?:[iI][nN][iI][tT][yY])?)"

SIGN_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
_TOKEN = r"\s*" + NUMBER_TOKEN + r"\s*"
_LOOSE_TOKEN = r"\s*(?:" + NUMBER_TOKEN + "|" + NONFINITE_TOKEN + r")\s*"
# Whole property text made only of number tokens.
NUMBERS_PATTERN = "^" + _TOKEN + "(?:," + _TOKEN + ")*$"
# Whole property text made of number tokens or spelled non-finite values.
LOOSE_NUMBERS_PATTERN = "^" + _LOOSE_TOKEN + "(?:," + _LOOSE_TOKEN + ")*$"
# NUMBERS_PATTERN with possessive quantifiers, for Java's regex engine: the
# grammar never needs to give characters back, so it accepts the same texts
# without keeping backtracking state across the 86 repetitions.
_POSSESSIVE_NUMBER = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
NUMBERS_PATTERN_JVM = (
    r"^\s*+" + _POSSESSIVE_NUMBER + r"\s*+(?:,\s*+" + _POSSESSIVE_NUMBER + r"\s*+)*+$"
)
_POSSESSIVE_LOOSE = r"\s*+(?:" + _POSSESSIVE_NUMBER + "|" + NONFINITE_TOKEN + r")\s*+"
LOOSE_NUMBERS_PATTERN_JVM = "^" + _POSSESSIVE_LOOSE + "(?:," + _POSSESSIVE_LOOSE + ")*+$"

POST_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def name_key(c: Column | str) -> Column:
    """Community name as compared across files: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def sign_is_valid(c: Column | str) -> Column:
    """True when the sign text is an integer within the int range."""
    return F.coalesce(parse_sign(c).isNotNull(), F.lit(False))


def parse_sign(c: Column | str) -> Column:
    """Sign text to int; NULL when it is not an optional sign and digits or overflows."""
    c = _col(c)
    return F.when(c.rlike(SIGN_PATTERN), strip_ws(c).try_cast("int"))


def binarize_sign(sign: Column | str, negative: int = -1) -> Column:
    """Class label from an integer sign: 0 for ``negative``, 1 for any other integer."""
    sign = _col(sign)
    return F.when(sign.isNull(), F.lit(None).cast("int")).when(
        sign == F.lit(negative), F.lit(0)
    ).otherwise(F.lit(1))


def _all_finite(arr: Column) -> Column:
    # NaN sorts above +Infinity in Spark, so one max/min pair rejects NaN and
    # both infinities without a per-element lambda.
    return (F.array_max(arr) < F.lit(_INF)) & (F.array_min(arr) > F.lit(-_INF))


def _cast_tokens(c: Column) -> Column:
    return F.split(c, ",").try_cast("array<double>")


def parse_properties(c: Column | str) -> Column:
    """Property text to array<double>, every token in order, at any length.

    NULL when the text is NULL, when any token is not a number token, or when
    any value is not finite.
    """
    c = _col(c)
    arr = _cast_tokens(c)
    return F.when(only_numbers(c) & _all_finite(arr), arr)


def token_count(c: Column | str) -> Column:
    """Number of comma-separated pieces (an empty piece counts); NULL for NULL text."""
    c = _col(c)
    return F.when(c.isNotNull(), F.size(F.split(c, ",")).cast("int"))


def only_numbers(c: Column | str) -> Column:
    """True when the property text is made only of number tokens; NULL for NULL text."""
    return _col(c).rlike(NUMBERS_PATTERN_JVM)


def property_reason(
    c: Column | str, width: int, tokens: Column | None = None, numbers: Column | None = None
) -> Column:
    """First reason the property text cannot give ``width`` features, else NULL.

    Reasons, in order: ``no_properties``, ``bad_token``, ``not_finite``,
    ``too_short``.  The strict grammar is tried first, so a well-formed row
    runs one regular expression.  ``tokens`` may pass an already cast token
    array to avoid casting twice, ``numbers`` the outcome of :func:`only_numbers`.
    """
    c = _col(c)
    arr = _cast_tokens(c) if tokens is None else tokens
    return (
        F.when(c.isNull(), F.lit("no_properties"))
        .when(
            only_numbers(c) if numbers is None else numbers,
            F.when(~_all_finite(arr), F.lit("not_finite")).when(
                F.size(arr) < F.lit(width), F.lit("too_short")
            ),
        )
        .when(c.rlike(LOOSE_NUMBERS_PATTERN_JVM), F.lit("not_finite"))
        .otherwise(F.lit("bad_token"))
    )


def cast_tokens(c: Column | str) -> Column:
    """Comma-separated tokens cast to doubles (NULL for a token that is not a number)."""
    return _cast_tokens(_col(c))


def parse_post_time(c: Column | str) -> Column:
    """Post time text (``yyyy-MM-dd HH:mm:ss``, ``T`` separator accepted) to timestamp.

    NULL when the text is NULL or unreadable.
    """
    normal = F.regexp_replace(_col(c), r"^(\d{4}-\d{2}-\d{2})T", "$1 ")
    return F.try_to_timestamp(normal, F.lit(POST_TIME_FORMAT))


def post_time_as_written(c: Column | str) -> Column:
    """Post time text as a timestamp without time zone; NULL when NULL or unreadable.

    Unlike :func:`parse_post_time` the result does not depend on the session's
    time zone, so hours that a zone skips in spring are kept.
    """
    c = _col(c)
    written = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(written, c.try_cast("timestamp_ntz"))
