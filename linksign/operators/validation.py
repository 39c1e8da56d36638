"""Validation of raw link rows.

:func:`check_links` parses a link table once and attaches the parsed sign,
label, property array and the first reason the row is unusable.  Valid rows
feed training and profiling; the rest form the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksign.functions.text import (
    binarize_sign,
    cast_tokens,
    only_numbers,
    parse_post_time,
    parse_sign,
    property_reason,
)

WIDTH = 86  # features per link row

REASONS = ("bad_sign", "no_properties", "bad_token", "not_finite", "too_short")


def check_links(
    df: DataFrame,
    width: int = WIDTH,
    sign_col: str = "link_sentiment",
    properties_col: str = "properties",
    negative: int = -1,
) -> DataFrame:
    """Add ``sign``, ``label``, ``props`` and ``reason`` to a link table.

    ``sign`` is the integer sign or NULL; ``label`` is 0 for ``negative`` and
    1 for any other integer; ``props`` is every property token as a double
    (NULL when any token is not a finite number); ``reason`` is NULL for a
    usable row, else the first of :data:`REASONS` that applies.

    The text is matched, split and cast once per row.  The derived columns come out of
    a one-row generator, so a later filter on ``reason`` stays above it and
    the parse is not repeated inside the filter.
    """
    sign = parse_sign(sign_col)
    tokens = cast_tokens(properties_col)
    base = df.select("*", sign.alias("_sign"), tokens.alias("_tokens"), only_numbers(properties_col).alias("_numbers"))
    s, t = F.col("_sign"), F.col("_tokens")
    preason = property_reason(properties_col, width, t, F.col("_numbers"))
    derived = F.struct(
        s.alias("sign"),
        binarize_sign(s, negative).alias("label"),
        F.when(F.col(properties_col).isNotNull() & (preason.isNull() | (preason == "too_short")), t).alias("props"),
        F.when(s.isNull(), F.lit("bad_sign")).otherwise(preason).alias("reason"),
    )
    out = base.select("*", F.inline(F.array(derived)))
    return out.drop("_sign", "_tokens", "_numbers")


def valid_links(df: DataFrame, width: int = WIDTH) -> DataFrame:
    """Rows of a link table that are usable, with parsed columns attached."""
    return check_links(df, width).where(F.col("reason").isNull())


def invalid_links(df: DataFrame, width: int = WIDTH) -> DataFrame:
    """Rows of a link table that fail validation, with their reason."""
    return check_links(df, width).where(F.col("reason").isNotNull())


def typed_links(checked: DataFrame) -> DataFrame:
    """The typed link table from checked valid rows."""
    return checked.select(
        "origin",
        "source_community",
        "target_community",
        "post_id",
        parse_post_time("post_time").alias("post_time"),
        "sign",
        "label",
        "props",
    )


def examples(
    df: DataFrame,
    width: int = WIDTH,
    keep: tuple[str, ...] = ("post_id",),
    on_invalid: str = "drop",
) -> DataFrame:
    """Training examples from a link table: kept columns, ``label`` and ``features``.

    ``features`` holds the first ``width`` property values, in order.  Invalid
    rows are left out (``on_invalid="drop"``) or stop the job with an error
    naming the row's post id and reason (``on_invalid="raise"``).
    """
    if on_invalid not in ("drop", "raise"):
        raise ValueError("on_invalid must be 'drop' or 'raise'")
    c = check_links(df, width)
    ok = F.col("reason").isNull()
    if on_invalid == "raise":
        bad = F.raise_error(
            F.concat(
                F.lit("invalid link row (post_id "),
                F.coalesce(F.col("post_id"), F.lit("NULL")),
                F.lit("): "),
                F.col("reason"),
            )
        )
        ok = F.when(ok, F.lit(True)).otherwise(bad.cast("boolean"))
    v = c.where(ok)
    return v.select(*keep, "label", F.slice("props", 1, width).alias("features"))
