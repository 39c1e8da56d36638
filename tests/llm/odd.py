"""A small documents table with the awkward rows that every operator must survive."""

from pyspark.sql import types as T

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "word",
    "12345 67890",
    "\u2013 \u2013 \U0001f600",
    "\x00 null byte \x1f and   odd   spaces 　",
    "it's we'll !'s ''' <|endoftext|> after  <|endoftext|>",
    "é" * 50 + " 日本語 \U0001f600 text",
    "same words " * 40,
    "same words " * 40,
    "long " * 60_000,
]

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
    # names that operators use for their own columns
    T.StructField("score", T.StringType()),
    T.StructField("v", T.IntegerType()),
    T.StructField("kept", T.IntegerType()),
])


def odd_documents(spark):
    """Null, empty, repeated and very long texts, a null key, and clashing extra columns."""
    rows = [(i, t, None if i % 3 else "en", None, None, "x", i, None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no key", None, None, None, None, None, None)], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
