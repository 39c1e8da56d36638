"""Reading raw link files.

A link file holds one row per hyperlink with six text columns.  Body-link files
use the names in :data:`BODY_COLUMNS`; title-link files call the last two
``post_label`` and ``post_properties``.  Files are combined by column *name*
(never by position) and every row is kept, exact repeats included.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BODY_COLUMNS: tuple[str, ...] = (
    "source_community",
    "target_community",
    "post_id",
    "post_time",
    "link_sentiment",
    "properties",
)

# Title-link files name the sign and property columns differently.
TITLE_RENAMES: Mapping[str, str] = {
    "post_label": "link_sentiment",
    "post_properties": "properties",
}

# Upper-case header of the published tab-separated dumps, in file order.
DUMP_HEADER: tuple[str, ...] = (
    "SOURCE_SUBREDDIT",
    "TARGET_SUBREDDIT",
    "POST_ID",
    "TIMESTAMP",
    "LINK_SENTIMENT",
    "PROPERTIES",
)
DUMP_RENAMES: Mapping[str, str] = dict(zip(DUMP_HEADER, BODY_COLUMNS)) | {
    "POST_LABEL": "link_sentiment",
    "POST_PROPERTIES": "properties",
}


# What a scan returns for a column that one of several part files does not have.
_ABSENT = "<no such column in this part file>"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_uniform_parquet(spark: SparkSession, path: str, positions: str | None = None) -> DataFrame:
    """Read Parquet part files that must all have the same columns.

    Spark fills a text column that a part file lacks with NULLs.  Here the first
    such row stops the job with an error that names the file and the column, so
    a truncated file cannot pass for one with empty fields.  The check costs no
    pass of its own: the schema tells Spark which text to return for an absent
    column, and the scan looks for it in the columns that the job reads.

    ``positions`` names a column to add that identifies each row by file and place.
    """
    merged = spark.read.option("mergeSchema", True).parquet(path).schema
    marked = T.StructType([
        T.StructField(f.name, f.dataType, True, f.metadata | {"EXISTS_DEFAULT": f"'{_ABSENT}'"})
        if f.dataType == T.StringType() else f
        for f in merged
    ])

    def checked(name: str) -> Column:
        c = F.col(f"`{name}`")
        message = F.concat(F.lit("part file "), F.col("_metadata.file_path"), F.lit(f" has no column {name}"))
        return F.when(c == _ABSENT, F.raise_error(message).cast("string")).otherwise(c).alias(name)

    columns = [checked(f.name) if f.dataType == T.StringType() else F.col(f"`{f.name}`") for f in merged]
    if positions:
        columns.append(F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index")).alias(positions))
    return spark.read.schema(marked).parquet(path).select(*columns)


def conform_links(
    df: DataFrame,
    renames: Mapping[str, str] | None = None,
    origin: str | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Rename a link table onto the body-file names and check its header.

    Raises ``ValueError`` unless, after renaming, the columns are exactly the
    six body-file names.  Columns are matched by name, so a file with its
    columns in another order is read correctly.  With ``origin`` a literal
    ``origin`` column is put first.  Columns named in ``extra`` are kept as they
    are; all others must be text.
    """
    renames = dict(renames or {})
    links = df.drop(*extra)
    other = [f"{c} {kind}" for c, kind in links.dtypes if kind != "string"]
    if other:
        raise ValueError(f"link table columns must be text, found {other}")
    names = [renames.get(c, c) for c in links.columns]
    if sorted(names) != sorted(BODY_COLUMNS) or len(set(names)) != len(names):
        raise ValueError(
            f"link table header {df.columns} does not map onto {list(BODY_COLUMNS)}"
        )
    cols = [F.col(f"`{c}`").alias(renames.get(c, c)) for c in links.columns]
    out = df.select(*cols, *extra).select(*BODY_COLUMNS, *extra)
    if origin is not None:
        out = out.select(F.lit(origin).alias("origin"), *BODY_COLUMNS, *extra)
    return out


def read_link_tables(spark: SparkSession, tables_dir: str, positions: bool = False) -> DataFrame:
    """Body and title link tables of a table folder as one table with ``origin``.

    ``origin`` is ``'body'`` or ``'title'``; the six text columns keep their
    values exactly.  The result is a UNION ALL: repeats are kept.  Part files that
    have a column too many or lack one fail (see :func:`read_uniform_parquet`).  With
    ``positions`` a ``row_position`` column identifies each row by file and place.
    """
    extra = ["row_position"] if positions else []

    def table(name: str, renames: Mapping[str, str] | None, origin: str) -> DataFrame:
        df = read_uniform_parquet(spark, table_path(tables_dir, name), *extra)
        if positions:  # both tables may have part files of the same name
            df = df.withColumn("row_position", F.xxhash64(F.lit(origin), "row_position"))
        return conform_links(df, renames, origin, extra)

    body = table("body_links", None, "body")
    title = table("title_links", TITLE_RENAMES, "title")
    return body.unionByName(title)


def read_link_tsv(
    spark: SparkSession,
    path: str | Sequence[str],
    header: Sequence[str] = DUMP_HEADER,
    renames: Mapping[str, str] | None = None,
    origin: str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read tab-separated link files with a header line, every field as text.

    ``header`` is the expected header in file order.  Spark checks each file's
    header against it (``enforceSchema=false``), so a file whose columns are
    renamed or reordered fails instead of being misread by position.  Every
    file in a folder is read whatever its extension; names starting with
    ``_`` or ``.`` are skipped by Spark.  ``null_value`` is the text that
    stands for NULL (by default an empty field).
    """
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in header])
    r = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
    )
    if null_value is not None:
        r = r.option("nullValue", null_value)
    df = r.schema(schema).csv(path if isinstance(path, str) else list(path))
    if renames is None:
        renames = DUMP_RENAMES
    return conform_links(df, renames, origin)


def read_link_files(
    spark: SparkSession,
    files: Mapping[str, tuple[str, Sequence[str]]],
    null_value: str | None = None,
) -> DataFrame:
    """Read several tab-separated link folders as one table.

    ``files`` maps an origin label to ``(path, header)``.  Tables are combined
    by name with ``unionByName``; every row is kept.
    """
    out = None
    for origin, (path, header) in files.items():
        df = read_link_tsv(spark, path, header, origin=origin, null_value=null_value)
        out = df if out is None else out.unionByName(df)
    if out is None:
        raise ValueError("no link files given")
    return out


def read_dump_folder(spark: SparkSession, folder: str, null_value: str | None = None) -> DataFrame:
    """Read one folder of tab-separated link files whose headers may differ.

    Files of body and of title links name two columns differently and may order
    them in their own way.  Every file's first line is read on its own; files with
    the same header are then scanned together and all are combined by name.  A
    header that does not map onto the six link columns raises ``ValueError`` with
    the file's name.  Empty files are skipped.
    """
    files = [unquote(f) for f in spark.read.text(folder).inputFiles()]

    def header(file: str) -> tuple[str, ...]:
        return tuple(spark.read.option("sep", "\t").option("header", True).csv(file).columns)

    alike: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(max_workers=8) as pool:
        for file, names in zip(files, pool.map(header, files)):
            if names and sorted(DUMP_RENAMES.get(n, n) for n in names) != sorted(BODY_COLUMNS):
                raise ValueError(f"header {list(names)} of {file} does not map onto {list(BODY_COLUMNS)}")
            if names:
                alike.setdefault(names, []).append(file)
    if not alike:
        raise ValueError(f"no link files in {folder}")
    return reduce(DataFrame.unionByName, [
        read_link_tsv(spark, same, names, null_value=null_value) for names, same in alike.items()
    ])
