"""Readers for link files and stored runs, and writers for run outputs."""

from linksign.sources.links import (
    BODY_COLUMNS,
    TITLE_RENAMES,
    conform_links,
    read_dump_folder,
    read_link_files,
    read_link_tables,
    read_link_tsv,
    read_table,
    table_path,
)

__all__ = [
    "BODY_COLUMNS",
    "TITLE_RENAMES",
    "conform_links",
    "read_dump_folder",
    "read_link_files",
    "read_link_tables",
    "read_link_tsv",
    "read_table",
    "table_path",
]
