"""Text sinks: page extracts, index lines, sequences and rating lines.

Every writer replaces earlier output at its path (``mode('overwrite')``) unless told
otherwise, so a rerun never appends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.index import format_index_line


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "overwrite", partition_by: str | None = None) -> None:
    """Write one UTF-8 text line per row."""
    cols = [F.col(line).alias("value") if isinstance(line, str) else line.alias("value")]
    if partition_by:
        cols.append(F.col(partition_by))
    writer = df.select(*cols).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def write_pages(pages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Selected pages as ``byte_offset<TAB>raw_xml`` lines, one folder per dump file.

    Records span lines; :func:`quire.sources.dump.read_selected_pages` reads them back.
    Each line carries its own offset, so every task writes its share of a dump file's
    pages into that file's folder and no task has to hold a whole dump file.
    """
    line = F.concat(F.col("byte_offset").cast("string"), F.lit("\t"), F.col("raw_xml"))
    write_lines(pages.sortWithinPartitions("dump_file", "byte_offset"), line, path, mode, partition_by="dump_file")


def write_count_index(
    df: DataFrame, key: Column | str, entries: Column | str, path: str, value_field: str = "term", mode: str = "overwrite"
) -> None:
    """Index lines ``key<TAB><s,n>,<s,n>``, in the frame's order."""
    key_c = F.col(key) if isinstance(key, str) else key
    entries_c = F.col(entries) if isinstance(entries, str) else entries
    write_lines(df, format_index_line(key_c, entries_c, value_field), path, mode)
