"""One-entry-per-line lists: title lists and stop lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Distinct lines of a list file as ``value``.

    Lines split on LF only, so a stray CR stays part of its line; nothing is trimmed and
    an empty line is the value ''. Repeated lines collapse.
    """
    return spark.read.text(path, lineSep="\n").select(F.col("value")).distinct()


def read_numbered_lines(spark: SparkSession, path: str, number_col: str = "line_no", value_col: str = "line") -> DataFrame:
    """Lines of text files with 1-based numbers in file order (files in path order).

    File order comes from the scan itself (file path, split start and the row's place
    in its split); numbering is distributed, so no task sees all lines.
    """
    from quire.operators.numbering import number_rows

    scanned = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias(value_col),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = number_rows(scanned, ["_file", "_block", "_row"], name="_i")
    return numbered.select((F.col("_i") + 1).alias(number_col), value_col)
