"""Wiki export dumps: tagged record scanning and the page table.

A dump is a large XML file of ``<page>`` records. Records are found by literal start
and end tags in the text source (never the XML source, which cannot split a plain file
and mis-reads files holding bare records), so plain files split across many tasks and
gzip files read one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions import text as tx
from quire.operators.dedupe import drop_copies

RECORD_KEY = ["dump_file", "byte_offset"]

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("raw_xml", T.StringType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("raw_xml", T.StringType()),
        T.StructField("wikitext", T.StringType()),
    ]
)


def complete_records(records: DataFrame, end_tag: str = "</page>") -> DataFrame:
    """Records ending with ``end_tag``, each ``(dump_file, byte_offset)`` once."""
    return drop_copies(records.where(F.col("raw_xml").endswith(end_tag)), RECORD_KEY, F.octet_length("raw_xml"))


def record_quarantine(records: DataFrame, end_tag: str = "</page>") -> DataFrame:
    """Records cut off before ``end_tag`` or delivered more than once.

    One row per such ``(dump_file, byte_offset)`` with the number of rows holding it and
    whether it is complete. These never reach the page table when cut off.
    """
    return (
        records.groupBy(*RECORD_KEY)
        .agg(F.count("*").alias("copies"), F.bool_and(F.col("raw_xml").endswith(end_tag)).alias("terminated"))
        .where((F.col("copies") > 1) | ~F.col("terminated"))
    )


def page_table(records: DataFrame) -> DataFrame:
    """One row per complete record: ids, decoded title and decoded wiki text.

    Title and text keep all white space, case and Unicode; nothing is trimmed. No page is
    filtered by namespace, redirect or title.
    """
    raw = F.col("raw_xml")
    return complete_records(records).select(
        "dump_file",
        "byte_offset",
        tx.page_id(raw).alias("page_id"),
        tx.decode_xml_entities(tx.xml_element_text(raw, "title")).alias("title"),
        "raw_xml",
        tx.decode_xml_entities(tx.page_wikitext(raw)).alias("wikitext"),
    )


# ---------------------------------------------------------------------------------------
# File scanning


def _scan_chunks(spark: SparkSession, path: str, start_tag: str) -> DataFrame:
    """Text between consecutive start tags, with file and split position."""
    return spark.read.text(path, lineSep=start_tag).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def read_tagged_records(
    spark: SparkSession, path: str, start_tag: str = "<page>", end_tag: str = "</page>"
) -> DataFrame:
    """Spans from a literal start tag through the first following end tag, tags included.

    Returns ``file`` (the file's base name without a ``.gz`` suffix), ``offset`` (byte
    position of the start tag in the uncompressed file) and ``record``. Start tags inside an
    open record belong to it. A span with no end tag before the end of the file gives no
    row, and text between records gives none.

    The text source splits each file on the start tag. Offsets need the byte length of
    every earlier chunk of the same file: each task sums the chunks of its own split
    (chunks of a split are contiguous and in file order), and a small per-split table of
    totals supplies the bytes of the earlier splits. Besides that table, only records that
    hold further start tags or begin a split move between tasks, to be put together.
    """
    tag_bytes = len(start_tag.encode("utf-8"))
    chunks = _scan_chunks(spark, path, start_tag)

    # Bytes per split: each chunk plus the start tag that followed it.
    block_sizes = chunks.groupBy("file_path", "block_start").agg(
        F.sum(F.octet_length("value") + F.lit(tag_bytes)).alias("block_bytes"),
        F.count("*").alias("block_chunks"),
        F.count_if(F.contains("value", F.lit(end_tag))).alias("block_ends"),
    )
    w = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = block_sizes.select(
        "file_path",
        "block_start",
        F.coalesce(F.sum("block_bytes").over(w), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("block_chunks").over(w), F.lit(0)).alias("chunks_before"),
        F.coalesce(F.sum("block_ends").over(w), F.lit(0)).alias("ends_before"),
    )

    local = chunks.mapInArrow(_running_offsets(tag_bytes, end_tag), _LOCAL_SCHEMA)
    joined = local.join(block_offsets, ["file_path", "block_start"], "inner")
    # The file's first chunk is the text before its first start tag: not a record.
    found = joined.where(F.col("chunks_before") + F.col("chunk_no") > 0).select(
        "file_path",
        (F.col("bytes_before") + F.col("local_offset") - F.lit(tag_bytes)).cast("bigint").alias("offset"),
        (F.col("ends_before") + F.col("local_ends")).alias("record_no"),
        "value",
        (F.col("follows_end") & F.contains("value", F.lit(end_tag))).alias("whole"),
    )
    parts = F.array_sort(F.collect_list(F.struct("offset", "value")))
    put_together = (
        found.where(~F.col("whole"))
        .groupBy("file_path", "record_no")
        .agg(parts.alias("parts"))
        .select("file_path", F.col("parts")[0]["offset"].alias("offset"), F.array_join("parts.value", start_tag).alias("value"))
        .where(F.contains("value", F.lit(end_tag)))
    )
    return (
        found.where("whole")
        .select("file_path", "offset", "value")
        .union(put_together)
        .select(
            file_name(F.col("file_path")).alias("file"),
            "offset",
            F.concat(F.lit(start_tag), F.substring_index("value", end_tag, 1), F.lit(end_tag)).alias("record"),
        )
    )


_LOCAL_SCHEMA = (
    "value string, file_path string, block_start long, chunk_no long, local_offset long, local_ends long, follows_end boolean"
)


def _running_offsets(tag_bytes: int, end_tag: str):
    """Per-partition pass that gives each chunk its place within its split.

    A split's chunks arrive contiguously and in file order within one task, so running
    totals of chunks, bytes and chunks with an end tag are carried across Arrow batches.
    ``follows_end`` tells whether the chunk before it in the split holds an end tag.
    """

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        split, chunks, size, ends, ended = None, 0, 0, 0, False
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                here = (batch.column("file_path")[start].as_py(), batch.column("block_start")[start].as_py())
                if here != split:
                    split, chunks, size, ends, ended = here, 0, 0, 0, False
                rest = batch.slice(start)
                same = pc.and_(pc.equal(rest.column("file_path"), here[0]), pc.equal(rest.column("block_start"), here[1]))
                other = pc.index(same, False).as_py()
                rows = rest if other < 0 else rest.slice(0, other)
                sizes = pc.add(pc.binary_length(rows.column("value")), tag_bytes).to_numpy(zero_copy_only=False).astype(np.int64)
                has_end = pc.match_substring(rows.column("value"), end_tag).to_numpy(zero_copy_only=False)
                places = [
                    chunks + np.arange(rows.num_rows),
                    size + np.cumsum(sizes) - sizes,
                    ends + np.cumsum(has_end) - has_end,
                    np.concatenate([[ended], has_end[:-1]]).astype(bool),
                ]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *map(pa.array, places)],
                    names=[*rows.schema.names, "chunk_no", "local_offset", "local_ends", "follows_end"],
                )
                start += rows.num_rows
                chunks, size, ends, ended = chunks + rows.num_rows, size + int(sizes.sum()), ends + int(has_end.sum()), bool(has_end[-1])

    return run


def file_name(path_col):
    """Base name of a file path, without a ``.gz`` suffix and with URL escapes undone."""
    base = F.regexp_extract(path_col, r"([^/]*)$", 1)
    return F.url_decode(F.regexp_replace(base, r"\.gz$", ""))


def records_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Dump files as a records table (``dump_file``, ``byte_offset``, ``raw_xml``)."""
    return read_tagged_records(spark, path).select(
        F.col("file").alias("dump_file"), F.col("offset").alias("byte_offset"), F.col("record").alias("raw_xml")
    )


SELECTED_FILE_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("dump_file", T.StringType())])


def read_selected_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read selected pages written as ``byte_offset<TAB>raw_xml`` lines, one folder per dump file.

    Records span lines but each ends with ``</page>`` and a newline, so that pair is the
    record separator; ``dump_file`` comes from the folder the writer partitioned by.
    """
    text = spark.read.schema(SELECTED_FILE_SCHEMA).option("lineSep", "</page>\n").text(path)
    value = F.col("value")
    return text.where(F.instr(value, "\t<page>") > 0).select(
        "dump_file",
        F.substring_index(value, "\t", 1).try_cast("bigint").alias("byte_offset"),
        F.concat(F.expr("substr(value, instr(value, '\t') + 1)"), F.lit("</page>")).alias("raw_xml"),
    )


def read_wiki_pages(spark: SparkSession, path: str) -> DataFrame:
    """Dump files, plain or gzip, as the page table (complete records, each once)."""
    return page_table(records_from_files(spark, path))
