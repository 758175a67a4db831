"""Labels, splits, vocabularies and sparse count vectors for the profession classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.numbering import check_ratio, dense_ids, number_rows, systematic_split

LABEL_SEPARATOR = " : "


def parse_label_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``line_no, name, labels`` from ``name : a,b,c`` lines.

    Lines without ``' : '`` are skipped. The name is the text before the first separator;
    the rest is split on commas with trailing empty pieces removed, an empty rest giving
    ``['']`` and a rest of only commas ``[]``. Nothing is trimmed or lower-cased.
    """
    line = F.col(line_col)
    rest = F.expr(f"substr({line_col}, instr({line_col}, '{LABEL_SEPARATOR}') + {len(LABEL_SEPARATOR)})")
    labels = F.when(rest.rlike(r"^,+\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(rest, r",+\z", ""), ",")
    )
    return lines.where(F.instr(line, LABEL_SEPARATOR) > 0).select(
        "line_no", F.substring_index(line, LABEL_SEPARATOR, 1).alias("name"), labels.alias("labels")
    )


def primary_labels(label_rows: DataFrame, people: DataFrame, people_col: str = "value") -> DataFrame:
    """``name, label``: the first label of each listed person's last line.

    A later line wins; lines with no labels are ignored; names compare exactly.
    """
    listed = label_rows.join(people, label_rows["name"] == people[people_col], "left_semi")
    return (
        listed.where(F.size("labels") > 0)
        .groupBy("name")
        .agg(F.max_by(F.get(F.col("labels"), 0), F.col("line_no")).alias("label"))
    )


def capped_split(
    rows: DataFrame, order_by: Sequence[str], cap: int | None = 600_000, ratio: int = 9
) -> DataFrame:
    """Number rows from 0 in ``order_by``, drop positions at or past ``cap``, split train/test.

    The cap is an upper bound (``None`` turns it off); row ``i`` is test when
    ``i mod (ratio + 1) = 0``.
    """
    check_ratio(ratio)
    numbered = number_rows(rows, list(order_by), name="i")
    if cap is not None:
        numbered = numbered.where(F.col("i") < F.lit(cap))
    return systematic_split(numbered, "i", ratio)


def first_appearance_vocabulary(train_entries: DataFrame) -> DataFrame:
    """``term, term_id``: ids from 1 in order of first appearance by ``(i, pos)``.

    Each term's first position is found with an aggregate, so only distinct terms are
    numbered.
    """
    first = train_entries.groupBy("term").agg(F.min(F.struct("i", "pos")).alias("_first"))
    numbered = number_rows(first.select("term", F.col("_first.i").alias("_fi"), F.col("_first.pos").alias("_fp")), ["_fi", "_fp"], name="_n")
    return numbered.select("term", (F.col("_n") + 1).cast("int").alias("term_id"))


def label_index(train_labels: DataFrame) -> DataFrame:
    """``label, label_id``: distinct training labels numbered from 0 in code point order."""
    return dense_ids(train_labels.select("label"), "label", name="label_id", start=0)


def sparse_vectors(rows: DataFrame, entries: DataFrame, vocabulary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., indices, values, size`` for every row of ``rows``.

    ``indices`` are the ascending vocabulary ids of the row's terms (terms outside the
    vocabulary are ignored), ``values`` their counts as doubles and ``size`` the
    vocabulary size plus one, as ids start at 1.
    """
    keys = list(keys)
    hits = entries.join(vocabulary, "term", "inner")
    per_row = hits.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("term_id", "count"))).alias("_v"))
    size = vocabulary.agg((F.count("*") + 1).cast("int").alias("size"))
    out = rows.join(per_row, keys, "left").crossJoin(F.broadcast(size))
    v = F.coalesce(F.col("_v"), F.array().cast("array<struct<term_id:int,count:bigint>>"))
    return out.select(
        *[c for c in rows.columns],
        F.transform(v, lambda e: e["term_id"]).alias("indices"),
        F.transform(v, lambda e: e["count"].cast("double")).alias("values"),
        "size",
    )


def read_label_file(spark, path: str) -> DataFrame:
    """``line_no, name, labels`` from a label file of ``name : a,b,c`` lines."""
    from quire.sources.lists import read_numbered_lines

    return parse_label_lines(read_numbered_lines(spark, path, "line_no", "line"))


def to_ml_vectors(df: DataFrame, size: str = "size", indices: str = "indices", values: str = "values") -> DataFrame:
    """Replace the sparse vector columns by one MLlib ``features`` vector, for export only.

    Vectors are kept as plain arrays everywhere else; this small per-row conversion runs
    only when handing rows to MLlib or another consumer of ``VectorUDT``.
    """
    from pyspark.ml.linalg import SparseVector, VectorUDT

    build = F.udf(lambda n, i, v: SparseVector(n, i, v), VectorUDT())
    return df.withColumn("features", build(F.col(size), F.col(indices), F.col(values))).drop(size, indices, values)
