"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(key: Column, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its key as text, modulo ``folds``; null keys are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but ``used`` under names that no operator uses; ``toDF`` names them again."""
    return docs.toDF(*(c if c in used else f"_set_aside_{i}" for i, c in enumerate(docs.columns)))


def per_batch(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """Apply a function to every Arrow batch; ``make`` runs once per task, to load models."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            if batch.num_rows:
                yield convert(batch)

    return df.mapInArrow(run, schema)
