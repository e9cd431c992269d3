"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: space and the characters from tab to carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = "[\\x20\\x09-\\x0D]"

#: Text handled at once inside a task, in characters; keeps numpy's working arrays small.
SLICE_CHARS = 4_000_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, also where lambdas in ``use`` read it often."""
    return F.element_at(F.transform(F.array(value), use), 1)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or that with a number if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    return next(x for x in (name, *(f"{name}_{i}" for i in range(len(taken)))) if x.lower() not in taken)


def words(text: Column) -> Column:
    """The words of a text (runs of non-spaces); null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE_CLASS + "+"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each holds about ``chars`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        start = total = 0
        for i, size in enumerate(sizes.tolist()):
            if total and total + size > chars:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)
