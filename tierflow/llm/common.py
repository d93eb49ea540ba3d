"""Helpers shared by the text operators: white space, Arrow batches and folds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# The ASCII white space that separates words and surrounds lines: space, tab to carriage return.
SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 1 << 21


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``BATCH_BYTES``: Python objects take several times the memory of a batch."""
    for b in batches:
        rows = max(1, b.num_rows * BATCH_BYTES // max(1, b.nbytes))
        for k in range(0, b.num_rows, rows):
            yield b.slice(k, rows)


def map_batches(df: DataFrame, schema: str, fn: Callable[[Iterator[dict]], Iterable[dict]]) -> DataFrame:
    """``mapInArrow`` over columns as Python lists: ``fn`` gets ``{column: list}`` per batch and
    yields ``{column: list or array}`` for each output batch. A column named ``row`` stays an Arrow
    array, so that columns which only pass through are not converted. Batches of long values come in slices."""
    target = df.sparkSession.createDataFrame([], schema).schema
    names = target.names
    arrow = to_arrow_schema(target)

    def run(batches):
        columns = ({n: b.column(i) if n == "row" else b.column(i).to_pylist() for i, n in enumerate(b.schema.names)}
                   for b in small_batches(batches))
        for out in fn(columns):
            yield pa.RecordBatch.from_arrays(
                [out[n] if isinstance(out[n], pa.Array) else pa.array(out[n], type=arrow.field(n).type)
                 for n in names], names=names)

    return df.mapInArrow(run, target)


def text_of(text_col: str) -> Column:
    """The text column, NULL as the empty text."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def crc_of_id(id_col: str) -> Column:
    """CRC-32 of the id written as text; it splits documents into repeatable folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary"))
