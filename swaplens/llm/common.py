"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.tables import table_path


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: str) -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def map_rows(df: DataFrame, schema: str | StructType,
             rows: Callable[[Iterator[tuple]], Iterator[dict[str, list]]]) -> DataFrame:
    """Run ``rows`` once per partition over its Arrow batches.

    ``rows`` gets an iterator of tuples, one per batch, with one Arrow array per
    column of ``df``, and yields dictionaries of columns that match ``schema``.
    """
    fields = df.sparkSession.createDataFrame([], schema).schema.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in fields])
        for out in rows(tuple(b.columns) for b in batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)
        pa.default_memory_pool().release_unused()  # the process may wait idle for its next task

    return df.mapInArrow(run, schema)


def texts(column: pa.Array) -> list[str]:
    """The texts of an Arrow column; null counts as empty."""
    return [x or "" for x in column.to_pylist()]


def in_slices(batches: Iterator[tuple], rows: int = 500) -> Iterator[tuple]:
    """Cut batches into runs of ``rows`` rows, so that less of their results is held at once."""
    for columns in batches:
        for start in range(0, len(columns[0]), rows):
            yield tuple(c.slice(start, rows) for c in columns)
