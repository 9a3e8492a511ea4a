"""Run a Python function over one text column, in Arrow batches.

Spark limits a batch to 64 MB (``spark.sql.execution.arrow.maxBytesPerBatch``),
so a worker never holds more than one batch of whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def map_texts(
    rows: DataFrame,
    keep: Sequence[str],
    text: str,
    columns: str,
    function: Callable[[list[str]], Sequence[Sequence]],
) -> DataFrame:
    """``keep`` columns of every row, followed by ``columns`` computed from its text.

    ``function`` gets the texts of a batch (null as an empty text) and
    returns one sequence per new column. ``columns`` is a DDL string. Every
    input row gives exactly one output row.
    """
    carried = text in keep
    source = rows.select(*keep) if carried else rows.select(*keep, F.col(text).alias("__text"))
    at = list(keep).index(text) if carried else len(keep)
    made = StructType.fromDDL(columns)
    schema = StructType([*source.schema.fields[: len(keep)], *made.fields])
    types = [f.type for f in to_arrow_schema(made)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = function([t or "" for t in batch.column(at).to_pylist()])
            arrays = [*batch.columns[: len(keep)], *(pa.array(v, type=t) for v, t in zip(values, types, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema)
