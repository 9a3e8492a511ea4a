"""Send numbers between partitions packed in arrays, many to a row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with every bit dependent on every bit of ``x``."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every value in ``part`` and the positions that have it, in their order."""
    order = np.argsort(part, kind="stable")
    values, starts = np.unique(part[order], return_index=True)
    yield from zip(values.tolist(), np.split(order, starts)[1:], strict=True)


def squeezed(values: np.ndarray) -> bytes:
    """``values`` compressed: first the lowest byte of each, then the next, since upper bytes vary little."""
    data = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def expanded(data: bytes, dtype: type) -> np.ndarray:
    """The array that ``squeezed`` has compressed."""
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def batches_of(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """``rows`` in record batches of about ``most_bytes``."""

    def batch() -> pa.RecordBatch:
        columns = zip(zip(*held, strict=True), schema, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in columns], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, bytes))
        if size > most_bytes:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def mapped(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str | StructType) -> DataFrame:
    """``function`` applied to the rows of each partition, as tuples."""
    schema = to_arrow_schema(StructType.fromDDL(columns) if isinstance(columns, str) else columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        return batches_of(function(tuples), schema)

    return rows.mapInArrow(run, columns)
