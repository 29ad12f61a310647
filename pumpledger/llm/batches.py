"""Apply vectorized Python functions to a column in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

# Spark's default is 64 MB, and the JVM and the Python worker each buffer one or two batches.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy() + 64, dtype=np.int64) // limit
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def map_texts(
    text: Column,
    batch_fn: Callable[[list[bytes]], Sequence | pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to batches of whole texts, returning one ``return_type`` value per text.

    Each call receives about ``slice_bytes``, so memory usage depends only on the longest text.
    Arrow batches are capped at 8 MB unless the session already configures a size.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch), slice_bytes):
                yield pa.array(batch_fn(batch[row_slice].to_pylist()), arrow_type)

    return map_batches(utf8_bytes(text))
