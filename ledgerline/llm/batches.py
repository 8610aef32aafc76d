"""Arrow batches that hold little text at once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPARKS_OWN = "67108864b"


def map_texts(df: DataFrame, run: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` in batches of about 8 MB.

    Executors and their Python workers both hold several batches per task, so
    Spark's 64 MB would take much of a small executor.  The bound is a setting
    of the session, since it must still hold when the result is computed; a
    value that the session was given stays.
    """
    conf = df.sparkSession.conf
    if conf.get(_BYTES, None) == _SPARKS_OWN:
        conf.set(_BYTES, "8m")
    return df.mapInArrow(run, schema)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows of all ``batches``, at most ``rows`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
