"""Run NumPy code over text columns inside Spark tasks, in chunks to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm.arrays import chunk_slices

TEXT_CHUNK_BYTES = 1 << 19

_ROWS_PER_TASK = 100_000


class CachedBroadcast:
    """A broadcast variable that each Python worker unpickles once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        """This worker's copy of the object."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of about `chunk_bytes` bytes each, without splitting any text."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def map_texts(text: Column, func: Callable[[pa.Array], Any], data_type: str) -> Column:
    """Apply `func` to chunks of a text column in an Arrow UDF, returning one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(texts[chunk])) for chunk in text_chunk_slices(texts)]
        )

    return F.arrow_udf(apply_in_chunks, data_type)(text)


def limit_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a DataFrame of at most `max_rows` rows based on its size and cluster parallelism.

    The shuffle partition count is tuned for the corpus and is far too high for tables that do not
    grow with it.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, max_rows // _ROWS_PER_TASK))
