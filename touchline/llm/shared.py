"""Small helpers that several operators of this package share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.workspace import new_run_dir

#: Text bytes handled at once inside a task; temporary arrays take about thirty times as much.
SLICE_BYTES = 1_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint location and read back.

    Later steps then neither recompute it nor depend on the executors that
    made it, and joins on it can still split a heavy key at run time.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in pieces of about ``size`` bytes of ``column``; a longer text is a piece of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for row, length in enumerate(lengths.tolist()):
        if total and total + length > size:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += length
    if start < batch.num_rows:
        yield batch.slice(start)


def some_rows(labelled: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """At most ``most`` rows for fitting a model, the same ones in every run: those whose key has the smallest hashes."""
    return labelled.orderBy(F.xxhash64(key), key).limit(most)
