"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.session import ship_package


#: Rows of an Arrow batch. Texts can be long, and Spark bounds batches by rows only.
BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python in smaller batches than narrow rows need."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_bytes(col: str) -> Column:
    """The UTF-8 bytes of a text column; null counts as the empty text."""
    return F.coalesce(F.col(col), F.lit("")).cast("binary")


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Run ``fn`` on every Arrow batch of ``df``; a result of None adds no rows."""
    ship_package(df.sparkSession)
    bound_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if (out := fn(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)


def whole_runs(batches: Iterator[pa.RecordBatch], col: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by an integer column so that no run of equal values is split."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        if len(rest):
            values = rest[col].to_numpy()
            cut = int(np.searchsorted(values, values[-1]))
            if cut:
                yield rest.slice(0, cut)
                rest = rest.slice(cut)
    if rest is not None and len(rest):
        yield rest
