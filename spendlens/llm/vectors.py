"""Columns of vectors: which ones can be used, and sums over them as matrices."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """True for vectors without NULL and non-finite entries."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def usable_vectors(table: DataFrame, vector_col: str) -> tuple[DataFrame, int, int]:
    """The rows with complete vectors of the commonest length, their number and this length."""
    rows = table.where(is_complete(F.col(vector_col)) & (F.size(vector_col) > 0))
    most = rows.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), "size").first()
    if most is None:
        return rows, 0, 0
    return rows.where(F.size(vector_col) == most["size"]), most["count"], most["size"]


def matrix(vectors: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as the rows of a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return entries.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def summed(rows: DataFrame, terms: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of an array that ``terms`` returns for each batch of rows.

    Tasks add up their batches and Spark adds up the tasks, cell by cell.
    """
    def add(batches):
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += terms(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    total = np.zeros(int(np.prod(shape)))
    for cell, value in rows.mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect():
        total[cell] = value
    return total.reshape(shape)
