"""Tall-and-skinny matrix operations on DataFrames with one dense ``factors`` vector per row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.operators.sparse import SparseRows


def random_factors(key: str, width: int, seed: int) -> Column:
    """Generate pseudorandom factors by hashing ``key``, so they are deterministic across task retries."""
    factor_expr = f"xxhash64({seed}, {key}, n) / {2.0**63 * width**0.5}d"
    return vectors.from_dense(
        F.expr(f"transform(sequence(1, {width}), n -> {factor_expr})")
    ).alias("factors")


def to_factor_matrix(batch: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    return SparseRows.of(batch["factors"]).weights.reshape(-1, width)


def compute_gram_matrix(df: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X`` of the factor matrix ``X``."""

    def compute_partial_grams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_factor_matrix(batch, width)
            yield pa.record_batch(
                {
                    "cell": np.arange(width * width),
                    "product": (matrix.T @ matrix).ravel(),
                }
            )

    products = df.select("factors").mapInArrow(
        compute_partial_grams, "cell bigint, product double"
    )
    flat_indices, sums = map(
        np.asarray, products.groupBy("cell").sum("product").toArrow().columns
    )
    return np.bincount(flat_indices, sums, width * width).reshape(width, width)
