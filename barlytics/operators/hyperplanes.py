"""Locality-sensitive hashing of series by random hyperplanes (Charikar, 2002)."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compute_bucket_ids(
    days: pa.Array, moves: pa.Array, bits: int, bands: int
) -> np.ndarray:
    dates, date_indices = np.unique(days.flatten().to_numpy(), return_inverse=True)
    vectors = np.zeros((len(days), len(dates)))
    vectors[days.value_parent_indices().to_numpy(), date_indices] = (
        moves.flatten().to_numpy()
    )
    # Seed by date so all tasks generate the same hyperplanes without sharing state.
    rngs = [np.random.default_rng(int(date) + 2**31) for date in dates]
    planes = np.stack([rng.standard_normal((bands, bits)) for rng in rngs], 1)
    bit_values = 1 << np.arange(bits)
    bucket_ids = [
        (vectors @ planes[band] > 0) @ bit_values + (band << bits)
        for band in range(bands)
    ]
    return np.stack(bucket_ids, axis=1)


def with_buckets(series: DataFrame, bits: int, bands: int) -> DataFrame:
    """Add ``buckets`` to packed series: one LSH bucket id per band, from the projection signs."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bucket_ids = _compute_bucket_ids(batch["days"], batch["moves"], bits, bands)
            yield batch.append_column(
                "buckets", pa.array(list(bucket_ids), pa.list_(pa.int64()))
            )

    return series.mapInArrow(
        hash_batches, f"{series.schema.toDDL()}, buckets array<bigint>"
    )
