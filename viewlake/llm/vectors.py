"""Whole-number vectors: columns and Arrow lists as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1 << 24


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component ``x``, as ``array<bigint>``.

    Null for a null vector, for one that holds null or non-finite numbers, and
    for one with a result beyond ``LARGEST``: up to that size, products and
    squared distances of vectors of 4,096 components fit 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    # NaN counts as larger than any number.
    usable = F.forall(scaled, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x)))


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length, none of them null, as the rows of a matrix."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), -1) if len(values) else np.zeros((len(lists), 0), np.int64)
