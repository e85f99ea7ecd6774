"""Vector columns: which rows hold a usable vector, and their components in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """True for an array without null, NaN or infinite components, false for any other and for null."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def components(column: pa.Array, width: int) -> np.ndarray:
    """One row of doubles per vector; all vectors have ``width`` components."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
