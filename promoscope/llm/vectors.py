"""Embedding vectors as rows of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are cut to this size, so that sums over up to 4096 products fit into 64 bits.
LARGEST = (1 << 23) - 1


def whole_numbers(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of ``rows(vec_id, embedding, label)``, each component x as floor(scale * x).

    Rows without an id or a vector take no part, nor do those with a component
    that is NULL or not finite. Of rows with one id the least (label, vector)
    counts, a NULL label first. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform("embedding", lambda x: F.greatest(
        F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    whole = rows.where(F.col("vec_id").isNotNull() & finite).select("vec_id", "label", numbers.alias("vector"))
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as the rows of a matrix, with zeros after lists shorter than ``width``."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out
