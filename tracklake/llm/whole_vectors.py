"""Vectors of whole numbers, on which scores and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole numbers per 1.0 of a component.
SCALE = 256
#: Greatest component. Sums of 64 squared differences then fit the 53 bits that a double holds exactly.
LARGEST = 1 << 22


def rounded(embedding: Column) -> Column:
    """floor(256 * x) of every component x."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))


def usable_vectors(embeddings: DataFrame, components: int) -> DataFrame:
    """Rows whose embedding has this many components, all of them finite, not null and within +-LARGEST / SCALE."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST // SCALE))
    return embeddings.where((F.size("embedding") == components) & fits)


def matrix(column: pa.Array, components: int) -> np.ndarray:
    """Rows of a list column as doubles."""
    return np.asarray(column.flatten()).astype(np.float64).reshape(-1, components)
