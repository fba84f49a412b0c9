"""What the operators on embeddings share: which vectors are usable, and their integer codes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes stay below this, so that squared distances of vectors with up to 64 components fit a long.
CODE_LIMIT = 1 << 27


def is_usable(embedding: Column, scale: int) -> Column:
    """Whether a vector has no null, non-finite or far too large component. Null for a null vector."""
    return F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < CODE_LIMIT / scale, F.lit(False)))


def codes(embeddings: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of vectors of one length, as rows of int64."""
    flat = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(embeddings), -1)
