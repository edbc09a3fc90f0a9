"""Size-limited sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAMPLE_HASH_BITS = 62


def sample_by_hash(
    df: DataFrame, column: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, ordered by a hash of ``column``.

    ``total_rows`` is the approximate input row count. The sample is independent of partitioning and row order.
    Hashes are uniform, so each task pre-filters on a hash threshold that passes about twice ``max_rows`` rows
    overall, regardless of the number of tasks.
    """
    sample_hash = F.shiftrightunsigned(F.xxhash64(column), 64 - _SAMPLE_HASH_BITS)
    threshold = 2**_SAMPLE_HASH_BITS * 2 * max_rows // max(total_rows, 2 * max_rows, 1)
    return (
        df.filter(sample_hash < threshold)
        .distinct()
        .orderBy(sample_hash, *df.columns)
        .limit(max_rows)
    )
