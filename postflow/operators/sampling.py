"""Repeatable sampling of posts by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def id_fraction(id_col: Column | str) -> Column:
    """A uniform number in [0, 1) that depends only on the id (xxhash64, top 53 bits)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.shiftrightunsigned(F.xxhash64(c), 11).cast("double") / F.lit(_TWO_53)


def sample_by_id(df: DataFrame, fraction: float, id_col: str = "id") -> DataFrame:
    """Keep every row of the ids whose hash falls below ``fraction``.

    Copies of an id and reruns agree, and a smaller fraction keeps a subset of
    a larger one.  The filter is narrow, so the sample costs one scan.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(F.col(id_col).isNotNull() & (id_fraction(id_col) < F.lit(fraction)))
