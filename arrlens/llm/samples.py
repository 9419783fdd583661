"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1_000_000


def sample_rows(rows: DataFrame, about: int, id_column: str) -> DataFrame:
    """About so many rows, chosen by their id alone and so the same ones in every run."""
    count = rows.count()
    return rows.where(F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(STEPS)) < STEPS * about / max(count, 1))
