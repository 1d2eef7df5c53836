"""Results kept on shared storage between the steps of one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopsight.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the session's checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no more than the
    step that was running.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
