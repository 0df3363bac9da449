"""Exceptions raised for invalid job input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when the input data cannot be processed as requested."""


class MissingColumnsError(InputError):
    """Raised when a table or file is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError` if any of `columns` is missing from `df`."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"required columns are absent: {', '.join(missing_columns)}"
        )
