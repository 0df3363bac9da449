"""Column expressions for document text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex matches single characters with a lookup table, but ranges with a call chain that is many times slower.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = f"[^{SEPARATORS}]+"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so the result does not depend on the locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(col_name: str) -> Column:
    """Split a text column into ASCII-lowercased words. A null text gives an empty array."""
    return F.regexp_extract_all(
        ascii_lower(text_or_empty(col_name)), F.lit(WORD_PATTERN), 0
    )


def word_count(col_name: str) -> Column:
    """Count the words in a text column, as defined by `words`."""
    return F.regexp_count(text_or_empty(col_name), F.lit(WORD_PATTERN)).cast("long")
