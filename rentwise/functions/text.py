"""Text repairs applied to ratings fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The data-entry marker that prefixes addresses entered in error, with its trailing space.
ERROR_MARKER = "** CREATED IN ERROR ** "


def strip_literal(c: Column, marker: str = ERROR_MARKER) -> Column:
    """Remove every non-overlapping occurrence of ``marker``, left to right, case-sensitive."""
    return F.replace(c, F.lit(marker), F.lit(""))
