"""Text templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_template(c: Column, prefix: str, suffix: str) -> Column:
    """``prefix + c + suffix``; a null ``c`` gives null, never the word ``null``."""
    return F.concat(F.lit(prefix), c, F.lit(suffix))
