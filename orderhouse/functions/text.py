"""String cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 spaces at both ends; tabs and no-break spaces stay.

    Spark's ``trim`` removes exactly the ASCII space, which is the rule the
    warehouse applies to every text column.
    """
    return F.trim(F.col(c) if isinstance(c, str) else c)


def blank_to_null(c: Column | str) -> Column:
    """Trim a key and turn an empty result into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def allow_list(c: Column | str, allowed: Iterable[str], other: str) -> Column:
    """Keep the trimmed value, in its own case, when its upper case matches an
    allowed value; anything else, NULL included, becomes ``other``."""
    t = trim_spaces(c)
    upper = [a.upper() for a in allowed]
    return F.when(F.upper(t).isin(upper), t).otherwise(F.lit(other))
