"""Exact decimal arithmetic for means and percentages.

Spark's decimal ``avg`` and ``/`` round their result to a fixed scale before a
later ``round`` sees it, which rounds twice and can move a value across a
half-way point once groups grow large.  These helpers divide with Spark's
integral ``div`` on decimals, which is exact, and round half up once.
All inputs are non-negative (counts and clamped amounts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def ratio_half_up(numerator: str, denominator: str, scale: int, out_type: str) -> Column:
    """``round(numerator / denominator, scale)`` rounded half up, computed
    exactly; NULL when the denominator is 0 or NULL.

    Both arguments are SQL expressions over the current columns.  With
    ``f = 10 ** scale`` the result is ``floor((2 f n + d) / (2 d)) / f``.
    """
    f = 10**scale
    num = f"CAST(({numerator}) AS DECIMAL(38,6))"
    den = f"CAST(({denominator}) AS DECIMAL(38,0))"
    q = f"(({num} * {2 * f} + {den}) div ({den} * 2))"
    return F.expr(
        f"CASE WHEN {den} > 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) / {f} AS {out_type}) END"
    )


def mean_half_up(sum_col: str, count_col: str, scale: int, out_type: str) -> Column:
    """Exact mean of a group, rounded half up, from its sum and count."""
    return ratio_half_up(sum_col, count_col, scale, out_type)


def pct_half_up(part_col: str, whole_col: str, out_type: str = "decimal(5,2)") -> Column:
    """``part * 100 / whole`` rounded half up to two places."""
    return ratio_half_up(f"({part_col}) * 100", whole_col, 2, out_type)
