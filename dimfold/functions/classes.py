"""Quality class bands of a mean rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the quality_class domain, best first, with the exclusive lower bound of
# each band's mean rating; the last label takes every mean at or below 6.
QUALITY_BANDS: list[tuple[str, int | None]] = [("star", 8), ("good", 7), ("average", 6), ("bad", None)]
QUALITY_LABELS: list[str] = [label for label, _ in QUALITY_BANDS]


def quality_class(total: Column, n: Column, bands: list[tuple[str, int | None]] = QUALITY_BANDS) -> Column:
    """Class of the mean ``total / n`` of non-NULL ratings, decided without rounding.

    ``mean > b`` is tested as ``total > b * n`` on the exact decimal sum, so a mean of
    exactly 8.0 is not 'star' and a rounded average can never cross a band edge.
    NULL when there is no rating (``n`` is 0 or NULL).
    """
    expr = None
    for label, bound in bands:
        cond = F.lit(True) if bound is None else total > F.lit(bound) * n
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(n > 0, expr)
