"""Patient age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the registration reports: (highest age in the band, label),
# checked in this order; the first band whose bound is not exceeded wins.
AGE_BANDS = (
    (17, "0-17岁"),
    (30, "18-30岁"),
    (45, "31-45岁"),
    (60, "46-60岁"),
)
# Label for every age above 60, and for a missing age unless told otherwise.
OVER_60_LABEL = "60岁以上"
# Label for a missing age where it gets its own band.
UNKNOWN_AGE_LABEL = "未知"

BAND_LABELS = tuple(label for _, label in AGE_BANDS) + (OVER_60_LABEL,)


def age_group(age: Column | str, null_label: str | None = None) -> Column:
    """Age band label.

    A NULL age fails every comparison and so lands in ``60岁以上`` unless
    ``null_label`` is given; a negative age lands in ``0-17岁``.
    """
    col = F.col(age) if isinstance(age, str) else age
    expr = None
    if null_label is not None:
        expr = F.when(col.isNull(), F.lit(null_label))
    for upper, label in AGE_BANDS:
        expr = F.when(col <= upper, F.lit(label)) if expr is None else expr.when(col <= upper, F.lit(label))
    return expr.otherwise(F.lit(OVER_60_LABEL))
