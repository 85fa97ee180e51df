"""Running sums, minima and maxima along each line's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


def with_running(rows: DataFrame, block: str, order: list[str], inclusive: bool = True,
                 **values: tuple[str, Column | str]) -> DataFrame:
    """Add each value's running aggregate over its line's rows so far, without the row itself if not ``inclusive``.

    ``values`` names new columns, each with ``sum``, ``min`` or ``max`` and what to aggregate; of
    structs the one that is largest from the first field on is taken.  It is worked out in two levels,
    so that no window holds a whole line: over the line's blocks, and within a block.  Blocks, such as
    days, must follow each other as the rows do, and ``order`` must tell a block's rows apart.
    """
    totals = rows.groupBy("line", block).agg(*(AGGREGATES[kind](value).alias(name) for name, (kind, value) in values.items()))
    earlier = Window.partitionBy("line").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("line", block, *(AGGREGATES[kind](name).over(earlier).alias(f"{name}_before")
                                            for name, (kind, _) in values.items()))
    inside = Window.partitionBy("line", block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)

    def so_far(name: str, kind: str, value: Column | str) -> Column:
        here, earlier_blocks = AGGREGATES[kind](value).over(inside), F.col(f"{name}_before")
        if kind == "sum":
            return F.coalesce(earlier_blocks, F.lit(0)) + F.coalesce(here, F.lit(0))
        return (F.least if kind == "min" else F.greatest)(earlier_blocks, here)

    return (rows.join(before, ["line", block])
            .withColumns({name: so_far(name, *value) for name, value in values.items()})
            .drop(*(f"{name}_before" for name in values)))
