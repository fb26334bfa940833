"""Running (prefix) aggregates that stay parallel on hot groups.

A window partitioned by a group key sends the whole group to one task. To
keep a running sum or max parallel when one group holds a large share of
the rows, the rows are cut into blocks along the order (``block``, for
example ``id div 1,000,000``):

1. inside each (group, block) a window computes the local running value;
2. each block's total is aggregated and an exclusive running value over the
   blocks of a group is computed - one row per block, a small table;
3. the two are joined back on (group, block) and combined.

Every task then holds at most one block, whatever the size of the group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column, ``"sum"`` or ``"max"``, and its input."""

    name: str
    how: str
    value: Column


def _fn(how: str):
    if how == "sum":
        return F.sum
    if how == "max":
        return F.max
    raise ValueError(f"unsupported running aggregate {how!r}")


def blocked_running(df: DataFrame, keys: list[str], block: str, order: list[str],
                    specs: list[Running], inclusive: bool = True) -> DataFrame:
    """Add each spec's running value over rows of the same ``keys``, in ``order``.

    ``block`` is a column of ``df`` that is non-decreasing along ``order``
    within a group. With ``inclusive=False`` a row's own value is left out
    (the value over strictly earlier rows; null when there are none).
    """
    inner = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    local = df
    for s in specs:
        local = local.withColumn(f"_v_{s.name}", s.value)
    for s in specs:
        local = local.withColumn(f"_in_{s.name}", _fn(s.how)(F.col(f"_v_{s.name}")).over(inner))

    # Block totals are aggregated from the windowed rows, which are already
    # partitioned by (keys, block): no second pass over the input, no shuffle.
    totals = local.groupBy(*keys, block).agg(
        *[_fn(s.how)(F.col(f"_v_{s.name}")).alias(f"_bt_{s.name}") for s in specs])
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*keys, block, *[
        _fn(s.how)(F.col(f"_bt_{s.name}")).over(before).alias(f"_pre_{s.name}") for s in specs])

    out = local.join(prefix, [*keys, block], "left")
    for s in specs:
        pre, loc = F.col(f"_pre_{s.name}"), F.col(f"_in_{s.name}")
        if s.how == "sum":
            combined = F.when(pre.isNull() & loc.isNull(), F.lit(None)).otherwise(
                F.coalesce(pre, F.lit(0)) + F.coalesce(loc, F.lit(0)))
        else:
            combined = F.greatest(pre, loc)
        out = out.withColumn(s.name, combined)
    return out.drop(*[f"_{p}_{s.name}" for s in specs for p in ("v", "in", "pre")])
