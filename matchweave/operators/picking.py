"""Deduplicate to one row per key. Partial aggregation reduces a hot key to one row per task before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_columns), F.struct(*order)).alias("_winner")
    # Keys are ordered coarse to fine. With the most selective first, the aggregation's sort rarely compares the rest.
    grouped = rows.groupBy(*reversed(keys)).agg(
        selected_row, *(total.alias(name) for name, total in totals.items())
    )
    return grouped.select(
        *(name if name in keys else f"_winner.{name}" for name in rows.columns), *totals
    )


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    /,
    **totals: Column,
) -> DataFrame:
    """Return the last row by `order` for each key, nulls included, plus `totals` aggregated over all the key's rows."""
    return _pick_per_key(F.max_by, rows, keys, order, totals)


def earliest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    /,
    **totals: Column,
) -> DataFrame:
    """Return the first row by `order` for each key, plus `totals` aggregated over all the key's rows."""
    return _pick_per_key(F.min_by, rows, keys, order, totals)
