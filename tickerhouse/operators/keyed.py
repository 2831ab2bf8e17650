"""Keyed-table operators: pick one row per key and find the rows a keyed append adds.

Parquet has no primary key, so the key is enforced by these operators. Both
are aggregations or anti joins on the key, which Spark hash-partitions by
the whole key; one hot ticker or company spreads over many tasks because the
key also holds the date or filename.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerhouse.functions import timestamp_literal

# Types whose values a hash aggregate can update in place.
_FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def _order_struct(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _arrival_number(df: DataFrame, order: Sequence[Column | str]) -> Column | None:
    """An arrival time and an id as one number that orders alike; None if ``order`` is anything else."""
    types = [df.schema[c].dataType for c in order if isinstance(c, str)]
    if types != [T.TimestampNTZType(), T.LongType()]:
        return None
    at, number = order
    micros = F.timestamp_diff("MICROSECOND", timestamp_literal("1970-01-01"), F.col(at)).cast("decimal(18,0)")
    return micros * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col(number).cast("decimal(19,0)")


def one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    first: Sequence[Column | str] = (),
    last: Sequence[Column | str] = (),
) -> DataFrame:
    """Keep one row per key.

    ``first`` names sort expressions whose smallest value wins; ``last``
    names those whose largest value wins (use one or the other). Remaining
    ties go to the smallest whole row, so the choice is deterministic. The
    pick is a ``min``/``max`` of a struct, an aggregate with a map-side
    partial step, so repeated rows collapse before the shuffle.

    Rows without text, ordered by an arrival time and an id, as price bars are, are
    picked by a hash aggregate, which needs no sort. Rows that agree in both must be copies of each other.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    arrival = _arrival_number(df, last or first)
    if arrival is not None and all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in rest):
        pick = F.max_by if last else F.min_by
        picked = df.withColumn("_arrival", arrival).groupBy(*keys).agg(*[pick(c, "_arrival").alias(c) for c in rest])
        return picked.select(*df.columns)
    if last:
        order = _order_struct(last)
        agg = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*rest).alias("_row")))
    else:
        order = _order_struct(first)
        agg = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*rest).alias("_row")))
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick._row.{c}").alias(c) for c in rest]).select(*df.columns)


def new_rows(
    batch: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    first: Sequence[Column | str] = (),
    last: Sequence[Column | str] = (),
    unique: bool = False,
) -> DataFrame:
    """Rows a keyed append adds: one per non-null key of ``batch`` that ``existing`` lacks.

    Stored rows are never changed. A null key can never be stored, so such
    rows are dropped rather than failing the whole batch. A batch that is
    ``unique`` has no key twice and is not aggregated.
    """
    keys = list(keys)
    keyed = batch.dropna(subset=keys)
    candidates = keyed if unique else one_per_key(keyed, keys, first=first, last=last)
    return candidates.join(existing.select(*keys), on=keys, how="left_anti")
