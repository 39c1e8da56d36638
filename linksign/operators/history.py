"""What was known about a key before each moment: running totals without leakage.

A window over all rows of a key would put a source that makes a third of all
links into one task.  Here the rows of a key are first added up by second, then
by day.  Totals run over the seconds of one day and over the days of one key, so
no window holds more than 86,400 rows or the days of the calendar, however many
links a key has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def earlier_totals(
    events: DataFrame, keys: Sequence[str], time: str, totals: Mapping[str, Column]
) -> DataFrame:
    """Per key and moment: each of ``totals``, summed over the key's strictly earlier events.

    Events of the same second do not see each other.  ``totals`` maps output
    names to numbers per event; the result has ``keys``, ``time`` and those names.
    """
    names = list(totals)
    moments = events.select(*keys, time, *[c.alias(n) for n, c in totals.items()]).groupBy(*keys, time)
    moments = moments.agg(*[F.sum(n).alias(n) for n in names]).withColumn("_day", F.to_date(time))

    def so_far(window) -> list[Column]:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in names]

    days = moments.groupBy(*keys, "_day").agg(*[F.sum(n).alias(n) for n in names])
    carried = days.select(*keys, "_day", *so_far(Window.partitionBy(*keys).orderBy("_day")))
    same_day = moments.select(*keys, "_day", time, *so_far(Window.partitionBy(*keys, "_day").orderBy(time)))
    both = same_day.alias("d").join(carried.alias("c"), [*keys, "_day"])
    return both.select(*keys, time, *[(F.col(f"d.{n}") + F.col(f"c.{n}")).alias(n) for n in names])


def with_earlier_totals(
    events: DataFrame, keys: Sequence[str], time: str, totals: Mapping[str, Column]
) -> DataFrame:
    """``events`` with each of ``totals`` over strictly earlier events of the same keys, 0 if none.

    The join is by key and second, so a key with very many events is spread over
    the cluster.  Events with a null key keep their row and get zeros.
    """
    known = earlier_totals(events, keys, time, totals)
    joined = events.join(known, [*keys, time], "left")
    return joined.select(*events.columns, *[F.coalesce(n, F.lit(0)).alias(n) for n in totals])
