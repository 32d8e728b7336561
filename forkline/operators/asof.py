"""As-of join: each event with the latest state of its key at that time.

States and events are sorted together over the whole cluster, by key and time, and each event takes the last state
above it. A key with very many rows is spread over several partitions; the last state of such a key
is handed on to the partitions after it. So pairs of states and events are never listed, and no task holds a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.operators.ranking import range_partitions
from forkline.session import materialize_table


def latest_before(events: DataFrame, states: DataFrame, on: list[str], at: str, since: str, tie: list[str],
                  partitions: int | None = None) -> DataFrame:
    """The columns of ``events`` and those of ``states`` but ``on``, for each event with an earlier state.

    A state counts from its time ``since`` on, for events whose time ``at`` is the same or later; of states with equal
    times the one with the largest ``tie`` columns counts. Rows with a null key or time match nothing. The other columns
    must have different names.
    """
    state_columns = [c for c in states.columns if c not in on]
    state_type = states.select(F.struct(*state_columns).alias("s")).schema["s"].dataType
    event_columns = [c for c in events.columns if c not in on]
    event_type = events.select(F.struct(*event_columns).alias("e")).schema["e"].dataType
    tie_type = states.select(F.struct(*tie).alias("t")).schema["t"].dataType

    def side(rows: DataFrame, time: str, is_event: bool, tied: Column, state: Column, event: Column) -> DataFrame:
        return rows.dropna(subset=[*on, time]).select(*on, F.col(time).alias("_time"), F.lit(is_event).alias("_is_event"),
                                                      tied.alias("_tie"), state.alias("_state"), event.alias("_event"))

    rows = side(states, since, False, F.struct(*tie), F.struct(*state_columns), F.lit(None).cast(event_type)).unionByName(
        side(events, at, True, F.lit(None).cast(tie_type), F.lit(None).cast(state_type), F.struct(*event_columns)))
    order = ["_time", "_is_event", "_tie"]
    placed = materialize_table(rows.repartitionByRange(partitions or range_partitions(rows), *on, *order)
                               .withColumn("_part", F.spark_partition_id()), "asof")
    so_far = Window.partitionBy("_part", *on).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    here = placed.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far)).filter("_is_event")

    # Only the first and last key of a partition can go on in another: two keys for each partition at most.
    key = F.struct(*on)
    edges = placed.groupBy("_part").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    split = edges.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("_k")).groupBy("_k").count().filter("count > 1")
    last = F.max(F.when(~F.col("_is_event"), F.struct("_time", "_tie", "_state"))).alias("_last")
    pieces = placed.join(F.broadcast(split.select("_k.*")), on).groupBy("_part", *on).agg(last)
    before = Window.partitionBy(*on).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed = pieces.select("_part", *on, F.last("_last", ignorenulls=True).over(before)["_state"].alias("_earlier"))
    found = here.join(F.broadcast(handed), ["_part", *on], "left").withColumn("_state", F.coalesce("_state", "_earlier"))
    return found.filter(F.col("_state").isNotNull()).select(*on, "_event.*", "_state.*")
