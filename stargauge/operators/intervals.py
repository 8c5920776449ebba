"""Interval matching of requests to subsequent events, without a range join.

A range join would pair every request with every event for the same user and item, which is
quadratic for a hot key. Instead, events and request window boundaries are sorted into one timeline.
The running event count at each boundary gives the number of events in the window and the position
of the first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.joins import lookup
from stargauge.operators.ordering import with_global_position
from stargauge.sources.schemas import PAIR
from stargauge.sources.scratch import materialize

# Equal timestamps sort as window start, event, window end, so both bounds are inclusive.
_OPENS, _EVENT, _CLOSES = range(3)


def match_events(
    requests: DataFrame, events: DataFrame, window_micros: int
) -> DataFrame:
    """Return ``n_events`` per request window, with the first event's ``event_id`` and ``rating``.

    Both inputs must have a non-null user and item and a timestamp ``at`` in microseconds. Events
    must already be deduplicated.
    """
    kind = F.col("kind")
    event_markers = events.select(
        *PAIR, "at", "event_id", "rating", F.lit(_EVENT).alias("kind")
    )
    markers = (
        requests.select(*PAIR, "at", "request_id")
        .withColumn("kind", F.explode(F.lit([_OPENS, _CLOSES])))
        .unionByName(event_markers, allowMissingColumns=True)
        .withColumn(
            "at", F.col("at") + F.when(kind == _CLOSES, window_micros).otherwise(0)
        )
    )
    sort_cols = [*PAIR, "at", "kind", "event_id", "request_id"]
    timeline = materialize(
        with_global_position(markers, sort_cols, weight=kind == _EVENT)
    )

    n_events = F.max("position") - F.min("position")
    first_position = F.when(n_events > 0, F.min("position"))
    windows = materialize(
        timeline.where(kind != _EVENT)
        .groupBy("request_id")
        .agg(n_events.alias("n_events"), first_position.alias("position"))
    )
    indexed_events = timeline.where(kind == _EVENT).select(
        "position", "event_id", "rating"
    )
    return lookup(windows, indexed_events, "position").drop("position")
