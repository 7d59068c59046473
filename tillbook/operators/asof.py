"""Nearest-event matching against one anchor time per key (an as-of join)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_per_key(events: DataFrame, anchors: DataFrame, key: str, event_time: str,
                    anchor_time: str, direction: str = "after", inclusive: bool = False) -> DataFrame:
    """Events on the nearest ``event_time`` after (or before) each key's anchor, ties kept.

    ``anchors`` holds one row per ``key``. All events of a key that share the
    nearest qualifying time are returned, repeated events included. Keys with no qualifying event are absent.

    The nearest time is found on the distinct ``(key, event_time)`` pairs, then
    events are matched on ``(key, event_time)``; no window or join runs over a
    key's raw events alone.
    """
    if direction not in ("after", "before"):
        raise ValueError("direction must be 'after' or 'before'")
    t, a = F.col(event_time), F.col(anchor_time)
    if direction == "after":
        qualifies = (t >= a) if inclusive else (t > a)
        pick = F.min
    else:
        qualifies = (t <= a) if inclusive else (t < a)
        pick = F.max
    times = events.select(key, event_time).distinct()
    nearest = (times.join(anchors.select(key, anchor_time), key)
                    .filter(qualifies)
                    .groupBy(key).agg(pick(event_time).alias(event_time)))
    return events.join(nearest, [key, event_time], "inner")
