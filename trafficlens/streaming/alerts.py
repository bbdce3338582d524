"""Live alerts when a road segment becomes congested and when it clears."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trafficlens.functions.labels import is_congested, is_known_status
from trafficlens.operators import enrich

GROUPS = 256  # segments are followed in groups, as Python is called once for each
_ORDER = ["received", "micros", "clear", "denomination"]
_EVENT = ["segment_id", "micros", "event", "denomination"]


def _follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes of a group of segments in a micro-batch. Its state is, for each
    segment, the latest event time so far and whether it was congested then."""
    known = dict(zip(state.get[0], zip(*state.get[1:]))) if state.exists else {}
    rows = pd.concat(frames).sort_values(_ORDER, na_position="last")
    events = []
    for segment, micros, clear, road in zip(*(rows[c].tolist() for c in ("segment_id", "micros", "clear", "denomination"))):
        latest, congested = known.get(segment, (None, False))
        if latest is None or micros > latest:
            known[segment] = micros, not clear
            if congested == clear:
                events.append((segment, micros, "cleared" if clear else "raised", road))
    state.update((list(known), *map(list, zip(*known.values()))))
    if events:
        yield pd.DataFrame(events, columns=_EVENT)


def congestion_alerts(readings: DataFrame) -> DataFrame:
    """segment_id, timestamp, event and denomination for every change of a stream
    of landed readings in the order of ``received_at``.

    A segment's events alternate, ``raised`` first. Readings without event time,
    segment or known status don't count; late and repeated ones, whose event time
    isn't later than all before, change nothing. A small state is kept for each
    segment, so it doesn't matter how the stream is cut into micro-batches.
    """
    timed = enrich.with_event_time(readings)
    usable = F.col("timestamp").isNotNull() & F.col(enrich.SEGMENT_ID_FIELD).isNotNull()
    followed = timed.where(usable & is_known_status("trafficstatus")).select(
        F.col(enrich.SEGMENT_ID_FIELD).alias("segment_id"),
        F.unix_micros("received_at").alias("received"),
        F.unix_micros("timestamp").alias("micros"),
        (~is_congested("trafficstatus")).alias("clear"),
        "denomination",
    )
    grouped = followed.withColumn("group", F.pmod(F.xxhash64("segment_id"), F.lit(GROUPS)))
    events = grouped.groupBy("group").applyInPandasWithState(
        _follow,
        "segment_id int, micros bigint, event string, denomination string",
        "segments array<int>, latest array<bigint>, congested array<boolean>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return events.select("segment_id", F.timestamp_micros("micros").alias("timestamp"), "event", "denomination")


def start_alerts(
    readings: DataFrame, alerts_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the alerts to a Parquet table. The checkpoint keeps the segments'
    states and the table's own log the finished batches, so a restart neither
    loses nor repeats an alert."""
    writer = congestion_alerts(readings).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True}))
    return writer.start(alerts_dir)
