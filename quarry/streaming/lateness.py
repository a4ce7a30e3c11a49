"""Lateness judged per key of a stream, instead of once for the whole stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def drop_late_records(records: DataFrame, keys: Sequence[str], time: str, lateness: str = "10 minutes") -> DataFrame:
    """Leave out records that come too late for their own key.

    Each key's newest event time is kept in checkpointed state.  A record is
    late when its time lies more than ``lateness`` before the newest of earlier
    micro-batches; records of one micro-batch don't make each other late.
    Where records are in order per key only, as in a message topic's
    partitions, a key that runs ahead can't make another's records late, as it
    would with a watermark over the whole stream.

    The source is read once, however many keys there are, and a key's records
    pass by in Arrow batches, none of them held.  Records without a time are
    dropped.
    """
    allowed = pd.Timedelta(lateness) // pd.Timedelta(microseconds=1)

    def on_time(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = state.get[0] if state.exists else None
        newest = before
        for some in frames:
            if len(some):
                top = int(some["late_micros"].max())
                newest = top if newest is None else max(newest, top)
                yield some if before is None else some[some["late_micros"] >= before - allowed]
        if newest is not None:
            state.update((newest,))

    timed = records.where(F.col(time).isNotNull()).withColumn("late_micros", F.unix_micros(time)).drop(time)
    kept = timed.groupBy(*keys).applyInPandasWithState(on_time, timed.schema, "newest BIGINT", "append", GroupStateTimeout.NoTimeout)
    return kept.select(*[F.timestamp_micros("late_micros").alias(time) if c == time else F.col(c) for c in records.columns])
