"""Stateful processors for ``transformWithStateInPandas``: per-key state across micro-batches.

A processor receives a key's rows of one micro-batch, possibly in several pandas chunks and in no
particular order; each sorts them by the arrival column before applying them to its state.
Across micro-batches, the source must deliver each key's rows in arrival order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

# Ship these processors to the Python workers by value, so a cluster runs them without the
# package being installed on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rows(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = list(chunks)
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable").reset_index(drop=True)


def _timer_ms(deadline_us: int) -> int:
    """Timers tick in milliseconds: the first tick at or after a microsecond deadline."""
    return -(-deadline_us // 1000)


class RisingAlert(StatefulProcessor):
    """Alert ``(id, fire_time)`` when a rise is followed by ``interval_ms`` without a fall.

    State per key: the last temperature, the pending deadline and whether it fired. Readings are
    applied in arrival order; a deadline at or before a reading's clock fires first. A deadline
    that no later reading of the key reaches fires from an event-time timer once the watermark
    on the clock passes it. Run with ``timeMode="EventTime"`` after ``withWatermark`` on the clock.
    """

    def __init__(self, interval_ms: int = 10_000, order: str = "seq", clock: str = "arrived",
                 initial_last: float = 4.9e-324):
        self.interval_us = interval_ms * 1000
        self.order = order
        self.clock = clock
        self.initial_last = initial_last

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState(
            "rise", StructType([StructField("last", DoubleType()), StructField("deadline", LongType()),
                                StructField("fired", LongType())])
        )

    def _load(self):
        if self.state.exists():
            last, deadline, fired = self.state.get()
            return last, deadline, bool(fired)
        return self.initial_last, None, False

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _rows(rows, [self.order])
        if df.empty:
            return
        last, deadline, fired = self._load()
        clocks = (pd.to_datetime(df[self.clock], utc=True).astype("datetime64[us, UTC]").astype("int64")).tolist()
        out = []
        for t, c in zip(df["temp"].tolist(), clocks):
            if deadline is not None and not fired and deadline <= c:
                out.append(deadline)
                fired = True
                self.handle.deleteTimer(_timer_ms(deadline))
            if t > last and deadline is None:
                deadline, fired = c + self.interval_us, False
                self.handle.registerTimer(_timer_ms(deadline))
            elif t < last:
                if deadline is not None and not fired:
                    self.handle.deleteTimer(_timer_ms(deadline))
                deadline, fired = None, False
            last = t
        self.state.update((float(last), deadline, int(fired)))
        if out:
            yield pd.DataFrame({"id": [key[0]] * len(out), "fire_time": pd.to_datetime(out, unit="us", utc=True)})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, deadline, fired = self._load()
        expiry = expiredTimerInfo.getExpiryTimeInMs()
        if deadline is not None and not fired and _timer_ms(deadline) == expiry:
            self.state.update((float(last), deadline, 1))
            yield pd.DataFrame({"id": [key[0]], "fire_time": pd.to_datetime([deadline], unit="us", utc=True)})

    def close(self) -> None:
        pass


class SilenceAlert(StatefulProcessor):
    """Alert when a key isn't seen for ``interval_ms``, and tell when it is back.

    State per key: when it was last seen and whether that silence was reported. Each sighting sets a timer
    in place of the one before. A row ``alert`` comes once for each silence, with ``back_at`` if that is known by then;
    else a row ``back`` follows. Run with ``timeMode="EventTime"`` after ``withWatermark`` on the clock.
    """

    schema = "kind string, id string, last_seen timestamp, back_at timestamp"

    def __init__(self, interval_ms: int = 60_000, clock: str = "arrived"):
        self.interval_us = interval_ms * 1000
        self.clock = clock

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("seen", StructType([StructField("last_seen", LongType()), StructField("reported", LongType())]))

    def _out(self, kind: list[str], key, seen: list[int], back: list[int | None]) -> pd.DataFrame:
        times = lambda v: pd.to_datetime(pd.Series(v, dtype="Int64"), unit="us", utc=True)
        return pd.DataFrame({"kind": kind, "id": key[0], "last_seen": times(seen), "back_at": times(back)})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # No silence fits between two sightings in the same interval, so the first and last of each are enough.
        spans = pd.DataFrame({"min": [], "max": []}, dtype="int64")
        for chunk in rows:
            at = pd.to_datetime(chunk[self.clock], utc=True).astype("datetime64[us, UTC]").astype("int64")
            found = at.groupby(at // self.interval_us).agg(["min", "max"])
            spans = pd.concat([spans, found]).groupby(level=0).agg({"min": "min", "max": "max"})
        times = sorted({*spans["min"].tolist(), *spans["max"].tolist()})
        last, reported = self.state.get() if self.state.exists() else (None, 0)
        if last is not None:
            times = [last, *[t for t in times if t > last]]
            if not reported:
                self.handle.deleteTimer(_timer_ms(last + self.interval_us))
        if not times:
            return
        gaps = [(a, b) for a, b in zip(times, times[1:]) if b - a >= self.interval_us]
        kinds = ["back" if reported and a == last else "alert" for a, _ in gaps]
        if times[-1] != last or not reported:
            self.state.update((times[-1], 0))
            self.handle.registerTimer(_timer_ms(times[-1] + self.interval_us))
        if gaps:
            yield self._out(kinds, key, [a for a, _ in gaps], [b for _, b in gaps])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, reported = self.state.get()
        if not reported and _timer_ms(last + self.interval_us) == expiredTimerInfo.getExpiryTimeInMs():
            self.state.update((last, 1))
            yield self._out(["alert"], key, [last], [None])

    def close(self) -> None:
        pass
