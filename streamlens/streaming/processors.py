"""Per-sensor stateful processors for ``transformWithStateInPandas``.

Rows of one sensor within a micro-batch may arrive in several chunks and in
any order, so each processor gathers them and sorts by ``seq`` before
applying its rule; only the small per-sensor state crosses batches.
"""

from __future__ import annotations

import bisect
import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

# Workers may not have this package installed: ship this module's code with
# the functions and classes that Spark sends to them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALLEST_POSITIVE_DOUBLE = sys.float_info.min * sys.float_info.epsilon

JUMP_OUTPUT = "seq long, id string, prev_temp double, temp double"
RISE_OUTPUT = "id string, seq long, fire_time timestamp"


def _gather(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [f for f in rows if len(f)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values("seq", kind="stable")


class JumpAlertProcessor(StatefulProcessor):
    """Keeps a sensor's last temperature; alerts when a reading moves by ``threshold`` or more.

    ``carry`` names more columns of the alerting reading to return.
    """

    def __init__(self, threshold: float = 10.0, carry: tuple[str, ...] = ()):
        self.threshold = threshold
        self.carry = carry

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", StructType([StructField("temp", DoubleType(), True)]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows)
        if pdf.empty:
            return
        pdf = pdf[pdf["temperature"].notna()]
        if pdf.empty:
            return
        temps = pdf["temperature"].to_numpy(dtype="float64")
        prev0 = self.last.get()[0] if self.last.exists() else np.nan
        prevs = np.concatenate([[prev0], temps[:-1]])
        with np.errstate(invalid="ignore"):
            hit = np.abs(temps - prevs) >= self.threshold
        self.last.update((float(temps[-1]),))
        out = pd.DataFrame({"seq": pdf["seq"].to_numpy(), "id": key[0], "prev_temp": prevs, "temp": temps,
                            **{c: pdf[c].to_numpy() for c in self.carry}})
        yield out[hit]

    def close(self) -> None:
        pass


class RisingAlertProcessor(StatefulProcessor):
    """Sustained-rise rule with an event-time timer on the arrival column.

    State: the last temperature, the pending deadline (microseconds), the seq
    of the rise that set it, and whether it has fired.  Before each row a due
    deadline is judged; a rise with no deadline sets one and registers a
    timer; a fall clears it.  The timer fires the alert when no row of the
    sensor arrives, as soon as the watermark passes the deadline.
    """

    STATE = StructType([
        StructField("last", DoubleType(), True), StructField("deadline", LongType(), True),
        StructField("dseq", LongType(), True), StructField("fired", BooleanType(), True),
    ])

    def __init__(self, interval_s: float = 10.0, initial: float = SMALLEST_POSITIVE_DOUBLE,
                 time_col: str = "arrived"):
        self.interval_us = int(round(interval_s * 1_000_000))
        self.initial = initial
        self.time_col = time_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rise", self.STATE)

    def _alert(self, key, dseq, deadline):
        return (key[0], int(dseq), pd.Timestamp(int(deadline), unit="us"))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows)
        if pdf.empty or key[0] is None:
            return
        pdf = pdf[pdf["temperature"].notna()]
        if self.state.exists():
            last, deadline, dseq, fired = self.state.get()
        else:
            last, deadline, dseq, fired = self.initial, None, None, False
        alerts = []
        times = pd.to_datetime(pdf[self.time_col]).astype("datetime64[us]").astype("int64").to_numpy()
        for seq, t, at in zip(pdf["seq"].to_numpy(), pdf["temperature"].to_numpy(), times):
            if deadline is not None and not fired and deadline <= at:
                alerts.append(self._alert(key, dseq, deadline))
                fired = True
            if t > last and deadline is None:
                deadline, dseq, fired = int(at) + self.interval_us, int(seq), False
                self.handle.registerTimer(-(-deadline // 1000))
            elif t < last and deadline is not None:
                if not fired:
                    self.handle.deleteTimer(-(-deadline // 1000))
                deadline, dseq, fired = None, None, False
            last = float(t)
        self.state.update((last, deadline, dseq, fired))
        if alerts:
            yield pd.DataFrame(alerts, columns=["id", "seq", "fire_time"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.state.exists():
            return
        last, deadline, dseq, fired = self.state.get()
        if deadline is not None and not fired and -(-deadline // 1000) == expiredTimerInfo.getExpiryTimeInMs():
            self.state.update((last, deadline, dseq, True))
            yield pd.DataFrame([self._alert(key, dseq, deadline)], columns=["id", "seq", "fire_time"])

    def close(self) -> None:
        pass


FEED_OUTPUT = "kind string, id string, seq long, alert_time timestamp"


class AlertFeedProcessor(StatefulProcessor):
    """Jump and sustained-rise alerts of a sensor in one labelled feed, each rule with its own state."""

    def __init__(self, threshold: float = 10.0, interval_s: float = 10.0, time_col: str = "arrived"):
        self.time_col = time_col
        self.jumps = JumpAlertProcessor(threshold, carry=(time_col,))
        self.rises = RisingAlertProcessor(interval_s, time_col=time_col)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.jumps.init(handle)
        self.rises.init(handle)

    def _labelled(self, alerts: Iterator[pd.DataFrame], kind: str, at: str) -> Iterator[pd.DataFrame]:
        for found in alerts:
            yield found.rename(columns={at: "alert_time"}).assign(kind=kind)[["kind", "id", "seq", "alert_time"]]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        pdf = _gather(rows)
        yield from self._labelled(self.jumps.handleInputRows(key, iter([pdf]), timerValues), "jump", self.time_col)
        yield from self._labelled(self.rises.handleInputRows(key, iter([pdf]), timerValues), "rise", "fire_time")

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._labelled(self.rises.handleExpiredTimer(key, timerValues, expiredTimerInfo), "rise", "fire_time")

    def close(self) -> None:
        pass


WORD_OUTPUT = "line_id long, position int, word string, count long"


class RunningCountProcessor(StatefulProcessor):
    """Per-word count so far, for every occurrence in file, line and position order."""

    ORDER = ["file_time", "file_name", "line_no", "line_id", "position"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", StructType([StructField("n", LongType(), True)]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames = [f for f in rows if len(f)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(self.ORDER, kind="stable")
        start = self.count.get()[0] if self.count.exists() else 0
        counts = np.arange(start + 1, start + len(pdf) + 1, dtype="int64")
        self.count.update((int(counts[-1]),))
        yield pd.DataFrame({"line_id": pdf["line_id"].to_numpy(), "position": pdf["position"].to_numpy(),
                            "word": key[0], "count": counts})

    def close(self) -> None:
        pass


CHANGELOG_OUTPUT = "seq long, is_add boolean, id string, cnt long, avg_temp double"


class ChangelogProcessor(StatefulProcessor):
    """Retract stream of a sensor's (count, mean): per reading, a retraction of the
    previous result (except for the sensor's first reading) and an add of the new one.

    State holds the count, the sum and the number of non-null temperatures.
    """

    STATE = StructType([StructField("cnt", LongType(), True), StructField("s", DoubleType(), True),
                        StructField("nn", LongType(), True)])

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", self.STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows)
        if pdf.empty:
            return
        cnt, s, nn = self.acc.get() if self.acc.exists() else (0, None, 0)
        out = []
        for seq, t in zip(pdf["seq"].to_numpy(), pdf["temperature"].to_numpy()):
            if cnt > 0:
                out.append((int(seq), False, key[0], cnt, s / nn if nn else None))
            cnt += 1
            if not np.isnan(t):
                s = float(t) if s is None else s + float(t)
                nn += 1
            out.append((int(seq), True, key[0], cnt, s / nn if nn else None))
        self.acc.update((cnt, s, nn))
        yield pd.DataFrame(out, columns=["seq", "is_add", "id", "cnt", "avg_temp"])

    def close(self) -> None:
        pass


IDLE_OUTPUT = "id string, ts long, notice_at long"


class IdleNoticeProcessor(StatefulProcessor):
    """Event-time follow-up notices per sensor.

    Each reading registers a timer at ``ts + delay`` (one per instant) and
    deletes the timers it cancels: those of earlier readings at most
    ``delay`` before it.  A reading whose own timer is already cancelled by a
    later reading seen before does not register one.  Seen times stay in
    state (one sorted array per sensor) until the watermark has passed them
    by twice the delay, so arrival order does not matter within the
    watermark delay.

    A reading behind the watermark can no longer be judged, as notices it would
    have cancelled may be out.  It is returned with a null ``notice_at``.
    """

    STATE = StructType([StructField("times", ArrayType(LongType()), True),
                        StructField("armed", ArrayType(BooleanType()), True)])

    def __init__(self, delay_s: int = 10):
        self.delay = int(delay_s)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", self.STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames = [f for f in rows if len(f)]
        if not frames or key[0] is None:
            return
        watermark = timerValues.getCurrentWatermarkInMs()
        seen = pd.concat(frames)["ts"].dropna().astype("int64")
        late = seen[seen * 1000 < watermark]
        if len(late):
            yield pd.DataFrame({"id": key[0], "ts": late.to_numpy(),
                                "notice_at": pd.Series([None] * len(late), dtype="Int64")})
        new = sorted(set(seen[seen * 1000 >= watermark].tolist()))
        if not new:
            return
        times, armed = (list(x or []) for x in self.seen.get()) if self.seen.exists() else ([], [])
        horizon = watermark // 1000 - 2 * self.delay
        keep = bisect.bisect_left(times, horizon)
        times, armed = times[keep:], armed[keep:]
        for ts in new:
            i = bisect.bisect_left(times, ts)
            if i < len(times) and times[i] == ts:
                continue
            later = i < len(times) and times[i] <= ts + self.delay
            j = bisect.bisect_left(times, ts - self.delay)
            for k in range(j, i):
                if armed[k]:
                    self.handle.deleteTimer((times[k] + self.delay) * 1000)
                    armed[k] = False
            if not later:
                self.handle.registerTimer((ts + self.delay) * 1000)
            times.insert(i, ts)
            armed.insert(i, not later)
        self.seen.update((times, armed))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs() // 1000
        yield pd.DataFrame({"id": [key[0]], "ts": [due - self.delay], "notice_at": [due]})

    def close(self) -> None:
        pass


STANDING_OUTPUT = "id string, ts long, notice_at long, is_add boolean"


class StandingNoticeProcessor(StatefulProcessor):
    """Follow-up notices that late readings withdraw.

    A sensor's distinct times are kept for good, in spans of ``SPAN`` seconds, each with
    whether its notice is out.  A new time touches only its neighbours: it cancels the
    one before it, by deleting its timer or by withdrawing its notice, and sets a timer
    of its own unless a later reading follows in time.  Rows may come in any order and
    are taken frame by frame.
    """

    SPAN = 600
    STATE = StructType([StructField("times", ArrayType(LongType()), True), StructField("out", ArrayType(BooleanType()), True)])

    def __init__(self, delay_s: int = 10):
        self.delay = int(delay_s)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spans = handle.getMapState("spans", StructType([StructField("span", LongType(), True)]), self.STATE)

    def _span(self, loaded: dict, span: int) -> tuple[list, list]:
        if span not in loaded:
            found = self.spans.getValue((span,)) if self.spans.containsKey((span,)) else None
            loaded[span] = tuple(list(x) for x in found) if found else ([], [])
        return loaded[span]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        watermark = timerValues.getCurrentWatermarkInMs()
        for frame in rows:
            loaded, notices = {}, []
            for ts in sorted(set(frame["ts"].dropna().astype("int64").tolist())):
                notices += self._add(loaded, ts, watermark)
            for span, state in loaded.items():
                if state[0]:
                    self.spans.updateValue((span,), state)
            if notices:
                yield self._frame(key, notices)

    def _add(self, loaded: dict, ts: int, watermark: int) -> Iterator[tuple[int, bool]]:
        times, out = self._span(loaded, ts // self.SPAN)
        i = bisect.bisect_left(times, ts)
        if i < len(times) and times[i] == ts:
            return
        after = times[i] if i < len(times) else next(iter(self._span(loaded, ts // self.SPAN + 1)[0]), None)
        earlier, at = (times, out), i - 1
        if not i:
            earlier = self._span(loaded, ts // self.SPAN - 1)
            at = len(earlier[0]) - 1
        if at >= 0 and (before := earlier[0][at]) + self.delay >= ts and (after is None or after > before + self.delay):
            if earlier[1][at]:
                earlier[1][at] = False
                yield before, False
            else:
                self.handle.deleteTimer((before + self.delay) * 1000)
        stands = after is None or after > ts + self.delay
        due = (ts + self.delay) * 1000
        times.insert(i, ts)
        out.insert(i, stands and due <= watermark)
        if stands and due <= watermark:
            yield ts, True
        elif stands:
            self.handle.registerTimer(due)

    def _frame(self, key, notices: list) -> pd.DataFrame:
        times = np.array([ts for ts, _ in notices], dtype="int64")
        return pd.DataFrame({"id": key[0], "ts": times, "notice_at": times + self.delay, "is_add": [is_add for _, is_add in notices]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        ts, loaded = expiredTimerInfo.getExpiryTimeInMs() // 1000 - self.delay, {}
        times, out = self._span(loaded, ts // self.SPAN)
        out[bisect.bisect_left(times, ts)] = True
        self.spans.updateValue((ts // self.SPAN,), (times, out))
        yield self._frame(key, [(ts, True)])

    def close(self) -> None:
        pass


SHARD_OUTPUT = "kafka_partition int, msg_offset long, running_count long"


class ShardCountProcessor(StatefulProcessor):
    """Running count of messages per topic partition, restored from the state store."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", StructType([StructField("n", LongType(), True), StructField("handled", LongType(), True)]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        start, handled = self.count.get() if self.count.exists() else (0, None)
        frames = [f if handled is None else f[f["msg_offset"] > handled] for f in rows]
        frames = [f for f in frames if len(f)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).drop_duplicates("msg_offset").sort_values("msg_offset", kind="stable")
        counts = np.arange(start + 1, start + len(pdf) + 1, dtype="int64")
        self.count.update((int(counts[-1]), int(pdf["msg_offset"].iloc[-1])))
        yield pd.DataFrame({"kafka_partition": key[0], "msg_offset": pdf["msg_offset"].to_numpy(),
                            "running_count": counts})

    def close(self) -> None:
        pass


TIMER_NOTICE_OUTPUT = "kind string, seq long, id string, len int, notice_time timestamp"


class TimerNoticeProcessor(StatefulProcessor):
    """Per reading, the length of its sensor id; per sensor, a notice ``delay`` after each
    reading's arrival (millisecond precision), one per instant, fired by a timer."""

    def __init__(self, delay_s: float = 10.0, time_col: str = "arrived"):
        self.delay_ms = int(round(delay_s * 1000))
        self.time_col = time_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows)
        if pdf.empty or key[0] is None:
            return
        ms = pd.to_datetime(pdf[self.time_col]).astype("datetime64[us]").astype("int64").to_numpy() // 1000
        for due in sorted(set(int(m) + self.delay_ms for m in ms)):
            self.handle.registerTimer(due)
        units = len(key[0].encode("utf-16-le")) // 2
        yield pd.DataFrame({"kind": "length", "seq": pdf["seq"].to_numpy(), "id": key[0],
                            "len": np.full(len(pdf), units, dtype="int32"),
                            "notice_time": pd.Series([pd.NaT] * len(pdf), dtype="datetime64[us]")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs()
        yield pd.DataFrame({"kind": ["notice"], "seq": pd.Series([None], dtype="Int64"), "id": [key[0]],
                            "len": pd.Series([None], dtype="Int32"),
                            "notice_time": [pd.Timestamp(due, unit="ms")]})

    def close(self) -> None:
        pass
