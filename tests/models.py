"""Row-at-a-time models of the operators, used as brute-force expectations in tests.

Each model walks the rows in arrival order with plain Python state, exactly as a streaming
operator would see them. They are slow and only meant for small inputs.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque

MIN_POSITIVE = 4.9e-324


def is_valid(r) -> bool:
    t = r["temp"]
    return r["ts"] is not None and t is not None and not (isinstance(t, float) and math.isnan(t))


def window_end(ts: int, size: int) -> int:
    return ts - (ts % size) + size


def late_status(rows, size=5, delay=2, lateness=60, order="seq"):
    """rows sorted by order; yields (row, end, status)."""
    maxts = None
    out = []
    for r in rows:
        end = window_end(r["ts"], size)
        wm = None if maxts is None else maxts - delay
        if wm is None or wm < end:
            st = "on_time"
        elif wm < end + lateness:
            st = "late_update"
        else:
            st = "too_late"
        out.append((r, end, st))
        maxts = r["ts"] if maxts is None else max(maxts, r["ts"])
    return out


def window_firings(rows, size=5, delay=2, lateness=60, order="seq"):
    """Every firing as (trigger, id, end, seq, ts, temp), following the operator step by step."""
    windows = {}  # (id, end) -> list of rows
    fired = set()
    maxts = None
    out = []

    def coldest(members):
        m = min(members, key=lambda r: (r["temp"], r[order]))
        return m[order], m["ts"], m["temp"]

    for r in rows:
        end = window_end(r["ts"], size)
        wm = None if maxts is None else maxts - delay
        key = (r["id"], end)
        if wm is None or wm < end:
            windows.setdefault(key, []).append(r)
        elif wm < end + lateness:
            windows.setdefault(key, []).append(r)
            out.append((r[order], r["id"], end, *coldest(windows[key])))
            fired.add(key)
        maxts = r["ts"] if maxts is None else max(maxts, r["ts"])
        for k, members in windows.items():
            if k not in fired and k[1] <= maxts - delay:
                out.append((r[order], k[0], k[1], *coldest(members)))
                fired.add(k)
    for k, members in windows.items():
        if k not in fired:
            out.append((None, k[0], k[1], *coldest(members)))
    return out


def rising_alerts(rows, interval_us=10_000_000, clock="clock"):
    """rows sorted by seq with numeric clock (microseconds); returns [(id, fire_clock)]."""
    state = {}
    out = []
    for r in rows:
        last, deadline, fired = state.get(r["id"], (MIN_POSITIVE, None, False))
        c = r[clock]
        if deadline is not None and not fired and deadline <= c:
            out.append((r["id"], deadline))
            fired = True
        t = r["temp"]
        if t > last and deadline is None:
            deadline, fired = c + interval_us, False
        elif t < last:
            deadline, fired = None, False
        state[r["id"]] = (t, deadline, fired)
    for k, (_, deadline, fired) in state.items():
        if deadline is not None and not fired:
            out.append((k, deadline))
    return out


def per_key_scan(rows, key="id"):
    """Group rows by key keeping arrival order."""
    g = defaultdict(list)
    for r in rows:
        g[r[key]].append(r)
    return g


def count_window_avg(rows, size=10, slide=2):
    out = []
    for k, rs in per_key_scan(rows).items():
        buf = deque(maxlen=size)
        for i, r in enumerate(rs, 1):
            buf.append(r["temp"])
            if i % slide == 0:
                out.append((r["seq"], k, sum(buf) / len(buf)))
    return out


def java_split(s: str, delim: str):
    parts = s.split(delim)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts
