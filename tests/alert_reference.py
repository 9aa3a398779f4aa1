"""Plain sequential Python statement of the alert-log rules, used as a test oracle.

It walks each log line by line, the way a person reads it, and shares no code
with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")
LEGACY = re.compile(r"^([^\W\d_]{3}) ([^\W\d_]{3})  ?([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([0-9]{4})")
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def load(root):
    return pq.read_table(f"{root}/alert_lines.parquet").to_pylist()


def line_order(rows):
    best = {}
    for r in rows:
        k = (r["log_path"], r["line_no"])
        cand = (r["shipped_at"], r["line"], r["host"])
        if k not in best or cand < best[k]:
            best[k] = cand
    return best


def parse_time(stamp):
    if ISO.match(stamp):
        try:
            return dt.datetime.strptime(stamp[:19], "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
    m = LEGACY.match(stamp)
    if m.group(2).upper() not in MONTHS:
        return None
    try:
        return dt.datetime(int(m.group(7)), MONTHS.index(m.group(2).upper()) + 1, int(m.group(3)),
                           int(m.group(4)), int(m.group(5)), int(m.group(6)))
    except ValueError:
        return None


def stamp_blocks(order):
    """All stamp blocks: list of dicts, plus line -> (log, block_no) membership."""
    logs = defaultdict(list)
    for (path, no), (_, line, _) in order.items():
        logs[path].append((no, line))
    blocks, member = [], {}
    for path, lines in logs.items():
        lines.sort()
        cur = None
        n = 0
        for no, line in lines:
            text = line.strip()
            if not text:
                continue
            if ISO.match(text) or LEGACY.match(text):
                n += 1
                cur = {"log_path": path, "block_no": n, "stamp_line_no": no, "stamp": text,
                       "block_time": parse_time(text), "body": []}
                blocks.append(cur)
                member[(path, no)] = (path, n)
            elif cur is not None:
                cur["body"].append(text)
                member[(path, no)] = (path, n)
    for b in blocks:
        b["message"] = "\n".join(b["body"])
    return blocks, member


def is_notable(msg):
    up = msg.upper()
    if not any(k in up for k in ("ORA-", "WARNING", "FATAL NI")):
        return False
    return not any(m in msg for m in ("ORA-0", "completed successfully", "LICENSE_SESSIONS_WARNING"))


def codes(msg):
    out = []
    for n in re.findall(r"ORA-([0-9]+)", msg.upper()):
        c = "ORA-" + str(int(n))
        if c not in out:
            out.append(c)
    return out


def digest(blocks, start, end):
    lo = dt.datetime.fromisoformat(start)
    hi = dt.datetime.fromisoformat(end) + dt.timedelta(days=1)
    groups = defaultdict(list)
    for b in blocks:
        if b["body"] and b["block_time"] and lo <= b["block_time"] < hi and is_notable(b["message"]):
            groups[(b["log_path"], b["message"])].append((b["block_no"], b["stamp"]))
    return {k: (len(v), " | ".join(s for _, s in sorted(v))) for k, v in groups.items()}


def notable(blocks):
    return [b for b in blocks if b["body"] and is_notable(b["message"])]


def ora_daily(blocks):
    out = defaultdict(lambda: [0, set()])
    for b in notable(blocks):
        if b["block_time"] is None:
            continue
        db = re.search(r"/rdbms/([^/]+)", b["log_path"]).group(1).lower()
        for c in codes(b["message"]) or [None]:
            e = out[(db, b["block_time"].date(), c)]
            e[0] += 1
            e[1].add(b["log_path"])
    return {k: (v[0], len(v[1])) for k, v in out.items()}


def incidents(blocks, gap=dt.timedelta(minutes=10)):
    per = defaultdict(list)
    for b in notable(blocks):
        if b["block_time"] is not None:
            per[b["log_path"]].append(b)
    out = {}
    for path, bs in per.items():
        bs.sort(key=lambda b: (b["block_time"], b["block_no"]))
        no, prev, cur = 0, None, None
        for b in bs:
            if prev is None or b["block_time"] - prev > gap:
                no += 1
                cur = out[(path, no)] = {"start": b["block_time"], "end": b["block_time"],
                                         "blocks": 0, "codes": set(), "first": b["message"]}
            cur["end"] = max(cur["end"], b["block_time"])
            cur["blocks"] += 1
            cur["codes"].update(codes(b["message"]))
            prev = b["block_time"]
    return {k: (v["start"], v["end"], v["blocks"], tuple(sorted(v["codes"])), v["first"])
            for k, v in out.items()}


def shipping_lag(rows, blocks, member):
    times = {(b["log_path"], b["block_no"]): b["block_time"] for b in blocks}
    per_host = defaultdict(lambda: {"rows": 0, "first": {}})
    for r in rows:
        h = per_host[r["host"]]
        h["rows"] += 1
        k = (r["log_path"], r["line_no"])
        if k not in h["first"] or r["shipped_at"] < h["first"][k]:
            h["first"][k] = r["shipped_at"]
    out = {}
    for host, h in per_host.items():
        delays, late = [], 0
        for k, first in h["first"].items():
            blk = member.get(k)
            bt = times.get(blk) if blk else None
            if bt is not None:
                exact = (first - bt).total_seconds()
                late += exact > 3600
                delays.append(math.floor(exact))
        delays.sort()
        p99 = delays[math.ceil(0.99 * len(delays)) - 1] if delays else None
        out[host] = (h["rows"], len(h["first"]), h["rows"] - len(h["first"]),
                     late, max(delays) if delays else None, p99)
    return out
