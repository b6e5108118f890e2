"""Straightforward sequential versions of the parsing rules, used only to check the Spark jobs.

Each file's lines are walked in order by plain Python, exactly as the rules read, with no
attempt at speed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

_ms = timedelta(milliseconds=1)
TS_RE = re.compile(r"^\d{2}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}:\d{1,3}$")


def jtrim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def split7(line: str) -> list[str]:
    return line.split(" ", 6)


def parse_header(line: str):
    """The nine fields of a header line, or None when the line is not a header."""
    if not line.startswith("["):
        return None
    p = split7(line)
    if len(p) != 7:
        return None
    rest = p[6]
    if len(p[2]) < 1 or len(p[3]) < 2 or len(p[4]) < 2 or len(p[5]) < 2:
        return None
    colon = rest.find(":")
    if colon < 6 or " - " not in rest:
        return None
    after = rest[colon + 1 :]
    return {
        "ts_text": p[0][1:] + " " + p[1],
        "zone": p[2][:-1],
        "thread": p[3][1:-1],
        "ip": p[4][1:-1],
        "account_id": p[5][1:-1],
        "log_level": jtrim(rest[:5]),
        "class_name": jtrim(rest[6:colon]),
        "class_line": jtrim(after.split(" - ", 1)[0]),
        "message": rest.split(" - ", 1)[1].replace('"', ""),
    }


def kind(line: str) -> str:
    if parse_header(line) is not None:
        return "header"
    return "malformed" if line.startswith("[") else "continuation"


def parse_ts(text: str):
    if not TS_RE.match(text):
        return None
    date, clock = text.split(" ")
    mm, dd, yy = date.split("-")
    hh, mi, ss, frac = clock.split(":")
    try:
        return datetime(
            2000 + int(yy), int(mm), int(dd), int(hh), int(mi), int(ss),
            int(round(float("0." + frac) * 1_000_000)), tzinfo=timezone.utc,
        )
    except ValueError:
        return None


def by_source(rows):
    """{source: [(line_number, line)]} with copies removed, in line order."""
    files = defaultdict(dict)
    for source, number, line in rows:
        files[source][number] = line
    return {s: sorted(d.items()) for s, d in files.items()}


def entries(rows, compat: bool = False):
    """Entries per the assembly rules; with ``compat`` the duplicated copies, each with ``copy``."""
    out = []
    for source, lines in by_source(rows).items():
        pending = None
        copies = 0
        for number, line in lines:
            k = kind(line)
            if k == "header":
                if pending is not None and compat:
                    out.append(dict(pending, copy=copies))
                elif pending is not None:
                    out.append(pending)
                pending = dict(parse_header(line), source=source, line_number=number)
                copies = 0
            elif k == "malformed":
                if pending is not None and compat:
                    out.append(dict(pending, copy=copies))
                    copies += 1
            elif pending is not None:
                pending["message"] = pending["message"] + "\n" + line.replace('"', "")
        if pending is not None:
            out.append(dict(pending, copy=copies) if compat else pending)
    return out


def timed(entry_rows, compat: bool = False):
    """Add ts, next_ts and time_diff_ms to entries."""
    threads = defaultdict(list)
    out = []
    for e in entry_rows:
        e = dict(e, ts=parse_ts(e["ts_text"]), next_ts=None, time_diff_ms=None)
        out.append(e)
        if e["ts"] is not None:
            threads[(e["source"], e["thread"])].append(e)
    for items in threads.values():
        items.sort(key=lambda e: (e["ts"], e["line_number"], e.get("copy", 0) if compat else 0))
        for a, b in zip(items, items[1:]):
            a["next_ts"] = b["ts"]
            a["time_diff_ms"] = (b["ts"] - a["ts"]) // _ms
    return out

