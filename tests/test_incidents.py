"""Hung threads, stalls in context, incidents, rotated logs and misread headers on small logs made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime

from log_tables import lines_of

from logtiming.operators import lines
from logtiming.operators.headers import timed_headers


def header(at: datetime, thread: str, level: str = "INFO ", message: str = "m") -> str:
    return f"[{at:%m-%d-%y %H:%M:%S}:{at.microsecond // 1000:03} UTC] [{thread}] [ip] [a] {level} c.A:1 - {message}"


def test_misread_headers_come_with_their_true_fields(spark):
    head = "[04-01-25 10:00:00:000 UTC] "
    text = "\n".join([
        head + "[my pool] [ip] [a] INFO  com.A:1 - m",
        head + "[t] [ip] [a] INFO com.A:1 - m - \"n\"",
        "﻿" + head + "[t] [] [] INFO  com.A:1 - ",
        head + "[t] [ip] [a] INFO  com.A:1 - read well",
        head + "[t] [ip] [a] INFO  com.A - no line",
    ])
    found = lines.misread_lines(lines_of(spark, {"x.log": text}, copies=True)).orderBy("line_number").collect()
    assert [(r["line_number"], r["kind"], r["thread"], r["class_name"], r["message"]) for r in found] == [
        (1, "header", "my pool", "com.A", "m"),
        (2, "header", "t", "com.A", "m - n"),
        (3, "continuation", "t", "com.A", ""),
    ]
