"""Small log files used by the tests, with the values expected from the parsing rules.

All of these log lines are made up for the tests, malformed and truncated lines included.
"""

INTERLEAVED = "\n".join(
    [
        "starting up, no header yet",
        "[04-01-25 10:00:00:000 IST] [main] [10.0.0.1] [acct-1] INFO  com.example.App:10 - Start",
        '[04-01-25 10:00:00:250 IST] [worker-1] [10.0.0.2] [acct-2] DEBUG com.example.Job:21 - Polling "queue"',
        "[04-01-25 10:00:01:000 IST] [main] [10.0.0.1] [acct-1] ERROR com.example.Db:77 - Query failed - retry: 1",
        'java.sql.SQLException: "timeout"',
        "    at com.example.Db.run(Db.java:77)",
        "[04-01-25 10:00:03:750 IST] [worker-1] [10.0.0.2] [acct-2] DEBUG com.example.Job:21 - Polling queue",
        "[04-01-25 10:00:02:000 IST] [worker-2] [] [] WARN  com.example.Job:30 - Idle",
        "[04-01-25 10:00:04:000 IST] [main] [10.0.0.1] [acct-1] INFO  com.example.App:99 - Done",
    ]
)

MALFORMED_INSIDE = "\n".join(
    [
        "[04-01-25 10:00:00:000 UTC] [t1] [ip] [a] INFO  c.A:1 - first",
        "tail one",
        "[broken",
        "tail two",
        "[04-01-25 10:00:00:400 UTC] [t1] [ip] [a] INFO  c.A:2 - second",
    ]
)

OUT_OF_ORDER = "\n".join(
    [
        "[04-01-25 10:00:02:000 UTC] [t1] [ip] [a] INFO  c.A:1 - late",
        "[04-01-25 10:00:00:000 PST] [t1] [ip] [a] INFO  c.A:2 - early",
        "[04-01-25 10:00:00:000 UTC] [t1] [ip] [a] INFO  c.A:3 - tie",
        "[xx-01-25 10:00:01:000 UTC] [t1] [ip] [a] INFO  c.A:4 - bad date",
    ]
)

TIES = "\n".join(
    [
        "[04-01-25 10:00:00:000 UTC] [b] [ip] [a] INFO  c.A:1 - y",
        "[04-01-25 10:00:00:000 UTC] [a] [ip] [a] INFO  c.A:1 - x",
        "[04-01-25 10:00:01:000 UTC] [b] [ip] [a] INFO  c.A:2 - y",
        "[04-01-25 10:00:01:000 UTC] [a] [ip] [a] INFO  c.A:2 - x",
    ]
)

HEADER_PREFIX = "[04-01-25 10:00:00:000 UTC] "

# (rest of the line after HEADER_PREFIX, expected fields or None when the line is malformed)
HEADER_CASES = [
    ("[t] [ip] [a] INFO com.A:1 - m", {"log_level": "INFO", "class_name": "om.A"}),
    ("[t] [ip] [a] WARNING com.A:1 - m", {"log_level": "WARNI", "class_name": "G com.A"}),
    ("[t] [ip] [a] INFO  com.A - key: v", {"class_name": "com.A - key", "class_line": "v", "message": "key: v"}),
    ("(t) <ip> {a} INFO  com.A:x - m", {"thread": "t", "ip": "ip", "account_id": "a", "class_line": "x"}),
    ("[t] [ip] [a] INFO  com.A:1 - ", {"message": ""}),
    (
        "[my pool] [ip] [a] INFO  com.A:1 - m",
        {"thread": "m", "ip": "ool", "account_id": "ip", "log_level": "[a] I", "class_name": "FO  com.A"},
    ),
    ("[t] [ip] [a] INFO  com.A - m", None),
    ("[t] [ip] [a] INFO  com.A:1 m", None),
    ("[t] - [a] INFO  com.A:1 - m", None),
    ("[t] [ip] [a] INFO:1 - m", None),
]
