from __future__ import annotations

import hashlib
import random
import re

from logtiming.llm import personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for at, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + at % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def expected(text):
    found = []
    for place, (kind, rule) in enumerate(RULES.items()):
        for match in re.finditer(rule, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((match.start(), place, match.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_base_spans_match_the_plain_rules(spark):
    rng = random.Random(2)
    # Made-up personal data: reserved example domains and numbers.
    pieces = ["ann@example.com", "x@y", "@", "a@b.c@d.e.f", "+1 (366) 555-9807", "+", "1.2.3.4", "0001.255.256.3", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "4111111111111111", "é", "😀", " ", "  ", "-", ".", "12", "_", "a.b", "\n", "(", "+49 30 1234567890123"]
    texts = [None, "", "1" * 30000, "a" * 60000, "1 " * 20000, "a@b" + ".c" * 20000, "+1" + "-" * 20000, " at " * 50]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(9, texts[9], 1)], "doc_id long, text string, spans int")
    for row in personal_data.find_personal_data(docs).collect():
        spans = expected(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), texts[row.doc_id]
        assert set(spans) <= set(row.spans.split(","))
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in spans) for k in RULES]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_disguised_forms_are_added_and_prose_is_left(spark):
    # Made-up personal data for the test.
    known = [(i, f"Mail u{i}.x@mail{i % 7}.example.com or call +1 ({200 + i}) 555-01{i % 90 + 10} now.") for i in range(300)]
    new = [(1000, "write to bob.lee at mail dot example dot com today"), (1001, "call 366 555-0198 now"), (1002, "call (366) 555-0198 now"), (1003, "bob.lee (at) mail.example.com")]
    clean = [(2000, "We met at noon. It was cold at the lake."), (2001, "On 2024-05-17 we sold 12 345 678 units."), (2002, "Version 2.0. 10 at 5")]
    docs = spark.createDataFrame(known + new + clean, "doc_id long, text string")
    model = personal_data.fit_spans(docs)
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs, model).collect()}
    assert all(spans[i] for i, _ in new), {i: spans[i] for i, _ in new}
    assert not any(spans[i] for i, _ in clean), {i: spans[i] for i, _ in clean}
    texts = {r.doc_id: r.text for r in personal_data.redact(docs, model).collect()}
    assert texts[0] == "Mail <email> or call <phone> now." and texts[2000] == clean[0][1]


def test_items_side_by_side_are_all_found(spark):
    # Made-up personal data for the test.
    card, other, phone, ip = "7536784127813050", "4845168114407329", "+1 (826) 555-4081", "190.137.223.204"
    known = [(i, f"Call +1 ({200 + i}) 555-01{i % 90 + 10} now, from 10.{i % 250}.17.{i % 99 + 100}.") for i in range(100)]
    rows = [[card, other], [phone, ip], [phone, card], [ip, card, other], ["(826) 555-4081", ip], ["4111 1111 1111 1111", "5555 5555 5555 4444"]]
    docs = spark.createDataFrame(known + [(1000 + i, f"See {' '.join(row)} here") for i, row in enumerate(rows)] + [(1006, f"See 999.{ip} here")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal_data.redact(docs).where("doc_id >= 1000").collect()}
    kinds = ["<card> <card>", "<phone> <ip>", "<phone> <card>", "<ip> <card> <card>", "<phone> <ip>", "<card> <card>", "999.<ip>"]
    assert [texts[1000 + i] for i in range(7)] == [f"See {kind} here" for kind in kinds]
