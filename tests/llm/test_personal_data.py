"""Personal data against plain regular expressions. All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re
import time

from retailscope.llm.personal_data import find_personal_data, redact

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text: str) -> list[tuple]:
    found = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if right[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_strict_spans_match_plain_patterns(spark):
    rnd = random.Random(8)
    parts = ["a.b@c.de", "x@y", "é🙂", " ", "4539 1488 0343 6467", "4539148803436467", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.08.9.255"]
    parts += ["+1 (132) 555-1352", "+12", "@", "a@b.c_d@e.f", "-", ".", "12", "word", "+49.30.1234567 ", "\n"]
    texts = [None, "", "1" * 20_000, "a@" + "b." * 8000, "+" * 50 + "1 " * 9000]
    texts += ["".join(rnd.choices(parts, k=rnd.randint(1, 12))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, spans string, value string")
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        strict = [(s.kind, s.start, s.end) for s in row.strict]
        assert strict == plain(texts[row.doc_id] or ""), texts[row.doc_id]
        assert set(strict) <= {(s.kind, s.start, s.end) for s in row.spans}


def test_redaction_leaves_other_text_alone(spark):
    rows = [(1, "é write a.b@c.de or +1 (132) 555-1352."), (2, "nothing here"), (3, None), (3, None), (None, "from 1.2.3.4")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = [r.text for r in redact(docs).collect()]
    assert texts == ["é write [EMAIL] or [PHONE].", "nothing here", None, None, "from [IP]"]
    assert redact(docs.limit(0)).collect() == []


def test_loosely_written_data(spark):
    loose = ["ask jane (at) example (dot) org. Then", "or 030 1234567 now", "at (212) 555-0123", "le 01 23 45 67 89"]
    other = ["on 01.02.2024 10 people", "item 7345 2210 9981", "(at) noon. Then"]
    rows = list(enumerate(loose + other))
    clean = ["ask [EMAIL]. Then", "or [PHONE] now", "at [PHONE]", "le [PHONE]", *other]
    strict = [(100 + i, f"from a{i}.b@c.de or +1 (132) 555-1352") for i in range(300)]
    for more in ([], strict):
        docs = spark.createDataFrame(rows + more, "doc_id long, text string")
        found = {r.doc_id: r.text for r in redact(docs).collect()}
        assert [found[i] for i, _ in rows[: len(loose)]] == clean[: len(loose)]
        if not more:
            assert [found[i] for i, _ in rows] == clean


def test_very_many_numbers_take_time_in_proportion(spark):
    def seconds(n: int) -> float:
        text = " , ".join(str(10**9 + 7919 * i) for i in range(n))
        docs = spark.createDataFrame([(1, text + " a.b@c.de")], "doc_id long, text string")
        start = time.perf_counter()
        assert redact(docs).first().text.endswith("[EMAIL]")
        return time.perf_counter() - start

    seconds(10)
    assert seconds(20_000) < 60
