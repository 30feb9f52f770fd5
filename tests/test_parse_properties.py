"""The log parser against a plain-Python reading of the combined format, on random lines."""

from __future__ import annotations

import random

from footpath.operators import weblog as wl

# Characters the generator draws from; made up to hit the format's edge cases.
ALPHABET = ['a', 'Z', '0', '9', '-', ' ', '"', '[', ']', '\t', '/', ':', '?', '中', 'é', '\\']


def bare(text: str) -> bool:
    return " " not in text and '"' not in text


def token(text: str):
    """Value of a request/referrer/agent token, or None when it is not one."""
    if len(text) >= 2 and text[0] == '"' and text[-1] == '"' and '"' not in text[1:-1]:
        return text[1:-1]
    return text if bare(text) else None


def parse(line: str):
    """Nine fields joined by single spaces, by trying every split; None when none fits."""
    parts = line.split(" ")
    n = len(parts)
    results = []

    def rec(i, fields):
        if len(fields) == 9:
            if i == n:
                results.append(fields)
            return
        k = len(fields)
        for j in range(i + 1, n + 1):
            text = " ".join(parts[i:j])
            if k in (0, 1, 2):
                ok = bare_run(text)
                value = text
            elif k == 3:
                ok = text == "-" or (len(text) >= 2 and text[0] == "[" and text[-1] == "]" and "]" not in text[1:-1])
                value = text
            elif k in (5, 6):
                ok = text == "-" or all(c in "0123456789" for c in text)
                value = text
            else:
                value = token(text)
                ok = value is not None
            if ok:
                rec(j, fields + [value])

    def bare_run(text):
        return " " not in text

    rec(0, [])
    return results[0] if results else None


def random_line(rng: random.Random) -> str:
    def word(max_len=6):
        return "".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, max_len)))

    if rng.random() < 0.5:
        return word(40)
    fields = [
        rng.choice(["10.0.0.1", "", "﻿10.0.0.2", word()]),
        rng.choice(["-", word()]),
        rng.choice(["-", word()]),
        rng.choice(["-", "[01/Mar/2026:00:00:01 +0800]", "[" + word() + "]", word()]),
        rng.choice(['"GET / HTTP/1.1"', '"' + word() + '"', "-", word()]),
        rng.choice(["200", "0200", "-", "", "99999999999", word(3)]),
        rng.choice(["10", "-", "", "3000000000", word(3)]),
        rng.choice(['"-"', '""', "-", '"http://a.example.com/x y"', word()]),
        rng.choice(['"Mozilla/5.0"', '"' + word() + '"', word(), '"a"b"']),
    ]
    line = " ".join(fields)
    if rng.random() < 0.2:
        line += rng.choice([" ", "\t", " extra", "\n"])
    return line


def test_parser_matches_plain_python(spark):
    rng = random.Random(7)
    lines = [random_line(rng) for _ in range(3000)]
    df = spark.createDataFrame(
        [(i, "r.log", line) for i, line in enumerate(lines)], "line_id bigint, log_file string, line string"
    )
    got = {r.line_id: r for r in wl.parse_access_log(df).collect()}
    expected_count = 0
    for i, line in enumerate(lines):
        fields = parse(line)
        if fields is None:
            assert i not in got, line
            continue
        expected_count += 1
        row = got[i]
        ip, ident, user, time_local, request, status, size, referrer, agent = fields
        assert (row.ip, row.ident, row.remote_user, row.time_local) == (ip, ident, user, time_local), line
        assert (row.request, row.referrer, row.user_agent) == (request, referrer, agent), line
        want_status = int(status) if status not in ("-", "") and int(status) <= 2**31 - 1 else None
        want_bytes = int(size) if size not in ("-", "") and int(size) <= 2**63 - 1 else None
        assert (row.status, row.bytes) == (want_status, want_bytes), line
    assert expected_count == len(got)
    assert expected_count > 300


def test_lines_with_the_packing_separator_still_parse(spark):
    # made-up line with a NUL inside the agent, which the packed path cannot carry
    line = '10.0.0.1 - - [01/Mar/2026:00:00:01 +0800] "GET / HTTP/1.1" 200 5 "-" "bad\x00agent"'
    df = spark.createDataFrame([(1, "r.log", line)], "line_id bigint, log_file string, line string")
    row = wl.parse_access_log(df).collect()[0]
    assert row.user_agent == "bad\x00agent" and row.status == 200 and row.request == "GET / HTTP/1.1"
