"""Referrer hosts against a plain-Python reading of the rule, on random referrers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from footpath.functions import weblog as wf

# Pieces the generator joins; made-up hosts and addresses for the test.
SCHEMES = ["http://", "https://", "HTTP://", "ftp://", "Ftp://", "android-app://", "mailto:", "file:///", "//", ""]
USERS = ["", "u@", "u:p@", "a@b@", "@"]
HOSTS = ["a.example.com", "B.Example.COM", "[2001:db8::1]", "10.0.0.1", "中文.example", "my_host", "", "x y", "a|b"]
PORTS = ["", ":8080", ":", ":abc"]
TAILS = ["", "/", "/p?q=1", "?x", "#f", "/a b|c", "x"]


def host_rule(ref: str) -> str:
    """The rule as stated: '' for - or empty; a URL's host; otherwise the text itself."""
    if ref in ("-", ""):
        return ""
    return url_host_or_text(ref)


def url_host_or_text(ref: str) -> str:
    """A URL's host, or the text itself (the legacy trim applies only this part)."""
    lower = ref.lower()
    for scheme in ("http://", "https://", "ftp://"):
        if lower.startswith(scheme):
            rest = ref[len(scheme):]
            break
    else:
        return ref
    # optional user info: up to an @ before any of / ? #
    at = rest.find("@")
    cut = min([i for i in (rest.find("/"), rest.find("?"), rest.find("#")) if i >= 0], default=len(rest))
    if 0 <= at < cut:
        rest = rest[at + 1:]
    if rest.startswith("["):
        end = rest.find("]")
        if end < 0:
            host, after = None, ""
        else:
            host, after = rest[: end + 1], rest[end + 1:]
    else:
        stop = len(rest)
        for ch in "/?#:":
            i = rest.find(ch)
            if 0 <= i < stop:
                stop = i
        host, after = rest[:stop], rest[stop:]
    if host is None:
        return ref
    if after.startswith(":"):
        digits = 1
        while digits < len(after) and after[digits].isdigit() and after[digits] in "0123456789":
            digits += 1
        after = after[digits:]
    if after == "" or after[0] in "/?#":
        return host
    return ref


def test_referrer_host_matches_plain_python(spark):
    rng = random.Random(5)
    refs = ["-", "", "--", "x", "-x", "h"]
    for _ in range(3000):
        refs.append(rng.choice(SCHEMES) + rng.choice(USERS) + rng.choice(HOSTS) + rng.choice(PORTS) + rng.choice(TAILS))
    df = spark.createDataFrame([(i, r) for i, r in enumerate(refs)], "i int, referrer string")
    got = {
        r.i: (r.host, r.legacy)
        for r in df.select(
            "i",
            wf.referrer_host(F.col("referrer")).alias("host"),
            wf.referrer_host(F.col("referrer"), legacy_trim=True).alias("legacy"),
        ).collect()
    }
    for i, ref in enumerate(refs):
        legacy_text = ref if ref in ("-", "") else ref[:-1]
        legacy = url_host_or_text(legacy_text) if ref not in ("-", "") else ""
        assert got[i] == (host_rule(ref), legacy), ref
