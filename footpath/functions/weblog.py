"""Column expressions for web access logs in the Apache combined format.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and Catalyst can prune the fields a query does not use.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One combined-format line: nine fields joined by single spaces.  Groups:
# 1 ip, 2 ident, 3 remote_user, 4 time_local, 5 request, 6 status, 7 bytes,
# 8 referrer, 9 user_agent.  A quoted token is double-quoted text with no
# inner quote; a bare token has neither spaces nor quotes.  \A and \z anchor
# the whole line (rlike searches, and $ would accept a trailing newline).
_TOKEN = r'("[^"]*"|[^ "]*)'
COMBINED_LOG_PATTERN = (
    r"\A([^ ]*) ([^ ]*) ([^ ]*) (-|\[[^\]]*\]) "
    + _TOKEN
    + r" (-|[0-9]*) (-|[0-9]*) "
    + _TOKEN
    + " "
    + _TOKEN
    + r"\z"
)

LOG_FIELDS = (
    "ip",
    "ident",
    "remote_user",
    "time_local",
    "request",
    "status",
    "bytes",
    "referrer",
    "user_agent",
)

# Ad-marker substrings whose requests are not page views, matched case-sensitively.
AD_MARKERS = ("ctp080113", "popwin_js")

# Words by which a user agent names itself a robot, matched ignoring ASCII case.
ROBOT_WORDS = ("bot", "spider", "crawl", "slurp")

# Referrer URL with scheme http, https or ftp: optional user info, the host
# (group 1; a bracketed IPv6 literal keeps its brackets), an optional port,
# then a path, query or fragment delimiter or the end of the text.
REFERRER_URL_PATTERN = (
    r"(?i)\A(?:https?|ftp)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[0-9]*)?(?:[/?#]|\z)"
)
# The same URL rule extended to swallow the rest of the text, so that one
# regexp_replace by group 1 yields the host of a URL and leaves other text whole.
_REFERRER_URL_REST = (
    r"(?is)\A(?:https?|ftp)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[0-9]*)?(?:[/?#].*|\z)"
)

_LOG_TIME_PATTERN = (
    r"\A\[([0-9]{2})/([A-Z][a-z]{2})/([0-9]{4}):([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{4}\]\z"
)


def log_line_matches(line: Column) -> Column:
    """True when the whole line fits the combined format; false (never null) otherwise."""
    return F.coalesce(line.rlike(COMBINED_LOG_PATTERN), F.lit(False))


def log_field(line: Column, name: str) -> Column:
    """Raw text of one combined-format field, enclosing quotes included."""
    return F.regexp_extract(line, COMBINED_LOG_PATTERN, LOG_FIELDS.index(name) + 1)


# Joins the packed fields; a line holding this character takes the per-field path.
_PACK_SEPARATOR = "\u0000"


def log_fields_packed(line: Column, names: tuple[str, ...]) -> Column:
    """The raw text of several fields of a matching line in one regular-expression pass.

    The whole line is replaced by its groups joined by NUL and then split,
    so a line costs one match however many fields are read.  Null for a line
    that contains NUL itself; ``log_field`` serves those lines.
    """
    template = _PACK_SEPARATOR.join(f"${LOG_FIELDS.index(n) + 1}" for n in names)
    packed = F.regexp_replace(line, COMBINED_LOG_PATTERN, template)
    return F.when(~line.contains(_PACK_SEPARATOR), F.split(packed, _PACK_SEPARATOR))


def has_pack_separator(line: Column) -> Column:
    return line.contains(_PACK_SEPARATOR)


def unquote(token: Column) -> Column:
    """Drop the enclosing double quotes of a quoted token; bare tokens pass unchanged."""
    return F.when(
        token.startswith('"'), token.substr(F.lit(2), F.length(token) - F.lit(2))
    ).otherwise(token)


def has_ad_marker(request: Column, markers: tuple[str, ...] = AD_MARKERS) -> Column:
    """True when the request contains any ad marker (case-sensitive substring)."""
    cond = F.lit(False)
    for marker in markers:
        cond = cond | request.contains(marker)
    return cond


def status_is_view(status: Column, ok: int = 200) -> Column:
    """Status 200, or a status that could not be read as a number, counts as a view."""
    return status.isNull() | (status == F.lit(ok))


def is_robot_agent(user_agent: Column, words: tuple[str, ...] = ROBOT_WORDS) -> Column:
    """True when the agent contains a robot word, ignoring ASCII case only.

    One regular-expression search; Java's ``(?i)`` without the Unicode-case
    flag folds ASCII letters only, which is the rule wanted here.
    """
    pattern = "(?i)" + "|".join(re.escape(w) for w in words)
    return user_agent.rlike(pattern)


def referrer_host(referrer: Column, legacy_trim: bool = False) -> Column:
    """Host of a referrer URL, its whole text when it is not a URL, '' for - or empty.

    With ``legacy_trim`` every referrer other than - or empty first loses its
    final character, reproducing an off-by-one quote trim of older reports.
    """
    empty = referrer.isNull() | (referrer == "") | (referrer == "-")
    text = referrer
    if legacy_trim:
        text = F.when(empty, F.lit("")).otherwise(
            referrer.substr(F.lit(1), F.length(referrer) - F.lit(1))
        )
    host = F.regexp_replace(text, _REFERRER_URL_REST, "$1")
    return F.when(empty, F.lit("")).otherwise(host)


def request_page(request: Column) -> Column:
    """The second of a request's space-separated parts, up to its first ``?``; null without a space."""
    return F.when(request.contains(" "), F.substring_index(F.split_part(request, F.lit(" "), F.lit(2)), "?", 1))


def log_time(day: Column, time_local: Column) -> Column:
    """The TIMESTAMP_NTZ written in ``time_local``, whose ``log_day`` is ``day``."""
    hour, minute, second = (F.substring(time_local, at, 2).cast("int") for at in (14, 17, 20))
    return F.timestamp_add("SECOND", hour * 3600 + minute * 60 + second, day.cast("timestamp_ntz"))


def log_day(time_local: Column) -> Column:
    """Calendar date written in ``[dd/Mon/yyyy:HH:mm:ss +hhmm]``, offset not applied.

    Null for ``-`` or text that is not a real date and time of that form.
    The date is rearranged by one ``regexp_replace`` and read with a strict
    English month pattern; the match test keeps only well-formed text.
    """
    rearranged = F.regexp_replace(time_local, _LOG_TIME_PATTERN, "$3-$2-$1")
    return F.when(time_local.rlike(_LOG_TIME_PATTERN), F.try_to_date(rearranged, "yyyy-MMM-dd"))
