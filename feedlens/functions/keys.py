"""Column expressions for post ids, references and event times.

Posts are identified by a hash string whose case and padding vary between
exports, and replies and reactions point at posts through references of the
form ``hash`` or ``prefix:hash``.  These helpers turn both into one join key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs), in code point order:
# U+0020, U+00A0, U+1680, U+2000 to U+200A, U+202F, U+205F, U+3000.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# White space as Python's str.isspace() defines it: tab to carriage return,
# U+001C to U+001F, U+0085, the space separators, and the line and paragraph
# separators U+2028 and U+2029.
WHITE_SPACE = "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f\u0085" + SPACE_SEPARATORS + "\u2028\u2029"

# Start of the feed's clock: post and reaction times are seconds after it.
FEED_EPOCH = _dt.datetime(2021, 1, 1, 0, 0, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: Column | str) -> Column:
    """Trim space separators from both ends and lower-case; never split."""
    c = _col(c)
    # ASCII has one space separator only, the blank, and trimming just that is much faster.
    ascii_only = F.octet_length(c) == F.length(c)
    return F.lower(F.when(ascii_only, F.trim(c)).otherwise(F.btrim(c, F.lit(SPACE_SEPARATORS))))


def ref_hash(c: Column | str) -> Column:
    """Everything after the first colon, or the whole value when there is none."""
    c = _col(c)
    return F.substr(c, F.instr(c, ":") + 1)


def ref_key(c: Column | str) -> Column:
    """Join key of a reference (``hash`` or ``prefix:hash``): ref_hash, then normalize_key."""
    return normalize_key(ref_hash(c))


def is_reply(parent_ref: Column | str) -> Column:
    """A post is a reply when its parent reference is neither null nor empty (before trimming)."""
    p = _col(parent_ref)
    return F.coalesce(p != F.lit(""), F.lit(False))


def has_text(text: Column | str) -> Column:
    """Text is neither null nor empty; white space alone counts as text."""
    t = _col(text)
    return F.coalesce(F.length(t) > 0, F.lit(False))


def event_time(seconds: Column | str, epoch: _dt.datetime = FEED_EPOCH) -> Column:
    """Seconds after the feed epoch as a timestamp without time zone.

    ``timestamp_add`` on a zone-less literal does not depend on the session
    time zone and accepts offsets beyond 32 bits; null stays null.
    """
    return F.timestamp_add("SECOND", _col(seconds).cast("long"), F.lit(epoch).cast("timestamp_ntz"))
