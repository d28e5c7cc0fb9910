"""Text cleaning for post bodies, as built-in column expressions.

The cleaning rule removes links, then mentions, then every character that is
not a word character, white space or one of ``. , ? !``; it then lower-cases
and strips white space from both ends.  Word characters are Unicode letters,
numbers and the underscore; white space is Python's ``str.isspace`` set.  The
character classes are spelled out because Java's ``\\w`` and ``\\s`` are ASCII
only.  Everything runs in the JVM, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.keys import WHITE_SPACE

# Character classes shared by the patterns below (Java regex syntax).
WORD_CHARS = r"\p{L}\p{N}_"
SPACE_CHARS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"

LINK_PATTERN = rf"http[^{SPACE_CHARS}]+"
MENTION_PATTERN = rf"@[{WORD_CHARS}]+"
SPECIAL_PATTERN = rf"[^{WORD_CHARS}{SPACE_CHARS}.,?!]"
TOKEN_PATTERN = rf"[{WORD_CHARS}]+"

# Text given to an encoder when a post has no text to embed.
EMPTY_TEXT = "empty_text"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """The cleaned form of a post body; null or empty text gives ''."""
    t = F.coalesce(_col(text), F.lit(""))
    t = F.regexp_replace(t, LINK_PATTERN, "")
    t = F.regexp_replace(t, MENTION_PATTERN, "")
    t = F.regexp_replace(t, SPECIAL_PATTERN, "")
    return F.btrim(F.lower(t), F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    t = _col(text)
    return F.coalesce(F.btrim(t, F.lit(WHITE_SPACE)) == F.lit(""), F.lit(True))


def text_or_placeholder(text: Column | str, placeholder: str = EMPTY_TEXT) -> Column:
    """The text unchanged, or ``placeholder`` when it is missing or blank."""
    return F.when(is_blank(text), F.lit(placeholder)).otherwise(_col(text))


def is_usable(cleaned: Column | str, min_chars: int = 11) -> Column:
    """Cleaned text has at least ``min_chars`` code points."""
    return F.length(_col(cleaned)) >= F.lit(min_chars)
