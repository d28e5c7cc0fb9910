"""Credentials in texts: known patterns, and strings whose characters look random.

Everything is built from Spark's own functions.  A pattern's matches and the
gaps between them give its spans.  Random-looking strings are found by the
Shannon entropy of a sliding window, kept up to date by one character leaving
and one entering at each step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import text_of, unused_name

# Known kinds in order: name, pattern, the group whose length counts, its least length.  A value that is too
# short still uses up its text, so that length is checked after matching; the other patterns hold theirs.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)

# Every "assign" match of sufficient length has this part, which is much cheaper to look for.
ASSIGN_HINT = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""

WINDOW = 20
# Every candidate string below has a digit, so a text needs a digit with ten such characters before or after it.
CANDIDATE_HINT = r"(?=[0-9])(?:(?<=[A-Za-z0-9+/_-]{10})|[A-Za-z0-9+/_-]{10})"
# Candidate strings by character class: name, alphabet, pattern, least entropy of some window in bits per character.
# Capital hex digits may follow the name they belong to, as in KEY_9F3A, unless it is a checksum's.
# A candidate may follow "=", as in KEY=value; before "=" stands a name, unless the "=" pads the candidate itself.
CLASSES = (
    ("random_hex", "0123456789abcdef",
     r"(?<![A-Za-z0-9+/])(?=[A-Fa-f]*[0-9])(?:(?<!(?i:sha1|sha256|sha384|sha512|md5)[_-])[0-9A-F]{20,}|(?<![_-])[0-9a-f]{20,})"
     r"(?![A-Za-z0-9+/_=-])", 3.0),
    ("random_base64", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-",
     r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9A-Z+/_-]*[a-z])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])", 3.7),
    # Words joined by hyphens or slashes look random too, so letters of one case count only without such signs.
    ("random_lower", "0123456789abcdefghijklmnopqrstuvwxyz",
     r"(?<![A-Za-z0-9])(?=[a-z]*[0-9])(?=[0-9a-f]*[g-z])[0-9a-z]{20,}={0,6}(?![A-Za-z0-9=])", 3.3),
    ("random_upper", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
     r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[0-9A-Z]{20,}={0,6}(?![A-Za-z0-9=])", 3.2),
)
# Strings that look random but are not secret: plain numbers, runs of the alphabet, placeholders, checksums in links.
ALLOWED = (r"(?i)^[0-9]+$|0123456789|abcdefghij|example|sample|placeholder|dummy|xxxxx|^(?:sha(?:1|256|384|512)|md5)[-_]"
           r"|^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$")
MASK = "[SECRET]"

# Matches of one text whose places are added up together.
MATCHES_AT_ONCE = 256

_FOUND = "array<struct<start:int,end:int,value:string>>"
_SPANS = "array<struct<start:int,kind_order:int,kind:string,end:int>>"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str, group: int, kind: str, order: int, wanted) -> Column:
    """Spans of the matches, left to right, whose ``group`` passes the test ``wanted``."""
    def located(pairs: Column) -> Column:
        # Running ends of "gap, match, gap, match, ..." give each match's start and end.
        return F.aggregate(
            pairs, F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("spans")),
            lambda s, x: _once(s["at"] + F.length(x["gap"]), lambda start: F.when(x["whole"].isNull(), s).otherwise(F.struct(
                (start + F.length(x["whole"])).alias("at"),
                F.concat(s["spans"], F.array(F.struct(
                    start.alias("start"), (start + F.length(x["whole"])).alias("end"), x["value"].alias("value")))).alias("spans")))))

    def joined(pairs: Column) -> Column:
        # Each append copies the list so far, so long lists are made in parts and the parts moved to their places.
        parts = F.transform(F.sequence(F.lit(0), F.size(pairs) - 1, F.lit(MATCHES_AT_ONCE)),
                            lambda i: located(F.slice(pairs, i + 1, F.lit(MATCHES_AT_ONCE))))
        return F.aggregate(
            parts, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_FOUND}>").alias("spans")),
            lambda s, p: F.struct((s["at"] + p["at"]).alias("at"), F.concat(s["spans"], F.array(F.transform(
                p["spans"], lambda x: F.struct((x["start"] + s["at"]).alias("start"), (x["end"] + s["at"]).alias("end"),
                                               x["value"].alias("value"))))).alias("spans")),
            lambda s: F.flatten(s["spans"]))

    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                         F.split(text, pattern, -1).alias("gap"))
    return F.transform(F.filter(_once(pairs, joined), lambda x: wanted(x["value"])), lambda x: F.struct(
        x["start"].alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def pattern_spans(text: Column) -> Column:
    """Spans of the known kinds, by kind and then start."""
    kinds = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        likely = text.rlike(ASSIGN_HINT if kind == "assign" else pattern)
        spans = _matches(text, pattern, group, kind, order, lambda value, n=least: F.length(value) >= n)
        kinds.append(F.when(likely, spans).otherwise(F.array().cast(_SPANS)))
    return F.concat(*kinds)


def peak_entropy(candidate: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``window`` neighbouring characters.

    One count per character of the alphabet is kept, with the sum of
    ``c * log2(c)`` over the counts; a step changes the two counts of the
    characters that enter and leave.  Shorter candidates are one window, and
    the empty text has entropy 0.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def place(i: Column) -> Column:
        return F.when(i < 1, 0).otherwise(F.instr(F.lit(alphabet), F.substring(candidate, i, F.lit(1))))

    def change(state: Column, p: Column, by: int) -> Column:
        now = F.when(p > 0, F.get(state["counts"], p - 1)).otherwise(F.lit(0))
        return _once(now, lambda c: F.when(p < 1, state).otherwise(F.struct(
            F.transform(state["counts"], lambda n, i: F.when(i == p - 1, n + by).otherwise(n)).alias("counts"),
            (state["sum"] - F.get(terms, c) + F.get(terms, c + by)).alias("sum"), state["best"].alias("best"))))

    def step(state: Column, i: Column) -> Column:
        size = F.least(i, F.lit(window)).cast("double")
        full = (i >= window) | (i == F.length(candidate))
        return _once(_once(change(state, place(i - window), -1), lambda s: change(s, place(i), 1)), lambda s: F.struct(
            s["counts"].alias("counts"), s["sum"].alias("sum"), F.when(
                full, F.greatest(s["best"], F.log2(size) - s["sum"] / size)).otherwise(s["best"]).alias("best")))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.when(F.length(candidate) > 0, F.aggregate(
        F.sequence(F.lit(1), F.length(candidate)), start, step, lambda s: s["best"])).otherwise(F.lit(0.0))


def entropy_spans(text: Column) -> Column:
    """Spans of candidate strings with a window of high entropy that the allow-list doesn't name."""
    classes = []
    for order, (kind, alphabet, pattern, least) in enumerate(CLASSES, len(PATTERNS)):
        def random_looking(value: Column, alphabet: str = alphabet, least: float = least) -> Column:
            candidate = F.rtrim(F.lower(value) if alphabet == alphabet.lower() else value, F.lit("="))
            padded = ~value.endswith("=") | (F.length(value) % 4 == 0)
            return padded & ~value.rlike(ALLOWED) & _once(candidate, lambda c: peak_entropy(c, alphabet) >= least)

        classes.append(_matches(text, pattern, 0, kind, order, random_looking))
    return F.when(text.rlike(CANDIDATE_HINT), F.concat(*classes)).otherwise(F.array().cast(_SPANS))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, known, random) for every row: spans as structs of start, kind_order, kind and end.

    Positions are code points, the end exclusive; both lists are sorted by
    start and then by kind.  A random-looking string inside a known span or a
    longer random-looking one is left out.  Null and empty texts have no spans.  Repeated rows come back as
    often as they are given; other columns are ignored.
    """
    spans = docs.select("doc_id", F.array_sort(pattern_spans(text_of())).alias("known"),
                        F.array_sort(entropy_spans(text_of())).alias("random"))
    spans = spans.withColumn("random", F.filter("random", lambda r: ~F.exists(
        "known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))))
    return spans.withColumn("random", F.filter("random", lambda r: ~r["kind"].isin("random_hex", "random_lower", "random_upper") | ~F.exists(
        "random", lambda k: (k["kind"] == "random_base64") & (k["start"] <= r["start"]) & (r["end"] <= k["end"]))))


def masked(text: Column, spans: Column, mask: str = MASK) -> Column:
    """``text`` with every stretch covered by ``spans``, sorted by start, replaced by ``mask``."""
    state = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(F.struct(
            x["end"].alias("at"),
            F.when((x["start"] < s["at"]), s["parts"]).otherwise(F.concat(s["parts"], F.array(
                F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mask)))).alias("parts"))))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(state["parts"], ""), F.substring(
        text, state["at"] + 1, F.length(text)))).otherwise(text)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and every secret in ``text`` masked; ``n_chars``, where present, is counted anew.

    Null texts stay null and texts without secrets stay as they are, with their ``n_chars``.
    """
    spans = unused_name(docs, "secret_spans")
    text = F.col("text")
    known, random = pattern_spans(text_of()), entropy_spans(text_of())
    out = docs.withColumn(spans, F.array_sort(F.concat(known, random)))
    changed = {"text": masked(text, F.col(spans))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size(spans) > 0, F.length(masked(text, F.col(spans)))).otherwise(
            F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return out.withColumns(changed).drop(spans)
