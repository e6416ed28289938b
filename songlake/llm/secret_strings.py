"""Find secrets in texts: known forms by pattern, unknown ones by entropy.

Known forms are assignments to a telling name, access keys and long
hexadecimal strings. For the rest, every long unbroken string is a candidate:
a window slides over it while the counts of its characters are kept up to
date, and the stretch where the window's Shannon entropy exceeds the limit of
the string's character class (hexadecimal, letters of one case with digits, or
any) is reported, unless an allow-list pattern explains the string or a known form
already covers it.

All of it is one projection of built-in functions: no shuffle, and nothing
for texts without candidates. Null and empty texts have no secrets; extra
columns of the input are ignored.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind; pattern with the secret as group 1; its least length; what a text with such a match holds.
KNOWN = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18, r"AKIA[A-Z0-9]{14}"),
    ("hex", r"([0-9a-f]+)", 16, r"[0-9a-f]{16}"),
)
CANDIDATE = r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,})"
HAS_CANDIDATE = r"[0-9][A-Za-z0-9+/_-]{10}|[A-Za-z0-9+/_-]{10}[0-9]"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
WINDOW = 20
#: Character classes, the first that fits a string counts, and the bits per character above which its windows look
#: random. Few of 20 random characters reach the full bits of their alphabet: hexadecimal ones mostly have 3.1 to 3.7.
LIMITS = (
    (r"(?i)^[0-9a-f-]+$", 3.0),  # hexadecimal
    (r"^([A-Z0-9]+|[a-z0-9]+)$", 3.5),  # base32 and other letters of one case with digits
    (r"", 3.8),
)
#: Long strings that are no secrets.
ALLOWED = (
    r"^[^0-9]*$",  # words, paths and identifiers without a digit
    r"^[A-Za-z][a-z]*[0-9]{1,4}$",  # a word and a number
    r"^[0-9_-]*$",  # numbers, dates and phone numbers
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"(?i)example|sample|dummy|placeholder|xxxx|0000|1234567",  # documentation
    r"^(?!.*/(?![A-Za-z_-]*[0-9]{0,4}(/|$)))[A-Za-z_-]*[0-9]{0,4}/",  # paths with short numbers
)

#: The counts of the window's characters are a text with one letter a count: this one for 0.
NONE = "A"

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def match_spans(text: Column, rank: int, kind: str, pattern: str, least: int, gate: str) -> Column:
    """Leftmost non-overlapping matches whose group 1 has ``least`` characters or more.

    An array of spans in code points, ``end`` exclusive. The lengths of the
    matches and of the gaps between them, which ``split`` gives, add up to
    their positions. Only texts that match ``gate`` are searched in full.
    """
    none = F.array().cast(SPANS)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    gaps = F.split(text, pattern, -1)

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["whole"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), match["value"].alias("value")
        )
        spans = F.when(F.length(match["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    matches = F.zip_with(
        F.zip_with(whole, value, lambda w, v: F.struct(w.alias("whole"), v.alias("value"))),
        F.slice(gaps, F.lit(1), F.size(whole)),
        lambda m, g: F.struct(m["whole"].alias("whole"), m["value"].alias("value"), g.alias("gap")),
    )
    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(gate), found).otherwise(none)


def _growth() -> Column:
    """By how much n * log2(n) grows from n to n + 1, for n from 0."""
    weights = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]
    return F.array(*[F.lit(after - before) for before, after in itertools.pairwise(weights)])


def random_stretch(value: Column) -> Column:
    """(start, end) within ``value`` of the windows that look random; null if none does.

    The state holds the window's character counts and the sum of n * log2(n)
    over them; a step changes only the count of the character that enters and
    that of the one that leaves. Entropy is log2(WINDOW) - sum / WINDOW. The
    string is taken apart once, into the places of its characters in the alphabet, so time grows with its length.
    """
    limit = F.coalesce(*[F.when(value.rlike(pattern), F.lit(bits)) for pattern, bits in LIMITS])
    most = WINDOW * (F.log2(F.lit(float(WINDOW))) - limit)
    place = F.array(*[F.lit(ALPHABET.find(chr(code)) + 1) for code in range(1, 128)])
    places = F.transform(F.slice(F.split(value, ""), F.lit(1), F.length(value)), lambda c: F.element_at(place, F.ascii(c)))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), places), F.lit(1), F.length(value))
    steps = F.zip_with(places, leaving, lambda e, v: F.struct(e.alias("enters"), v.alias("leaves")))

    def count(counts: Column, place: Column) -> Column:
        return F.ascii(F.substring(counts, place, F.lit(1))) - ord(NONE)

    def stretch(s: Column) -> tuple[Column, Column]:
        """Start and end, the window that ends at ``at`` included."""
        hot = (s["at"] >= WINDOW) & (s["total"] < s["most"])
        return F.when(hot, F.coalesce(s["start"], s["at"] - WINDOW)).otherwise(s["start"]), F.when(hot, s["at"]).otherwise(s["end"])

    def step(s: Column, symbol: Column) -> Column:
        enters, leaves, counts = symbol["enters"], symbol["leaves"], s["counts"]
        more, less = count(counts, enters), count(counts, leaves)
        left = F.when(leaves > 0, F.overlay(counts, F.char(less + (ord(NONE) - 1)), leaves, F.lit(1))).otherwise(counts)
        change = F.element_at(_growth(), more + 1) - F.when(leaves > 0, F.element_at(_growth(), less)).otherwise(0.0)
        start, end = stretch(s)
        return F.struct(
            F.when(enters == leaves, counts).otherwise(F.overlay(left, F.char(more + (ord(NONE) + 1)), enters, F.lit(1))).alias("counts"),
            (s["total"] + F.when(enters == leaves, 0.0).otherwise(change)).alias("total"),
            s["most"].alias("most"),
            (s["at"] + 1).alias("at"),
            start.alias("start"),
            end.alias("end"),
        )

    empty = F.struct(
        F.lit(NONE * len(ALPHABET)).alias("counts"),
        F.lit(0.0).alias("total"),
        most.alias("most"),
        F.lit(0).alias("at"),
        F.lit(None).cast("int").alias("start"),
        F.lit(None).cast("int").alias("end"),
    )
    return F.aggregate(steps, empty, step, lambda s: F.struct(*[c.alias(name) for c, name in zip(stretch(s), ("start", "end"), strict=True)]))


def entropy_spans(candidates: Column, known: Column, allowed: Sequence[str]) -> Column:
    """The random stretches of the candidates that no allow-list pattern and no known span covers."""
    def suspicious(c: Column) -> Column:
        explained = F.exists(known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
        for pattern in allowed:
            explained = explained | c["value"].rlike(pattern)
        return ~explained

    def span(s: Column) -> Column:
        c, found = s["candidate"], s["found"]
        return F.struct(
            (c["start"] + found["start"]).alias("start"),
            F.lit(len(KNOWN)).alias("rank"),
            (c["start"] + found["end"]).alias("end"),
            F.lit("entropy").alias("kind"),
            c["value"].alias("value"),
        )

    searched = F.transform(F.filter(candidates, suspicious), lambda c: F.struct(c.alias("candidate"), random_stretch(c["value"]).alias("found")))
    return F.transform(F.filter(searched, lambda s: s["found"]["end"].isNotNull()), span)


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """doc_id with its secrets: ``known`` and ``random``, arrays of (start, rank, end, kind, value)."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    known = F.concat(*[match_spans(text, i, *form) for i, form in enumerate(KNOWN)])
    candidates = match_spans(text, len(KNOWN), "entropy", CANDIDATE, WINDOW, HAS_CANDIDATE)
    found = texts.select("doc_id", F.sort_array(known).alias("known"), candidates.alias("candidates"))
    return found.select("doc_id", "known", entropy_spans(F.col("candidates"), F.col("known"), allowed).alias("random"))
