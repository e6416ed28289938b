"""Judge documents by a cascade of quality rules, the most useful rule first.

Every rule is an expression over the text, its words and its lines that is
true for a bad document. A document fails at the first rule that is true, so
the order decides how much work a bad document causes, not which documents
fail. The order is found on a small random sample: each rule is run on it
alone, which gives the share of documents it rejects and its running time;
rules stand in order of rejections per second.

Everything is built-in functions in one pass over the documents. A null text
has no words. Extra columns of the input are ignored, repeated rows are judged
alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlake.llm.common import stored, text_or_empty

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A name, and what makes the expression over ``text``, ``words``, ``lines`` that is true for a bad document."""

    name: str
    fails: Callable[[], Column]


def with_parts(docs: DataFrame) -> DataFrame:
    """doc_id, text, words and lines (those that hold a word) of every document."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.select(
        "doc_id",
        "text",
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )


def n_words() -> Column:
    return F.size("words")


def word_chars() -> Column:
    return F.length(F.array_join("words", ""))


def n_symbols() -> Column:
    return F.regexp_count("text", F.lit(SYMBOLS))


def n_dup_lines() -> Column:
    return F.size("lines") - F.size(F.array_distinct("lines"))


def n_repeat_words(words: str = "words") -> Column:
    """Words that lie in a window of WINDOW_WORDS words which the text holds twice or more.

    Windows are compared by a 64-bit hash. Only a text in which some hash
    repeats has its windows sorted; neighbours with equal hashes are the
    repeated ones, and the words under them are counted once.
    """
    n = F.size(words)
    starts = F.when(n >= WINDOW_WORDS, F.sequence(F.lit(1), n - WINDOW_WORDS + 1)).otherwise(F.array().cast("array<int>"))
    hashes = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k - 1) for k in range(WINDOW_WORDS)])),
    )

    def repeated_places(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def twin(s: Column) -> Column:
            alike = F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"]))
            return F.array_sort(F.transform(alike, lambda x: x["i"]))

        return _let(ordered, twin)

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            places,
            start,
            lambda s, i: F.struct((i + WINDOW_WORDS).alias("end"), (s["n"] + i + WINDOW_WORDS - F.greatest(i, s["end"])).alias("n")),
            lambda s: s["n"],
        )

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(repeated_places(h))).otherwise(0))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


#: A document needs some words, and most of them outside repeated passages.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Further rules for prose in any language. The limits leave room for lists, tables and quotations.
RULES = (
    Rule("many_symbols", lambda: 100 * n_symbols() > 20 * n_words()),
    Rule("repeated_lines", lambda: 100 * n_dup_lines() > 50 * F.size("lines")),
    Rule("odd_word_length", lambda: (word_chars() < 2 * n_words()) | (word_chars() > 20 * n_words())),
    Rule("few_letters", lambda: 2 * F.length(F.regexp_replace("text", r"\P{L}+", "")) < word_chars()),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second of running time on a random sample of about ``sample_rows``."""
    texts = docs.select("doc_id", "text")
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(with_parts(texts.sample(share, seed=42)), "rule-sample")
    value = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.fails())).first()[0]
        value[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -value[rule.name])


def first_failure(ordered: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the document, null for a good one; later rules don't run."""
    return F.coalesce(*[F.when(rule.fails(), F.lit(rule.name)) for rule in ordered])
