"""Find runs in texts: stretches of words that repeat with a short period, four times or more.

"buy now buy now buy now buy now" is a run of length 8 and period 2. Such
loops come from broken pages and from models that got stuck.

Runs are found as maximal pairs: two equal stretches of words that differ in the word before
and in the word behind them. Where both stretches are at least three times as
long as the distance between them, they overlap and cover a run whose period
is that distance; every run is such a pair, so nothing has to be extended.
The pairs come from the tree of LCP intervals of a text's suffixes, walked from
the leaves up. An interval holds the places of one repeated stretch, each in
the class of the word on its left. When two intervals meet in a larger one, every place of
the smaller looks for its nearest neighbours in the other, and those near enough and of another class
are pairs.

Few texts hold a run, so only places whose next five words come again in the same text enter
the tree; shorter stretches belong to no run. Each text is worked on by one task, some hundred texts at a time, in memory that
follows the text's length: about 100 bytes a word where texts have repeats.

A null text is one without words. Repeated rows are treated one by one, extra
columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.common import in_slices

#: A run has at least this many words, and this many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Equal stretches of a run with period 1 are one word shorter than the run; those of longer periods are longer.
LEAST_SHARED = LEAST_WORDS - 1

Run = tuple[int, int, int]  # first word, number of words, period


def repeated_places(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks the words that start a stretch of LEAST_SHARED words found twice or more in their text.

    Stretches are compared by hash; equal hashes of different stretches cost time only.
    """
    n = len(words) - LEAST_SHARED + 1
    marks = np.zeros(len(words), bool)
    if n < 2:
        return marks
    spread = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    spread ^= spread >> np.uint64(29)
    key = text[:n].astype(np.uint64)
    for i in range(LEAST_SHARED):
        key = (key ^ spread[i : i + n]) * np.uint64(0xBF58476D1CE4E5B9)
        key ^= key >> np.uint64(32)
    ordered = np.sort(key)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(again):
        at = np.minimum(np.searchsorted(again, key), len(again) - 1)
        marks[:n] = again[at] == key
    return marks


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Places ordered so that suffixes with a common start are neighbours, by doubling the length compared.

    ``words`` ends with a number found nowhere else. Suffixes that are told apart take no part in later rounds.
    """
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    size = np.diff(np.append(first, len(words)))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.repeat(first, size)
    open_slots = np.flatnonzero(np.repeat(size > 1, size))
    length = 1
    while len(open_slots):
        places = order[open_slots]
        key = rank[places] * len(words) + rank[places + length]
        by_key = np.argsort(key, kind="stable")
        places, key = places[by_key], key[by_key]
        order[open_slots] = places
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(first, len(key)))
        rank[places] = np.repeat(open_slots[first], size)
        open_slots = open_slots[np.repeat(size > 1, size)]
        length *= 2
    return order


def shared_lengths(words: list[int], order: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """For every slot of ``order``, how many words its suffix shares with that of the slot before, if both are marked."""
    before = np.full(len(words), -1)
    both = marks[order[1:]] & marks[order[:-1]]
    before[order[1:][both]] = order[:-1][both]
    shared = np.zeros(len(words), np.int64)
    length, last = 0, -1
    places = np.flatnonzero(before >= 0)
    for place, other in zip(places.tolist(), before[places].tolist(), strict=True):
        # The suffix one word further on shares at most one word less.
        length = length - 1 if length and place == last + 1 else 0
        while words[place + length] == words[other + length]:
            length += 1
        shared[place] = length
        last = place
    return shared[order]


class WordNumbers(dict):
    """Numbers words from 0 as they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


class Interval:
    """A stretch of ``length`` words and the sorted places where it stands."""

    __slots__ = ("length", "places")

    def __init__(self, length: int, places: list[int]) -> None:
        self.length = length
        self.places = places


def maximal_pairs(order: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """(place, distance, length) of maximal pairs that are long for their distance.

    ``shared[i]`` words are common to the suffixes in slots i - 1 and i; ``left`` is the class of a place, the word before it.
    """
    path: list[Interval] = []  # from the outermost open interval to the innermost

    def joined(some: list[int], others: list[int], length: int) -> Iterator[tuple[int, int, int]]:
        """Pairs between two lists of places that share ``length`` words; ``some`` becomes the union."""
        reach = min(length // (LEAST_TIMES - 1), length)
        for place in others:
            at = bisect(some, place)
            for near in some[max(at - 1, 0) : at + 1]:
                distance = abs(place - near)
                if distance <= reach and length + distance >= LEAST_WORDS and left[place] != left[near]:
                    yield min(place, near), distance, length
        for place in others:
            insort(some, place)

    held = [order[0]]
    for place, length in zip([*order[1:], -1], [*shared[1:], 0], strict=True):
        while path and path[-1].length > length:
            inner = path.pop()
            if len(inner.places) < len(held):
                inner.places, held = held, inner.places
            yield from joined(inner.places, held, inner.length)
            held = inner.places
        if length < LEAST_SHARED:
            path.clear()
        elif path and path[-1].length == length:
            outer = path[-1]
            if len(outer.places) < len(held):
                outer.places, held = held, outer.places
            yield from joined(outer.places, held, length)
        else:
            path.append(Interval(length, held))
        held = [place]


def runs_of(texts: list[np.ndarray]) -> list[list[Run]]:
    """The runs of every text, given as word numbers from 0, by first word and period."""
    found: list[list[Run]] = [[] for _ in texts]
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    if not len(text):
        return found
    marks = repeated_places(np.concatenate(texts), text)
    chosen = np.unique(text[marks])
    if not len(chosen):
        return found
    # Each text is closed by a number of its own, below 0, and its words are told apart from those of other texts.
    sizes = np.array([len(texts[k]) for k in chosen])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)]) + 1
    words = np.full(starts[-1], -1)
    inside = np.zeros(len(words), bool)
    n_words = int(max(texts[k].max() for k in chosen)) + 1
    for i, k in enumerate(chosen):
        words[starts[i] : starts[i] + sizes[i]] = texts[k] + i * n_words
        inside[starts[i] : starts[i] + sizes[i]] = True
        words[starts[i] + sizes[i]] = -2 - i
    marked = np.zeros(len(words), bool)
    marked[inside] = marks[np.isin(text, chosen)]
    order = suffix_order(words)
    listed = words.tolist()
    shared = shared_lengths(listed, order, marked)
    slots = np.flatnonzero(marked[order])
    periods: dict[tuple[int, int], int] = {}
    for place, distance, length in maximal_pairs(order[slots].tolist(), shared[slots].tolist(), [-1, *listed[:-1]]):
        stretch = place, length + distance
        # A multiple of a run's period gives the same stretch.
        periods[stretch] = min(distance, periods.get(stretch, distance))
    for (place, length), period in periods.items():
        i = int(np.searchsorted(starts, place, "right")) - 1
        found[chosen[i]].append((place - int(starts[i]), length, period))
    for runs in found:
        runs.sort(key=lambda run: (run[0], run[2]))
    return found


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by a space, without what any run repeats after its first period."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, the text's ``runs`` (start, length, period) in order, and the text ``collapsed`` to one period a run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [(text.as_py() or b"").split() for text in batch["text"].cast(pa.binary())]
            numbers = WordNumbers()
            numbered = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts]
            runs = runs_of(numbered)
            names = ("start", "length", "period")
            spans = [[dict(zip(names, r, strict=True)) for r in own] for own in runs]
            kept = [collapsed(words, own).decode() for words, own in zip(texts, runs, strict=True)]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in names]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind), pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"])

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, the one with the most repetitions, and digests of all runs and of the text left.

    Of runs with equally many repetitions the first counts, then the one with the shortest period.
    """
    rated = F.transform(
        "runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rate"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))
    )
    found = find_runs(docs).withColumn("top", F.array_min(rated))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
