"""Identify the language of a text by cross-parsing it with texts of known languages.

For every language a sample of labelled text is indexed by a suffix automaton.
A text is then parsed from left to right into phrases, each the longest string
that occurs in the sample. The fewer phrases a language needs for the text,
after division by the sample's information per phrase, the closer it is.

The sample is bounded: ``SAMPLE_DOCS`` documents of a language, picked by a
hash of their id, with ``SAMPLE_CHARS`` characters of each. It is the only
thing sent to the tasks, which build the automata once per worker. Texts of
any length are parsed whole, in pieces of ``LANE`` letters side by side, so
that numpy advances all texts of a batch at once.

A text that is null or has no letter is ``und`` with score 0, and so is every
text when no labels exist. Ties go to the first language in code point order.
Repeated rows get equal results; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlake.llm.common import in_slices

SAMPLE_DOCS = 40
SAMPLE_CHARS = 1000
LANE = 256
UNKNOWN = "und"
NEW_PHRASE = 1 << 30

#: Symbol of every byte of lower-cased UTF-8: letters and non-ASCII bytes count, all else is a gap (0).
SYMBOL = np.zeros(256, np.uint8)
SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)
SYMBOL[128:] = np.arange(27, 155)
N_SYMBOLS = 156
#: Follows the end of a text in its last lane; leads back to the start without a phrase.
STOP = 155


def language_samples(labelled: DataFrame) -> dict[str, str]:
    """A bounded sample of text for each ``lang`` of the labelled rows (doc_id, lang, text)."""
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("lang is not null and text is not null")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(pick)).where(F.col("n") <= SAMPLE_DOCS)
    ids = [row["doc_id"] for row in chosen.select("doc_id").collect()]
    rows = known.where(F.col("doc_id").isin(ids)).select("lang", "doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    samples: dict[str, str] = {}
    for row in sorted(rows.collect()):
        samples[row["lang"]] = f"{samples.get(row['lang'], '')} {row['text']}"
    return {lang: text for lang, text in sorted(samples.items()) if any(map(str.isalpha, text))}


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts in a row, runs of gaps as one, and where each text starts and the last ends."""
    lower = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset : lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    found = SYMBOL[data]
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] != 0) | (found[:-1] != 0)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return found[keep], kept[offsets - offsets[0]]


def suffix_automaton(text: np.ndarray) -> np.ndarray:
    """Moves of the automaton that accepts every substring of ``text``: state x symbol -> state, or -1."""
    move = np.full((2 * len(text) + 2, N_SYMBOLS), -1, np.int32)
    length, link, last, size = [0], [-1], 0, 1
    for symbol in text.tolist():
        state, size = size, size + 1
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and move[p, symbol] < 0:
            move[p, symbol] = state
            p = link[p]
        if p >= 0:
            q = int(move[p, symbol])
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy, size = size, size + 1
                length.append(length[p] + 1)
                link.append(link[q])
                move[copy] = move[q]
                while p >= 0 and move[p, symbol] == q:
                    move[p, symbol] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    return move[:size]


@lru_cache(maxsize=1)
def parsers(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """For each language the parser's moves; and the column of every symbol, and the bits per phrase.

    A symbol that cannot extend the phrase starts a new one, marked by NEW_PHRASE.
    """
    texts = [symbols(pa.array([text]))[0] for _, text in samples]
    used = np.unique(np.concatenate([np.zeros(1, np.uint8), *texts]))
    column = np.full(N_SYMBOLS, len(used), np.int64)  # the last but one stands for unseen symbols
    column[used], column[STOP] = np.arange(len(used)), len(used) + 1
    tables = []
    for text in texts:
        seen = suffix_automaton(text)[:, used]
        table = np.zeros((len(seen), len(used) + 2), np.int32)
        fresh = np.maximum(seen[0], 0) | NEW_PHRASE
        table[:, : len(used)] = np.where(seen >= 0, seen, fresh)
        table[:, len(used)] = NEW_PHRASE
        tables.append(table.ravel())
    return column, tables, np.array([np.log2(len(text) + 1) for text in texts])


def phrase_bits(texts: pa.Array, samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """Phrases times bits per phrase and symbol: one row per text, one column per language."""
    column, tables, bits = parsers(samples)
    found, starts = symbols(texts)
    n_lanes = -(-np.diff(starts) // LANE)
    owner = np.repeat(np.arange(len(texts)), n_lanes)
    first = np.concatenate([[0], np.cumsum(n_lanes)])[:-1]
    lane_start = starts[owner] + (np.arange(len(owner)) - first[owner]) * LANE
    lane_length = np.minimum(starts[owner + 1] - lane_start, LANE)
    n_columns = int(column.max()) + 1
    cost = np.zeros((len(texts), len(tables)))
    # Long lanes first: those that have ended drop off the end.
    for at in range(0, len(owner), 1 << 13):
        some = slice(at, at + (1 << 13))
        places = lane_start[some] + np.arange(LANE)[:, None]
        inside = np.arange(LANE)[:, None] < lane_length[some]
        steps = column[np.where(inside, found[np.minimum(places, len(found) - 1)], STOP)]
        for k, table in enumerate(tables):
            state = np.zeros(steps.shape[1], np.int64)
            phrases = np.ones(steps.shape[1], np.int64)
            for step in steps:
                moved = table[state * n_columns + step]
                phrases += moved >> 30
                state = moved & (NEW_PHRASE - 1)
            cost[:, k] += np.bincount(owner[some], phrases, len(texts))
    return cost * bits / np.maximum(np.diff(starts), 1)[:, None]


def identify(
    docs: DataFrame, samples: dict[str, str], keep: Sequence[str] = ("doc_id",), names: Sequence[str] = ("lang_pred", "score")
) -> DataFrame:
    """The columns ``keep`` with the predicted language and its score, under ``names``.

    The score is 0 when the best two languages tie, and nears 1 the clearer the best one is.
    """
    known = tuple(sorted(samples.items()))
    codes = np.array([lang for lang, _ in known], object)
    given = docs.select(*keep, F.col("text").alias("_text"))
    columns = [*keep, *names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = batch["_text"]
            lang = np.full(len(texts), UNKNOWN, object)
            score = np.zeros(len(texts))
            readable = np.array([bool(known) and text is not None and any(map(str.isalpha, text)) for text in texts.to_pylist()], bool)
            if readable.any():
                cost = phrase_bits(texts.filter(pa.array(readable)), known)
                lang[readable] = codes[cost.argmin(axis=1)]
                ranked = np.sort(np.column_stack([cost, np.full(len(cost), np.inf)]), axis=1)
                score[readable] = 1 - ranked[:, 0] / ranked[:, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(lang, pa.string()), pa.array(score)], columns)

    schema = T.StructType([*given.schema.fields[:-1], T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])
    return given.mapInArrow(run, schema)
