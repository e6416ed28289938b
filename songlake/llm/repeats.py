"""Remove long passages that the corpus has seen before, to the exact byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller id, or further up in the same one.

1. *Anchors.* Of the short grams in every ``LENGTH`` bytes the one with the
   least hash is an anchor, so equal strings have equal anchors, and one gram
   in about forty is enough. An anchor's context is all text that such a
   string around it can reach.
2. *Equal contexts.* Rows are grouped by anchor. A context seen earlier is a
   repeat from end to end. Anchors with one context only are done; the first
   of each context of the others stays open. These are the ends of repeated
   passages, a small part of the text.
3. *Open contexts.* They are lined up at their anchors and sorted, column by
   column, by the text read so far: a positional Burrows-Wheeler transform.
   Rows with equal text stand together and carry on together, so the match
   length with the row above just grows by one inside a run of equal
   characters, and is compared anew only where a run ends. Where it reaches
   ``LENGTH``, the earliest row of the stretch keeps its bytes.
4. The spans of each document are joined and cut out.

Copies within a batch are settled before anything is shuffled, so a text with
many copies reaches the group of its anchors once per batch.

A null text is empty. Rows that repeat a doc_id count as one document and get
the same result. Texts shorter than ``LENGTH`` are kept. Extra columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.common import stored

LENGTH = 100
GRAM = 24
#: Bytes of a context before the start of its anchor, and from there on.
BEFORE, AFTER = LENGTH - GRAM, LENGTH
WIDTH = BEFORE + AFTER
#: Bytes hashed at a time, small enough for a processor's cache.
CHUNK = 1 << 17
#: Open contexts sorted together; anchors are not split between groups.
GROUP_ROWS = 50_000

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to ``size``."""
    steps = [np.full(size + 1, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
    for powers in steps:
        powers[0] = 1
    return np.cumprod(steps[0]), np.cumprod(steps[1])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of texts that lie in ``data`` one after the other, from ``starts`` to the next.

    Returns for each the number of its text, its place there, the bytes of
    context before and after, the hash of the gram and that of the context.
    """
    none = tuple(np.zeros(0, np.int64) for _ in range(6))
    n = len(data)
    if n < LENGTH:
        return none
    power, inverse = _powers(1 << max(n, CHUNK).bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(data * power[:n], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * inverse[: n - GRAM + 1]
    rank = (_mixed(grams) >> np.uint64(33)).astype(np.uint32)
    for i in range(1, GRAM):  # grams that run into the next text come last
        over = starts[1:-1] - i
        rank[over[(over >= 0) & (over < len(rank))]] = 0xFFFFFFFF
    reach = LENGTH - GRAM + 1
    least = _sliding(rank, reach, np.minimum)
    padded = np.concatenate([np.zeros(reach - 1, np.uint32), least, np.zeros(reach - 1, np.uint32)])
    at = np.flatnonzero(_sliding(padded, reach, np.maximum) == rank)
    text = np.searchsorted(starts, at, "right") - 1
    before = np.minimum(at - starts[text], BEFORE)
    after = np.minimum(starts[text + 1] - at, AFTER)
    fits = (before + after >= LENGTH) & (after >= GRAM)
    at, text, before, after = at[fits], text[fits], before[fits], after[fits]
    context = (sums[at + after] - sums[at - before]) * inverse[at - before]
    sizes = (before * 256 + after).astype(np.uint64)
    return text, at - starts[text], before, after, _mixed(grams[at]).view(np.int64), _mixed(context + sizes * np.uint64(BASE)).view(np.int64)


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans in order of document and start, with those that touch joined."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    # One number line for all documents, so that a running maximum of the ends never mixes them.
    shift = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) * (end.max() + 1)
    reached = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.concatenate([[True], start[1:] + shift[1:] > reached[:-1]]))
    return doc[first], start[first], np.maximum.reduceat(end, first)


ROW = "key long, context long, doc_id long, place long, done boolean"


def _rows(key, context, doc_id, place, done: bool) -> pa.RecordBatch:
    columns = [pa.array(np.ascontiguousarray(c, np.int64)) for c in (key, context, doc_id, place)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(doc_id), done))], ["key", "context", "doc_id", "place", "done"])


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First anchors of each context in a batch, and the spans (place to context) of the others."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        doc_ids = batch["doc_id"].to_numpy()
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        found, at = [], 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, "right")) - 1)
            text, *rest = anchors(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            found.append((doc_ids[at + text], *rest))
            at = end
        if not found:
            continue
        doc, place, before, after, key, context = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((place, doc, context, key))
        doc, place, before, after, key, context = (c[order] for c in (doc, place, before, after, key, context))
        same = np.zeros(len(doc), bool)
        same[1:] = (key[1:] == key[:-1]) & (context[1:] == context[:-1])
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(doc))))
        later = same & ((doc != doc[first]) | (place != place[first]))
        yield _rows(key[~same], context[~same], doc[~same], (place << 16 | before << 8 | after)[~same], False)
        spans = _joined(doc[later], (place - before)[later], (place + after)[later])
        yield _rows(spans[0] * 31 + spans[1], spans[2], spans[0], spans[1], True)


FOUND = "doc_id long, start long, end long, anchor long"


def _found(doc, start, end, anchor=None) -> pa.RecordBatch:
    anchor = pa.nulls(len(doc), pa.int64()) if anchor is None else pa.array(anchor)
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(end), anchor], ["doc_id", "start", "end", "anchor"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of anchor and context: repeated spans, and open contexts with their anchor."""
    last = np.zeros((4, 0), np.int64)  # the first row of the context at hand
    shared = False  # whether its anchor has had another context before it
    for batch in batches:
        done = batch["done"].to_numpy(zero_copy_only=False)
        key, context, doc, place = (batch[name].to_numpy() for name in ("key", "context", "doc_id", "place"))
        yield _found(doc[done], place[done], context[done])
        rows = np.concatenate([last, np.stack([key, context, doc, place])[:, ~done]], 1)
        if not rows.shape[1]:
            continue
        key, context, doc, place = rows
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (context[1:] != context[:-1])])
        first = np.flatnonzero(fresh)
        own = first[np.cumsum(fresh) - 1]
        later = (doc != doc[own]) | (place != place[own])
        at, before, after = place >> 16, place >> 8 & 255, place & 255
        yield _found(*_joined(doc[later], (at - before)[later], (at + after)[later]))
        twin = key[first][1:] == key[first][:-1]
        is_open = np.concatenate([[shared], twin]) | np.concatenate([twin, [False]])
        shared, last = bool(is_open[-1]), rows[:, first[-1:]]
        ready = first[:-1][is_open[:-1]]
        yield _found(doc[ready], place[ready], place[ready], key[ready])
    if shared:
        yield _found(last[2], last[3], last[3], last[0])


def earlier_windows(rows: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which windows of ``LENGTH`` columns an earlier row has in the same place.

    ``rows`` are aligned contexts in order of precedence; ``valid`` marks the
    windows that lie inside their text.
    """
    n, repeated = len(rows), np.zeros(valid.shape, bool)
    columns = np.ascontiguousarray(rows.T)
    order = np.arange(n)
    for column in columns[:LENGTH]:
        order = order[np.argsort(column[order], kind="stable")]

    def match(a: np.ndarray, b: np.ndarray, end: int) -> np.ndarray:
        """Equal characters of two rows up to column ``end``, LENGTH at most."""
        differ = rows[a, end - LENGTH : end] != rows[b, end - LENGTH : end]
        return np.where(differ.any(1), differ[:, ::-1].argmax(1), LENGTH)

    if n < 2:
        return repeated
    equal = match(order[1:], order[:-1], LENGTH)  # with the row above
    for end in range(LENGTH, WIDTH + 1):
        if end > LENGTH:
            letters = columns[end - 1][order]
            places = np.argsort(letters, kind="stable")
            order = order[places]
            stayed = np.diff(places) == 1  # still below the same row: inside a run
            alike = letters[places[1:]] == letters[places[:-1]]
            grown = np.minimum(equal[np.maximum(places[1:] - 1, 0)] + 1, LENGTH)
            equal = np.where(alike & stayed, grown, 0)
            ends = np.flatnonzero(alike & ~stayed)
            equal[ends] = match(order[ends + 1], order[ends], end)
        inside = valid[order, end - LENGTH]
        stretch = np.concatenate([[0], np.flatnonzero(equal < LENGTH) + 1])
        earliest = np.minimum.reduceat(np.where(inside, order, n), stretch)
        sizes = np.diff(np.concatenate([stretch, [n]]))
        repeated[order, end - LENGTH] = inside & (np.repeat(earliest, sizes) < order)
    return repeated


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every open context, filled up to WIDTH where its document ends."""
    for batch in batches:
        keys, ids, places, texts = [], [], [], []
        for doc_id, text, found in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), batch["open"], strict=True):
            if not found.is_valid:
                continue
            data = bytes(BEFORE) + text.as_py() + bytes(AFTER)
            for anchor, place in zip(found.values.field(0).to_pylist(), found.values.field(1).to_pylist(), strict=True):
                keys.append(anchor)
                ids.append(doc_id)
                places.append(place)
                texts.append(data[place >> 16 : (place >> 16) + WIDTH])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(places, pa.int64()), pa.array(texts, pa.binary())],
            ["anchor", "doc_id", "place", "context"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans among open contexts, which come in order of anchor."""
    held: list[pa.RecordBatch] = []

    def spans(table: pa.Table) -> pa.RecordBatch:
        doc, place = table["doc_id"].to_numpy(), table["place"].to_numpy()
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        rows = np.frombuffer(b"".join(table["context"].to_pylist()), np.uint8).reshape(-1, WIDTH)[order]
        at, before, after = place >> 16, place >> 8 & 255, place & 255
        column = np.arange(WIDTH - LENGTH + 1)
        valid = (column >= BEFORE - before[:, None]) & (column + LENGTH <= BEFORE + after[:, None])
        row, window = np.nonzero(earlier_windows(rows, valid))
        start = at[row] - BEFORE + window
        return _found(*_joined(doc[row], start, start + LENGTH))

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < GROUP_ROWS:
            continue
        table = pa.Table.from_batches(held)
        key = table["anchor"].to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut:
            yield spans(table.slice(0, cut))
            held = table.slice(cut).to_batches()
    if held and sum(map(len, held)):
        yield spans(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch["text"].cast(pa.binary()), batch["spans"], strict=True):
            text = text.as_py() or b""
            parts, at, n, gone = [], 0, 0, 0
            if spans.is_valid:
                start, end = (spans.values.field(k).to_numpy() for k in (0, 1))
                _, start, end = _joined(np.zeros(len(start), np.int64), start, end)
                n, gone = len(start), int((end - start).sum())
                for a, b in zip(start.tolist(), end.tolist(), strict=True):
                    parts.append(text[at:a])
                    at = b
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(gone)
            runs.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            ["doc_id", "kept", "n_removed", "n_spans"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, kept (the remaining bytes), n_removed and n_spans (runs of removed bytes) of every document."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.mapInArrow(_find_anchors, ROW)
    grouped = rows.repartition("key").sortWithinPartitions("key", "context", "doc_id", "place")
    found = stored(grouped.mapInArrow(_settle, FOUND), "repeats")

    # Both joins shuffle the texts alike, so Spark does it once.
    waiting = found.where("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start")).alias("open"))
    contexts = texts.join(waiting, "doc_id", "left").mapInArrow(_contexts, "anchor long, doc_id long, place long, context binary")
    ends = contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, FOUND)
    spans = found.where("anchor is null").unionByName(ends).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(_cut, "doc_id long, kept binary, n_removed long, n_spans long")
