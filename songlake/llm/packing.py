"""Pack tokenized documents into as few sequences of fixed length as possible.

Documents are tokenized, closed by an end id, and cut only where they exceed a
sequence. How the pieces share sequences depends on their lengths alone, so
the driver packs a count of pieces by length (never more rows than a sequence
has tokens). Best fit, and the least waste in each sequence, give first
solutions. Where they need more sequences than the tokens demand, bin completion looks for a better one:
it branches on the fillings around the largest length left, passes over fillings that another
one dominates, cuts branches that waste more than the best solution allows, and goes back
from choices that lead nowhere. The search ends with the proof that no fewer sequences are
enough, or after MOST_STEPS steps with the best solution so far.

The result is a short list of patterns. Spark numbers the pieces of each
length, and the number tells a piece its sequence and its place there. Hot
lengths are numbered in slices, so no task holds all pieces of a length.

A null text is an empty one: one piece with just the end id. Rows that repeat
a doc_id are packed one by one; extra columns are ignored, and an empty table
gives an empty result.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from songlake.llm.common import in_slices, stored
from songlake.operators.ordered import sequence_numbers

END = b"\0\0\0\0"
#: Words whose ids a Python worker remembers, and as many from before that.
KNOWN_WORDS = 300_000
#: Pieces of a length that one task numbers.
SLICE_ROWS = 100_000

#: Steps of the search for fewer sequences. Packing is a hard problem: some counts can't be settled in any useful time.
MOST_STEPS = 300_000

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Ids of single words, as little-endian 32-bit numbers, remembered between texts.

    Most words are plain letters, perhaps with punctuation behind them, which
    the vocabulary splits off. Plain letters go straight to its merge model,
    other words through the whole tokenizer.
    """

    LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.earlier: dict[bytes, bytes] = {}
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.as_stored = str.maketrans({letter: split(letter)[0][0] for letter in self.LETTERS})
        self.plain = re.compile(f"([{self.LETTERS}]+)([].,:;!?()[#*$%&|-]*)").fullmatch

    def __missing__(self, word: bytes) -> bytes:
        if word in self.earlier:
            self[word] = self.earlier[word]
            return self[word]
        text = word.decode()
        parts = self.plain(text.lower())
        if not parts:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif parts[2]:
            found = self[word] = self[parts[1].encode()] + self[parts[2].encode()]
            return found
        else:
            ids = [token.id for token in self.tokenizer.model.tokenize(parts[1].translate(self.as_stored))]
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def of_text(self, text: bytes) -> bytes:
        """The text's ids. The vocabulary drops white space and never joins words over it."""
        if len(self) > KNOWN_WORDS:
            self.earlier = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """Kept from task to task, since frequent words come in all of them."""
    return WordIds(vocabulary)


def cut_pieces(docs: DataFrame, vocabulary: str, sequence: int) -> DataFrame:
    """Pieces of every document: number, start, length, checksum, ids, and a number for the row."""
    columns = {
        "doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
        "row": pa.int64(), "ids": pa.binary(),
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary)
        number = TaskContext.get().partitionId() << 33
        for batch in in_slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                ids = words.of_text(text.as_py() or b"") + END
                for piece, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at : at + 4 * sequence]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), number + len(rows), part))
            number += len(rows)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), columns.values(), strict=True)], list(columns))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"{PIECE}, row long, ids binary")


def best_fit(room: int, counts: np.ndarray) -> list[int]:
    """Lengths for ``room``, always the largest that still fits."""
    found = []
    for size in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        if not room:
            break
        copies = min(int(counts[size]), room // size)
        found += [size] * copies
        room -= copies * size
    return found


def fill(room: int, counts: np.ndarray) -> list[int]:
    """Lengths, largest first, that fill ``room`` with the least waste.

    Branches on the number of pieces of every length in turn, from the largest
    length down and from many pieces to few. The bound is exact: for every
    length, the sums that the pieces of all smaller lengths can reach. A branch
    whose rest is not among them can't reach the least waste and is cut, so
    the first branch left leads to the best filling. Of fillings with equal
    waste it is the one with the largest lengths, so no single piece could
    stand for several of its own.
    """
    best = best_fit(room, counts)
    if sum(best) == room:
        return best
    sizes = np.flatnonzero(counts[: room + 1]).tolist()
    most = [min(int(counts[size]), room // size) for size in sizes]
    within = (2 << room) - 1
    reached = [1]  # bit n: a sum of n, with the lengths before this one
    for size, copies in zip(sizes, most, strict=True):
        sums, step = reached[-1], 1
        while copies:
            step = min(step, copies)
            sums |= sums << step * size & within
            copies -= step
            step *= 2
        reached.append(sums)
    best, rest = [], reached.pop().bit_length() - 1
    while rest:
        size, copies, smaller = sizes.pop(), most.pop(), reached.pop()
        copies = min(copies, rest // size)
        while not smaller >> rest - copies * size & 1:
            copies -= 1
        best += [size] * copies
        rest -= copies * size
    return best


def patterns(counts: np.ndarray, sequence: int) -> list[tuple[int, list[int]]]:
    """How often to use which lengths together, until the counts are used up.

    The least waste in every sequence can use up small pieces that later ones
    need, so best fit is tried as well, and the better of both is where the search starts.
    """
    ways = [fillings(counts, sequence, way) for way in (fill, best_fit)]
    return complete_bins(counts, sequence, min(ways, key=n_sequences))


def n_sequences(found: list[tuple[int, list[int]]]) -> int:
    return sum(times for times, _ in found)


def least_sequences(left: dict[int, int], sequence: int) -> int:
    """No packing needs fewer: the tokens have to fit, and two pieces of over half a sequence can't share one."""
    tokens = sum(length * n for length, n in left.items())
    return max(-(-tokens // sequence), sum(n for length, n in left.items() if 2 * length > sequence))


def dominated(filling: tuple[int, ...], waste: int, left: dict[int, int]) -> bool:
    """True if an unused piece could stand for some smaller ones, which are never harder to place elsewhere."""
    sums = 1  # bit n: some pieces of the filling add up to n
    for length in filling:
        sums |= sums << length
    room = (1 << waste) - 1
    for length, n in left.items():
        if n > filling.count(length) and (length <= waste or sums >> length - waste & room):
            return True
    return False


class Search:
    """Counts the steps of a search and says when they are used up."""

    def __init__(self, most: int) -> None:
        self.left = most

    def over(self) -> bool:
        self.left -= 1
        return self.left < 0

    def fillings(self, room: int, left: dict[int, int], most_waste: int) -> list[tuple[int, tuple[int, ...]]]:
        """(waste, lengths) of all undominated ways to fill ``room``, the least waste first."""
        lengths = sorted((length for length in left if length <= room), reverse=True)
        smaller = [0]
        for length in reversed(lengths):
            smaller.append(smaller[-1] + length * left[length])
        smaller.reverse()  # tokens in pieces from this length down
        found = []
        open_ways: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
        while open_ways and not self.over():
            at, rest, chosen = open_ways.pop()
            if rest - smaller[at] > most_waste:
                continue
            while at < len(lengths) and lengths[at] > rest:
                at += 1
            if at == len(lengths):
                if rest <= most_waste and not dominated(chosen, rest, left):
                    found.append((rest, chosen))
                continue
            length = lengths[at]
            for copies in range(min(left[length], rest // length) + 1):
                open_ways.append((at + 1, rest - copies * length, chosen + (length,) * copies))
        return sorted(found)

    def branches(self, left: dict[int, int], sequence: int, spare: Callable[[], int]) -> Iterator[tuple[int, int, list[int]]]:
        """Ways to go on: a filling around the largest piece, and for how many sequences.

        Before each stands how far it is from the first choice, the filling with the least waste as often as possible.
        """
        largest = max(left)
        others = left | {largest: left[largest] - 1}
        for place, (waste, filling) in enumerate(self.fillings(sequence - largest, {k: n for k, n in others.items() if n}, spare())):
            lengths = [largest, *filling]
            most = min(left[k] // lengths.count(k) for k in set(lengths))
            for times in range(most, 0, -1):
                if waste * times <= spare():
                    yield place + most - times, times, lengths


def complete_bins(
    counts: np.ndarray, sequence: int, first: list[tuple[int, list[int]]], most_steps: int = MOST_STEPS
) -> list[tuple[int, list[int]]]:
    """The first solution, or one with fewer sequences if the search finds it.

    Solutions near the first choices come first: the search is repeated with one more departure from them
    allowed each time, until no branch is left out for having too many.
    """
    pieces = {int(length): int(counts[length]) for length in np.flatnonzero(counts)}
    best, fewest = first, n_sequences(first)
    enough = least_sequences(pieces, sequence)
    search = Search(most_steps)

    def opened(left: dict[int, int], used: int, departures: int) -> tuple:
        tokens = sum(length * n for length, n in left.items())
        # What can be wasted from here on in a solution better than the best.
        return left, used, departures, search.branches(left, sequence, lambda: (fewest - 1 - used) * sequence - tokens)

    departures, left_out = 0, fewest > enough
    while left_out and fewest > enough and search.left > 0:
        left_out = False
        path: list[tuple[int, list[int]]] = []
        levels = [opened(pieces, 0, departures)]
        while levels and fewest > enough and not search.over():
            left, used, allowed, branches = levels[-1]
            del path[len(levels) - 1 :]
            departs, times, lengths = next(branches, (0, 0, []))
            if not times:
                levels.pop()
                continue
            if departs > allowed:
                left_out = True
                continue
            rest = {k: n - times * lengths.count(k) for k, n in left.items()}
            rest = {k: n for k, n in rest.items() if n}
            path.append((times, lengths))
            if not rest and used + times < fewest:
                best, fewest = list(path), used + times
            elif rest and used + times + least_sequences(rest, sequence) < fewest:
                levels.append(opened(rest, used + times, allowed - departs))
        departures += 1
    return best


def fillings(counts: np.ndarray, sequence: int, way: Callable[[int, np.ndarray], list[int]]) -> list[tuple[int, list[int]]]:
    """The patterns when ``way`` fills the room beside the largest length left."""
    counts, found = counts.copy(), []
    largest = sequence
    while True:
        while largest and not counts[largest]:
            largest -= 1
        if not largest:
            return found
        counts[largest] -= 1
        lengths = [largest, *way(sequence - largest, counts)]
        counts[largest] += 1
        used, n = np.unique(lengths, return_counts=True)
        times = int((counts[used] // n).min())
        counts[used] -= times * n
        found.append((times, lengths))


def slots(found: list[tuple[int, list[int]]], sequence: int) -> list[np.ndarray]:
    """For each length the rows (first number, first sequence, pieces per sequence, offset), by first number."""
    table: list[list[tuple[int, int, int, int]]] = [[] for _ in range(sequence + 1)]
    taken, first = np.zeros(sequence + 1, np.int64), 0
    for times, lengths in found:
        at = 0
        for length in sorted(set(lengths), reverse=True):
            n = lengths.count(length)
            table[length].append((int(taken[length]), first, n, at))
            taken[length] += times * n
            at += n * length
        first += times
    return [np.array(rows, np.int64).reshape(-1, 4) for rows in table]


def pack(docs: DataFrame, vocabulary: str, sequence: int = 2048, keep_ids: bool = False) -> DataFrame:
    """All pieces with sequence_id and their offset in that sequence, and with ``keep_ids`` their token ids.

    Only numbers take part in the packing; the ids join the result at the end.
    """
    cut = cut_pieces(docs, vocabulary, sequence)
    pieces = stored(cut if keep_ids else cut.drop("ids"), "pieces")
    counts = np.zeros(sequence + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    table = slots(patterns(counts, sequence), sequence)
    n_slices = F.element_at(F.array(*[F.lit(int(-(-n // SLICE_ROWS))) for n in counts]), (F.col("length") + 1).cast("int"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 33)
    numbered = sequence_numbers(
        pieces.drop("ids").withColumn("place", place), ["length"], ["place", "doc_id", "piece", "row"],
        F.floor(F.col("place") * n_slices / F.lit(float(1 << 31))), "number",
    )
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "row"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy() - 1
            sequence_id, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for size in np.unique(length):
                own = np.flatnonzero(length == size)
                rows = table[size][np.searchsorted(table[size][:, 0], number[own], "right") - 1]
                place = number[own] - rows[:, 0]
                sequence_id[own] = rows[:, 1] + place // rows[:, 2]
                offset[own] = rows[:, 3] + place % rows[:, 2] * size
            kept = [batch[name] for name in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence_id), pa.array(offset)], [*names, "sequence_id", "offset"])

    placed = numbered.select(*names, "number").mapInArrow(run, f"{PIECE}, row long, sequence_id long, offset long")
    if keep_ids:
        placed = placed.join(pieces.select("row", "ids"), "row")
    return placed.drop("row")
