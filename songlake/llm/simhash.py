"""Group near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint bit is set when it is set in more than half of the hashes of
the text's shingles. Documents link when their fingerprints differ in at most
``max_bits`` bits; groups are the connected components of these links.

The distinct fingerprints form a binary trie, which is joined with itself:
two nodes are followed together into their children, the bits in which they
differ add up, and a pair is given up once it exceeds the budget. The upper
levels are walked on the driver over a count of leading bits (bounded by
``TRIE_BITS``); the node pairs that remain are the tasks, which walk the lower
levels. A task returns its links as a forest, at most one link per
fingerprint, never all pairs.

Null texts and texts without words have fingerprint 0 and link like others.
Repeated rows get equal results, extra columns are ignored, and an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.common import in_slices, stored
from songlake.llm.graph import components

#: Fingerprints under a node before the driver splits it, and the most leading bits it counts. Every
#: split sends the fingerprints to more node pairs, so nodes are as large as a task handles in seconds.
NODE_SIZE = 150_000
TRIE_BITS = 12
#: Node pairs that a task follows at a time, and the pairs of fingerprints below which it compares directly.
CHUNK = 200_000
DIRECT = 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the lower-cased words' shingles, repeats included."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [fingerprint(t.as_py(), shingle_words) for t in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def node_pairs(counts: np.ndarray, max_bits: int, node_size: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Cut the trie into nodes by the number of fingerprints per leading bits, and pair those within the budget.

    Returns the node number of every cell and (node, node, differing bits).
    """
    bits = len(counts).bit_length() - 1
    before = np.concatenate([[0], np.cumsum(counts)])
    node_of, pairs, numbers = np.zeros(len(counts), np.int32), [], {}

    def size(prefix: int, depth: int) -> int:
        width = bits - depth
        return before[(prefix + 1) << width] - before[prefix << width]

    def number(node: tuple[int, int]) -> int:
        if node not in numbers:
            numbers[node] = len(numbers)
            node_of[node[0] << (bits - node[1]) : (node[0] + 1) << (bits - node[1])] = numbers[node]
        return numbers[node]

    def children(node: tuple[int, int]) -> list[tuple[int, int]]:
        prefix, depth = node
        return [(2 * prefix, depth + 1), (2 * prefix + 1, depth + 1)]

    def closed(node: tuple[int, int]) -> bool:
        return node[1] == bits or size(*node) <= node_size

    todo = [((0, 0), (0, 0), 0)]
    while todo:
        a, b, differ = todo.pop()
        if differ > max_bits or not size(*a) or not size(*b):
            continue
        if closed(a) and closed(b):
            pairs.append((number(a), number(b), differ))
        elif a == b:
            left, right = children(a)
            todo += [(left, left, 0), (right, right, 0), (left, right, 1)]
        elif a[1] <= b[1] and not closed(a) or closed(b):
            todo += [(child, b, _prefix_bits(child, b)) for child in children(a)]
        else:
            todo += [(a, child, _prefix_bits(a, child)) for child in children(b)]
    return node_of, pairs


def _prefix_bits(a: tuple[int, int], b: tuple[int, int]) -> int:
    """Differing bits of two nodes down to the depth of the higher one."""
    depth = min(a[1], b[1])
    return ((a[0] >> (a[1] - depth)) ^ (b[0] >> (b[1] - depth))).bit_count()


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the trees of ``labels`` (each entry points to a smaller or equal one) along the links a-b."""
    while len(a):
        a, b = labels[a], labels[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def linked(values: np.ndarray, mine: tuple[int, int], other: tuple[int, int], max_bits: int) -> np.ndarray:
    """For sorted distinct ``values``, the smallest index that each is linked with, over the two index ranges.

    ``mine`` equal to ``other`` joins a range with itself.
    """
    labels = np.arange(len(values))
    todo = [(0, np.array([[*mine, *other]], np.int64))]
    while todo:
        depth, nodes = todo.pop()
        if len(nodes) > CHUNK:
            half = len(nodes) // 2
            todo += [(depth, nodes[:half]), (depth, nodes[half:])]
            continue
        a0, a1, b0, b1 = nodes.T
        small = (a1 - a0) * (b1 - b0) <= DIRECT
        if small.any():
            x0, x1, y0, y1 = nodes[small].T
            width, n = y1 - y0, (x1 - x0) * (y1 - y0)
            which = np.repeat(np.arange(len(n)), n)
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            x, y = x0[which] + k // width[which], y0[which] + k % width[which]
            near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
            _join(labels, x[near], y[near])
        a0, a1, b0, b1 = nodes[~small].T
        if not len(a0):
            continue
        bit = np.uint64(1 << (63 - depth))
        keep = ~(bit | (bit - np.uint64(1)))
        am = np.clip(np.searchsorted(values, (values[a0] & keep) | bit), a0, a1)
        bm = np.clip(np.searchsorted(values, (values[b0] & keep) | bit), b0, b1)
        same = (a0 == b0) & (a1 == b1)
        deeper = np.concatenate([
            np.stack([a0, am, b0, bm], 1), np.stack([am, a1, bm, b1], 1), np.stack([a0, am, bm, b1], 1),
            np.stack([am, a1, b0, bm], 1)[~same],
        ])
        deeper = deeper[(deeper[:, 0] < deeper[:, 1]) & (deeper[:, 2] < deeper[:, 3])]
        upper = np.uint64((1 << 64) - (1 << (63 - depth)))
        budget = np.bitwise_count((values[deeper[:, 0]] ^ values[deeper[:, 2]]) & upper) <= max_bits
        todo.append((depth + 1, deeper[budget]))
    return labels


def near_links(distinct: DataFrame, max_bits: int, node_size: int = NODE_SIZE) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values within ``max_bits`` of each other."""
    cells = distinct.groupBy(F.shiftrightunsigned("fingerprint", 64 - TRIE_BITS).alias("cell")).count().collect()
    counts = np.zeros(1 << TRIE_BITS, np.int64)
    for cell in cells:
        counts[cell["cell"]] = cell["count"]
    node_of, pairs = node_pairs(counts, max_bits, node_size)
    tasks_of: dict[int, list[int]] = {}
    for task, (a, b, _) in enumerate(pairs):
        for node in {a, b}:
            tasks_of.setdefault(node, []).append(task)
    pair_nodes = np.array([p[:2] for p in pairs], np.int32).reshape(-1, 2)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            nodes = node_of[values.view(np.uint64) >> np.uint64(64 - TRIE_BITS)]
            for node in np.unique(nodes):
                own = values[nodes == node]
                tasks = np.array(tasks_of[node], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(tasks, len(own))), pa.array(np.tile(own, len(tasks)))], ["task", "fingerprint"]
                )

    def join(group: pa.Table) -> pa.Table:
        values = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        nodes = node_of[values >> np.uint64(64 - TRIE_BITS)]
        a, b = (np.flatnonzero(nodes == node) for node in pair_nodes[group["task"][0].as_py()])
        labels = linked(values, (a[0], a[-1] + 1), (b[0], b[-1] + 1), max_bits)
        tied = np.flatnonzero(labels != np.arange(len(labels)))
        signed = values.view(np.int64)
        return pa.table({"a": signed[tied], "b": signed[labels[tied]]})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "task long, fingerprint long")
    return dealt.groupBy("task").applyInArrow(join, "a long, b long")


def near_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id, the smallest doc_id reachable over links."""
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
