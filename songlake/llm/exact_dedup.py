"""Find documents with equal texts through an extendible-hash index.

Two texts are equal when they are the same bytes once ASCII white space is
deleted. The work takes two passes over the texts:

1. Every text gets a 64-bit key. Keys are counted; those of several rows are
   shared. Their counts by leading bits build the index directory: a bucket
   with too many keys is split by one more bit, and the directory doubles
   whenever a bucket needs more bits than it has. A bit map of fixed size
   tells later tasks which keys may be shared.
2. Each task folds the equal texts of its own rows, comparing bytes, and
   hands one head per text to the index. The owner of a bucket walks its
   heads in key order, chains different texts that collide on a key, and
   joins the heads whose bytes are equal.

However many copies a text has, an owner sees it about once per task of the
second pass (a task hands its heads over whenever they fill its memory), and texts without copies never leave their task. Directory, bit map and
every stored table live in the shared checkpoint folder or are bounded by
the parameters below.

A null text is an empty one. Rows that share a doc_id stay or go together.
Extra columns of the input are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.llm.common import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Keys that a bucket holds before it is split, and the most bits that the directory reads.
BUCKET_KEYS = 2_000
MOST_BITS = 16
#: Bytes of different texts that a task holds before it hands their heads to the index.
HELD_BYTES = 64 << 20
#: Size of the map of shared keys. Keys that clash in it are compared in vain, never missed.
MAP_BITS = 1 << 22


def normalised(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text without white space."""
    for text in texts.cast(pa.binary()):
        yield (text.as_py() or b"").translate(None, WHITE_SPACE)


def _key(content: bytes) -> int:
    return np.uint64(xxhash.xxh3_64_intdigest(content)).astype(np.int64).item()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(map(_key, normalised(batch["text"])), pa.int64())], ["key"])


def directory(cells: dict[int, int], bits: int, capacity: int) -> np.ndarray:
    """Bucket number by leading bits of the key, from the number of keys in each of 2**bits cells.

    Starts with one bucket and depth 0. An overfull bucket is split in two by
    its next bit; the directory doubles when no spare bit is left.
    """
    counts = np.zeros(1 << bits, np.int64)
    for cell, n in cells.items():
        counts[cell] = n
    before = np.concatenate([[0], np.cumsum(counts)])
    table, depth, n_buckets = np.zeros(1, np.int64), 0, 1
    todo = [(0, 0, 0)]  # bucket, its prefix, its depth
    while todo:
        bucket, prefix, own = todo.pop()
        width = bits - own
        if own == bits or before[(prefix + 1) << width] - before[prefix << width] <= capacity:
            continue
        if own == depth:
            table, depth = np.repeat(table, 2), depth + 1
        span = depth - own - 1
        table[(2 * prefix + 1) << span : (2 * prefix + 2) << span] = n_buckets
        todo += [(bucket, 2 * prefix, own + 1), (n_buckets, 2 * prefix + 1, own + 1)]
        n_buckets += 1
    return table


def _fold(shared: np.ndarray, table: np.ndarray, held_bytes: int):
    """Rows of the documents, with the head of their text if its key may be shared, then the heads."""
    shift = 64 - int(len(table)).bit_length() + 1

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_head = TaskContext.get().partitionId() << 33
        heads: dict[bytes, list] = {}
        held = 0

        def handed_over() -> pa.RecordBatch:
            return _rows([
                (-best[1], None, head, int(table[key >> shift]) if shift < 64 else 0, key - (key >> 63 << 64), content, best[0], n, True)
                for content, (head, key, best, n) in heads.items()
            ])

        for batch in batches:
            rows = []
            for doc_id, n_chars, content in zip(batch["doc_id"].to_pylist(), batch["n_chars"].to_pylist(), normalised(batch["text"]), strict=True):
                key = xxhash.xxh3_64_intdigest(content)
                slot, head = key % MAP_BITS, None
                if shared[slot >> 5] >> (slot & 31) & 1:
                    best = (n_chars, -doc_id)
                    if content not in heads:
                        if heads and held + len(content) > held_bytes:
                            yield handed_over()
                            heads, held = {}, 0
                        heads[content] = [next_head, key, best, 0]
                        next_head, held = next_head + 1, held + len(content)
                    found = heads[content]
                    found[2], found[3], head = max(found[2], best), found[3] + 1, found[0]
                rows.append((doc_id, hashlib.sha256(content).hexdigest(), head, None, None, None, None, None, None))
            yield _rows(rows)
        yield handed_over()

    return fold


ENTRY = "doc_id long, sha256 string, head long, bucket long, key long, content binary, n_chars long, n long, is_head boolean"
_ENTRY = pa.schema([
    ("doc_id", pa.int64()), ("sha256", pa.string()), ("head", pa.int64()), ("bucket", pa.int64()), ("key", pa.int64()),
    ("content", pa.binary()), ("n_chars", pa.int64()), ("n", pa.int64()), ("is_head", pa.bool_()),
])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in _ENTRY]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ENTRY, strict=True)], schema=_ENTRY)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Heads in key order to (head, keep_id, group_size), joining the heads of equal bytes."""
    key, chain = None, []  # of the key: [content, best, rows, heads] for each different text

    def resolved() -> pa.RecordBatch:
        rows = [(head, -best[1], n) for _, best, n, heads in chain for head in heads]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["head", "keep_id", "group_size"])

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["key"] != key:
                done.append(resolved())
                key, chain = row["key"], []
            best = (row["n_chars"], -row["doc_id"])
            for link in chain:
                if link[0] == row["content"]:
                    link[1], link[2] = max(link[1], best), link[2] + row["n"]
                    link[3].append(row["head"])
                    break
            else:
                chain.append([row["content"], best, row["n"], [row["head"]]])
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0] if sum(map(len, done)) else done[0]
    yield resolved()


def find_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS, held_bytes: int = HELD_BYTES) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document.

    Of equal texts the one with the most code points stays, then the one with
    the smallest doc_id.
    """
    keys = docs.select("text").mapInArrow(_keys, "key long").groupBy("key").count()
    shared = stored(keys.where("count > 1").select("key"), "shared-keys")
    cells = shared.groupBy(F.shiftrightunsigned("key", 64 - MOST_BITS).alias("cell")).count().collect()
    table = directory({c["cell"]: c["count"] for c in cells}, MOST_BITS, bucket_keys)
    slot = F.pmod(F.col("key"), F.lit(MAP_BITS))
    words = shared.groupBy(F.shiftright(slot, 5).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {MAP_BITS}) % 32 as int))")).alias("bits")
    )
    bit_map = np.zeros(MAP_BITS // 32, np.uint32)
    for word in words.collect():
        bit_map[word["at"]] = word["bits"]
    texts = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), "text")
    entries = stored(texts.mapInArrow(_fold(bit_map, table, held_bytes), ENTRY), "dedup-entries")

    heads = entries.where("is_head").select("bucket", "key", "head", "doc_id", "n_chars", "n", "content")
    groups = heads.repartition("bucket").sortWithinPartitions("bucket", "key").mapInArrow(_chain, "head long, keep_id long, group_size long")
    members = entries.where("is_head is null").select("doc_id", "sha256", "head")
    alone = members.where("head is null").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha256")
    copied = members.where("head is not null").join(groups, "head").select("doc_id", "keep_id", "group_size", "sha256")
    return alone.unionByName(copied).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256")
    )
