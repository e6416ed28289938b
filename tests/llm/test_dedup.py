"""Exact, near and passage-level duplicates against brute force on small rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash

from songlake.llm import exact_dedup, repeats, simhash
from songlake.llm.graph import components
from tests.llm.conftest import odd_texts, prose


def rows_by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


@pytest.mark.parametrize("held_bytes", [1, 1 << 20])
def test_equal_texts_without_white_space_share_the_longest_original(odd_docs, held_bytes):
    groups: dict[str, list] = {}
    for i, text in enumerate(odd_texts()):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    found = rows_by_id(exact_dedup.find_copies(odd_docs, bucket_keys=1, held_bytes=held_bytes))
    assert len(found) == len(odd_texts())
    for text, members in groups.items():
        for _, i in members:
            assert found[i]["keep_id"] == min(members)[1]
            assert found[i]["group_size"] == len(members)
            assert found[i]["kept"] == (i == min(members)[1])
            assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_directory_splits_only_full_buckets():
    table = exact_dedup.directory({0: 5, 1: 5, 12: 1}, bits=4, capacity=6)
    assert len(table) == 16
    assert table[0] != table[1]
    assert len(set(table[8:])) == 1


def test_different_texts_with_one_key_stay_apart():
    import pyarrow as pa

    names = ["bucket", "key", "head", "doc_id", "n_chars", "n", "content"]
    heads = [(0, 7, 1, 10, 3, 2, b"abc"), (0, 7, 2, 11, 3, 1, b"xyz"), (0, 7, 3, 9, 3, 1, b"abc")]
    batch = pa.RecordBatch.from_pylist([dict(zip(names, h, strict=True)) for h in heads])
    found = {r["head"]: (r["keep_id"], r["group_size"]) for b in exact_dedup._chain(iter([batch])) for r in b.to_pylist()}
    assert found == {1: (9, 3), 3: (9, 3), 2: (11, 1)}


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_groups_equal_brute_force(odd_docs):
    prints = {i: brute_fingerprint(t) for i, t in enumerate(odd_texts())}
    groups = brute_groups(prints, 2)
    for i, row in rows_by_id(simhash.near_groups(odd_docs)).items():
        assert row["fingerprint"] % (1 << 64) == prints[i]
        assert row["component_id"] == groups[i]


@pytest.mark.parametrize("node_size", [1, 40, 10_000])
def test_trie_join_finds_every_link(spark, node_size):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = set(centres.tolist())
    for value in centres.tolist():
        for _ in range(6):
            for _ in range(rng.integers(1, 4)):
                value ^= 1 << int(rng.integers(0, 64))
            values.add(value)
    prints = {v - (v >> 63 << 64): v for v in values}
    links = simhash.near_links(spark.createDataFrame([(k,) for k in prints], "fingerprint long"), 2, node_size)
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert {k: roots.get(k, k) for k in prints} == brute_groups(prints, 2)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (901, 900), (5, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert roots == {i: 0 for i in range(1, 201)} | {901: 900}


def brute_repeats(texts: list[str | None]) -> list[tuple[int, int, bytes]]:
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        found.append((sum(gone), (b"\0" + gone).count(b"\0\1"), bytes(x for x, y in zip(data, gone, strict=True) if not y)))
    return found


def test_repeated_passages_equal_brute_force(spark, odd_docs):
    passage = prose(9, 40)
    texts = [t and t[:5000] for t in odd_texts()] + [prose(20 + i, 9) + passage[i : 150 + i] + prose(50 + i, 30) for i in range(12)] + ["ab" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = rows_by_id(repeats.remove_repeats(docs))
    for i, expected in enumerate(brute_repeats(texts)):
        assert (found[i]["n_removed"], found[i]["n_spans"], bytes(found[i]["kept"])) == expected


def test_a_repeated_row_keeps_its_text(spark):
    docs = spark.createDataFrame([(1, prose(7, 80))] * 2, "doc_id long, text string")
    assert [r["n_removed"] for r in repeats.remove_repeats(docs).collect()] == [0, 0]


def test_empty_tables(no_docs):
    assert exact_dedup.find_copies(no_docs).count() == 0
    assert simhash.near_groups(no_docs).count() == 0
    assert repeats.remove_repeats(no_docs).count() == 0
