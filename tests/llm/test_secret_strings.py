"""Secrets against a plain search of every window; all keys and tokens here are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from songlake.llm import secret_strings
from songlake.llm.queries import secret_scan

LETTERS = string.ascii_letters + string.digits + "+/"
OLD_PATHS = r"^(/?[A-Za-z_-]*[0-9]{0,4}/)+[A-Za-z_-]*[0-9]{0,4}$"


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    found = []
    forms = [
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
        ("access", r"(AKIA[A-Z0-9]+)", 18), ("hex", r"([0-9a-f]+)", 16),
    ]
    for rank, (kind, pattern, least) in enumerate(forms):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if len(m[1]) >= least]
    return sorted(found)


def random_spans(text: str, known: list) -> list[tuple[int, int]]:
    """From the first to the last window of 20 characters with high entropy, in every unexplained string."""
    found = []
    for m in re.finditer(secret_strings.CANDIDATE, text):
        if any(k[0] < m.end() and m.start() < k[2] for k in known) or any(re.search(p, m[0]) for p in secret_strings.ALLOWED):
            continue
        limit = next(bits for pattern, bits in secret_strings.LIMITS if re.search(pattern, m[0]))
        hot = []
        for at in range(len(m[0]) - 19):
            counts = Counter(m[0][at : at + 20]).values()
            if -sum(n / 20 * math.log2(n / 20) for n in counts) > limit:
                hot.append(at)
        if hot:
            found.append((m.start() + hot[0], m.start() + hot[-1] + 20))
    return found


def made_up_texts() -> list[str]:
    rng = random.Random(9)

    def some(letters: str, n: int) -> str:
        return "".join(rng.choice(letters) for _ in range(n))

    texts = ["", "plain words only", "a" * 40 + some(LETTERS, 40) + "b" * 40, "dir12/file-name/part_3/" * 3, some(LETTERS, 5000)]
    for n in range(60):
        parts = [some(string.ascii_lowercase, 6), some(LETTERS, 10 + n), some("0123456789ABCDEF", 32), some("0123456789abcdef", 20 - n % 9)]
        parts += [f'Api_Key = "{some(LETTERS, 8 + n % 9)}"', "AKIA" + some(string.ascii_uppercase, 12 + n % 4), "ü✓" + some("ab/1", 30), "2024-01-02" * 3]
        rng.shuffle(parts)
        texts.append(" ".join(parts[: 1 + n % 8]))
    return texts


def test_equals_search_of_every_window(spark):
    texts = [None, *made_up_texts()]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, known string")
    rows = {r["doc_id"]: r for r in secret_strings.find_secrets(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        known = base_spans(text or "")
        assert [(s["start"], s["rank"], s["end"], s["kind"]) for s in rows[i]["known"]] == known
        assert [(s["start"], s["end"]) for s in rows[i]["random"]] == random_spans(text or "", known)
    assert sum(len(r["random"]) for r in rows.values()) > 50


def test_paths_are_allowed_as_before():
    pattern = next(p for p in secret_strings.ALLOWED if "/" in p)
    rng = random.Random(2)
    for _ in range(5000):
        value = "".join(rng.choice("ab1234/_") for _ in range(rng.randrange(1, 12)))
        assert bool(re.search(pattern, value)) == bool(re.search(OLD_PATHS, value)), value


def test_very_long_strings(spark):
    rng = random.Random(4)
    image = "".join(rng.choice(LETTERS) for _ in range(200_000))
    docs = spark.createDataFrame([(1, "data:" + image), (2, "/a1b" * 50_000)], "doc_id long, text string")
    rows = {r["doc_id"]: r["random"] for r in secret_strings.find_secrets(docs).collect()}
    assert [(s["start"], s["end"]) for s in rows[1]] == [(5, 200_005)] or rows[1][0]["end"] > 199_900
    assert rows[2] == []


@pytest.mark.parametrize("table", ["lake_small", "lake_odd"])
def test_digests_of_stored_documents(spark, table, request):
    lake = request.getfixturevalue(table)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{lake}/documents.parquet").collect()}
    for row in secret_scan(spark, lake).collect():
        known = base_spans(texts[row["doc_id"]])
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in known)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(s[3] == k for s in known) for k in ("assign", "access", "hex")]
        assert set(listed.split(",")) <= set(row["spans"].split(","))
