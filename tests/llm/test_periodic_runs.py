"""Periodic runs against a scan over all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tracewise.llm import periodic_runs


def plain_runs(words):
    """Every stretch that repeats with period q, if q is its smallest period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            smaller = any(all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
    return sorted(found)


def made_up_words(draw):
    words = []
    for _ in range(draw.randrange(8)):
        few = [draw.randrange(3) for _ in range(draw.randrange(1, 9))]
        words += draw.choice([few * draw.randrange(9), few, [draw.randrange(50) for _ in range(20)], words[:draw.randrange(1, 20)] * 5])
        words = words[:250]
    return words


def test_runs_of_many_texts_at_once():
    draw = random.Random(7)
    total = 0
    for _ in range(300):
        texts = [made_up_words(draw) for _ in range(draw.randrange(1, 5))]
        sizes = [len(t) for t in texts]
        firsts = np.cumsum(sizes) - sizes
        got = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), np.repeat(np.arange(len(texts)), sizes))
        want = sorted((a + int(first), n, q) for first, t in zip(firsts, texts) for a, n, q in plain_runs(t))
        assert got == want
        total += len(want)
    assert total > 500


def test_very_long_texts():
    for words, runs in ((np.zeros(200_000, int), 1), (np.tile([0, 0, 0, 0, 0, 0, 1, 2], 20_000), 20_001), (np.tile(np.arange(3000), 40), 1)):
        assert len(periodic_runs.find_runs(words, np.zeros(len(words), int))) == runs


def test_summary_of_odd_texts(spark):
    texts = {1: None, 2: "", 3: " \t\n", 4: "a b c", 5: "\x0bno no no no\x0cno no\r\n", 6: "x " + "é ü " * 5 + "y", 7: "a\u00a0a " * 6,
             8: "go go go go go go stop " * 4, 9: "w " * 100_000}
    df = spark.createDataFrame(list(texts.items()) + [(5, texts[5]), (None, texts[5])], "doc_id long, text string")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = periodic_runs.summarize_runs(df.selectExpr("*", "0 AS runs", "0 AS key", "0 AS best").repartition(3)).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        words = (texts[r.doc_id or 5] or "").encode().split()
        runs = [(0, 100_000, 1)] if r.doc_id == 9 else plain_runs(words)
        kept = [w for i, w in enumerate(words) if not any(a + q <= i < a + n for a, n, q in runs)]
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=None)
        assert (r.n_words, r.n_runs) == (len(words), len(runs))
        assert (r.start, r.length, r.period) == (best or (None, None, None))
        assert r.exponent_milli == (best and 1000 * best[1] // best[2])
        assert r.runs_sha256 == sha("".join(f"{a},{n},{q}\n" for a, n, q in runs))
        assert r.collapsed_sha256 == sha(b" ".join(kept).decode())
    assert periodic_runs.summarize_runs(df.limit(0)).count() == 0
