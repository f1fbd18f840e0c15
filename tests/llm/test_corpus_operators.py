"""Archives, chat texts, pieces, repeated passages and near-duplicates on small rows."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import xxhash

from tracewise.llm import captures, chat, chunks, pieces, simhash
from tracewise.llm.gray_index import linked_sets


def test_archives_give_back_every_page_in_order(spark):
    # Made-up pages; one payload holds what looks like a record border.
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [(5, "http://www.b.example/x", "same", day), (3, "http://b.example/x", "same", day - dt.timedelta(1)),
             (9, "http://a.example:8080/?q=1", None, day), (2, None, "", None), (7, "http://[bad", tricky, day), (8, "http://b.example/é", "é", day)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, captured_at timestamp").repartition(3)
    got = captures.archive_and_index(df).collect()
    sha = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    kept = {5: 3, 9: 2}
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == sorted(
        (i, len((h or "").encode()), sha(h), "revisit" if i in kept else "response", kept.get(i)) for i, _, h, _ in pages)
    order = [(r.url_key, r.captured_at) for r in got]
    assert order == sorted(order) and [r.page_id for r in got if r.url_key == "example,b)/x"] == [3, 5]
    assert captures.archive_and_index(df, min_revisit_bytes=5).where("record_type = 'revisit'").count() == 0


def test_captures_of_large_pages_and_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(captures, "LARGE_PAGE", 100)
    monkeypatch.setattr(captures, "ARCHIVE_BYTES", 1000)
    monkeypatch.setattr(captures, "ENTRIES_PER_RANGE", 50)
    pages = spark.range(300).selectExpr("id AS page_id", "concat('http://', id % 7, '.example/') AS url",
                                        "repeat(id, IF(id % 10 = 0, 200, 5)) AS html", "timestamp_seconds(id * 37 % 101) AS captured_at")
    got = captures.archive_and_index(pages.unionByName(pages.where("page_id = 20"))).collect()
    assert sorted(r.page_id for r in got) == sorted([*range(300), 20]) and {r.record_type for r in got} == {"response"}
    order = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert order == sorted(order)
    held = {}
    for r in got:
        held[r.archive] = held.get(r.archive, 0) + r.payload_bytes
    assert len({r.archive for r in got}) >= 30 and max(held.values()) <= 1000
    assert captures.archive_and_index(pages.limit(0)).count() == 0


def test_loser_tree_merges_runs():
    draw = random.Random(3)
    for k in (1, 2, 3, 7):
        runs = [sorted(draw.choices("abcdef", k=draw.randrange(6))) for _ in range(k)]
        entries = [iter([{"url_key": c, "captured_at": 0, "page_id": i} for c in r]) for i, r in enumerate(runs)]
        assert [e["url_key"] for e in captures.LoserTree(entries)] == sorted(c for r in runs for c in r)


def test_chat_output_reads_back(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 1, "assistant", "</s>[INST] \\ok\\[/INST]"), (1, 0, "user", "<s>\\</s> "), (2, 0, "assistant", "first"), (2, 1, None, None),
             (3, 0, "system", "é"), (3, 1, "user", " [/INST]"), (3, 2, "assistant", "")]
    got = {r.conv_id: r for r in chat.digest_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for c in (1, 2, 3):
        mine = [(r or "", t or "") for _, _, r, t in sorted((t for t in turns if t[0] == c), key=lambda t: t[1])]
        trained = "".join(t for r, t in mine if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(mine), sha("".join(f"{r}\n{t}\n" for r, t in mine)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(trained), sha(trained))
    assert [got[c].first_invalid_turn for c in (1, 2, 3)] == [None, 0, None]


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.default_model()


def test_best_segmentations_match_all_segmentations(model_file):
    v = pieces.Vocabulary.load(model_file)

    def every(t):
        if not t:
            return [(0.0, ())]
        out = [(v.pieces[t[:e]][1] + s, (v.pieces[t[:e]][0], *ids)) for e in range(1, len(t) + 1) if t[:e] in v.pieces for s, ids in every(t[e:])]
        if t[0] not in v.pieces:
            raw = t[0].encode()
            out += [(v.unseen * len(raw) + s, (*[v.bytes_[b] for b in raw], *ids)) for s, ids in every(t[1:])]
        return out

    for text in ("the cat", "a  b é", "  x", "x ", "token=1", "ab\ncd", "▁q", "the the"):
        known = {ids: s for s, ids in every(" " + text)}
        got = pieces.Encoder(v, 4).encode(text)
        ways = [(got["score"], tuple(got["ids"]))]
        for a in got["alternatives"]:
            ids = list(got["ids"])
            for c in sorted(a["changes"], key=lambda c: -c["start"]):
                ids[c["start"]:c["start"] + c["length"]] = c["ids"]
            ways.append((a["score"], tuple(ids)))
        assert len({w[1] for w in ways}) == len(ways) and all(known[ids] == pytest.approx(s) for s, ids in ways)
        assert [w[0] for w in ways] == pytest.approx(sorted(known.values(), reverse=True)[:4])


def test_words_are_looked_up_once_for_all_texts(model_file, monkeypatch):
    encoder, asked = pieces.Encoder(pieces.Vocabulary.load(model_file), 3), []
    word = encoder.word
    monkeypatch.setattr(encoder, "word", lambda w: asked.append(w) or word(w))
    long = "1" * (pieces.CACHE_LONGEST + 1)  # not remembered afterwards
    texts = [f"a {long}", None, f"{long} a  b {long}", ""]
    got = encoder.encode_all(texts).to_pylist()
    assert asked.count(long) == 1
    assert got == [None if t is None else encoder.encode(t) for t in texts]
    assert encoder.encode_all([None, ""]).to_pylist() == [None, {"ids": [], "score": 0.0, "alternatives": []}]


def test_short_stretches_are_searched_side_by_side(model_file, monkeypatch):
    vocabulary, alone = pieces.Vocabulary.load(model_file), []
    best = vocabulary.best
    monkeypatch.setattr(vocabulary, "best", lambda t: alone.append(t) or best(t))
    long = "=" * (pieces.CACHE_LONGEST + 1)
    texts = ["the cat, the dog.\nThe  end ", None, "", "  ", f"日本語。😀é{long}a1 x", "²a_b\0 ▁", "unbelievable"]
    got = pieces.Encoder(vocabulary, 3).encode_all(texts).to_pylist()
    assert alone == [long]
    for text, found in zip(texts, got):
        if text:
            parts = [best(s) for s in pieces.STRETCH.findall(" " + text)]
            assert found["ids"] == [i for p in parts for i in p[0]] and found["score"] == pytest.approx(sum(p[1] for p in parts))
            second = max((a["score"] for a in found["alternatives"]), default=-math.inf)
            assert found["score"] - second == pytest.approx(min(p[2] for p in parts))


def test_decoding_restores_texts(spark, model_file):
    texts = [None, "", " ", "a  b\n\tc", "▁ 😀 é", "word " * 5000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    back = pieces.decode(pieces.encode_texts(df, model_file), model_file)
    assert [r.text for r in back.orderBy("doc_id").collect()] == texts


def test_encoded_documents_are_decoded_again(spark, model_file, scratch):
    texts = [None, "", "a  b\n\tc", "▁ 😀 é"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert {r.doc_id: r.restored for r in pieces.encoded_documents(spark, scratch).collect()} == {0: None, 1: True, 2: True, 3: True}


def test_shifted_passages_are_found(spark):
    draw = random.Random(5)
    words = lambda n: " ".join("".join(draw.choices("abcdefghijé", k=draw.randrange(2, 9))) for _ in range(n))
    passage = words(70)
    texts = [words(200) + " " + passage + " " + words(90), words(33) + " " + passage, words(300), None, "", words(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in chunks.repeated_passages(df).collect()}
    assert set(got) == {0, 1}
    assert sum(len(r.removable) for r in got.values()) == 1
    for i, r in got.items():
        assert all(texts[i][s["start"]:s["end"]] in passage for s in r.shared)
    assert chunks.repeated_passages(df.limit(0)).count() == 0


def test_copies_within_one_text_are_removable(spark):
    draw = random.Random(7)
    words = lambda n: " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(3, 9))) for _ in range(n))
    passage, period = words(60), words(20)
    texts = [" ".join(f"{words(9)}, {passage}" for _ in range(3)), f"{words(30)} {passage}", " ".join([period] * 10)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in chunks.repeated_passages(df).collect()}
    cut = {i: [texts[i][s.start:s.end] for s in r.removable] for i, r in got.items()}
    assert cut[0] == [passage] * 2 and cut[1] == [passage] and got[0].first_in == got[1].first_in == [0]
    # Of a text that goes on repeating itself, the first copy of every 51 words stays whole.
    assert got[2].removable[0].start == len(" ".join(texts[2].split()[:70])) and got[2].removable[0].end == len(texts[2])


def test_passages_of_short_words_are_found_to_their_ends(spark):
    draw = random.Random(3)
    words = lambda n, k=1: " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=k)) for _ in range(n))
    pairs = [(words(51), words(50, 9)) for _ in range(40)]
    # Both texts of a pair share 51 words of one letter, and 50 long words, which are too few.
    texts = [f"{words(30, 5)} {short} {words(30, 6)} {long} {words(5, 7)}" for short, long in pairs for _ in range(2)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.shared] for r in chunks.repeated_passages(df).collect()}
    assert got == {i: [pairs[i // 2][0]] for i in range(80)}


@pytest.mark.parametrize("letters", ["abcdefghijklm", "абвгдежзик", "日月火水木金土"])
def test_passages_of_51_words_are_found_anywhere(letters):
    draw = random.Random(11)
    words = lambda n: " ".join("".join(draw.choices(letters, k=draw.randrange(3, 9))) for _ in range(n))
    missed = 0
    for _ in range(200):
        passage, covered = words(51), set()
        (known, _, _), (digests, starts, ends) = (chunks.chunks(f"{words(40)} {passage} {words(40)}") for _ in range(2))
        for d, a, b in zip(digests, starts.tolist(), ends.tolist()):
            covered |= set(range(a, b)) if d in set(known) else set()
        missed += len(covered) < 150
    assert missed <= 4


def test_linked_sets_match_all_pairs():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = [b ^ (np.uint64(1) << np.uint64(k)) ^ (np.uint64(1) << np.uint64(k // 2)) for b in base[:20] for k in range(0, 60, 7)]
    values = np.unique(np.concatenate((base, near)))
    label = linked_sets(values, np.zeros(len(values), np.int64), 3)
    sets = {i: {i} for i in range(len(values))}
    for i in range(len(values)):
        for j in range(i):
            if int(values[i] ^ values[j]).bit_count() <= 3 and sets[i] is not sets[j]:
                sets[i] |= sets[j]
                for k in sets[i]:
                    sets[k] = sets[i]
    assert [min(sets[i]) for i in range(len(values))] == label.tolist()


def test_near_duplicates_keep_one_of_each_group(spark, scratch):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(4, text), (2, text.upper()), (9, "other words here now"), (7, None), (8, " "), (9, "other words here now"), (None, "no id")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    for limit in (simhash.MAX_BUCKET, 1):
        distinct = simhash.fingerprints(docs, "doc_id", 3).select("fingerprint").distinct()
        assert simhash.near_links(distinct, max_bucket=limit).count() == 0
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(4, 2), (2, 2), (9, 9), (7, 7), (8, 7), (None, None)}
    assert simhash.drop_near_duplicates(docs).count() == 4
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    """Bits set in over half of the hashes of all three-word shingles."""
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_reported_fingerprints_and_groups_match_a_plain_version(spark, scratch):
    draw = random.Random(8)
    words = ["Élan", "ELAN", "a", "b\u00a0c", "😀", *[f"w{i}" for i in range(40)]]
    texts = [None, "", " \t\n", "One", "one", "Two  words", "x y z " * 300]
    for _ in range(40):
        long = draw.choices(words, k=draw.randrange(1, 400))
        texts += [" ".join(long), "\n".join([*long, "end"])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    marks = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in group[:]:
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_documents(spark, scratch).collect()}
    assert got == {i: (f"{m:016x}", g) for i, (m, g) in enumerate(zip(marks, group))}
    assert len(set(group)) < len(texts) - 10
