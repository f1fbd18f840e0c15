"""SentencePiece encoding and decoding with N-best segmentations.

A piece vocabulary spans a lattice over a text: each piece that matches is an
edge weighted by its log-probability. The forward Viterbi pass gives the best
score up to every position. A search backward from the end uses these scores
as its estimate of the rest; the estimate is exact, so complete segmentations
come out best first.

No piece joins a letter to a non-letter or goes on after a space, so a text's
lattice falls apart into short, often repeated stretches. Those of many texts
are searched side by side, each different word once, and the best texts are put
together from them.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import sys
from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.llm.lattices import Lattices, code_points, every_character

SPACE = "▁"
LETTER = "[^\\W\\d_²³¹]"
STRETCH = re.compile(f" *{LETTER}+| *(?:(?!{LETTER})[^ ])+| +")
# Bytes of texts whose different words are looked up together.
TEXT_BYTES = 8_000_000
# Bytes of words a task remembers with the best ways to write them. Longer ones rarely come again, and so long a
# stretch is searched alone.
CACHE_BYTES = 350_000_000
CACHE_LONGEST = 100

ENCODED = T.StructType([
    T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("score", T.DoubleType()),
    T.StructField("alternatives", T.ArrayType(T.StructType([
        T.StructField("score", T.DoubleType()),
        T.StructField("changes", T.ArrayType(T.StructType([
            T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType()),
            T.StructField("ids", T.ArrayType(T.IntegerType()))])))])))])
ENCODED_ARROW = pa.struct([
    ("ids", pa.list_(pa.int32())), ("score", pa.float64()),
    ("alternatives", pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([
        ("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))])))])


@dataclass
class Vocabulary:
    """Pieces with ids and log-probabilities, and the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    bytes_: list[int]
    endings: dict = field(init=False)
    unseen: float = field(init=False)
    separable: bool = field(init=False)

    def __post_init__(self):
        # By character from a piece's end: the piece that starts there, if any, and what comes before.
        self.endings = {}
        for piece, edge in self.pieces.items():
            nodes = self.endings
            for character in piece[:0:-1]:
                nodes = nodes.setdefault(character, [None, {}])[1]
            nodes.setdefault(piece[0], [None, {}])[0] = edge
        self.walked, self.first, self.second, self.into = "", [0.0], [-math.inf], [None]
        self.unseen = min((s for _, s in self.pieces.values()), default=0.0) - 1
        self.separable = all(STRETCH.fullmatch(p) for p in self.pieces)

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """From a SentencePiece model with byte pieces.

        Merge-based models keep ranks instead of probabilities. Their pieces
        get those of Zipf's law by rank: 1 / (rank + 2), not normalised.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ranked = all(model.get_score(i) == int(model.get_score(i)) for i in plain)
        bytes_ = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls({model.id_to_piece(i).replace(SPACE, " "): (i, -math.log(rank + 2) if ranked else model.get_score(i))
                    for rank, i in enumerate(plain)}, bytes_)

    def spelled(self, character: str) -> tuple[tuple[int, ...], float]:
        """Ids and score of a character as bytes."""
        raw = character.encode("utf-8", "surrogatepass")
        return tuple(self.bytes_[b] for b in raw), self.unseen * len(raw)

    def best(self, text: str) -> tuple[tuple[int, ...], float, float]:
        """Ids and score of the best segmentation, and how much less the second best scores.

        The scores up to a place only depend on the text before it, so those of
        what this text shares with the last one are used again.
        """
        size, endings = len(text), self.endings
        first, second, into = self.first, self.second, self.into
        shared = 0
        for a, b in zip(text, self.walked):
            if a != b:
                break
            shared += 1
        self.walked = text
        del first[shared + 1:], second[shared + 1:], into[shared + 1:]
        for last in range(shared, size):
            node = endings.get(text[last])
            if node is None or node[0] is None:
                ids, weight = self.spelled(text[last])
                top, next_, way = first[last] + weight, second[last] + weight, (last, ids)
            else:
                top, next_, way = -math.inf, -math.inf, None
            start = last
            while node is not None:
                edge, nodes = node
                if edge is not None:
                    score = first[start] + edge[1]
                    if score >= top:
                        other = second[start] + edge[1]
                        next_ = top if top > other else other
                        top, way = score, (start, edge[0])
                    elif score > next_:
                        next_ = score
                if not start:
                    break
                start -= 1
                node = nodes.get(text[start])
            first.append(top)
            second.append(next_)
            into.append(way)
        ids: list[int] = []
        at = size
        while at:
            at, piece = into[at]
            if isinstance(piece, int):
                ids.append(piece)
            else:
                ids += piece[::-1]
        return tuple(ids[::-1]), first[size], first[size] - second[size]

    def _edges(self, text: str, end: int) -> list[tuple[int, int | tuple[int, ...], float]]:
        """Start, piece and weight of every edge of the lattice that ends at ``end``, by start."""
        edges, nodes = [], self.endings
        for start in range(end - 1, -1, -1):
            edge, nodes = nodes.get(text[start], (None, None))
            if edge is not None:
                edges.append((start, *edge))
            if nodes is None:
                break
        if text[end - 1] not in self.pieces:
            edges.insert(0, (end - 1, *self.spelled(text[end - 1])))
        return edges[::-1]

    def segmentations(self, text: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a text (fewer if there are no more), best first."""
        size = len(text)
        best = [0.0]
        # Edges by end: best score from the text's start through the edge, its start, its piece.
        into: list[list[tuple[float, int, int | tuple[int, ...]]]] = [[]]
        for end in range(1, size + 1):
            into.append([(best[start] + weight, start, piece) for start, piece, weight in self._edges(text, end)])
            best.append(max(e[0] for e in into[end]))
        found: list[tuple[float, tuple[int, ...]]] = []
        # Partial segmentations from the end, best first: minus the total, a number for ties, the place
        # reached, the score from there on, the pieces from there on. As totals are exact, each entry
        # leads to a text of its own with that score, so no more entries are needed than texts are wanted.
        waiting: list[tuple] = [(-best[size], 0, size, 0.0, None)]
        order = 0
        while waiting:
            _, _, at, behind, pieces = waiting.pop(0)
            if at == 0:
                ids: list[int] = []
                while pieces:
                    piece, pieces = pieces
                    if isinstance(piece, int):
                        ids.append(piece)
                    else:
                        ids += piece
                found.append((behind, tuple(ids)))
                continue
            room = n - len(found)
            for score, start, piece in into[at]:
                total = -score - behind
                if len(waiting) < room or total < waiting[-1][0]:
                    order += 1
                    insort(waiting, (total, order, start, behind + score - best[start], (piece, pieces)))
                    del waiting[room:]
        return found


Found = tuple[tuple[int, ...], float, float]
Ways = list[tuple[float, tuple[int, ...]]]


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    letters = np.zeros(sys.maxunicode + 1, bool)
    for run in re.finditer(f"{LETTER}+", every_character()):
        letters[run.start():run.end()] = True
    return letters


def _words(texts: pa.StringArray, separable: bool) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts, and where those of each text begin (one more for the end).

    Each text gets a space before it, and each word has the spaces before it.
    A text that is not separable is one word; an empty one has none.
    """
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")).fill_null("")
    _, offsets, data = spaced.buffers()
    ends = np.frombuffer(offsets, np.int32)[:len(texts) + 1]
    begins = np.zeros(ends[-1], bool)
    if separable and len(begins):
        spaces = np.frombuffer(data, np.uint8, len(begins)) == ord(" ")
        begins[1:] = spaces[1:] & ~spaces[:-1]
    begins[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(begins)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, ends[-1]).astype(np.int32)), data)
    return words, np.searchsorted(starts, ends)


class Encoder:
    """Encodes whole texts; remembers the best ways to write words that differ between segmentations, in about ``CACHE_BYTES``."""

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n, self.held = vocabulary, n, 0
        self.lattices = Lattices(vocabulary.pieces, vocabulary.endings, vocabulary.spelled)
        self.known: dict[str, Ways] = {}

    def _stretches(self, word: str) -> list[str]:
        return STRETCH.findall(" " + word) if self.vocabulary.separable else [" " + word]

    def word(self, text: str) -> Found:
        """The best way to write a word with the spaces before it, and what the second best costs more."""
        parts = [self.vocabulary.best(p) for p in self._stretches(text)]
        return tuple(chain.from_iterable([p[0] for p in parts])), sum([p[1] for p in parts]), min([p[2] for p in parts])

    def _all_words(self, words: list[str]) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """What ``word`` gives for each of ``words``, which start with a space of their own: ids, scores and costs."""
        points, ends = code_points("".join(words)), np.cumsum([0, *map(len, words)])
        begins = np.zeros(len(points), bool)
        if self.vocabulary.separable:
            letters = _letters()[points]
            begins[1:] = (letters[1:] != letters[:-1]) & (points[:-1] != ord(" "))
        begins[ends[:-1]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(starts, append=len(points))
        alone = lengths > CACHE_LONGEST
        ids, scores, costs = self.lattices.best(points, starts[~alone], lengths[~alone])
        if alone.any():
            long = [points[start:start + length].tobytes().decode("utf-32-le") for start, length in zip(starts[alone], lengths[alone])]
            # A stretch after a space is a word.
            more = [self.word(text[1:]) if text[0] == " " else self.vocabulary.best(text) for text in long]
            order = np.argsort(np.argsort(alone, kind="stable"))
            ids = pa.concat_arrays([ids, pa.array([f[0] for f in more], ids.type)]).take(pa.array(order))
            scores, costs = (np.concatenate([part, [f[k] for f in more]])[order] for k, part in ((1, scores), (2, costs)))
        firsts = np.searchsorted(starts, ends)
        if words:
            scores, costs = np.add.reduceat(scores, firsts[:-1]), np.minimum.reduceat(costs, firsts[:-1])
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(firsts)), ids.values), scores, costs

    def ways(self, word: str) -> Ways:
        """The ``n`` best ways to write a word."""
        if word in self.known:
            return self.known[word]
        ways: Ways = [(0.0, ())]
        for part in self._stretches(word):
            more = self.vocabulary.segmentations(part, self.n)
            ways = sorted([(a + b, x + y) for a, x in ways for b, y in more], key=lambda w: -w[0])[:self.n]
        if len(word) <= CACHE_LONGEST:
            # A text, a list and their place in the table, then two tuples, a number and ids for each way.
            self.held += 250 + 4 * len(word) + sum([150 + 8 * len(ids) for _, ids in ways])
            if self.held > CACHE_BYTES:
                self.known.clear()
                self.held = 0
            self.known[word] = ways
        return ways

    def encode(self, text: str) -> dict:
        """Ids of the best segmentation, and the next best ones as changes to it."""
        return self.encode_all([text])[0].as_py()

    def encode_all(self, texts: pa.StringArray | list[str | None]) -> pa.StructArray:
        """What ``encode`` gives for each text, null for null. A word is looked up once for all texts."""
        texts = pa.array(texts, pa.string())
        split, firsts = _words(texts, self.vocabulary.separable)
        coded = split.dictionary_encode()
        at, words = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        pieces, scores, costs = self._all_words(words)
        # The place of each word's first id.
        starts = np.concatenate([[0], np.cumsum(np.diff(pieces.offsets)[at])])
        scores, costs = scores[at], costs[at]
        totals, others = [], []
        for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            totals.append(math.fsum(scores[first:end].tolist()))
            others.append(self._alternatives(words, at[first:end], totals[-1], costs[first:end], starts[first:end + 1] - starts[first]))
        none = texts.is_null()
        ids = pa.ListArray.from_arrays(pa.array(starts[firsts], pa.int32()), pieces.take(coded.indices).flatten(), mask=none)
        fields = [ENCODED_ARROW.field(i) for i in range(ENCODED_ARROW.num_fields)]
        return pa.StructArray.from_arrays([ids, pa.array(totals, pa.float64()), pa.array(others, fields[2].type)], fields=fields, mask=none)

    def _alternatives(self, words: list[str], at: np.ndarray, score: float, costs: np.ndarray, starts: np.ndarray) -> list[dict]:
        """The next best segmentations of the text of the words ``at``, from what the second choice of each costs and where its ids start."""
        # Only the words with the cheapest second choice can differ in the n best texts.
        open_: list[int] = []
        while len(open_) < min(self.n - 1, len(at)) and costs[least := int(costs.argmin())] < math.inf:
            open_.append(least)
            costs[least] = math.inf
        texts: list[tuple[float, tuple]] = [(0.0, ())]
        for i in sorted(open_):
            ways = self.ways(words[at[i]][1:])
            texts = heapq.nsmallest(self.n, ((cost + ways[0][0] - score_, changes if not k else (*changes, (i, way)))
                                             for cost, changes in texts for k, (score_, way) in enumerate(ways)))
        return [{"score": score - cost, "changes": [{"start": int(starts[i]), "length": int(starts[i + 1] - starts[i]), "ids": way}
                                                    for i, way in changes]} for cost, changes in texts[1:]]


# Python workers outlive their tasks, and so does what they have encoded before.
_ENCODERS: dict[tuple[str, int], Encoder] = {}


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices whose texts have about ``TEXT_BYTES``."""
    read = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(read)) + 1).tolist(), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]))


def _spellings(vocabulary: Vocabulary) -> pa.Array:
    """The bytes that each id stands for; null for ids that stand for none."""
    spelled = {i: p.encode() for p, (i, _) in vocabulary.pieces.items()} | {i: bytes([b]) for b, i in enumerate(vocabulary.bytes_)}
    return pa.array([spelled.get(i) for i in range(max(spelled) + 1)], pa.binary())


def _decoded(ids: pa.ListArray, spellings: pa.Array) -> pa.Array:
    """The text of each list of ids, without the space before its first word; null for null."""
    pieces = pa.ListArray.from_arrays(ids.offsets, spellings.take(ids.values), mask=ids.is_null())
    return pc.utf8_slice_codeunits(pc.binary_join(pieces, b"").cast(pa.string()), 1)


def encode(docs: DataFrame, model_file: str, n: int = 3, into: str = "encoded", restored: str | None = None) -> DataFrame:
    """``docs`` with a struct ``into``: ids and score of the best segmentation, and the next ``n - 1``.

    An alternative lists its ``changes``: ``length`` ids from ``start`` give way
    to other ids. Segmentations with equal scores come in a fixed order. A null text gives null,
    an empty one no ids. ``restored`` names a column for whether the ids decode to the text.
    Columns with the names of results are replaced.
    """
    vocabulary = Vocabulary.load(model_file)
    docs = docs.drop(into, *([restored] if restored else []))
    spellings = _spellings(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get((model_file, n)) or _ENCODERS.setdefault((model_file, n), Encoder(vocabulary, n))
        for batch in batches:
            for part in _parts(batch):
                added = [encoder.encode_all(part.column("text"))]
                if restored:
                    added.append(pc.equal(_decoded(added[0].field("ids"), spellings), part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, into, *([restored] if restored else [])])

    fields = [T.StructField(into, ENCODED), *([T.StructField(restored, T.BooleanType())] if restored else [])]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *fields]))


def decode(encoded: DataFrame, model_file: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """``encoded`` with the text that each array of ``ids`` stands for; null for null."""
    spellings = _spellings(Vocabulary.load(model_file))
    encoded = encoded.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(batch.column(ids), spellings)], [*batch.schema.names, into])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(into, T.StringType())]))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, with the two next best segmentations, and whether the ids decode to its text."""
    docs, model_file = spark.read.parquet(f"{data_dir}/documents.parquet"), model_file or default_model()
    found = encode(docs.select("doc_id", "text"), model_file, restored="restored")
    return found.select("doc_id", F.size("encoded.ids").cast("long").alias("n_pieces"), "encoded.*", "restored")


def encode_texts(docs: DataFrame, model_file: str, n: int = 3) -> DataFrame:
    """``doc_id``, number of pieces, ids, score and alternatives of every text."""
    found = encode(docs.select("doc_id", "text"), model_file, n)
    return found.select("doc_id", F.size("encoded.ids").cast("long").alias("n_pieces"), "encoded.*")
