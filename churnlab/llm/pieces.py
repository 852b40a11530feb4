"""N-best SentencePiece segmentation: A* search backwards over the piece lattice, with exact forward scores."""

from __future__ import annotations

import heapq
import math
import os
from array import array
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.sources.tables import read_table

SPACE = "▁"  # stands for a space within pieces
MODEL = "piece_bpe_32k.model"
CACHED = 600_000  # segmented words that a worker keeps


class Vocabulary(NamedTuple):
    """``pieces``: id and score of every piece, None for strings that only begin one; ``raw``: each id's bytes in a
    decoded text; ``pairs``: neighbouring characters within some piece."""
    pieces: dict[str, tuple[int, float] | None]
    raw: list[bytes]
    byte_ids: list[int]
    pairs: frozenset[str]
    unknown: float


class Segmentation(NamedTuple):
    score: float
    ids: list[int]


# Ids of a word's best segmentation as bytes, its score, and how much the next best one loses against it. Plain tuples of
# plain values, because the garbage collector does not visit these again and again in a large cache.
Word = tuple[bytes, float, float]


def whole_steps(score: float) -> float:
    """Scores are multiples of a small power of two, so that sums are exact and equally good segmentations tie."""
    return round(score * 2**20) / 2**20


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names.

    Pieces of a merge model are in order of frequency and have ranks for scores. Their log probabilities follow from
    Zipf's law. A character outside the vocabulary is written as its bytes, each less likely than any piece.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    size = model.get_piece_size()
    known = [(i, model.id_to_piece(i)) for i in range(size) if not (
        model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    total = math.log(sum(1 / (r + 1) for r in range(len(known))))
    pieces: dict[str, tuple[int, float] | None] = {}
    for rank, (i, piece) in enumerate(known):
        pieces[piece] = (i, whole_steps(-math.log(rank + 1) - total))
    for _, piece in known:
        for end in range(1, len(piece)):
            pieces.setdefault(piece[:end], None)
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    raw = [b""] * size
    for i, piece in known:
        raw[i] = piece.replace(SPACE, " ").encode()
    for b, i in enumerate(byte_ids):
        raw[i] = bytes([b])
    pairs = frozenset(p[k:k + 2] for _, p in known for k in range(len(p) - 1))
    return Vocabulary(pieces, raw, byte_ids, pairs, whole_steps(-math.log(len(known)) - total - 10))


def nbest(text: str, n: int, vocabulary: Vocabulary) -> list[Segmentation]:
    """The n best ways to cut ``text`` into pieces, best first; fewer if there are no more.

    A forward pass gives the best score of every prefix. The search then extends partial segmentations from the end;
    the prefix scores tell exactly how good each can become, so complete ones come out in order. Among equally good ones
    the longest goes first; else a text with many ties, such as one letter repeated, would have all of them extended.
    """
    pieces, size = vocabulary.pieces, len(text)
    ahead = [0.0] + [-math.inf] * size
    into: list[list[tuple[int, tuple[int, ...], float]]] = [[] for _ in range(size + 1)]
    for i in range(size):
        here = ahead[i]
        for j in range(i + 1, size + 1):
            sub = text[i:j]
            if sub not in pieces:
                break
            piece = pieces[sub]
            if piece:
                into[j].append((i, piece[:1], piece[1]))
                if here + piece[1] > ahead[j]:
                    ahead[j] = here + piece[1]
        if not pieces.get(text[i]):
            raw = text[i].encode("utf-8", "replace")
            score = vocabulary.unknown * len(raw)
            into[i + 1].append((i, tuple(vocabulary.byte_ids[b] for b in raw), score))
            ahead[i + 1] = max(ahead[i + 1], here + score)
    found, order = [], count()
    heap = [(-ahead[size], size, next(order), 0.0, None)]
    while heap and len(found) < n:
        _, at, _, score, path = heapq.heappop(heap)
        if not at:
            ids = []
            while path:
                ids.extend(path[0])
                path = path[1]
            found.append(Segmentation(score, ids))
            continue
        for start, ids, own in into[at]:
            heapq.heappush(heap, (-(ahead[start] + own + score), start, next(order), own + score, (ids, path)))
    return found


def best_and_loss(text: str, vocabulary: Vocabulary) -> tuple[list[int], float, float]:
    """Ids and score of the best segmentation, and how much the second best loses; infinite if there is none.

    One forward pass keeps the scores of the two best segmentations of every prefix.
    """
    get, size = vocabulary.pieces.get, len(text)
    best, second, came = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1), [None] * (size + 1)

    for i in range(size):
        here, other = best[i], second[i]
        for j in range(i + 1, size + 1):
            piece = get(text[i:j], 0)
            if piece:
                ids, own = piece
                total = here + own
                if total > best[j]:
                    last, rest = best[j], other + own
                    second[j] = last if last > rest else rest
                    best[j], came[j] = total, (i, ids)
                elif total > second[j]:
                    second[j] = total
            elif piece == 0:
                break
        if not get(text[i]):
            # No piece ends here but longer ones from before, so the bytes compete with those.
            raw = text[i].encode("utf-8", "replace")
            own, j = vocabulary.unknown * len(raw), i + 1
            ranked = sorted((here + own, other + own, best[j], second[j]), reverse=True)
            if here + own > best[j]:
                came[j] = (i, raw)
            best[j], second[j] = ranked[:2]
    ids, at = [], size
    while at:
        at, own = came[at]
        ids.extend([own] if isinstance(own, int) else [vocabulary.byte_ids[b] for b in reversed(own)])
    ids.reverse()
    return ids, best[size], best[size] - second[size]


class Encoder:
    """Segments whole texts word by word. No piece spans a space and a letter before it, so the best segmentation of a
    text is made of its words' best ones; frequent words are looked up only once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.words = vocabulary, {}
        self.raw = np.array(vocabulary.raw, object)

    def cuts(self, word: str) -> list[str]:
        """Parts of a word between characters that stand side by side in no piece; these are segmented alone."""
        pairs, parts, start = self.vocabulary.pairs, [], 0
        for k in range(1, len(word)):
            if word[k - 1:k + 1] not in pairs:
                parts.append(word[start:k])
                start = k
        return [*parts, word[start:]]

    def word(self, word: str) -> Word:
        """The word's entry, from the cache or made now."""
        found = self.words.get(word)
        if found is None:
            parts = self.cuts(word) if not word[1:].isalpha() else [word]
            if len(parts) > 1:
                made = [self.word(p) for p in parts]
                found = b"".join([m[0] for m in made]), sum([m[1] for m in made]), min([m[2] for m in made])
            else:
                ids, score, loss = best_and_loss(word, self.vocabulary)
                found = array("i", ids).tobytes(), score, loss
            if len(self.words) >= CACHED:
                self.words.clear()
            if len(word) < 64:
                self.words[word] = found
        return found

    @staticmethod
    def split(text: str) -> list[str]:
        """Words with the spaces before them; the text is taken to begin with one."""
        text = (SPACE + text).replace(" ", "\0" + SPACE)
        while (apart := f"{SPACE}\0{SPACE}") in text:
            text = text.replace(apart, SPACE + SPACE)
        return text.split("\0")

    def units(self, text: str) -> tuple[list[Word], list[str]]:
        """Each word's entry and text; special characters that a text itself holds are entered as bytes."""
        if SPACE not in text and "\0" not in text:
            units = self.split(text)
            made = list(map(self.words.get, units))
            if None in made:
                made = [m or self.word(u) for m, u in zip(made, units, strict=True)]
            return made, units
        made, units, start = [], [], 0
        for k, char in enumerate(text + "\0"):
            if char in (SPACE, "\0"):
                if k > start or not k:
                    # Only the text's own beginning takes a leading space.
                    own = self.split(text[start:k])
                    own[0] = own[0][start > 0:]
                    own = [u for u in own if u]
                    units += own
                    made += [self.word(u) for u in own]
                if k < len(text):
                    raw = [self.vocabulary.byte_ids[b] for b in char.encode()]
                    units.append("")
                    made.append((array("i", raw).tobytes(), self.vocabulary.unknown * len(raw), math.inf))
                start = k + 1
        return made, units

    def encode(self, text: str, n: int = 1) -> tuple[np.ndarray, float, list[dict]]:
        """Ids and score of the best segmentation, and the next n - 1 as changes of it.

        Each alternative has its ``score`` and ``changes``: from piece ``first`` on, ``n_pieces`` pieces give way to
        ``ids``. The n - 1 next best segmentations only change words among the n - 1 with the smallest losses.
        """
        if not text:
            return np.empty(0, np.int32), 0.0, []
        made, units = self.units(text)
        ids = np.frombuffer(b"".join([m[0] for m in made]), np.int32)
        total = sum([m[1] for m in made])
        if n == 1:
            return ids, total, []
        chosen = sorted(k for _, k in heapq.nsmallest(n - 1, zip([m[2] for m in made], range(len(made)))))
        best: list[tuple[float, list[dict]]] = [(0.0, [])]
        for k in chosen:
            if made[k][2] == math.inf:
                continue
            first = sum([len(m[0]) for m in made[:k]]) // 4
            ways = nbest(units[k], n, self.vocabulary)
            best = heapq.nsmallest(n, [(loss + ways[0].score - w.score, [*done, {
                "first": first, "n_pieces": len(ways[0].ids), "ids": w.ids}] if w is not ways[0] else done)
                for loss, done in best for w in ways], key=lambda b: b[0])
        return ids, total, [{"score": total - loss, "changes": changes} for loss, changes in best[1:]]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(self.raw[ids].tolist())[1:].decode("utf-8", "replace")


CHANGES = "array<struct<first: int, n_pieces: int, ids: array<int>>>"
SCHEMA = (f"doc_id long, ids array<int>, n_pieces int, score double, alternatives array<struct<score: double, changes: {CHANGES}>>, "
          "restored boolean")
_encoders: dict[str, Encoder] = {}


def encode_documents(docs: DataFrame, n: int = 3, model_path: str | None = None) -> DataFrame:
    """The n best segmentations of every text of ``docs`` (columns ``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``ids``, ``n_pieces`` and ``score`` of the best one, the next n - 1 as ``alternatives`` (changes of
    the best), and ``restored``, whether decoding the ids gives back exactly the text. An empty text has no pieces; a
    NULL text has NULL ids. The model file is read where the job is started; workers get its pieces by broadcast.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))
    change = pa.struct([("first", pa.int32()), ("n_pieces", pa.int32()), ("ids", pa.list_(pa.int32()))])
    other = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))
    name = f"{model_path}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:
            _encoders[name] = Encoder(vocabulary.value)
        encoder = _encoders[name]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                made = [encoder.encode(t or "", n) for t in texts]
                sizes = np.array([len(m[0]) for m in made])
                null = np.array([t is None for t in texts] + [False])
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32), mask=null)
                same = [None if t is None else encoder.decode(m[0]) == t for t, m in zip(texts, made, strict=True)]
                yield pa.record_batch([
                    part.column(0), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([m[0] for m in made]))),
                    pa.array(sizes.astype(np.int32)), pa.array([m[1] for m in made], pa.float64()), pa.array(
                        [m[2] for m in made], other), pa.array(same, pa.bool_()),
                ], ["doc_id", "ids", "n_pieces", "score", "alternatives", "restored"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, SCHEMA)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as piece ids, each with its three best segmentations."""
    return encode_documents(read_table(spark, data_dir, "documents"))
