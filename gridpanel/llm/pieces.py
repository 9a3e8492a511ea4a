"""Encode texts as SentencePiece ids, and decode ids to texts, with a transducer.

The model is compiled into a weighted transducer that is composed with
each input:

* The normaliser writes blanks as U+2581 and puts one in front.
* Piece arcs read a piece and write its id. Vocabularies learned by pair
  merging fix which pieces may follow each other: two pieces are compatible
  if merging their joined characters gives the same two again. Such an arc
  weighs 0, any other infinity, so the shortest path in the tropical
  semiring is the one encoding that merging would give.
* Characters outside the vocabulary are read by fallback arcs that write
  the ids of their UTF-8 bytes.

No piece holds a blank after another character, so the path is found
separately for each word with the blanks before it (cut further before signs
that never follow a letter in a piece), and kept for the next time the word occurs.

Null texts count as empty; an empty text has no ids. Decoding gives back
the encoded text exactly, except that a U+2581 of the text itself becomes
a blank.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from gridpanel.llm.texts import map_texts, read

BLANK = "▁"
# Bounds on what a worker remembers; beyond them it starts afresh.
KEPT_WORDS = 200_000
KEPT_LENGTH = 64  # longer words hardly ever occur again
KEPT_PAIRS = 300_000


class Transducer:
    """A SentencePiece pair-merging model with byte fallback, compiled for encoding and decoding."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        if vocabulary.encode("Ａ  a", out_type=str)[:1] == [BLANK + "A"] or BLANK * 2 not in "".join(
            vocabulary.encode("a  b", out_type=str)
        ):
            raise ValueError("only models whose normaliser keeps characters and blanks are supported")
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.written: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = i
                self.written.append(bytes([value]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i):
                self.written.append(b"")
            else:
                self.ids[piece] = i
                self.rank[piece] = -vocabulary.get_score(i)
                self.written.append(piece.replace(BLANK, " ").encode())
        # How long a piece can be, by the three characters it starts with.
        self.reach: dict[str, int] = {}
        for piece in self.ids:
            self.reach[piece[:3]] = max(self.reach.get(piece[:3], 0), len(piece))
        signs = re.escape(self.opening_signs())
        self.words = re.compile(f"{BLANK}*[^{BLANK}{signs}]+|{BLANK}*[{signs}]+[^{BLANK}{signs}]*|{BLANK}+")
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def opening_signs(self) -> str:
        """ASCII signs that no piece holds after any other character than such a sign or a blank.

        A word can be cut before a run of them without changing its path.
        """
        signs = {chr(i) for i in range(1, 128) if not chr(i).isalnum() and chr(i) != " "}
        neighbours = {pair for piece in self.ids for pair in pairwise(piece) if pair[0] != BLANK}
        while joined := {b for a, b in neighbours if b in signs and a not in signs}:
            signs -= joined
        return "".join(sorted(signs))

    def merged(self, text: str) -> list[str]:
        """The pieces that merging neighbours, best rank first, makes of ``text``."""
        parts, rank = list(text), self.rank.get
        while len(parts) > 1:
            ranks = [rank(a + b, np.inf) for a, b in pairwise(parts)]
            best = min(ranks)
            if best == np.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, first: str, second: str) -> bool:
        """Whether the arc from ``first`` to ``second`` weighs 0; remembered in ``compatible``."""
        if len(self.compatible) >= KEPT_PAIRS:
            self.compatible.clear()
        known = self.compatible[first, second] = self.merged(first + second) == [first, second]
        return known

    def shortest_path(self, word: str) -> list[str]:
        """The pieces on the path of weight 0 through ``word``.

        Depth first, longest pieces first. Only one path of weight 0 leads
        to a position, so a position that led nowhere is not tried again.
        """
        ids, reach, compatible = self.ids, self.reach, self.compatible
        path: list[str] = []
        dead: set[int] = set()
        at, last, end = 0, "", len(word)
        size = min(reach.get(word[:3], 2), end)
        while at < end:
            while size:
                piece = word[at : at + size]
                if (piece in ids or size == 1) and (not dead or at + size not in dead):
                    allowed = compatible.get((last, piece)) if last else True
                    if allowed or allowed is None and self.follows(last, piece):
                        break
                size -= 1
            if size:
                path.append(piece)
                last = piece
                at += size
                size = min(reach.get(word[at : at + 3], 2), end - at)
            else:
                dead.add(at)
                size = len(path.pop())
                at -= size
                size -= 1
                last = path[-1] if path else ""
        return path

    def word_ids(self, word: str) -> bytes:
        """The ids of a word as packed 32-bit integers."""
        if (packed := self.known.get(word)) is None:
            ids = array("i")
            for piece in self.shortest_path(word):
                if (i := self.ids.get(piece)) is not None:
                    ids.append(i)
                else:
                    ids.extend(self.byte_ids[b] for b in piece.encode())
            packed = ids.tobytes()
            if len(word) <= KEPT_LENGTH:
                if len(self.known) >= KEPT_WORDS:
                    self.known.clear()
                self.known[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        words = self.words.findall(BLANK + text.replace(" ", BLANK))
        return np.frombuffer(b"".join(map(self.word_ids, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def compiled(model: bytes) -> Transducer:
    return Transducer(model)


def model_file(path: str | None) -> bytes:
    """The content of a model file; by default the 32k pair-merging one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_texts(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", model_path: str | None = None
) -> DataFrame:
    """Per row its id, ``ids`` (the encoded text), ``n_ids``, and ``round_trip``: whether decoding gave the text back."""
    model = model_file(model_path)

    def run(texts: list[str]):
        transducer = compiled(model)
        encoded = [transducer.encode(t) for t in texts]
        exact = [transducer.decode(e) == t.replace(BLANK, " ") for t, e in zip(texts, encoded, strict=True)]
        return [encoded, [len(e) for e in encoded], exact]

    return map_texts(docs, [id_column], text, "ids array<int>, n_ids long, round_trip boolean", run)


def decode_ids(
    rows: DataFrame, id_column: str = "doc_id", ids: str = "ids", model_path: str | None = None
) -> DataFrame:
    """Per row its id and ``text``, decoded from the array column ``ids``; null gives an empty text."""
    model = model_file(model_path)

    def run(batch):
        transducer = compiled(model)
        return [[transducer.decode(np.asarray(i, np.int32)) if i else "" for i in batch]]

    return map_texts(rows, [id_column], ids, "text string", run)


def pieces_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode_texts(read(spark, base_dir, "documents"))
