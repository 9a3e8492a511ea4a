"""Find secrets in texts: known forms, and random strings by token efficiency.

Known forms are assignments to a password-like name, access key ids and
long hexadecimal runs. Further secrets have no fixed form, but a subword
vocabulary learned from ordinary text needs many tokens for a random
string: few characters per token expose it. Digests, UUIDs, numbers,
identifiers, paths and alphabets are ruled out before that test; letters in
one case make an identifier only if the vocabulary knows them as ordinary
words, and a path consists of such identifiers for the most part.

Null texts count as empty; an empty text has no spans. Positions are code
points, ends exclusive.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache
from itertools import pairwise

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.texts import map_texts, read

ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

# Runs long enough to carry a key, and what such runs may be without being one.
# Keys in groups of five capitals and digits can be shorter.
RUN = re.compile(
    r"[A-Za-z0-9+/_=-]{20,}|(?<![A-Za-z0-9+/_=-])[A-Z0-9]{5}(?:-[A-Z0-9]{5}){2,}(?![A-Za-z0-9+/_=-])"
)
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})\Z", re.I)
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\Z", re.I)
# Signs belong to the word after them, so that a long row of signs can be read in one way only.
IDENTIFIER = re.compile(r"(?:[+/_=-]*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?=[+/_=-]|\Z))*[+/_=-]*\Z")

LETTERS = re.compile(r"[A-Za-z]+")

# The split pattern that belongs to the published rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]  # start, index in KINDS, end


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding held in the content of a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "secrets", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def known_spans(text: str) -> list[Span]:
    """Spans of the three known forms, leftmost and non-overlapping within a form."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def count_tokens(text: str, vocabulary: tiktoken.Encoding) -> int:
    """Tokens of ``text``, counted in pieces: the encoder takes quadratic time on a long row of letters."""
    return sum(len(vocabulary.encode_ordinary(text[i : i + 1000])) for i in range(0, len(text), 1000))


def is_identifier(run: str, vocabulary: tiktoken.Encoding, most_chars_per_token: float) -> bool:
    """Whether ``run`` is made of numbers and words that need no more tokens than ordinary text."""
    if not IDENTIFIER.match(run):
        return False
    words = LETTERS.findall(run)
    # Read as a line of text, so that capitals and signs between words cost nothing.
    line = "".join(f" {w.lower()}" for w in words)
    tokens = count_tokens(line, vocabulary)
    return tokens == len(words) or len(line) > most_chars_per_token * tokens


def is_path(run: str, vocabulary: tiktoken.Encoding, most_chars_per_token: float) -> bool:
    """Whether ``run`` has three or more parts between slashes, and identifiers make up most of their length."""
    parts = [p for p in run.split("/") if p]
    named = sum(len(p) for p in parts if is_identifier(p, vocabulary, most_chars_per_token)) if len(parts) > 2 else 0
    return 2 * named > sum(map(len, parts))


def is_alphabet(run: str) -> bool:
    """Whether nearly every character of ``run`` follows the one before it in the alphabet."""
    return sum(ord(b) - ord(a) == 1 for a, b in pairwise(run)) >= 0.8 * len(run)


def random_spans(text: str, vocabulary: tiktoken.Encoding, most_chars_per_token: float) -> list[Span]:
    """Runs that need more tokens than ordinary text and are no digest or identifier."""
    found = []
    for m in RUN.finditer(text):
        run = m.group()
        if DIGEST.match(run) or UUID.match(run) or is_identifier(run, vocabulary, most_chars_per_token):
            continue
        if is_alphabet(run) or is_path(run, vocabulary, most_chars_per_token):
            continue
        if len(run) <= most_chars_per_token * count_tokens(run, vocabulary):
            found.append((m.start(), 3, m.end()))
    return found


def spelled(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def rank_file(path: str | None) -> bytes:
    """The content of a rank file; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def all_spans(text: str, vocabulary: tiktoken.Encoding, most_chars_per_token: float) -> tuple[list[Span], list[Span]]:
    """Known spans, and all spans: random runs inside a known span add nothing."""
    known = known_spans(text)
    more = [
        r for r in random_spans(text, vocabulary, most_chars_per_token)
        if not any(start <= r[0] and r[2] <= end for start, _, end in known)
    ]
    return known, sorted(known + more) if more else known


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    vocabulary_path: str | None = None,
    most_chars_per_token: float = 2.2,
) -> DataFrame:
    """Per row: counts of the known forms, a digest of their spans, and all spans."""
    ranks = rank_file(vocabulary_path)

    def scan(texts: list[str]):
        rows = []
        for t in texts:
            known, spans = all_spans(t, encoding(ranks), most_chars_per_token)
            counts = [sum(kind == k for _, kind, _ in known) for k in range(3)]
            rows.append((*counts, hashlib.sha256(spelled(known).encode()).hexdigest(), spelled(spans)))
        return list(zip(*rows, strict=True)) or [[]] * 5

    columns = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, [id_column], text, columns, scan)


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    vocabulary_path: str | None = None,
    most_chars_per_token: float = 2.2,
    mask: str = "[secret]",
) -> DataFrame:
    """All rows and columns, with every secret in ``text`` replaced by ``mask``; null texts stay null."""
    ranks = rank_file(vocabulary_path)

    def clean(texts: list[str]):
        out = []
        for t in texts:
            parts, at = [], 0
            for start, _, end in all_spans(t, encoding(ranks), most_chars_per_token)[1]:
                if start >= at:
                    parts += [t[at:start], mask]
                at = max(at, end)
            out.append("".join(parts) + t[at:])
        return [out]

    kept = [c for c in docs.columns if c != text]
    whole = docs.withColumn("__null", F.col(text).isNull())
    cleaned = map_texts(whole, [*kept, "__null"], text, "__clean string", clean)
    return cleaned.select(*(F.when(~F.col("__null"), F.col("__clean")).alias(text) if c == text else c for c in docs.columns))


def secrets_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read(spark, base_dir, "documents"))
