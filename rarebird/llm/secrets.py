"""Find credentials in texts: known forms, and random strings that a tokenizer cannot compress.

A byte-pair vocabulary packs ordinary words, names and even code into long tokens.
Random keys fall apart into tokens of one or two characters, so few characters per
token give them away, also where words are joined to them by separators.  Digests and identifiers are as random but no secrets, and
are left out by their form.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Every access key, hex string and random string lies within such a run.
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_DIGEST_LENGTHS = {32, 40, 48, 56, 64, 96, 128}
_IDENTIFIER = re.compile(
    r"[0-9_/=+-]+"  # numbers, dates, telephone numbers
    r"|[0-9A-Fa-f]{8}-([0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}"  # UUID
    r"|(sha(1|256|384|512)|md5)[-=][A-Za-z0-9+/=]+"  # named digests
)
# Digests, identifiers and dates that stand between separators; named digests by their length in hex or Base64.
_NAMED = {"md5": (32, 22), "sha1": (40, 27), "sha256": (64, 43), "sha384": (96, 64), "sha512": (128, 86)}
_EMBEDDED = re.compile(
    "(?<![A-Za-z0-9])("
    + "|".join(f"{name}[-=_/]([0-9A-Fa-f]{{{hexed}}}|[A-Za-z0-9+/]{{{coded}}}={{0,2}})" for name, (hexed, coded) in _NAMED.items())
    + "|[0-9A-Fa-f]{8}-([0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}"
    + "|(19|20)[0-9]{2}[-_/](0[1-9]|1[0-2])[-_/][0-3][0-9]([-_/T][0-9]{2})*|"
    + "|".join(f"[0-9A-F]{{{n}}}" for n in sorted(_DIGEST_LENGTHS))
    + ")(?![A-Za-z0-9])"
)
_PIECE = re.compile(r"[A-Za-z0-9]+")

Span = tuple[str, int, int]


@lru_cache(maxsize=4)
def load_vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def known_forms(text: str, runs: list[re.Match]) -> list[Span]:
    """Assignments of 12 characters or more, access keys of 18 and hex strings of 16."""
    spans = []
    folded = text.lower()
    if any(word in folded for word in _KEYWORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    for run in runs:
        for kind, form in (("access", _ACCESS), ("hex", _HEX)):
            spans += [(kind, *m.span()) for m in form.finditer(text, *run.span())]
    return spans


def looks_random(run: str, vocabulary, shortest: int, most_characters: float) -> bool:
    """Letters and digits mixed, at most so many characters per token, and no digest or identifier."""
    if len(run) < shortest or run.isdigit() or run.isalpha() or not (re.search("[0-9]", run) and re.search("[A-Za-z]", run)):
        return False
    if _IDENTIFIER.fullmatch(run) or len(run) in _DIGEST_LENGTHS and re.fullmatch("[0-9a-f]+|[0-9A-F]+", run):
        return False
    return len(run) <= most_characters * len(vocabulary.encode_ordinary(run))


def heaviest_stretches(weights: list[float]) -> list[tuple[int, int]]:
    """First and last index of all separate stretches whose sum no longer or shorter stretch around them exceeds."""
    done, open_, total, lowest = [], [], 0.0, 0.0
    for at, weight in enumerate(weights):
        if weight > 0:
            first, before, after = at, total, total + weight
            while True:
                k = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][2] < before), -1)
                if k < 0 or open_[k][3] >= after:
                    break
                first, before = open_[k][0], open_[k][2]
                del open_[k:]
            open_.append((first, at, before, after))
        total += weight
        if total <= lowest:  # nothing later joins what came before
            done += open_
            open_, lowest = [], total
    return [(first, last) for first, last, _, _ in done + open_]


def random_stretches(text: str, start: int, end: int, vocabulary, shortest: int, most_characters: float) -> list[tuple[int, int]]:
    """Random strings in a run of characters: the whole run, or those of its pieces between separators that compress worst."""
    run = text[start:end]
    if len(run) < shortest or run.isdigit() or run.isalpha():
        return []
    if looks_random(run, vocabulary, shortest, most_characters):
        return [(start, end)]
    pieces = [m.span() for m in _PIECE.finditer(text, start, end)]
    if len(pieces) == 1 and pieces[0] == (start, end):
        return []
    # Numbers alone, as in dates, are no sign of a key.
    weights = [a - b if text[a:b].isdigit() else most_characters * len(vocabulary.encode_ordinary(text[a:b])) - (b - a) + 1e-6 for a, b in pieces]
    found = [(pieces[first][0], pieces[last][1]) for first, last in heaviest_stretches(weights)]
    return [(a, b) for a, b in found if looks_random(text[a:b], vocabulary, shortest, most_characters)]


def find_spans(text: str, vocabulary, shortest: int = 20, most_characters: float = 2.0) -> list[Span]:
    """All secrets of a text in order of position: kind, start, end (code points, end exclusive)."""
    runs = list(_RUN.finditer(text))
    spans = known_forms(text, runs)
    known = sorted((a, b) for _, a, b in spans)
    next_known = 0
    for run in runs:
        start, end = run.span()
        while next_known < len(known) and known[next_known][1] <= start:
            next_known += 1
        cuts = [m.span() for m in _EMBEDDED.finditer(text, start, end)]
        for a, b in known[next_known:]:
            if a >= end:
                break
            cuts.append((a, b))
        for a, b in [*sorted(cuts), (end, end)]:
            if a > start:
                spans += [("random", *s) for s in random_stretches(text, start, a, vocabulary, shortest, most_characters)]
            start = max(start, b)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(documents: DataFrame, vocabulary: str, shortest: int = 20, most_characters: float = 2.0) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), and drop nothing.

    ``vocabulary`` is the path of a rank file on every machine.  A null or empty text
    has no secrets; an earlier column ``secrets`` is replaced; an empty table gives an
    empty result.
    """

    def scan(texts: pa.Array) -> pa.Array:
        known = load_vocabulary(vocabulary)
        found = []
        for row in range(0, len(texts), 512):
            for text in texts.slice(row, 512).to_pylist():
                spans = find_spans(text, known, shortest, most_characters) if text else []
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return documents.withColumn("secrets", F.arrow_udf(scan, "array<struct<kind:string,start:int,end:int>>")("text"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets of every document of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).select("doc_id", "secrets")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), count("random"),
    )

