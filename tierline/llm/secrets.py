"""Secret scanning by patterns and by token efficiency.

Known shapes (assignments, access keys, long hexadecimal runs) are found with
patterns. Other random strings are found by how badly a subword vocabulary
compresses them: ordinary words need few tokens for their length, random ones
many. Digests and identifiers of known shapes are no secrets for that test.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tierline.llm.texts import freeing_memory

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

#: Runs for the token test, and how tiktoken vocabularies split text.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Hexadecimal digests of usual lengths (MD5 to SHA-512), UUIDs, and plain numbers.
NO_SECRET = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9_=+/-]+)",
    re.I | re.A,
)

#: Runs without digits have to be shortened worse than others, to spare long words,
#: and hold more kinds of letters than sequences of bases or laughter do.
STRICTER, LEAST_KINDS = 0.9, 8
#: Runs as short as single words must mix capitals and small letters, too, if they
#: have no digits; and dates or words joined by signs are told by their short parts.
LONGEST_WORD, LEAST_PART = 19, 8
ALPHABET = "abcdefgh"
BETWEEN_WORDS = re.compile("[+/_=-]+")

Span = tuple[str, int, int]


def load_vocabulary(ranks_file: str):
    """A tiktoken encoding from a file of base64 tokens and ranks."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def pattern_spans(text: str) -> list[Span]:
    """Spans of the known shapes, in code points."""
    found: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def random_spans(text: str, vocabulary, max_chars_per_token: float, least_chars: int) -> list[Span]:
    """Runs that take many tokens for their length, with or without digits."""
    found: list[Span] = []
    for m in CANDIDATE.finditer(text):
        run = m[0]
        if len(run) < least_chars or NO_SECRET.fullmatch(run):
            continue
        short = len(run) <= LONGEST_WORD
        if short and max(map(len, BETWEEN_WORDS.split(run))) < LEAST_PART:
            continue
        most = max_chars_per_token
        if not any(c.isdigit() for c in run):
            lower = run.lower()
            if len(set(lower)) < LEAST_KINDS or ALPHABET in lower:
                continue
            if short and (run[1:].islower() or run.isupper()):
                continue
            most *= STRICTER
            # the vocabulary knows few words in capitals or behind a sign
            run = BETWEEN_WORDS.sub(" ", lower if run.isupper() else run)
        if len(run) < most * len(vocabulary.encode_ordinary(run)):
            found.append(("random", *m.span()))
    return found


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _vocabulary_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def scan_secrets(docs: DataFrame, tokenizer_dir: str | None = None, max_chars_per_token: float = 2.2, least_chars: int = 16) -> DataFrame:
    """One row per row of ``docs``: counts by kind and all spans.

    Returns doc_id, n_assign, n_access, n_hex, n_random, base_sha256 (of the
    pattern spans, written kind:start:end in text order) and spans (all of them).
    Null and empty texts have no spans, and long ones are scanned whole. The token test
    takes runs of ``least_chars`` characters or more. ``tokenizer_dir`` holds
    byte_bpe_50k.tiktoken on every executor (default: TOKENIZER_DIR).
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(_vocabulary_file(tokenizer_dir))
        for batch in batches:
            counts: dict[str, list[int]] = {kind: [] for kind in KINDS}
            digests, spans = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                base = pattern_spans(text)
                found = base + random_spans(text, vocabulary, max_chars_per_token, least_chars)
                for kind in KINDS:
                    counts[kind].append(sum(s[0] == kind for s in found))
                digests.append(hashlib.sha256(_joined(_in_order(base)).encode()).hexdigest())
                spans.append(_joined(_in_order(found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(counts[k], pa.int64()) for k in KINDS), pa.array(digests), pa.array(spans)],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        freeing_memory(scan),
        f"doc_id {key}, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string",
    )


def redact_secrets(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    max_chars_per_token: float = 2.2,
    mark: str = "[secret]",
    least_chars: int = 16,
) -> DataFrame:
    """``docs`` with every secret span of ``text`` replaced by ``mark``.

    Overlapping spans are replaced once. All rows and columns stay; texts
    without secrets, empty and null ones are unchanged.
    """
    place = docs.columns.index("text")

    def clean(text: str | None, vocabulary) -> str | None:
        spans = sorted((s[1:] for s in pattern_spans(text or "") + random_spans(text or "", vocabulary, max_chars_per_token, least_chars)))
        if not spans:
            return text
        parts, at = [], 0
        for start, end in spans:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(_vocabulary_file(tokenizer_dir))
        for batch in batches:
            texts = pa.array([clean(t.as_py(), vocabulary) for t in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(freeing_memory(redact), docs.schema)
