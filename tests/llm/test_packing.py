"""Packing: exact round trips, full sequences and the mixture of sources."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tierline.llm.packing import Schedule, WordTokenizer, pack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, length: int = 2048) -> dict[int, list]:
    """Each id lies in one piece with the right digest, and sequences have no gaps."""
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    due = Counter()
    ids = {}
    for r in docs.where("doc_id IS NOT NULL").collect():
        ids[r.doc_id] = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        due[r.doc_id] += len(ids[r.doc_id])
    found, sequences = Counter(), defaultdict(list)
    for r in pack(docs, length=length).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert 0 < len(piece) == r.length and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
        found[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length, r.doc_id))
    assert found == due
    for pieces in sequences.values():
        pieces.sort()
        ends = np.cumsum([p[1] for p in pieces]).tolist()
        assert [p[0] for p in pieces] == [0, *ends[:-1]]
    fill = [sum(p[1] for p in sequences[s]) for s in sorted(sequences)]
    assert fill[:-1] == [length] * (len(fill) - 1) and all(n <= length for n in fill)
    return sequences


def test_given_documents_keep_the_mixture(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").repartition(5)
    sequences = check(docs)
    sources = {r.doc_id: r.source for r in docs.collect()}
    total, taken = Counter(), Counter()
    for pieces in sequences.values():
        for _, n, doc_id in pieces:
            total[sources[doc_id]] += n
    share = {s: n / sum(total.values()) for s, n in total.items()}
    for number in sorted(sequences)[:-1]:
        for _, n, doc_id in sequences[number]:
            taken[sources[doc_id]] += n
        for source, part in share.items():  # what a window lacks, the next ones carry
            assert abs(taken[source] - part * 2048 * (number + 1)) <= len(share)


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents, length=100)
    check(odd_documents, length=7)
    assert pack(no_documents).collect() == []


def test_text_of_special_tokens_and_signs(spark):
    texts = ["<|endoftext|> it's <|startoftext|>we'll", "ＦＵＬＬ width İstanbul ǅ ﬁ é", "a b c\u0085d", "12345 a1b2 !!! ...?", "a\x1cb​c"]
    check(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string"))


def test_same_ids_as_the_tokenizer_for_added_tokens_and_all_characters(spark):
    """Also for characters that Unicode tables of different age class differently."""
    texts = ["a <|endoftext|> b", "x<|startoftext|>Y<|endoftext|>. <|ENDOFTEXT|>", "\U00010940 \u0558a", "don’t “stop” – now…"]
    texts += [" ".join(f"a{chr(c)}1{chr(c)}!" for c in range(at, at + 256)) for at in range(0, 0x20000, 256) if not 0xD800 <= at < 0xE000]
    plain = Tokenizer.from_file(FILE)
    due = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert due[0] == [320, 49407, 321]
    ids, ends = WordTokenizer(FILE).encode(pa.array(texts))
    for number, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        assert ids[start:end].tolist() == due[number], number
    docs = spark.createDataFrame([(1, texts[0], "s")], "doc_id long, text string, source string")
    assert pack(docs, added_tokens=True).first().ids_crc32 == zlib.crc32(np.array([*due[0], 1], "<u4").tobytes())


def test_schedule_sends_every_token_once():
    totals = [1, 1000, 37, 0, 12345]
    for weights in ([1, 1000, 37, 1, 12345], [1, 1, 1, 1, 1], [5, 0.1, 2, 1, 1]):
        schedule = Schedule(totals, weights, 64)
        sent = schedule.sent(0, sum(totals) // 64 + 2)
        assert sent[0].sum() == 0 and sent[-1].tolist() == totals
        assert (np.diff(sent, axis=0) >= 0).all()
        assert (np.diff(sent.sum(axis=1))[: sum(totals) // 64] == 64).all()


def test_letters_that_change_under_normalization():
    """Same ids as the plain tokenizer where case and composed letters interact."""
    texts = ["J\u030c H\u0331 j\u030c h\u0331", "ΟΔΟΣ οδος", "İstanbul \u212a 1\u0a67\u00ad", "ǅ ﬁ 각", None, ""]
    plain = Tokenizer.from_file(FILE)
    ids, ends = WordTokenizer(FILE).encode(pa.array(texts))
    for text, start, end in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[start:end].tolist() == plain.encode(text or "", add_special_tokens=False).ids
