"""Aligned tokens against plain Python that encodes whole texts and compares all byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from emporium.llm import token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_TOKENIZER))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_TOKENIZER))


def _ranges(texts):
    ranges, end = [], 0
    for text in texts:
        ranges.append((end, end + len(text)))
        end += len(text)
    return ranges


def _plain(text, first, second):
    """Groups as text, and linked id pairs, of one text."""
    if not text:
        return None
    whole = " " + text
    a = first.encode(whole, add_special_tokens=False)
    b = second.encode(text)
    # A byte-level token's offsets are in characters, which several tokens may share; its entry has a character a byte.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    a_bytes = [bytes(byte[c] for c in token) for token in a.tokens]
    b_bytes = []
    for token in b:
        name = second.id_to_piece(token)
        code = re.fullmatch("<0x(..)>", name)
        b_bytes.append(bytes([int(code[1], 16)]) if code else name.replace("▁", " ").encode())
    if b"".join(a_bytes) != whole.encode() or b"".join(b_bytes) != whole.encode():
        return None
    a_ranges, b_ranges = _ranges(a_bytes), _ranges(b_bytes)
    pairs = [(x, y) for x, (s, e) in zip(a.ids, a_ranges) for y, (t, f) in zip(b, b_ranges) if s < f and t < e]
    cuts = sorted({e for _, e in a_ranges} & {e for _, e in b_ranges})
    groups, low = [], 0
    for cut in cuts:
        sides = [",".join(str(i) for i, (s, e) in zip(ids, ranges) if low <= s < cut) for ids, ranges in ((a.ids, a_ranges), (b, b_ranges))]
        groups.append("|".join(sides))
        low = cut
    return len(a.ids), len(b), groups, pairs


def test_alignment_matches_whole_texts_compared(spark, tmp_path, tokenizers, monkeypatch):
    random.seed(17)
    units = ["the", "tokenization", "über", " ", "  ", "\n", "\t", " ", "　", "漢字", "🙂", "é", "'s", "don't", "42", "1234567"]
    units += ["<|endoftext|>", "<s>", "</s>", "#$%", "▁", "\x00", "\x1c", "\u0085", "ﬁ", "x" * 40, "</", "."]
    texts = ["".join(random.choices(units, k=random.randint(1, 25))) for _ in range(300)]
    texts += [" ".join(random.choices(units[:3] + units[9:16], k=40)) for _ in range(200)]
    texts += [None, "", " ", "\n", "a b", "a b", "word " * 3000, "a" + " " * 3000 + "b", "\n" * 2500, "é" * 2000]
    docs = spark.createDataFrame([(i if i % 50 else None, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, a int")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")

    plain = [_plain(text, *tokenizers) for text in texts]
    count = Counter(pair for found in plain if found for pair in found[3])
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    expected = Counter()
    for i, found in enumerate(plain):
        key = i if i % 50 else None
        if found is None:
            expected[key, 0, 0, 0, 0, 0, 0, ""] += 1
            continue
        n_a, n_b, groups, pairs = found
        n_best = sum(count[pair] == best[pair[1]] for pair in pairs)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        expected[key, n_a, n_b, len(groups), len(pairs), n_best, sum(count[pair] for pair in pairs), digest] += 1
    assert sum(found is None for found in plain) > 10
    for size in (token_alignment.BLOCK_BYTES, 500):
        monkeypatch.setattr(token_alignment, "BLOCK_BYTES", size)
        found = token_alignment.documents_alignment(spark, str(tmp_path)).collect()
        assert Counter(map(tuple, found)) == expected


def test_pairs_count_documents_and_links(spark, tokenizers):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_TOKENIZER)]
    docs = spark.createDataFrame([(1, "word word word"), (2, "word"), (3, None)], "doc_id long, text string")
    found = token_alignment.align_tokenizers(token_alignment.encode_and_align(docs, *paths))
    a, b = tokenizers[0].encode(" word").ids, tokenizers[1].encode("word")
    assert [tuple(r) for r in found.pairs.collect()] == [(a[0], b[0], 2, 4, True)]
    assert {r.doc_id: r.groups for r in found.documents.collect()} == {1: ";".join([f"{a[0]}|{b[0]}"] * 3), 2: f"{a[0]}|{b[0]}", 3: ""}
    nothing = token_alignment.align_tokenizers(token_alignment.encode_and_align(docs.limit(0), *paths))
    assert nothing.documents.count() == nothing.pairs.count() == 0
