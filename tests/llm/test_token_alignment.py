"""Token alignment against a plain version that works on whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightdeck.llm import token_alignment
from flightdeck.llm.token_alignment import Aligner, align_tokens, byte_vocabulary, count_links, link_agreement

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizers():
    a_tokens, b_tokens = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a_tokens.encode_special_tokens = True
    return a_tokens, b_tokens, {i: token for token, i in byte_vocabulary(BYTE_LEVEL).items()}


def plain_alignment(text, tokenizers):
    """The groups of a text, each with its ids of both tokenizers."""
    a_tokens, b_tokens, spelling = tokenizers
    if not text:
        return []
    a = a_tokens.encode(" " + text, add_special_tokens=False).ids
    b = b_tokens.encode(text)
    spell_b = lambda i: (
        bytes([int(b_tokens.id_to_piece(i)[3:5], 16)]) if b_tokens.is_byte(i) else b_tokens.id_to_piece(i).replace("▁", " ").encode()
    )
    if b"".join(map(spell_b, b)) != (" " + text).encode():
        return []
    groups, at = [([], [])], [0, 0]
    a, b = a[::-1], b[::-1]
    while a or b:
        side = 0 if at[0] <= at[1] else 1
        i = (a, b)[side].pop()
        groups[-1][side].append(i)
        at[side] += len(spelling[i] if side == 0 else spell_b(i))
        if at[0] == at[1] and (a or b):
            groups.append(([], []))
    return groups


def made_up_texts():
    rng = random.Random(4)
    parts = ["the", " harbour", "unbelievably", " 12345", "É", "日本語", " ", "\n", "\t", "<s>", "<|endoftext|>", "<0x41>", "…", "aaaaaaaaaa", "======="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(150)]
    return [None, "", " ", "a▁b", *texts, texts[0], "the harbour " * 3000]


def test_matches_plain_version(spark, tokenizers, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 7 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", 20)
    aligned = align_tokens(docs, BYTE_LEVEL, PIECES)
    expected, documents = [], Counter()
    for i, text in enumerate(texts):
        groups = plain_alignment(text, tokenizers)
        links = Counter((x, y) for a, b in groups for x in a for y in b)
        documents.update(links.keys())
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected.append((i if i % 7 else None, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), written, links))
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    rows = [
        (*row, links.total(), sum(n for p, n in links.items() if documents[p] == highest[p[0]]), sum(n * documents[p] for p, n in links.items()))
        for *row, links in expected
    ]
    found = link_agreement(aligned)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, rows))
    assert {(r.a, r.b): r.documents for r in count_links(aligned).collect()} == dict(documents)


def test_texts_aligned_together_do_not_affect_each_other():
    aligner = Aligner(BYTE_LEVEL, PIECES)
    plain = lambda found: [(*counts, written, pairs.tolist(), times.tolist()) for *counts, written, pairs, times in found]
    texts = made_up_texts()
    together = plain(aligner.align(texts))
    assert together == [plain(aligner.align([t]))[0] for t in texts]
    assert together[0] == together[1] == (0, 0, 0, "", [], [])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_agreement(align_tokens(docs, BYTE_LEVEL, PIECES)).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        byte_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
