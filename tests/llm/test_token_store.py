"""Token stores: exact round trips against the tokenizer itself."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
from tokenizers import Tokenizer

from flightdeck.llm import token_store
from flightdeck.llm.token_store import Encoder, pack_ids, read_token_store, unpack_ids, write_token_store

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_gives_the_tokenizers_ids():
    rng = random.Random(3)
    encoder, tokenizer = Encoder(FILE), Tokenizer.from_file(FILE)
    parts = ["a", "the", "Élan", "12", "'s", "!?", " ", "  ", "\n", "\t", "\r\n", "\x1c", " ", "　", "<|endoftext|>", "日本"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_remembers_a_bounded_part_of_the_words(monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED", 10_000)
    rng = random.Random(4)
    encoder, tokenizer = Encoder(FILE), Tokenizer.from_file(FILE)
    tracemalloc.start()
    for _ in range(100):
        # Made-up words: long ones that never come again, between common ones.
        text = " ".join(f"the {''.join(rng.choices('abcdefgh', k=500))}, and\nso" for _ in range(10))
        ids = encoder.encode([text])[0]
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 200_000


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 200_001, dtype=np.uint32)
    assert (unpack_ids(*pack_ids(ids)) == ids).all()
    assert len(unpack_ids(*pack_ids(ids[:0]))) == 0


def test_store_round_trip(spark, tmp_path):
    tokenizer = Tokenizer.from_file(FILE)
    texts = [None, "", "one", "two words", "long " * 5000, "two words", "ß\n"]
    rows = [(i * 7 % 11, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string")
    write_token_store(docs, str(tmp_path / "store"), FILE)
    got = {r.doc_id: r for r in read_token_store(spark, str(tmp_path / "store")).collect()}
    start = 0
    for i, t, _ in sorted(rows):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    write_token_store(docs.limit(0), str(tmp_path / "empty"), FILE)
    assert read_token_store(spark, str(tmp_path / "empty")).count() == 0
