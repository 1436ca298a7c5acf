"""Token ids against whole-text encoding, cuts against brute force, and a round trip of all tokens."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from telemart.llm import packing as P

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")


@needs_vocabulary
def test_word_by_word_ids_equal_whole_text_ids():
    rng, encoder, whole = random.Random(4), P.WordEncoder(PATH), Tokenizer.from_file(PATH)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "it's", "I'LL", "we'll", "12", "½", "é", "é", "ß", "漢字", "_", "--",
             "\U0001f600", "\x00", "word", "Wörter", ".", "!?", "<|endoftext|>", "'", "٣", "﻿", "​", "　"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), P.ID).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_cuts_equal_brute_force():
    rng = random.Random(7)
    for _ in range(200):
        cuts = [0]
        while len(cuts) < 12:
            cuts.append(cuts[-1] + rng.randint(1, 8))
        price = [rng.choice([0, 1, 5]) for _ in cuts]
        worth = lambda chosen, price=price, cuts=cuts: sum(8 - (b - a) + price[cuts.index(b)] for a, b in zip(chosen, chosen[1:]))
        best = {0: 0}
        for i in range(1, len(cuts)):
            best[i] = min(best[j] + 8 - (cuts[i] - cuts[j]) + price[i] for j in range(i) if cuts[i] - cuts[j] <= 8)
        chosen = P.best_cuts(cuts, price, 8)
        assert chosen[0] == 0 and chosen[-1] == cuts[-1] and worth(chosen) == best[len(cuts) - 1]


@needs_vocabulary
def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["alpha", "beta.", "gamma", "delta\n"], k=rng.choice([0, 3, 50, 400, 3000]))) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate([*texts, None, "", "x" * 5000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    for run_tokens in (1500, 1_000_000):
        packed = P.pack_documents(docs, PATH, P.PackingPolicy(run_tokens=run_tokens)).collect()
        whole, pieces, sequences = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
        for r in packed:
            pieces[r["doc_id"]].append(r)
            sequences[r["sequence_id"]].append(r)
            assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], P.ID).tobytes()) and r["length"] == len(r["ids"])
        for i, text, _ in rows:
            own = sorted(pieces[i], key=lambda r: r["start"])
            ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
            assert [x for r in own for x in r["ids"]] == ids and {r["doc_tokens"] for r in own} == {len(ids)}
            assert [r["start"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        padding = total = 0
        for own in sequences.values():
            own.sort(key=lambda r: r["offset"])
            length = sum(r["length"] for r in own)
            assert [r["offset"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))] and length <= 1024
            padding, total = padding + (0 if length.bit_count() == 1 else 1024 - length), total + length
        assert padding < 0.02 * total
    assert P.pack_documents(docs.limit(0), PATH).count() == 0


def test_sentences_are_cut_only_if_longer_than_a_sequence():
    ends = np.array([False, True])  # token 1 ends a sentence
    policy = P.PackingPolicy(length=64, inner_step=16)
    ids = np.array(([0] * 49 + [1]) * 4 + [0] * 149 + [1], np.uint32)
    cuts, _ = P.possible_cuts(ids, ends, np.array([len(ids)]), policy)
    assert cuts == [0, 50, 100, 150, 200, 216, 232, 248, 264, 280, 296, 312, 328, 344, 350]
