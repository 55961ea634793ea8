import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from netsentry.llm import best_fit_packing
from netsentry.llm.best_fit_packing import VOCABULARY, WordIds, pack, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_plan_uses_every_piece_and_fills_gaps():
    rng = random.Random(5)
    for _ in range(20):
        lengths = dict(Counter(rng.randrange(1, 101) for _ in range(rng.randrange(1, 400))))
        plan = plan_sequences(lengths, 100)
        used = Counter()
        for chosen, repeats in plan:
            assert sum(chosen) <= 100
            for size in chosen:
                used[size] += repeats
        assert used == lengths
    assert plan_sequences({60: 3, 30: 3, 10: 3}, 100) == [((60, 30, 10), 3)]


def test_words_share_ids_across_case_and_punctuation():
    words = WordIds(PATH)
    assert len(list(words.encode(pd.Series(["Then, THEN. then3", None, "then"])))) == 3
    assert set(words.ids) == {"then", ",", ".", "3"}


def test_word_ids_equal_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(best_fit_packing, "BLOCK_BYTES", 2000)
    # Made-up fragments that meet in odd ways: contractions, marks that combine, special tokens and kinds of space.
    parts = ["a", "T", "'", "'s", "'LL", "É", "ß", "İ", "Σ", "µ", "\u0338", "\u0308", "H", "\u0331", "=", "<", "|", ">", ".", "$$", "1",
             "²", " ", "  ", "\n", "\t", "\u00a0", "\u200b", "\0", "中", "×", "’", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"]
    rng = random.Random(7)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    words = WordIds(PATH, limit=1000)
    want = [e.ids for e in words.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(pd.Series(texts))] == want


def test_round_trip(spark):
    rng = random.Random(6)
    texts = [None, "", "É a b\tc  d's\n\nX9<|endoftext|>", *(" ".join(
        rng.choice(["alpha", "Beta,", "naïve", "x1"]) for _ in range(rng.randrange(900))) for _ in range(30))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = pack(docs, PATH, 500).collect()
    tokenizer = Tokenizer.from_file(PATH)
    want = Counter()
    for doc_id, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 500)):
            part = ids[start:start + 500]
            want[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == want
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 500 and len(ends) <= sum(ends.values()) // 500 + 2
    assert pack(docs.limit(0), PATH).count() == 0
