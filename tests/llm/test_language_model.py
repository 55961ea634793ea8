import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from netsentry.llm.language_model import score_texts


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "<end>"]


def brute_base(docs):
    """The figures of the word model, counted in one dictionary."""
    held = {i: crc32(str(i).encode()) % 5 == 1 for i, _ in docs}
    counts = Counter(t for i, text in docs if not held[i] for t in tokens(text))
    n, v = counts.total(), len(counts)
    return {i: (held[i], len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), n,
                sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens(text))) for i, text in docs}


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts in which some words mostly follow certain others."""
    rng = random.Random(4)
    after = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}

    def text():
        words = [rng.choice("abcdefghijklmnop")]
        while rng.random() < 0.97:
            words.append(rng.choice(after[words[-1]]) if rng.random() < 0.9 else rng.choice("ABcdefgh") + str(rng.randrange(99)))
            words[-1] in after or words.append(rng.choice("abcdefghijklmnop"))
        return " ".join(words)

    return [(i, text()) for i in range(400)] + [(400, None), (401, " \n"), (402, "a\tb  c")]


def test_counts_and_base(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string").repartition(3)
    want = brute_base(corpus)
    results = [{r.doc_id: r for r in score_texts(docs, *sizes).collect()} for sizes in ((700, 900), (1 << 20, 1 << 20))]
    for got in results:
        assert got.keys() == want.keys()
        for i, row in got.items():
            assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == want[i][:4]
            assert row.base_score == pytest.approx(want[i][4])
            assert row.score == pytest.approx(results[0][i].score)
    held = [r for r in results[0].values() if r.held_out]
    # Held-out words are more probable if the word before is taken into account.
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (2, "a b", 2), (2, "a b", 2), (3, None, 3)], "doc_id long, text string, block long")
    rows = score_texts(docs).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 3), (2, 3), (2, 3), (3, 1)]
    assert all(math.isfinite(r.score) for r in rows)
    assert score_texts(docs.limit(0)).count() == 0
