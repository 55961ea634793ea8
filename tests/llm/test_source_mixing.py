from collections import Counter

import pytest

from netsentry.llm.source_mixing import leaf_budgets, mix


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("=en", "=a", 10), ("=en", "=b", 1000), ("=fr", "=c", 1000)],
                                   "k0 string, k1 string, tokens long")
    weights = [{"=en": 1, "=fr": 1}, {"=a": 1, "=b": 1, "=c": 1}]
    got = {r.k1: r.share for r in leaf_budgets(leaves, 2, 800, 2, weights).collect()}
    assert got == pytest.approx({"=a": 20, "=b": 380, "=c": 400})


def test_epochs_and_prefix(spark):
    rows = [(i, "one two", "en", "big", "x") for i in range(400)] + [(1000 + i, "a b", "en", "small", "x") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, k0 string")
    chosen = mix(docs, budget=400, weights=({}, {"big": 7, "small": 1})).collect()
    tokens = Counter()
    for r in chosen:
        tokens[r.row.source] += r.tokens
    assert tokens == {"big": 350, "small": 50}
    times = Counter(r.row.doc_id for r in chosen if r.row.source == "small")
    assert sorted(times.values()) == [2] * 5 + [3] * 5


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "a b c", None, "a"), (3, "a b c", None, "a"), (None, "d", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.row.doc_id for r in mix(docs, budget=100).collect()} == {1, 2, 3, None}
    assert mix(docs.limit(0)).count() == 0
