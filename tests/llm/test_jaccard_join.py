import random

from netsentry.llm import jaccard_join
from netsentry.llm.components import connected_components
from netsentry.llm.jaccard_join import jaccard_groups, prefix_length
from netsentry.llm.shingles import shingle_set


def brute(rows):
    """Links and smallest reachable id by comparing all pairs."""
    sets = {i: set(shingle_set(t).tolist()) for i, t in rows}
    near = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
            for i in sets}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min([label[i]] + [label[j] for j in near[i]]) for i in sets}
    return {i: (label[i], len(near[i])) for i in sets}


def edited_copies(seed, groups, copies):
    rng = random.Random(seed)
    rows = []
    for _ in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 200))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(5000)}"
            rows.append((len(rows), " ".join(words)))
    return rows


def test_groups_match_brute_force(spark, monkeypatch):
    rows = edited_copies(1, 12, 8)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in jaccard_groups(docs).collect()} == brute(rows)
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 3)  # every group now spans several blocks
    assert {r[0]: (r[1], r[2]) for r in jaccard_groups(docs).collect()} == brute(rows)


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "One, two!", 5), (4, "one two", 5), (4, "one two", 5), (None, "one two", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long")
    got = sorted(map(tuple, jaccard_groups(docs).collect()), key=str)
    assert got == [(1, 1, 0, True), (2, 2, 0, True), (3, 3, 2, True), (4, 3, 2, False), (4, 3, 2, False),
                   (None, None, 0, True)]
    assert jaccard_groups(docs.limit(0)).count() == 0


def test_prefixes_shorten_until_recall_is_met():
    assert 1 - (1 - 0.8 ** prefix_length(0.8)) ** 48 >= 0.9999
    assert prefix_length(0.5) < prefix_length(0.8) < prefix_length(0.95)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (7, 7)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {i: 0 for i in range(31)} | {40: 40, 50: 40}
