import numpy as np

from netsentry.llm import embedding_dedup
from netsentry.llm.embedding_dedup import embedding_groups, least_collisions, table_plan


def near_copies(seed, groups, copies, alone, size=24):
    """Groups of slightly turned copies, some of them close to a cosine of 0.9, and unrelated vectors."""
    rng = np.random.default_rng(seed)
    rows = list(rng.standard_normal((alone, size)))
    for _ in range(groups):
        centre = rng.standard_normal(size)
        rows += [centre + rng.uniform(0.05, 0.35) * rng.standard_normal(size) for _ in range(copies)]
    return [(i, [float(x) for x in row]) for i, row in enumerate(rows)]


def brute(rows):
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    label = np.arange(len(x))
    for _ in rows:
        label = np.where(near, label, len(x)).min(axis=1)
    return {i: (int(near[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(len(x))}


def groups_of(spark, rows):
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return {r[0]: tuple(r)[1:] for r in embedding_groups(docs).collect()}


def test_matches_brute_force(spark, monkeypatch):
    rows = near_copies(1, 6, 12, 150)
    want = brute(rows)
    assert groups_of(spark, rows) == want
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 40)  # several tables
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 5)  # groups span several blocks
    assert groups_of(spark, rows) == want
    monkeypatch.setattr(embedding_dedup, "CROWDED_ROWS", 30)  # some buckets are compared as a whole
    assert groups_of(spark, rows) == want


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(1, None, 7), (2, [], 7), (3, [0.0, 0.0], 7), (4, [1.0, None], 7), (5, [nan, 1.0], 7),
            (6, [float("inf"), 1.0], 7), (7, [1.0, 0.0], 7), (8, [3.0, 0.1], 7), (8, [3.0, 0.1], 7),
            (9, [1.0, 0.0, 0.0], 7), (None, [1.0, 0.0], 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node long")
    got = sorted(map(tuple, embedding_groups(table).collect()), key=str)
    assert got == sorted([(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 9)] + [(7, 2, 7, True)]
                         + [(8, 2, 7, False)] * 2 + [(None, 0, None, True)], key=str)
    assert embedding_groups(table.limit(0)).count() == 0


def test_plan_reaches_recall():
    tables, halvings = table_plan(1_000_000, 0.9)
    assert 1 - (1 - 0.8564 ** halvings) ** tables >= 0.998
    assert table_plan(100, 0.9) == (1, 0)
    assert least_collisions(0.95) > least_collisions(0.9) > 40
