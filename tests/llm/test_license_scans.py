import random

from netsentry.llm.license_scans import NOTICES, band_count, find_licenses


def prose(rng, n):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def test_finds_every_notice_anywhere(spark):
    rng = random.Random(3)
    rows, want = [], {}
    for name, texts in NOTICES.items():
        for text in texts:
            for before in (0, 5, 13, 700):
                want[len(rows)] = name
                rows.append((len(rows), f"{prose(rng, before)} {text.upper()}.\n{prose(rng, 90)}"))
    clean = [(1000 + i, prose(rng, 200) + " the license of this software") for i in range(20)]
    got = find_licenses(spark.createDataFrame(rows + clean, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == set(want.items())
    assert all(r.containment == 1 for r in got)


def test_edited_and_odd_rows(spark):
    long = NOTICES["GPL-3.0"][1]
    rows = [(1, long.replace("published", "issued"), 0), (2, None, 0), (3, "", 0), (4, "MIT", 0),
            (5, "Released under the MIT License", 0), (5, "Released under the MIT License", 0),
            (None, "Licensed under CC BY-NC 4.0", 0), (6, " ".join(long.split()[::-1]), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license int")
    got = {(r.doc_id, r.license): r.containment for r in find_licenses(docs).collect()}
    assert set(got) == {(1, "GPL-3.0"), (5, "MIT"), (None, "CC-BY-NC-4.0")}
    assert 0.8 <= got[1, "GPL-3.0"] < 1
    assert find_licenses(docs.limit(0)).count() == 0
    assert find_licenses(docs, {}).count() == 0


def test_versions_and_variants_are_told_apart(spark):
    bsd = NOTICES["BSD-3-Clause"][0].replace("met: ", "met:\n1. ").replace(". Redist", ".\n2. Redist").replace(". Neither", ".\n3. Neither")
    texts = [("BSD-3-Clause", bsd.replace("copyright holder", "Example Institute")), ("BSD-2-Clause", bsd[:bsd.index("3. Neither")])]
    texts += [(name, f"This program is free software; you can redistribute {text}.") for name, all_ in NOTICES.items()
              if "GPL" in name for text in all_ if text.startswith("it ")]
    docs = spark.createDataFrame(list(enumerate(t for _, t in texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(docs).collect()) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_bands_reach_recall():
    assert (1 - 0.8 * 4 / 20) ** band_count(16, 4) <= 0.001
