import random

from netsentry.llm.substring_dedup import drop_repeated_passages, sampled_windows


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def test_samples_resist_insertions():
    text = prose(1, 300)
    before, after = set(sampled_windows(text, 150)[0]), {s - 7 for s in sampled_windows("insert " + text, 150)[0]}
    assert len(before & after) >= len(before) - 2


def test_short_passages_go_whole_at_any_offset(spark):
    rows, left = [], {}
    for i in range(60):
        rng = random.Random(i)
        passage = " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(1, 6))) for _ in range(51))
        before, after = "x" + prose(100 + i, 20 + i)[i:], prose(200 + i, 30)
        rows += [(i, "<" + passage + ">" + prose(300 + i, 40)), (1000 + i, before + "[" + passage + "]" + after)]
        left[1000 + i] = (before + "[]" + after, len(passage))
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got if r.doc_id >= 1000} == left
    assert all(r.n_removed == 0 for r in got if r.doc_id < 1000)


def without_repeats(texts, min_run):
    """Each text without the characters of any ``min_run`` in a row that an earlier place holds, by looking at every place."""
    seen, kept = set(), []
    for text in texts:
        repeated = set()
        for at in range(len(text) - min_run + 1):
            run = text[at:at + min_run]
            if run in seen:
                repeated.update(range(at, at + min_run))
            seen.add(run)
        kept.append("".join(c for at, c in enumerate(text) if at not in repeated))
    return kept


def test_equals_a_search_of_every_place(spark):
    rng = random.Random(5)
    long_passages = [prose(i, 90)[:rng.randrange(150, 600)] for i in range(500, 512)]
    short_passages = [prose(i, 40)[:rng.randrange(60, 146)] for i in range(600, 630)]
    touching = [a + b for a in short_passages for b in short_passages if a != b]  # each pair only once
    rng.shuffle(touching)
    marks = map(chr, range(0x4E00, 0x9FFF))  # a mark of its own ends every part, and so every repeat
    texts = []
    for i in range(150):
        parts = [touching.pop() for _ in range(rng.randrange(4))] + rng.choices(long_passages, k=rng.randrange(3))
        parts += [prose(1000 + 9 * i + j, rng.randrange(1, 40)) for j in range(rng.randrange(4))]
        rng.shuffle(parts)
        texts.append("".join(part + next(marks) for part in parts))
    got = drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.text for r in sorted(got)] == without_repeats(texts, 150)


def test_shared_passage_goes_once(spark):
    passage = prose(2, 120)
    rows = [(1, prose(3, 60) + " " + passage, 0), (2, prose(4, 60) + " " + passage + " " + prose(5, 60), 0),
            (3, prose(6, 90), 0), (4, None, 0), (5, "", 0), (None, passage, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    got = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert len(got) == 6
    assert len(passage) * 0.6 < got[2].n_removed <= len(passage) + 2
    assert got[2].text.startswith(prose(4, 60)[:300]) and got[2].text.endswith(prose(5, 60)[-300:])
    for doc_id, text, _ in rows:
        if doc_id != 2:
            assert (got[doc_id].text, got[doc_id].n_removed) == (text, 0)
    assert drop_repeated_passages(docs.limit(0)).count() == 0
