import random
from collections import Counter

from netsentry.llm.quality_rules import WORD, judge_quality, keep_good, measure

PROSE = " ".join(f"word{i}" for i in range(60))


def brute_repeat_words(text):
    words = WORD.findall(text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(grams)
    return len({i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(5)})


def test_repeated_words_match_brute_force():
    rng = random.Random(3)
    for _ in range(50):
        text = " ".join(rng.choice("abc") for _ in range(rng.randrange(40)))
        assert measure(text)[4] == brute_repeat_words(text)


def test_verdicts():
    assert measure(PROSE)[6]
    assert not measure(" ".join([PROSE] * 3))[6]
    assert not measure("too short")[6]
    assert measure("a #b\n\na #b\nc")[:5] == (5, 7, 2, 1, 0)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (None, PROSE, "y"), (2, "", "z"), (2, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = sorted(((r.doc_id, r.n_words, r.base_failed, r.kept) for r in judge_quality(docs).collect()), key=str)
    assert got == [(1, 0, True, False), (2, 0, True, False), (2, 0, True, False), (None, 60, False, True)]
    assert [r.kept for r in keep_good(docs).collect()] == ["y"]
    assert judge_quality(docs.limit(0)).count() == 0
