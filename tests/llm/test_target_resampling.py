import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from netsentry.llm.target_resampling import draw, importance, resample


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def brute_force(docs, target, share):
    have, want = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in docs], target))
    s, t = have.total(), want.total()
    gain = {b: math.floor(1000 * math.log((want[b] + 1) * (s + 10000) / ((have[b] + 1) * (t + 10000)))) for b in have}
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(fit[:math.floor(share * len(fit))])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    line = lambda: " ".join(rng.choice(["Straße", "the", "Über", "42", "a-b", "#", "cat"]) for _ in range(rng.randrange(6)))
    lines = [line() for _ in range(12)]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(14)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "\n\none\n\ntwo\nthree"), (303, "word " * 20_000)]
    target = ["the cat\nthe cat", "Über 42", None]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    got = draw(importance(frame, wanted), share=0.2).select("doc_id", "n_features", "weight", "score", "rank")
    assert sorted(map(tuple, got.collect())) == brute_force(docs, target, 0.2)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text, "x"), (1, text, "y"), (1, text, "y"), (2, None, "z")],
                                 "doc_id long, text string, rank string")
    target = docs.select("text")
    ranks = [r.rank for r in draw(importance(docs, target), share=1.0).orderBy(F.asc_nulls_last("rank")).collect()]
    assert ranks == [1, 2, 3, None]
    assert [r["rank"] for r in resample(docs, target, share=1.0).collect()] == ["y", "y"]
    assert draw(importance(docs.limit(0), target)).count() == 0
    assert importance(docs, target.limit(0)).count() == 4
