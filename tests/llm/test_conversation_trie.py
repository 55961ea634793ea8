import hashlib
import random

from pyspark.sql import functions as F

from netsentry.llm.conversation_trie import coded_turn, prefix_nodes, turn_sequences

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    """The same figures from a dictionary of all openings."""
    members = {}
    for conv_id, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((conv_id, len(turns)))
    rows = []
    for node, found in members.items():
        subtree = [m for m in members if m[:len(node)] == node]
        leaf = lambda m: not any(len(x) == len(m) + 1 and x[:-1] == m for x in members)
        ends = ",".join(str(c) for c, n in sorted(found) if n == len(node))
        rows.append((min(found)[0], len(node), min(members[node[:-1]])[0] if node else None, len(found),
                     sum(len(m) == len(node) + 1 for m in subtree), sum(map(leaf, subtree)),
                     sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in subtree if m),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def frame(spark, conversations):
    rows = [(c, [{"role": r, "text": t} for r, t in turns]) for c, turns in conversations]
    raw = spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>")
    return raw.withColumn("turns", F.transform("turns", lambda t: coded_turn(t["role"], t["text"])))


def test_equals_brute_force(spark):
    # Made-up turns; few different ones, so that openings are shared across ranges of conversations.
    rng = random.Random(8)
    turns = [("user", "hello there"), ("user", "hi"), ("assistant", "a b c d"), ("assistant", "")]
    conversations = [(i, [rng.choice(turns) for _ in range(rng.randrange(5))]) for i in range(120)]
    conversations += [(200 + i, [turns[0]] * 6) for i in range(60)]
    want = brute_force(conversations)
    for range_turns in (40, 10_000):
        got = prefix_nodes(frame(spark, conversations), range_turns).select(COLUMNS)
        assert sorted(map(tuple, got.collect()), key=str) == want


def test_odd_rows(spark):
    turns = spark.createDataFrame(
        [(1, 1, "user", "b"), (1, None, None, None), (2, 1, "", ""), (None, 1, "user", "x")],
        "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x"))
    got = {(r.depth, r.conv_id, r.n_convs) for r in prefix_nodes(turn_sequences(turns)).collect()}
    assert got == {(0, 1, 2), (1, 1, 2), (2, 1, 1)}
    assert prefix_nodes(turn_sequences(turns.limit(0))).count() == 0
