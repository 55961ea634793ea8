"""Mixes sources to target weights with a token budget handed down a tree.

The tree's levels are columns such as language and source.  A node shares its
budget among its children by weight.  A child never gets more than its tokens
times the allowed epochs; what it can't use goes to its siblings, and reaches
other branches only if the whole branch runs out.  A leaf is read in whole
epochs, then in an order drawn for that epoch until its budget is reached; the
document that reaches it is still included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsentry.session import saved

LEVELS = ("lang", "source")
MAX_EPOCHS = 4
SMOOTHING = 0.5
SEED = 17
SPLIT_BITS = 12


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Adds ``share``: the parent's ``budget`` split by ``weight``, at most ``room`` each.

    Children are filled to a common level of tokens per weight; those with the
    least room per weight fill up first and leave the rest to their siblings.
    """
    ratio = F.col("room") / F.col("weight")
    order = Window.partitionBy(*parent).orderBy(ratio, "name")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    reached = F.max(F.when(F.col("level") <= ratio, F.col("level"))).over(Window.partitionBy(*parent))
    return (nodes.withColumn("level", level).withColumn("reached", reached)
            .withColumn("share", F.when(F.col("reached").isNull(), F.col("room"))
                        .otherwise(F.least("room", F.col("reached") * F.col("weight"))))
            .drop("level", "reached"))


def leaf_budgets(leaves: DataFrame, depth: int, budget: float | None, max_epochs: int,
                 weights: list[dict[str, float]]) -> DataFrame:
    """(k0.., tokens, share) for ``leaves(k0.., tokens)``; the default budget is all tokens once."""
    keys = [f"k{i}" for i in range(depth)]
    total = F.lit(float(budget)) if budget is not None else F.col("all_tokens").cast("double")
    leaves = leaves.withColumn("root", F.lit(0))
    above = leaves.groupBy("root").agg(F.sum("tokens").alias("all_tokens")).select("root", total.alias("budget"))
    for i in range(depth):
        weight = F.pow(F.col("tokens").cast("double"), F.lit(SMOOTHING))
        for name, value in weights[i].items():
            weight = F.when(F.col(f"k{i}") == name, F.lit(float(value))).otherwise(weight)
        parent = ["root", *keys[:i]]
        nodes = (leaves.groupBy(*parent, keys[i]).agg(F.sum("tokens").alias("tokens"))
                 .withColumn("room", F.col("tokens") * float(max_epochs))
                 .withColumn("weight", F.greatest(weight, F.lit(1e-12))).withColumn("name", F.col(f"k{i}")))
        shared = share_budget(nodes.join(above, parent), parent)
        above = shared.select(*parent, keys[i], F.col("share").alias("budget"))
    return leaves.join(above.withColumnRenamed("budget", "share"), ["root", *keys]).drop("root")


def mix(docs: DataFrame, levels: tuple[str, ...] = LEVELS, budget: float | None = None,
        max_epochs: int = MAX_EPOCHS, weights: tuple[dict[str, float], ...] | None = None,
        seed: int = SEED) -> DataFrame:
    """(row, epoch, tokens): the chosen rows of ``docs`` as structs, once per epoch that they are read in.

    ``weights`` gives target weights by value for each level; values without
    one weigh the square root of their tokens.  Tokens are words.  Null level
    values form a branch of their own; texts without words are read in whole
    epochs only, a leaf with nothing but such texts once.  Equal rows are
    chosen together.
    """
    keys = [f"k{i}" for i in range(len(levels))]
    tokens: Column = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(k) for c, k in zip(levels, keys)]
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *parts,
                        F.xxhash64("doc_id", F.col("text")).alias("mark"), tokens.alias("tokens"))
    marks = saved(named.drop("row"), "marks")

    given = [{f"={k}": v for k, v in w.items()} for w in weights or [{}] * len(levels)]
    leaves = saved(marks.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "leaves")
    plan = leaf_budgets(leaves, len(levels), budget, max_epochs, given)
    whole = F.when(F.col("tokens") == 0, 1).otherwise(F.floor(F.col("share") / F.col("tokens") + 1e-9)).cast("int")
    plan = saved(plan.withColumn("epochs", whole).select(
        *keys, "epochs", F.greatest(F.lit(0.0), F.col("share") - F.col("epochs") * F.col("tokens")).alias("rest")),
        "budgets")

    # The last epoch's order is by hash.  Sums over equal slices of the hash range find the slice in which
    # the budget ends, so only that slice has to be sorted, however large the leaf.
    order = F.xxhash64(F.lit(seed), "epochs", "mark")
    drawn = marks.join(plan, keys).withColumn("order", order).withColumn("slice", F.shiftright("order", 64 - SPLIT_BITS))
    slices = drawn.groupBy(*keys, "slice", "rest").agg(F.sum("tokens").alias("n"))
    running = F.sum("n").over(Window.partitionBy(*keys).orderBy("slice"))
    ends = saved(slices.withColumn("through", running).where("rest > 0 and through >= rest")
                 .groupBy(*keys).agg(F.min("slice").alias("slice"), F.min(F.col("through") - F.col("n")).alias("start")),
                 "slices")
    ahead = Window.partitionBy(*keys, "slice").orderBy("order").rangeBetween(Window.unboundedPreceding, -1)
    inside = drawn.join(ends, [*keys, "slice"]).withColumn(
        "start", F.col("start") + F.coalesce(F.sum("tokens").over(ahead), F.lit(0)))
    cuts = inside.where("start < rest").groupBy(*keys).agg(F.max("order").alias("last"))
    limits = saved(plan.join(cuts, keys, "left").select(*keys, "epochs", "last"), "limits")
    partial = F.coalesce(order <= F.col("last"), F.lit(False))
    times = F.col("epochs") + F.when(partial, 1).otherwise(0)
    return (named.join(limits, keys).withColumn("times", times).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"), "tokens"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of ``documents`` by language and source: which document is read in which epoch."""
    chosen = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return chosen.select("row.doc_id", "row.lang", "row.source", "epoch", "tokens")
