"""A training mix that meets target weights over a tree of domains, languages and sources.

A budget of tokens flows down the tree. Children share their parent's budget by
weight; what a child can't fill goes to its siblings, and only what all of them
together can't fill is left to the parent's own siblings. Each leaf then takes
whole passes (epochs) over its documents and the beginning of one more, in an
order that the seed and the epoch fix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tribo.session import stable
from tribo.sources.tables import load

LEVELS = ("domain", "lang", "source")
# Without a target, a child weighs its tokens to this power, which lifts small languages and sources.
TEMPERATURE = 0.7
# Documents of a leaf are dealt to so many slices of their random order; only one slice per leaf is ever sorted.
SLICES = 4096
# Trees of up to so many leaves are broadcast; larger ones are joined by shuffling.
BROADCAST_LEAVES = 50_000
# The corpus names no domains, so by default texts with table rows are set apart from prose.
DOMAIN = r"IF(text RLIKE '\\|[^|\\n]+\\|', 'tables', 'prose')"


def text_tokens() -> Column:
    """An estimate of a text's tokens: a quarter of its bytes, at least 1."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)).cast("long")


def budgets(leaves: DataFrame, levels, total: Column, weights: dict[str, dict[str, float]], max_epochs: float) -> DataFrame:
    """Budget of every leaf, from one row per leaf with its ``supply`` of tokens.

    Sorted by capacity per weight, the children that fill up come first. The
    others split what is left by weight, at the rate of the first that doesn't.
    """
    wanted = [F.col(level).isin([v for v, w in shares.items() if w > 0]) for level, shares in weights.items()]
    tree = leaves.where(reduce(Column.__and__, wanted, F.lit(True))).withColumn("budget", total)
    for depth, level in enumerate(levels):
        parent, path = list(levels[:depth]), list(levels[: depth + 1])
        nodes = tree.groupBy(*path).agg(F.sum("supply").alias("supply"), F.first("budget").alias("budget"))
        weight = F.pow("supply", F.lit(TEMPERATURE))
        for name, share in weights.get(level, {}).items():
            weight = F.when(F.col(level) == name, F.lit(float(share))).otherwise(weight)
        filled = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), level)
        rate = (F.col("budget") - F.sum("capacity").over(filled) + F.col("capacity")) / (
            F.sum("weight").over(Window.partitionBy(*parent)) - F.sum("weight").over(filled) + F.col("weight")
        )
        nodes = (
            nodes.withColumn("weight", weight)
            .withColumn("capacity", F.col("supply") * F.lit(float(max_epochs)))
            .withColumn("rate", rate)
            .withColumn("open", F.col("capacity") > F.col("rate") * F.col("weight"))
            .withColumn("open_rate", F.max(F.when(F.col("open"), F.col("rate"))).over(Window.partitionBy(*parent)))
            .select(*path, F.when(F.col("open"), F.col("open_rate") * F.col("weight")).otherwise(F.col("capacity")).alias("budget"))
        )
        tree = tree.drop("budget").join(nodes, path)
    return tree


def mix(
    docs: DataFrame,
    domain: str = DOMAIN,
    weights: dict[str, dict[str, float]] | None = None,
    share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """The documents of the mix, once per epoch in which they are taken, with ``mix_leaf``, ``mix_epoch``, ``mix_tokens``.

    ``domain`` is an SQL expression. ``weights`` gives targets by level and value, such as ``{"lang": {"en": 3,
    "de": 1}}``; values that a given level doesn't list get nothing. The budget
    is ``share`` of all tokens, and no leaf is read more than ``max_epochs``
    times. A leaf ends with the last document that still fits, so it falls
    short of its budget by less than one document.

    A null language or source is a value of its own, a null or empty text has
    one token, and rows that are equal in id and text are taken or left together. All
    columns stay; those whose names start with ``mix_`` are replaced.
    """
    columns = [c for c in docs.columns if not c.startswith("mix_")]
    values = [F.expr(domain), F.col("lang"), F.col("source")]
    leaf = F.to_json(F.array(*[F.coalesce(v.cast("string"), F.lit("")) for v in values]))
    whole = docs.select(*columns, leaf.alias("mix_leaf"), (text_tokens() if tokens is None else tokens).alias("mix_tokens"))
    identity = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.crc32(F.coalesce("text", F.lit(""))))
    slim = stable(whole.select("mix_leaf", "mix_tokens", identity.alias("mix_id")))

    supply = slim.groupBy("mix_leaf").agg(F.sum("mix_tokens").alias("supply"))
    path = F.from_json("mix_leaf", "array<string>")
    supply = stable(supply.select("mix_leaf", "supply", *[path[i].alias(level) for i, level in enumerate(LEVELS)]))
    everything = supply.agg(F.sum("supply")).first()[0] or 0
    budget = budgets(supply, LEVELS, F.lit(float(everything * share)), weights or {}, max_epochs)
    passes = F.floor(F.col("budget") / F.col("supply") + 1e-9)
    plan = stable(
        budget.select(
            "mix_leaf",
            passes.cast("int").alias("mix_full"),
            (F.greatest(F.lit(0.0), F.col("budget") - F.col("supply") * passes) + 1e-6).alias("mix_rest"),
        )
    )
    few = supply.count() <= BROADCAST_LEAVES
    side = lambda leaves: F.broadcast(leaves) if few else leaves
    # The order of the last, partial epoch, and the slice of that order in which a document lies.
    ordered = lambda rows: rows.withColumn("mix_order", F.xxhash64("mix_id", F.lit(seed), "mix_full")).withColumn(
        "mix_place", F.pmod(F.shiftrightunsigned("mix_order", 20), F.lit(SLICES))
    )

    # Find the slice in which the rest of the budget ends, then the last document within that slice.
    dealt = ordered(slim.join(side(plan), "mix_leaf"))
    slices = dealt.groupBy("mix_leaf", "mix_place", "mix_rest").agg(F.sum("mix_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("mix_leaf").orderBy("mix_place")) - F.col("tokens")
    last = slices.withColumn("before", before).where("before <= mix_rest AND before + tokens > mix_rest")
    within = (
        dealt.join(side(last.select("mix_leaf", "mix_place", "before")), ["mix_leaf", "mix_place"])
        .groupBy("mix_leaf", "mix_place", "before", "mix_rest", "mix_order")
        .agg(F.sum("mix_tokens").alias("tokens"))
        .withColumn("upto", F.col("before") + F.sum("tokens").over(Window.partitionBy("mix_leaf").orderBy("mix_order")))
    )
    fits = F.when(F.col("upto") <= F.col("mix_rest"), F.col("mix_order"))
    ends = within.groupBy("mix_leaf", F.col("mix_place").alias("mix_slice")).agg(F.max(fits).alias("mix_end"))
    plan = stable(plan.join(ends, "mix_leaf", "left"))

    begun = "mix_place < mix_slice OR (mix_place = mix_slice AND mix_order <= mix_end)"
    return (
        ordered(whole.withColumn("mix_id", identity).join(side(plan), "mix_leaf"))
        .withColumn("mix_passes", F.col("mix_full") + F.expr(f"IF({begun}, 1, 0)"))
        .where("mix_passes > 0")
        .withColumn("mix_epoch", F.explode(F.sequence(F.lit(1), F.col("mix_passes"))))
        .select(*columns, "mix_leaf", "mix_epoch", "mix_tokens")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: doc_id with its leaf, epoch and tokens."""
    return mix(load(spark, root, "documents")).select("doc_id", "mix_leaf", "mix_epoch", "mix_tokens")
