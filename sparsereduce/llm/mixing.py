"""Mixing the sources of a corpus to target weights, as a plan of training blocks.

The weight of a source is its share of the tokens to the power of an exponent between 0 and 1: 1 keeps
the corpus as it is, 0 gives every source the same weight. The exponent is found by bisection, so that
the mix has a wanted entropy or repeats no source more often than allowed. The weights are then realised
block by block: every block has the same token budget, of which each source fills its share with the
next documents of a random order of its own, and starts over in a new order when it has been read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparsereduce.llm.tables import stored

#: Exponents that one pass over the sources tries; each pass narrows the interval so many times.
TRIED = 16
PASSES = 8
#: Documents of a source whose tokens one task adds up in order, about.
RUN = 5_000

WORDS = r"[\x20\x09-\x0D]+"


def n_tokens(text: Column | str) -> Column:
    """White-space separated words, and one for the end of the document."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), WORDS), lambda w: w != "")).cast("long") + 1


def exponent(sources: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent in [0, 1] that meets a goal, from (source, tokens) rows.

    ``entropy``: of the weights, in nats. ``max_repeats``: how often the most repeated source may be
    read while the least repeated one is read once; the smallest exponent within it is taken. Where the
    goal is out of reach, the nearer end of [0, 1] is returned. Each pass evaluates several exponents
    in one aggregation, so sources are never collected.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    share = F.col("tokens") / F.col("total")
    rows = sources.crossJoin(F.broadcast(sources.agg(F.sum("tokens").alias("total")))).select(F.log(share).alias("l"))
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / TRIED for i in range(TRIED + 1)]
        made = rows.agg(
            (F.max("l") - F.min("l")).alias("range"),
            F.array(*(F.sum(F.exp(F.col("l") * a)) for a in tried)).alias("z"),
            F.array(*(F.sum(F.exp(F.col("l") * a) * F.col("l")) for a in tried)).alias("zl"),
        ).select(
            F.transform(F.arrays_zip("z", "zl"), lambda x: F.log(x["z"])).alias("log_z"),
            F.transform(F.arrays_zip("z", "zl"), lambda x: x["zl"] / x["z"]).alias("mean"), "range",
        ).first()
        if made["range"] is None:
            return 1.0
        if entropy is not None:
            good = [z - a * m >= entropy for a, z, m in zip(tried, made["log_z"], made["mean"])]
            last = max((i for i, g in enumerate(good) if g), default=0)
        else:
            good = [2.718281828459045 ** min((1 - a) * made["range"], 700) > max_repeats for a in tried]
            last = max((i for i, g in enumerate(good) if g), default=-1)
            if last < 0:
                return low
        if last == TRIED:
            return high
        low, high = tried[last], tried[last + 1]
    return low if entropy is not None else high


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_repeats: float | None = 4.0,
    entropy: float | None = None,
    budget_tokens: int | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """The order in which documents are read so that every block has the sources' target weights.

    Returns one row for each reading of a document: ``key``, ``source``, n_tokens, epoch (how often its
    source had been read before), block, and place in the block. ``budget_tokens`` is the length of the
    mix; by default it is just long enough for every document to be read at least once, so nothing is
    left out. A given budget that is shorter leaves out the end of each source's order.

    Sums in a source's order are taken in runs of about 5,000 documents and stitched over the runs, so
    a source with a third of all rows is spread over many tasks. A null source is a source of its own.
    Null and empty texts count one token. Repeated rows are read as often as they occur; an empty table
    gives an empty plan.
    """
    marked = stored(
        docs.select(
            F.col(key).alias("id"), F.col(source).alias("source"), n_tokens(F.col(text)).alias("n_tokens"),
            F.to_json(F.struct(F.col(source).alias("s"))).alias("name"),
        ), "document-tokens",
    )
    sources = stored(
        marked.groupBy("name").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")), "source-tokens"
    )
    power = exponent(sources, max_repeats, entropy)
    rate = F.pow(F.col("tokens").cast("double"), F.lit(power))
    sums = sources.agg(F.sum(rate).alias("all"), F.max(F.col("tokens") / rate).alias("least"))
    length = F.lit(float(budget_tokens)) if budget_tokens else F.col("all") * F.col("least")
    planned = stored(
        sources.crossJoin(F.broadcast(sums)).select(
            "name", "tokens",
            F.greatest(F.lit(1), F.ceil(F.col("docs") / RUN)).cast("int").alias("runs"),
            (rate / F.col("all") * length).alias("wanted"),
            (rate / F.col("all") * F.lit(float(block_tokens))).alias("in_block"),
        ), "source-weights",
    )
    epochs = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("wanted") / F.col("tokens") - 1e-9).cast("int") - 1))
    order = F.xxhash64(F.lit(seed), "epoch", "id", "n_tokens")
    read = (
        marked.join(planned, "name")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("order", order)
        .withColumn("run", F.floor(F.shiftrightunsigned("order", 33) * F.col("runs") / F.lit(float(1 << 31))).cast("int"))
    )
    before = Window.partitionBy("name").orderBy("epoch", "run").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(
        read.groupBy("name", "epoch", "run").agg(F.sum("n_tokens").alias("in_run"))
        .select("name", "epoch", "run", F.coalesce(F.sum("in_run").over(before), F.lit(0)).alias("before")),
        "source-runs",
    )
    inside = Window.partitionBy("name", "epoch", "run").orderBy(F.shiftrightunsigned("order", 1), "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        read.join(runs, ["name", "epoch", "run"])
        .withColumn("at", F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .where(F.col("at") < F.col("wanted") - 1e-6)
        .withColumn("block", F.floor(F.col("at") / F.col("in_block")))
    )
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), "order"), "id")
    return placed.select(
        F.col("id").alias(key), F.col("source"), "n_tokens", "epoch", "block", F.row_number().over(shuffled).alias("place")
    )
