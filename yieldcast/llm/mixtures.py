"""Mixing sources to target weights.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the
natural shares, and 0 gives every source the same weight. The exponent is found
by bisection. Each source then has a token budget, spent on whole passes over its
documents and a last part of a pass. A pass is a permutation of the source's
blocks of documents, so a budget is met by taking blocks in order until it is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.session import stored, work_dir

#: Documents in a block.
BLOCK = 5000


def weights_at(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent for s, n in tokens.items() if n}
    whole = sum(raised.values())
    return {s: w / whole for s, w in raised.items()}


def entropy(weights: dict[str, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values())


def repetition(tokens: dict[str, int], weights: dict[str, float]) -> float:
    """Passes over the most repeated source for one over the least repeated."""
    passes = [w / tokens[s] for s, w in weights.items()]
    return max(passes) / min(passes)


def exponent_for(tokens: dict[str, int], least_entropy: float | None, most_repeats: float | None) -> float:
    """The largest exponent whose weights have at least this entropy (as a share of the greatest possible),
    or the smallest that keeps to the limit of repeats if that is larger."""

    def bisect(good_below) -> float:
        low, high = 0.0, 1.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if good_below(middle) else (low, middle)
        return (low + high) / 2

    n = len(weights_at(tokens, 1))
    if n < 2:
        return 1.0
    exponent = 0.0
    if least_entropy is not None:
        enough = least_entropy * math.log(n)
        exponent = 1.0 if entropy(weights_at(tokens, 1)) >= enough else bisect(lambda t: entropy(weights_at(tokens, t)) >= enough)
    if most_repeats is not None and repetition(tokens, weights_at(tokens, exponent)) > most_repeats:
        exponent = max(exponent, bisect(lambda t: repetition(tokens, weights_at(tokens, t)) > most_repeats))
    return exponent


def budgets(tokens: dict[str, int], weights: dict[str, float], budget: int | None) -> dict[str, int]:
    """Tokens to take from each source. Without a budget, the least repeated source is passed once."""
    total = budget if budget is not None else max((tokens[s] / w for s, w in weights.items()), default=0)
    return {s: round(w * total) for s, w in weights.items()}


def mix_sources(
    docs: DataFrame, least_entropy: float | None = 0.95, most_repeats: float | None = 2.0, budget: int | None = None, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The documents of a training mix, repeated where their source is.

    Tokens are words that end at ASCII white space. Without a `budget` (in tokens)
    no document is lost: each is there once at least. With one, a source's last
    pass ends with the document before the one that would exceed its budget.

    Returns a row per use of a document: doc_id, source, tokens, epoch (from 0)
    and position, by which a source's uses are ordered within an epoch. A null
    source is a source of its own, named ''. Documents without tokens are used once, in the
    first pass of their source if that is reached. Rows without an id are left out.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "mixture")
    sizes = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens"),
    ).where("doc_id IS NOT NULL")
    sizes = stored(sizes, folder, "sizes")
    per_source = {r["source"]: (r["tokens"], r["docs"]) for r in sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")).collect()}
    tokens = {s: n for s, (n, _) in per_source.items()}
    weights = weights_at(tokens, exponent_for(tokens, least_entropy, most_repeats)) if any(tokens.values()) else {}
    share = budgets(tokens, weights, budget)
    plan = [(s, n, 1 + d // BLOCK, share.get(s, 0), max(1, -(-share.get(s, 0) // n)) if n else 1) for s, (n, d) in per_source.items()]
    # one row per source
    planned = F.broadcast(spark.createDataFrame(plan, "source string, all_tokens long, blocks long, share long, epochs long"))

    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks"))
    dealt = sizes.join(planned, "source").withColumn("block", block)
    passes = (
        dealt.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens")).join(planned, "source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("epochs") - 1)))
    )
    permuted = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed)), "block")
    left = F.col("share") - F.col("epoch") * F.col("all_tokens") - F.coalesce(F.sum("block_tokens").over(permuted.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = passes.withColumn("place", F.row_number().over(permuted)).withColumn("left", left).where("left > 0 OR all_tokens = 0")
    uses = dealt.select("doc_id", "source", "tokens", "block").join(taken.select("source", "block", "epoch", "place", "left", "block_tokens"), ["source", "block"])
    uses = uses.where("tokens > 0 OR epoch = 0").withColumn("order", F.xxhash64("doc_id", "epoch", F.lit(seed)))
    whole = uses.where("left >= block_tokens")
    # the block in which a source's budget ends: one for each source
    last = uses.where("left < block_tokens").withColumn("spent", F.sum("tokens").over(Window.partitionBy("source", "epoch", "block").orderBy("order", "doc_id"))).where("spent <= left").drop("spent")
    return whole.unionByName(last).select("doc_id", "source", "tokens", F.col("epoch").cast("int").alias("epoch"), F.struct("place", "order").alias("position"))
