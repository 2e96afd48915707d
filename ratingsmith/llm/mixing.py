"""Mix sources to target weights by dealing blocks of documents to output shards.

Every source's documents are permuted by a hash of their id and cut into
equal hash ranges, the blocks.  A source's target says how many whole passes
over its blocks are taken, and up to which hash a further pass goes.  A
splitting tree then divides the exact block counts among the output shards,
each split a draw from the multivariate hypergeometric distribution, and the
shards draw disjoint permuted blocks.  Documents learn their shards from a
small table of blocks, so text moves once, straight to its shard.

Sources are the entries of a mixing configuration: one small row of totals
for each source comes to the driver, never documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.expressions import split_words
from ratingsmith.llm.tables import read_corpus_table
from ratingsmith.session import checkpoint_root

BLOCK_BITS = 7
# A pass over a source ends before the document that exceeds its target; later ones fill up with smaller documents.
FILLS = 3
HASH_BITS = 28
WEIGHT_CYCLE = (1.0, 2.0, 3.0)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def _place(seed: int) -> Column:
    """A document's place in its source's permutation, from 0 to 2**HASH_BITS - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - HASH_BITS)


def share_out(sizes: list[int], weights: list[float], max_repeats: float) -> list[float]:
    """Targets in proportion to ``weights`` that add up to all sizes, none above ``max_repeats`` times its size.

    What a capped source leaves is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    rest, open_ = float(sum(sizes)), list(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if rest * weights[i] / total > max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else rest * weights[i] / total
        rest -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def _cut_places(sized: DataFrame, wanted: dict, since: dict, limits: dict, last: bool) -> tuple[dict, dict]:
    """Per source, up to which place documents from ``since`` on add up to the wanted size, and what is still missing.

    Each pass refines one range of places into 2**BLOCK_BITS smaller ones,
    from a histogram summed over all documents of at most the source's limit
    in size.  Only the ``last`` call may exceed the wanted size, where that
    comes nearer.
    """
    cut, left = {s: 0 for s in wanted}, dict(wanted)
    for level in range(1, HASH_BITS // BLOCK_BITS + 1):
        shift = HASH_BITS - level * BLOCK_BITS
        at = sized.sparkSession.createDataFrame(
            [(s, c >> (shift + BLOCK_BITS), since[s], limits[s]) for s, c in cut.items()],
            "s string, inside long, since long, most double")
        rows = (sized.join(F.broadcast(at), sized["source"].eqNullSafe(at["s"]))
                .where((F.shiftright("place", shift + BLOCK_BITS) == F.col("inside"))
                       & (F.col("place") >= F.col("since")) & (F.col("size") <= F.col("most")))
                .groupBy("source", F.shiftright("place", shift).alias("part")).agg(F.sum("size").alias("size")).collect())
        sizes = {(r["source"], r["part"]): r["size"] for r in rows}
        for s in cut:
            low = cut[s] >> shift
            for part in range(low, low + (1 << BLOCK_BITS)):
                size = sizes.get((s, part), 0)
                if size > left[s] and (shift or not last or size - left[s] > left[s]):
                    break
                left[s] -= size
                cut[s] = (part + 1) << shift
    return cut, left


def split_quotas(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``counts`` blocks of each source to ``shards`` of near-equal size, exactly and at random.

    A node of the tree draws its left half's blocks without replacement and
    leaves the others to its right half.
    """
    if shards == 1:
        return counts[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(counts, int(counts.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(counts - drawn, shards - left, rng)])


def deal(docs: DataFrame, shards: int = 16, max_repeats: int = 3, seed: int = 20,
         weight_cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Every document with the shards that take it, one entry for each copy taken.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all its columns come
    back in the struct ``doc``, with ``size`` (words), ``source_size``,
    ``target`` and ``shards``.  Sources in code-point order, null last, weigh
    ``weight_cycle`` in turn.  Documents without words are dealt like others
    but add nothing; rows that share an id share their place.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = docs.select("source", _place(seed).alias("place"), word_count(F.col("text")).alias("size")).checkpoint()
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [int(totals[s]) for s in sources]
    targets = share_out(sizes, [weight_cycle[i % len(weight_cycle)] for i in range(len(sources))], max_repeats)
    passes = [min(int(t // n), max_repeats) if n else 0 for t, n in zip(targets, sizes)]
    missing = {s: t - p * n for s, t, p, n in zip(sources, targets, passes, sizes)}
    cuts: dict = {s: [] for s in sources}
    places, limits = {s: 0 for s in sources}, {s: float("inf") for s in sources}
    for fill in range(FILLS):
        places, missing = _cut_places(sized, missing, places, limits, last=fill == FILLS - 1)
        for s in sources:
            cuts[s].append((places[s], limits[s]))
        limits = {s: float(m) for s, m in missing.items()}

    blocks, width = 1 << BLOCK_BITS, HASH_BITS - BLOCK_BITS
    partial = [-(-max(c for c, _ in cuts[s]) // (1 << width)) if p < max_repeats else 0 for s, p in zip(sources, passes)]
    rng = np.random.default_rng(seed)
    rows = []
    if sources:
        quotas = split_quotas(np.array([p * blocks + q for p, q in zip(passes, partial)], np.int64), shards, rng)
        for i, source in enumerate(sources):
            drawn = np.repeat(np.arange(shards), quotas[:, i])[rng.permutation(int(quotas[:, i].sum()))]
            per_block = [[int(drawn[k * blocks + b]) for k in range(passes[i])] for b in range(blocks)]
            for b in range(blocks):
                extra = int(drawn[passes[i] * blocks + b]) if b < partial[i] else None
                rows.append((source, b, sizes[i], targets[i], per_block[b], extra, cuts[source]))
    plan = spark.createDataFrame(rows, "s string, block long, source_size long, target double, "
                                       "whole array<int>, extra int, cuts array<struct<below: long, most: double>>")
    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                         F.col("source").alias("of"), _place(seed).alias("place"), word_count(F.col("text")).alias("size"))
    one_more = F.col("extra").isNotNull() & F.exists(
        "cuts", lambda c: (F.col("place") < c["below"]) & (F.col("size") <= c["most"]))
    # The plan has one row for each source and block, whatever the number of documents.
    return placed.join(F.broadcast(plan), placed["of"].eqNullSafe(plan["s"]) & (F.shiftright("place", width) == plan["block"])).select(
        "doc", "size", "source_size", "target",
        F.when(one_more, F.concat("whole", F.array("extra"))).otherwise(F.col("whole")).alias("shards"), "place")


def mix(docs: DataFrame, shards: int = 16, seed: int = 20) -> DataFrame:
    """The mixed documents, one row for each copy taken, with ``shard``; shuffled within each shard."""
    name = "shard" if "shard" not in docs.columns else "mix_shard"
    copies = deal(docs, shards, seed=seed).select("doc", F.posexplode("shards").alias("copy", name))
    order = F.xxhash64(F.lit(seed + 1), F.col("doc.doc_id"), F.col("copy"))
    dealt = copies.withColumn("order", order)
    # A shard may hold more than one task can: ranges of the random order split it.
    return dealt.repartitionByRange(name, "order").sortWithinPartitions(name, "order").select("doc.*", name)


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each stored document the mix takes, beside its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return deal(docs.select("doc_id", "text", "source")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))
