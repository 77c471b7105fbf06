"""Mix sources to target weights with thresholds on a hash, without sorting documents.

Every document gets a pseudo-random key. For each source, sizes are summed by the leading
digits of the key; the cumulative sums show in which bucket the source's budget runs
out. Only that boundary bucket is split by the next digits, until it holds one document.
A document is taken when its key lies below its source's threshold, so a smaller budget
always takes a subset of what a larger one takes. Budgets beyond a source's size take
whole passes over it and a threshold for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Hexadecimal digits of the key that one refinement adds: 256 buckets a source.
DIGITS = 2
#: 16 digits come from the document, 16 from its position, which tells equal rows apart.
KEY_DIGITS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most_passes: float = 2.0) -> DataFrame:
    """Target size per source: ``(source, source_size, target)``.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null last, take the
    weights in turn. Together they get ``share`` times the total size, none more than
    ``most_passes`` times its own; what is over goes to the others by weight. That ends where
    each target is ``min(cap, level * weight)`` with one common level, found here from
    running sums over the sources in the order in which they reach their caps.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)]
    per_source = (sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
                  .withColumn("weight", weight.cast("double"))
                  .withColumn("cap", F.col("source_size") * F.lit(float(most_passes))))
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    rest = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    capped = (per_source.withColumn("level", level)
              .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                                                F.col("level"))).over(everything)))
    return capped.select("source", "source_size", F.coalesce(
        F.least(F.col("cap"), F.col("level") * F.col("weight")), F.col("cap")).alias("target"))


def mix_sources(docs: DataFrame, key: tuple[str, ...] = ("doc_id", "text"),
                targets: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the times each document is taken.

    ``docs`` needs ``source`` (null is a source like any other), ``size`` (a non-negative
    long) and the ``key`` columns, whose hash decides the order in which documents are taken;
    ``targets`` has ``source``, ``source_size`` and ``target``, and defaults to
    ``source_targets``. Each source's taken size ends within half of one document of its
    target. Repeated rows count as documents of their own, also where they make up most of a
    source. Empty input gives an empty result.
    """
    own = [c for c in docs.columns if c not in ("source_size", "target", "copies", "_key")]
    position = F.monotonically_increasing_id()
    digits = [F.lpad(F.hex(h), 16, "0") for h in (F.xxhash64(*key), F.xxhash64(position))]
    # the document travels as one value, so that its columns can't clash with those of the bounds
    docs = stored(docs.select(F.struct(*own).alias("_doc"), "source", "size", F.concat(*digits).alias("_key")), "mix-keys")
    bounds = (source_targets(docs) if targets is None else targets).select("source", "source_size", "target")
    passes = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    bounds = stored(bounds.withColumns({"passes": passes, "prefix": F.lit("")}).withColumn(
        "left", F.col("target") - F.col("passes") * F.col("source_size")), "mix-bounds")
    for length in range(DIGITS, KEY_DIGITS + 1, DIGITS):
        bounds = stored(_refined(docs, bounds, length), "mix-bounds")
        if (bounds.agg(F.max("inside")).first()[0] or 0) <= 1:
            break
    same = docs["source"].eqNullSafe(bounds["source"])
    head = F.substring("_key", 1, length)
    below = (head < F.col("prefix")) | ((head == F.col("prefix")) & (F.col("left") * 2 >= F.col("size")))
    extra = F.when(below & (F.col("target") > F.col("passes") * F.col("source_size")), 1).otherwise(0)
    return docs.join(bounds, same).select(
        "_doc.*", "source_size", "target", (F.col("passes") + extra).cast("int").alias("copies"))


def _refined(docs: DataFrame, bounds: DataFrame, length: int) -> DataFrame:
    """Move each source's threshold into one of the buckets that its boundary bucket splits into."""
    head = F.substring("_key", 1, length)
    inside = docs.join(bounds, docs["source"].eqNullSafe(bounds["source"])).where(
        F.substring("_key", 1, length - DIGITS) == F.col("prefix"))
    sums = inside.groupBy(bounds["source"], head.alias("head")).agg(
        F.sum("size").alias("bucket"), F.count(F.lit(1)).alias("inside"))
    upto = Window.partitionBy("source").orderBy("head")
    left = bounds.select(F.col("source").alias("_source"), "left")
    crossed = (sums.withColumn("upto", F.sum("bucket").over(upto))
               .join(left, F.col("source").eqNullSafe(F.col("_source")))
               .where(F.col("upto") > F.col("left")).groupBy("_source")
               .agg(F.min_by(F.struct("head", "inside", (F.col("upto") - F.col("bucket")).alias("below")),
                             "head").alias("b")))
    kept = bounds.join(crossed, bounds["source"].eqNullSafe(crossed["_source"]), "left")
    # no bucket crosses the budget only if every document in the boundary bucket fits
    return kept.select(
        "source", "source_size", "target", "passes",
        F.coalesce("b.head", F.rpad("prefix", length, "g")).alias("prefix"),
        (F.col("left") - F.coalesce("b.below", F.lit(0))).alias("left"),
        F.coalesce("b.inside", F.lit(0)).alias("inside"))
