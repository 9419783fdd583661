"""Mixing sources to target weights over the course of training.

Each source lays its documents end to end.  Its weight changes linearly over
training; the integral of that schedule says how many of its words are wanted
up to any moment, so inverting it turns a document's place in the source into
the moment at which it is trained on.  Sources wanted beyond their size go
round again, up to a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrlens.llm.window_runs import stored

#: Documents of a source are laid out in this many shares, each summed by itself.
SHARES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: list[int], weights: list[float], most_rounds: float) -> list[float]:
    """Share the sum of all sizes by weight, none above ``most_rounds`` times its size.

    What a full source leaves over is shared by weight among the others.
    """
    targets = [0.0] * len(sizes)
    left, free = float(sum(sizes)), [i for i, n in enumerate(sizes) if n > 0]
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most_rounds * sizes[i]]
        for i in full or free:
            targets[i] = float(most_rounds * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        free = [i for i in free if i not in full] if full else []
    return targets


def laid_out(documents: DataFrame, id_column: str, text_column: str, source_column: str, keep: tuple[str, ...]) -> DataFrame:
    """Every document's size and the words that lie before it in its source, in a fixed random order."""
    sized = documents.select(
        F.col(id_column).alias("doc"),
        F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        *keep,
    )
    place = F.xxhash64("doc", F.lit("place"))
    sized = stored(sized.withColumn("place", place).withColumn("share", F.pmod("place", F.lit(SHARES))), "document-sizes")
    shares = sized.groupBy("source", "share").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("share")) - F.col("words")
    shares = shares.select(F.col("source").alias("of"), F.col("share").alias("part"), before.alias("words_before"))
    within = Window.partitionBy("source", "share").orderBy("place", "doc", "size").rowsBetween(Window.unboundedPreceding, -1)
    joined = F.col("source").eqNullSafe(F.col("of")) & (F.col("share") == F.col("part"))
    return (
        sized.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(shares, joined)
        .select("doc", "source", "size", (F.col("offset") + F.col("words_before")).alias("offset"), *keep)
    )


def source_targets(laid: DataFrame, weights: tuple[float, ...], most_rounds: int) -> DataFrame:
    """Size and target of every source; there are few sources, so they meet on the driver."""
    spark = laid.sparkSession
    sizes = sorted(laid.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    given = [float(weights[i % len(weights)]) for i in range(len(sizes))]
    targets = capped_targets([r[1] for r in sizes], given, most_rounds)
    rows = [(r[0], r[1], t, w) for r, t, w in zip(sizes, targets, given, strict=True)]
    return spark.createDataFrame(rows, "of string, source_size long, target double, weight double")


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most_rounds: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """How many words the mix takes of every document.

    Sources, ordered by code point with null last, have the weights in turn,
    again and again.  Together they are to give as many words as all documents
    have, shared by weight; none gives more than ``most_rounds`` times its
    size, and what it can't give is shared among the others.  A source's
    documents are taken in a fixed random order, whole, as often as its target
    needs; only the last one may be cut short.

    Returns the id, ``size``, ``source``, ``source_size``, ``target`` (of the
    source), ``taken`` (words, repeats counted), ``offset`` (words before the
    document in its source) and the columns in ``keep``.  Null or empty texts have size 0 and are taken
    0 times.  Other columns are ignored.
    """
    laid = laid_out(documents, id_column, text_column, source_column, keep)
    sources = source_targets(laid, weights, most_rounds)
    wanted = F.round("target").cast("long")
    taken: Column = sum(
        (F.least(F.greatest(wanted - F.col("source_size") * i - F.col("offset"), F.lit(0)), F.col("size")) for i in range(most_rounds)),
        start=F.lit(0),
    )
    return laid.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("doc").alias(id_column), "size", "source", "source_size", "target", taken.cast("long").alias("taken"), "offset", "weight", *keep
    )


def with_passes(mixed: DataFrame, tilt: float) -> DataFrame:
    """Add to the rows of ``mix_sources`` each time that the document is trained on, as ``passes``.

    ``tilt`` (below 1) is how strongly the mix turns, over training, from
    sources of low weight to those of high weight: a source's share at moment t
    is its mean share times ``1 + slope * (2t - 1)``, and the slopes, weighted
    by share, add up to nothing.
    """
    sources = mixed.groupBy("source").agg(F.max("target").alias("target"), F.max("weight").alias("weight"))
    total = sources.agg(F.sum("target"), F.sum(F.col("target") * F.col("weight")), F.max("weight")).first()
    mean, most = ((total[1] / total[0], total[2]) if total[0] else (0.0, 1.0))
    slope = F.lit(tilt) * (F.col("weight") - F.lit(mean)) / F.lit(most)

    def moment(number: Column) -> Column:
        words = F.least(F.col("size"), F.col("taken") - number * F.col("size"))
        # Wanted up to moment t is target * ((1 - slope) * t + slope * t * t); solved for t.
        share = F.least((number * F.col("source_size") + F.col("offset")) / F.col("target"), F.lit(1.0))
        root = F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share)
        return F.struct(number.alias("pass"), words.alias("words"), (2 * share / (1 - slope + root)).alias("position"))

    numbers = F.when(F.col("taken") > 0, F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1))
    return mixed.withColumn("passes", F.transform(F.coalesce(numbers, F.array().cast("array<int>")), moment))


def training_order(mixed: DataFrame, id_column: str = "doc_id", tilt: float = 0.5) -> DataFrame:
    """One row for each time a document is trained on, sorted by its moment from 0 to 1.

    Adds ``pass`` (0 for the first time), ``words`` (those taken in this pass)
    and ``position`` to the rows of ``mix_sources``; see ``with_passes`` for ``tilt``.
    """
    rows = with_passes(mixed, tilt).select("*", F.inline("passes"))
    return rows.drop("passes", "offset", "weight").orderBy("position", id_column)


def documents_in_training_order(mixed: DataFrame, id_column: str = "doc_id", tilt: float = 0.5) -> DataFrame:
    """One row for each document, sorted by the moment at which it is first trained on.

    Adds ``positions``, the moments of all its passes, to the rows of
    ``mix_sources``; ``taken`` is the sum of their words.  Documents that are
    never trained on have no positions and come last.
    """
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda words, x: words + x["words"])
    rows = with_passes(mixed, tilt).withColumn("taken", taken).withColumn("positions", F.col("passes.position"))
    return rows.drop("passes", "offset", "weight").orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), id_column)
