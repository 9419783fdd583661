"""Benchmark decontamination: documents that hold a benchmark item, exactly or nearly.

Every item is compared with windows of its own length.  Windows are reduced to
SimHashes; the 64 bits are cut into one block more than the bits that may
differ, so any window within that distance agrees with its item in at least
one block and is found by an equality join.  What is found is verified by the
similarity of the shingles, each weighted by how often it occurs.

A window can only be similar to an item if most of its shingles are the item's
too.  Where a document's shared shingles lie so close together, the windows
that begin with one are hashed, and compared with that item alone; the order of
the shingles doesn't matter.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrlens.llm.window_runs import NO_ID, keyed_texts

NOT_A_WORD = r"[^\p{L}\p{N}]+"
#: A table of benchmark shingles up to this many rows (16 bytes each) is sent to every executor.
BROADCAST_ROWS = 2_000_000


def once(value: Column, body) -> Column:
    """``body(value)`` with the value computed a single time per row, also inside inner functions."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(text: Column, shingle: int) -> Column:
    """Hashes of all runs of ``shingle`` words, case and punctuation aside."""

    def of(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(words) - shingle)
        hashes = F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(shingle))))
        return F.when(F.size(words) >= shingle, hashes).otherwise(F.array().cast("array<long>"))

    return once(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_A_WORD), ""), of)


def simhash(hashes: Column) -> Column:
    """64 bits, each set if it is set in over half of the hashes."""
    one = F.lit(1).cast("long")

    def with_bit(mark: Column, bit: Column) -> Column:
        having = F.size(F.filter(hashes, lambda h: F.call_function("getbit", h, bit) == 1))
        return F.when(having * 2 > F.size(hashes), mark.bitwiseOR(F.call_function("shiftleft", one, bit))).otherwise(mark)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def blocks(mark: Column, count: int) -> Column:
    """The mark's bits cut into ``count`` numbered blocks."""
    cuts = [round(64 * i / count) for i in range(count + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.explode(F.array(*(F.struct(F.lit(i).alias("number"), mark.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared weight over joint weight of two lists of shingles."""

    def times(hashes: Column, x: Column) -> Column:
        return F.size(F.filter(hashes, lambda y: y == x))

    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    shingle: int = 5,
    distance: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """Documents and the benchmark items found in them.

    An item is found where a window with as many words has a shingle similarity
    of at least ``similarity`` and a SimHash within ``distance`` bits.  Case,
    punctuation and white space make no difference.  Returns the document's
    id, the item's, the best window's ``first_word`` (from 0) and its
    ``similarity``; a document without items has no row.  Null texts and items
    of fewer than ``shingle`` words match nothing.  Repeated rows are judged
    once, null ids are kept.  Other columns are ignored.
    """
    texts = keyed_texts(documents, id_column, text_column)
    items = (
        keyed_texts(benchmark, item_column, "text")
        .select(F.col("doc").alias("item"), shingle_hashes(F.col("text"), shingle).alias("item_hashes"))
        .where(F.size("item_hashes") > 0)
        .distinct()
        .select("*", F.size("item_hashes").alias("length"), simhash(F.col("item_hashes")).alias("item_mark"))
    )
    shingles = items.select("item", "length", F.explode(F.array_distinct("item_hashes")).alias("hash")).distinct()
    if shingles.count() <= BROADCAST_ROWS:
        shingles = F.broadcast(shingles)
    # So many shingles of a window must be the item's, if their similarity is to reach the least.
    needed = F.ceil(F.col("length") * (2 * similarity / (1 + similarity)) - 1e-6).cast("int")
    close = F.filter(
        F.sequence(F.lit(0), F.size("places") - F.col("needed")),
        lambda i: F.get("places", i + F.col("needed") - 1) - F.get("places", i) < F.col("length"),
    )
    starts = (
        texts.select("doc", F.posexplode(shingle_hashes(F.col("text"), shingle)).alias("place", "hash"))
        .join(shingles, "hash")
        .groupBy("doc", "item", "length")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
        .withColumn("needed", needed)
        .where(F.size("places") >= F.col("needed"))
        .select("doc", "item", "length", F.explode(F.transform(close, lambda i: F.get("places", i))).alias("first"))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("item", "first", "length")).alias("windows"))
    )

    def cut(hashes: Column, window: Column) -> Column:
        first = F.greatest(F.least(window["first"], F.size(hashes) - window["length"]), F.lit(0))
        return F.struct(window["item"].alias("item"), first.alias("first"), F.slice(hashes, first + 1, window["length"]).alias("hashes"))

    cuts = once(shingle_hashes(F.col("text"), shingle), lambda h: F.array_distinct(F.transform("windows", lambda w: cut(h, w))))
    windows = (
        texts.join(starts, "doc")
        .select("doc", F.explode(cuts).alias("window"))
        .select("doc", "window.*")
        .withColumn("mark", simhash(F.col("hashes")))
    )
    index = items.select("item", "item_hashes", "item_mark", blocks(F.col("item_mark"), distance + 1).alias("block")).select("*", "block.*").drop("block")
    found = (
        windows.select("*", blocks(F.col("mark"), distance + 1).alias("block"))
        .select("*", "block.*")
        .join(index, ["item", "number", "bits"])
        .where(F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= distance)
        .groupBy("doc", "item", "first")
        .agg(F.any_value("hashes").alias("hashes"), F.any_value("item_hashes").alias("item_hashes"))
        .select("doc", "item", "first", weighted_similarity(F.col("hashes"), F.col("item_hashes")).alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("first")).alias("place")))
    null_id = F.lit(NO_ID)
    return (
        found.groupBy("doc", "item")
        .agg(best.alias("best"))
        .select(
            F.nullif("doc", null_id).alias(id_column),
            F.nullif("item", null_id).alias(item_column),
            (-F.col("best.place")).alias("first_word"),
            F.col("best.similarity").alias("similarity"),
        )
    )
