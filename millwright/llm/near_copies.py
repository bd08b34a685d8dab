"""Near duplicates: SuperMinHash signatures, banding, exact verification and union-find.

A document is the set of its distinct runs of words.  Documents with the same set
form a class, and only the smallest of each class goes on.  Signatures that agree in
a band make two documents candidates.  In each band a first document is compared with
the others, which settles large groups of copies in as many comparisons as they have
members.  Where a band still holds unlinked groups, their members are compared across
groups if they share one of their rarest runs, without which they cannot be alike
enough.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.groups import group_links
from millwright.llm.tables import text_table, texts_by_id
from millwright.llm.words import distinct, mix, slices, split_words, window_hashes
from millwright.operators.joins import broadcast_if_small
from millwright.session import cut_lineage

#: Registers of a signature; a prime, so that any step visits each of them once.
REGISTERS = 83
#: Two documents as alike as 0.8 share none of 20 bands of 4 registers once in 38,000 times.
BANDS, BAND_REGISTERS = 20, 4
#: Text described at once; a task's arrays take about 50 times as much memory.
SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``size`` words, end to end, and the texts' offsets in them.

    A text with fewer words is one run; one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    runs, at = window_hashes(hashes, words.rows, size)
    row = np.searchsorted(words.rows, at, "right") - 1
    counts = np.diff(words.rows)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        whole = np.zeros(len(short), np.uint64)
        for k in range(n):
            whole = mix(whole + hashes[words.rows[short] + k] + np.uint64(n))
        runs, row = np.concatenate([runs, whole]), np.concatenate([row, short])
    first, _ = distinct(mix(runs ^ mix(row.astype(np.uint64) * _STEP)))
    first = first[np.argsort(row[first], kind="stable")]
    return runs[first], np.searchsorted(row[first], np.arange(len(texts) + 1))


def signatures(elements: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures of sets, one row of ``REGISTERS`` numbers each.

    An element visits all registers in an order of its own and leaves a rising rank
    there: its step number with a random fraction.  Each register keeps the smallest
    rank.  Once all of a set's registers are filled with ranks below the next step,
    later steps cannot change them, so large sets stop after a few steps.  The orders
    are those of random steps around the prime number of registers.
    """
    out = np.full((len(rows) - 1, REGISTERS), np.iinfo(np.uint64).max, np.uint64)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    seed = mix(elements + _STEP)
    place = (seed % np.uint64(REGISTERS)).astype(np.int64)
    step = (mix(seed) % np.uint64(REGISTERS - 1)).astype(np.int64) + 1
    for k in range(REGISTERS):
        rank = (mix(seed + np.uint64((k + 1) * int(_STEP) % (1 << 64))) >> np.uint64(8)) | np.uint64(k << 56)
        np.minimum.at(out.reshape(-1), row * REGISTERS + place, rank)
        keep = (out.max(axis=1) >= np.uint64((k + 1) << 56))[row]
        if not keep.any():
            break
        if not keep.all():
            seed, place, step, row = seed[keep], place[keep], step[keep], row[keep]
        place = (place + step) % REGISTERS
    return out


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets, rows = shingles(part["text"], size)
                bands = np.zeros((len(part), BANDS), np.uint64)
                numbers = signatures(sets, rows)
                for k in range(BAND_REGISTERS):
                    bands = mix(bands * _STEP + numbers[:, k * BANDS : (k + 1) * BANDS])
                row = np.repeat(np.arange(len(part)), np.diff(rows))
                key = np.zeros((2, len(part)), np.uint64)
                for k in (0, 1):
                    np.add.at(key[k], row, mix(sets + np.uint64(k)))
                yield pa.record_batch(
                    {
                        "id": part["id"],
                        "n": pa.array(np.diff(rows), pa.int64()),
                        "key": pa.array(key[0].view(np.int64)),
                        "key2": pa.array(key[1].view(np.int64)),
                        "bands": pa.ListArray.from_arrays(
                            pa.array(np.arange(len(part) + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel())
                        ),
                    }
                )

    return describe


def _full_sets(size: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets, rows = shingles(part["text"], size)
                lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(sets.view(np.int64)))
                yield pa.record_batch({"id": part["id"], "shingles": lists})

    return full


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``node``, ``to``) whose full sets are alike enough."""
    one = sets.select(F.col("id").alias("node"), F.col("shingles").alias("a"))
    other = sets.select(F.col("id").alias("to"), F.col("shingles").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(one, "node")
        .join(other, "to")
        .filter(100 * both >= percent * (F.size("a") + F.size("b") - both))
        .select("node", "to")
    )


def _shared_by_groups(members: DataFrame, key: list[str]) -> DataFrame:
    """Members whose ``key`` occurs in more than one group, with the ``largest`` of these groups."""
    sizes = members.groupBy(*key, "group").count()
    split = sizes.groupBy(*key).agg(
        F.count("*").alias("groups"), F.max_by("group", F.struct("count", "group")).alias("largest")
    )
    return members.join(split.filter("groups > 1").drop("groups"), key)


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Of each set so many of its rarest shingles that two sets without a common one cannot be linked.

    Sets that have at least ``percent`` in common share more than all but so many of
    their shingles, in whatever order these stand.  With the rare ones first, documents
    that only have a widespread passage in common seldom meet.  ``left`` counts the
    set's shingles from this one on.
    """
    each = sets.select("id", "group", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counted = each.join(each.groupBy("shingle").agg(F.count("*").alias("held")), "shingle")
    first = F.slice(F.array_sort(F.collect_list(F.struct("held", "shingle"))), 1, F.expr(f"n - ceil(n * {percent} / 100) + 1").cast("int"))
    return (
        counted.groupBy("id", "group", "n")
        .agg(first.alias("first"))
        .select("id", "group", "n", F.posexplode("first").alias("at", "one"))
        .select("id", "group", (F.col("n") - F.col("at")).alias("left"), "n", "one.shingle")
    )


def near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when the runs of ``shingle_words`` words they share are at
    least ``percent`` of those that either has.  ``component_id`` is the smallest id that
    links lead to, and the document with that id is kept.  A null text, or one without
    words, is linked with nothing.  Rows without an id are left out; rows that repeat
    an id are repeated; other columns are ignored.
    """
    texts = texts_by_id(docs, id_column, text_column)
    described = cut_lineage(
        texts.mapInArrow(_describe(shingle_words), "id long, n long, key long, key2 long, bands array<long>"),
        as_table=True,
    )
    same = ["n", "key", "key2"]
    classes = (
        described.filter("n > 0").groupBy(*same).agg(F.min(F.struct("id", "bands")).alias("first")).select(*same, "first.*")
    )
    members = classes.select("id", "n", F.posexplode("bands").alias("band", "value"))
    shared = members.groupBy("band", "value").agg(F.count("*").alias("size")).filter("size > 1")
    members = cut_lineage(members.join(shared, ["band", "value"]), as_table=True)
    # The original of many copies meets more documents than any copy does, so the best-met one is compared first.
    met = members.groupBy("id").agg(F.sum("size").alias("met"))
    firsts = members.join(met, "id").groupBy("band", "value").agg(F.max(F.struct("met", (-F.col("id")).alias("back"))).alias("top"))
    members = cut_lineage(
        members.drop("size").join(firsts.select("band", "value", (-F.col("top.back")).alias("first")), ["band", "value"]),
        as_table=True,
    )

    candidates = members.select("id").distinct()
    sets = cut_lineage(
        texts.join(broadcast_if_small(candidates), "id", "left_semi")
        .dropDuplicates(["id"])
        .mapInArrow(_full_sets(shingle_words), "id long, shingles array<long>"),
        as_table=True,
    )
    stars = members.filter("id != first").select(F.col("id").alias("node"), F.col("first").alias("to")).distinct()
    links = cut_lineage(_linked(stars, sets, percent), as_table=True)
    groups = group_links(links)

    # Bands that hold more than one group: links between their members can still be missing.
    grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "group", F.coalesce("group", "id")
    )
    unsettled = _shared_by_groups(grouped, ["band", "value"]).select("id", "group").distinct()
    rare = cut_lineage(_shared_by_groups(_rarest_shingles(sets.join(unsettled, "id"), percent), ["shingle"]), as_table=True)
    small = rare.filter("group != largest").select(
        "shingle", F.col("id").alias("a"), F.col("group").alias("group_a"), F.col("n").alias("n_a"), F.col("left").alias("left_a")
    )
    # From the first shingle that two sets share, no more can be common than either has left.
    enough = (100 + percent) * F.least("left", "left_a") >= percent * (F.col("n") + F.col("n_a"))
    across = (
        small.join(rare, "shingle")
        .filter((F.col("group") != F.col("group_a")) & enough)
        .select(F.greatest("id", "a").alias("node"), F.least("id", "a").alias("to"))
        .distinct()
    )
    more = cut_lineage(_linked(across, sets, percent), as_table=True)
    if not more.isEmpty():
        groups = group_links(links.union(more))

    classes = classes.select(*same, F.col("id").alias("first")).join(
        groups.select(F.col("node").alias("first"), "group"), "first", "left"
    )
    found = described.select("id", *same).join(
        classes.select(*same, F.coalesce("group", "first").alias("component_id")), same, "left"
    )
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def near_copies_report(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, by runs of four words."""
    return near_copies(text_table(spark, base, "documents"), shingle_words=4)


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when only one document of each group of near duplicates does.

    Of a row that is repeated with its id one stays; different texts under one id are judged each for itself.
    """
    text = F.xxhash64(F.coalesce(text_column, F.lit("")))
    repeated = docs.groupBy(id_column).agg(F.min(text).alias("_first"), F.count(F.lit(1)).alias("n")).filter(
        F.col("n") > 1
    ).filter(F.col(id_column).isNotNull())
    if repeated.isEmpty():
        dropped = near_copies(docs, id_column, text_column).filter("not kept").select(id_column)
        return docs.join(dropped, id_column, "left_anti").select(docs.columns)
    # Further texts of an id get ids of their own, above all others.
    own = F.xxhash64(id_column, text).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    rows = docs.join(broadcast_if_small(repeated.drop("n")), id_column, "left").withColumn(
        "_row", F.when(F.col("_first") != text, own).otherwise(F.col(id_column).cast("long"))
    )
    dropped = near_copies(rows, "_row", text_column).filter("not kept").select("_row")
    kept = rows.join(dropped, "_row", "left_anti")
    without_id = kept.filter(F.col("_row").isNull())
    return kept.filter(F.col("_row").isNotNull()).dropDuplicates(["_row"]).union(without_id).select(docs.columns)
