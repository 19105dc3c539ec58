"""Sharding by balanced label propagation: linked documents gather in one shard while shard sizes stay even.

A document's label is its shard. Each group of linked documents counts its
members' labels and moves to the most frequent one whose shard has room for it.
Large groups move first. Groups that were refused count again among the shards
that still have room, until no group moves. Unlinked documents have no edge to
cut; they even out the shards at the end. All this needs only ids and hashes;
the rows themselves join their places last.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshpulse.llm.frames import boxed, documents, keyed, pin, unboxed

#: Groups of one size class that choose a shard together are admitted by this many hash bins, dealt anew in each round.
QUOTA_BINS = 64
#: Rows numbered by one task, about.
ROWS_PER_BIN = 50_000


def _pick(values: list[int], index: Column) -> Column:
    """``values[index]`` as a column; the list has one entry per shard."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), index + 1)


def _linked_blocks(rows: DataFrame, capacity: int, shards: int) -> DataFrame:
    """``rows`` with their first label ``home`` and the ``unit`` they want to stay with (NULL: unlinked).

    A group larger than a shard cannot stay together; it is dealt into units of
    about half a shard.
    """
    groups = pin(rows.groupBy("link").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    pieces = F.ceil(F.col("members") / F.lit(max(1.0, capacity / 2)))
    piece = F.when(F.col("members") > capacity, F.pmod(F.xxhash64("doc_id"), pieces)).otherwise(0)
    linked = rows.join(groups, "link", "left")
    return linked.select(
        *rows.columns,
        F.when(F.col("members").isNotNull(), F.xxhash64("link", piece)).alias("unit"),
        F.pmod(F.xxhash64("doc_id", F.lit("home")), F.lit(shards)).cast("int").alias("home"),
    )


def _admit(flows: list, room: list[int]) -> list[tuple[int, int, int]]:
    """The ``target, size_class, bin`` flows that fit, large classes first; takes their rows from ``room``.

    Smaller classes wait for the next round while refused larger groups still look for a shard.
    """
    admitted, refused = [], None
    for flow in sorted(flows, key=lambda f: (-f["size_class"], f["target"], f["bin"])):
        if refused is not None and flow["size_class"] < refused and admitted:
            break
        if flow["n"] <= room[flow["target"]]:
            room[flow["target"]] -= flow["n"]
            admitted.append((flow["target"], flow["size_class"], flow["bin"]))
        else:
            refused = flow["size_class"]
    return admitted


def _choice(room: list[int], nth: int) -> Column:
    """The shard that a group (``unit, n, votes``) wants in round ``nth``; NULL if none has room for it.

    Without members in a shard with room, it takes one of those at random, roomy ones more often.
    """
    fitting = F.filter("votes", lambda vote: _pick(room, vote["home"]) >= F.col("n"))
    by_room = sorted(range(len(room)), key=lambda s: -room[s])
    ends = [0, *accumulate(room[s] for s in by_room)]
    roomy = F.size(F.filter(F.array(*[F.lit(r).cast("long") for r in room]), lambda r: r >= F.col("n")))
    point = F.pmod(F.xxhash64("unit", F.lit(nth), F.lit("shard")), F.nullif(_pick(ends, roomy), F.lit(0)))
    passed = F.size(F.filter(F.array(*[F.lit(end).cast("long") for end in ends[1:]]), lambda end: end <= point))
    return F.coalesce(F.array_max(fitting)["home"], F.when(roomy > 0, _pick(by_room, passed))).cast("int")


def propagate_labels(blocks: DataFrame, capacity: int, shards: int) -> DataFrame:
    """``blocks`` (``unit, home, n``) with the ``shard`` of each unit; NULL if no shard has room for it.

    The driver sees only the sums of groups by shard, size class and bin.
    """
    spark, room = blocks.sparkSession, [capacity] * shards
    vote = F.struct("n", F.xxhash64("unit", "home").alias("tie"), "home")
    waiting = pin(blocks.groupBy("unit").agg(F.sum("n").alias("n"), F.collect_list(vote).alias("votes")))  # one vote a shard at most
    placed, nth = [spark.createDataFrame([], "unit long, shard int")], 0
    while True:
        dealt = waiting.withColumns({
            "target": _choice(room, nth), "size_class": F.floor(F.log2("n")).cast("int"),
            "bin": F.pmod(F.xxhash64("unit", F.lit(nth)), F.lit(QUOTA_BINS)).cast("int"),
        }).where("target IS NOT NULL")
        flow = ["target", "size_class", "bin"]
        admitted = _admit(dealt.groupBy(*flow).agg(F.sum("n").alias("n")).collect(), room)
        if not admitted:
            break
        chosen = spark.createDataFrame(admitted, "target int, size_class int, bin int").withColumn("admitted", F.lit(True))
        dealt = pin(dealt.join(F.broadcast(chosen), flow, "left"))
        placed.append(dealt.where("admitted").select("unit", F.col("target").alias("shard")))
        waiting, nth = dealt.where("admitted IS NULL").select("unit", "n", "votes"), nth + 1
    return blocks.join(reduce(DataFrame.unionByName, placed), "unit", "left")


def _number(placed: DataFrame, rows: int, shards: int) -> tuple[DataFrame, list[int]]:
    """Gapless ``slot`` within each shard, in the order of ``rank``, and the shard sizes.

    Rows are numbered within hash bins, whose sizes give every bin its first number.
    """
    bins = 64 + rows // (shards * ROWS_PER_BIN)
    binned = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(bins)) + F.col("rank") * bins)
    sizes = pin(binned.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "link", "row_key")
    numbered = binned.withColumn("nth", F.row_number().over(order)).join(sizes.select("shard", "part", before.alias("before")), ["shard", "part"])
    totals = dict(sizes.groupBy("shard").agg(F.sum("n")).collect())
    return numbered.withColumn("slot", F.col("before") + F.col("nth") - 1), [totals.get(s, 0) for s in range(shards)]


def _even_out(numbered: DataFrame, sizes: list[int]) -> DataFrame:
    """Move the last rows of shards that are too large to the ends of those that are too small."""
    total, shards = sum(sizes), len(sizes)
    larger = set(sorted(range(shards), key=lambda s: -sizes[s])[: total % shards])
    goal = [total // shards + (s in larger) for s in range(shards)]
    over, first = 0, []
    for s in range(shards):
        first.append(over - goal[s])
        over += max(0, sizes[s] - goal[s])
    spare = F.col("slot") + _pick(first, F.col("shard"))
    excess = F.col("slot") >= _pick(goal, F.col("shard"))
    shard, slot, begin = F.col("shard"), F.col("slot"), 0
    for s in range(shards):
        if (free := goal[s] - sizes[s]) > 0:
            here = excess & (spare >= begin) & (spare < begin + free)
            shard = F.when(here, s).otherwise(shard)
            slot = F.when(here, spare - begin + sizes[s]).otherwise(slot)
            begin += free
    return numbered.select("row_key", shard.cast("int").alias("shard"), slot.alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and ``slot``; needs the columns ``doc_id, text`` and keeps all.

    Documents with equal texts are linked. Shards differ by one row at most;
    ``slot`` counts from 0 without gaps in each. A NULL text counts as empty, so
    such rows are linked; rows with NULL or repeated ``doc_id`` are placed like
    any other. An empty table gives an empty result.
    """
    stored = keyed(boxed(docs), "row_key")
    rows = stored.select("row_key", F.col("row.doc_id").alias("doc_id"), F.xxhash64(F.coalesce("row.text", F.lit(""))).alias("link"))
    total = stored.count()
    capacity = total // shards
    labelled = pin(_linked_blocks(rows, capacity, shards))
    linked = labelled.where("unit IS NOT NULL")
    blocks = linked.groupBy("unit", "home").agg(F.count(F.lit(1)).alias("n"))
    final = pin(propagate_labels(blocks, capacity, shards).select("unit", "home", "shard"))
    # What has to leave a full shard goes from the end: unlinked documents, then groups that fit nowhere.
    spread = F.col("shard").isNull().cast("int")
    placed = (
        linked.join(final, ["unit", "home"]).withColumns({"rank": spread, "shard": F.coalesce("shard", "home")})
        .unionByName(labelled.where("unit IS NULL").withColumns({"shard": F.col("home"), "rank": F.lit(2)}))
        .select("row_key", "doc_id", "link", "shard", "rank")
    )
    places = _even_out(*_number(placed, total, shards))
    return unboxed(stored.join(places, "row_key"), docs.columns, {"shard": F.col("shard"), "slot": F.col("slot")})


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, copies of a text together.

    ``size`` is the text's UTF-8 length plus 8; ``text_crc32`` is its digest.
    """
    text = F.coalesce("text", F.lit(""))
    return shard_documents(documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
