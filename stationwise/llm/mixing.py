"""Mixing sources to target weights, in exact shares and a reproducible random order.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwise.llm.common import broadcast_if_small, checkpointed, fresh, word_count

BLOCK_WORDS = 1_000_000
SHARD_BLOCKS = 64
SHARD_PARTS = 8
MOST = 2.0  # a source, and each of its documents, is taken at most so many times


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """``sources(source, source_size)`` with ``target``: the words to take from each.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share`` times all
    words. No target exceeds ``MOST`` times its source; the others share what that leaves, by
    weight. Sources that reach the limit are those with the least room per weight, so running
    sums in that order give the level at which the rest is shared.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights))
    rows = sources.withColumn("weight", weight).withColumn("limit", MOST * F.col("source_size"))
    everything, order = Window.partitionBy(), Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * min(share, MOST) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / weights_left)
    # The level falls short of a source's own room from the first one on that is not full.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    rows = rows.withColumn("shared", level.over(everything)["level"])
    return rows.select("source", "source_size", F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), "limit")).alias("target"))


# ln(n!): exact up to 20, then Stirling's series
_LOG_FACTORIAL = (
    "IF({n} <= 20, ln(factorial(least({n}, 20))), "
    "({n} + 0.5D) * ln({n}) - {n} + 0.9189385332046727D + 1 / (12D * {n}) - 1 / (360D * pow({n}, 3)))"
)


def _log_choose(n: str, k: str) -> str:
    parts = [_LOG_FACTORIAL.format(n=f"CAST({x} AS INT)") for x in (n, k, f"({n} - {k})")]
    return f"({parts[0]} - {parts[1]} - {parts[2]})"


def _hypergeometric(total: str, marked: str, drawn: str, uniform: str) -> str:
    """SQL for how many of ``marked`` among ``total`` blocks are in a random draw of ``drawn``.

    Adds up the chances of each count, in a range around the mean that leaves out less than one
    in 10 ** 14, until they pass ``uniform``.
    """
    mean = f"({drawn} * {marked} / greatest({total}, 1))"
    reach = f"(8 * sqrt({mean}) + 40)"
    low = f"CAST(greatest(0, {drawn} + {marked} - {total}, floor({mean} - {reach})) AS BIGINT)"
    high = f"CAST(least({drawn}, {marked}, ceil({mean} + {reach})) AS BIGINT)"
    chance = f"exp({_log_choose(marked, 'k')} + {_log_choose(f'({total} - {marked})', f'({drawn} - k)')} - {_log_choose(total, drawn)})"
    step = f"IF(up.sum >= {uniform}, up, named_struct('sum', up.sum + {chance}, 'k', k))"
    return f"aggregate(sequence({low}, {high}), named_struct('sum', 0D, 'k', {low}), (up, k) -> {step}, up -> up.k)"


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(shard, quotas): how many blocks of each source every shard gets.

    ``quotas`` is one row with an array ``quotas``, a number of blocks for each source. The tree
    halves the shards at each level; a random half of a node's blocks goes left, so the counts
    by source are multivariate hypergeometric. They are drawn source by source, given those
    before. Each split keeps the quotas exact. ``shards`` is a power of two.
    """
    tree = quotas.select(F.lit(0).cast("long").alias("shard"), "quotas")
    uniform = f"((xxhash64({seed}, level, shard, size(s.left)) & 9007199254740991) / 9007199254740992D)"
    draw = _hypergeometric("s.total", "q", "s.drawn", uniform)
    after = "named_struct('total', s.total - q, 'drawn', s.drawn - x, 'left', concat(s.left, array(x)))"
    one = f"(s, q) -> transform(array({draw}), x -> {after})[0]"
    total = "aggregate(quotas, 0L, (s, q) -> s + q)"
    start = f"named_struct('total', {total}, 'drawn', {total} div 2, 'left', CAST(array() AS ARRAY<BIGINT>))"
    for level in range(int(log2(shards))):
        split = tree.withColumn("level", F.lit(level)).withColumn("left", F.expr(f"aggregate(quotas, {start}, {one}, s -> s.left)"))
        halves = F.array(
            F.struct((2 * F.col("shard")).alias("shard"), F.col("left").alias("quotas")),
            F.struct((2 * F.col("shard") + 1).alias("shard"), F.zip_with("quotas", "left", lambda q, x: q - x).alias("quotas")),
        )
        tree = split.select(F.inline(halves))
    return tree


def _dealt(docs: DataFrame, seed: int) -> Column:
    """A random number for each document, the same in every run."""
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def _in_turn(items: str, room: str) -> Column:
    """Goes through ``items`` (order, size, id) in order and takes each that still fits: room left and ids."""
    return F.expr(
        f"aggregate({items}, named_struct('room', {room}, 'ids', CAST(array() AS ARRAY<BIGINT>)), (s, x) -> "
        "IF(s.room < x.size, s, named_struct('room', s.room - x.size, 'ids', array_append(s.ids, x.id))))"
    )


def draw_plan(docs: DataFrame, weights: tuple[float, ...], share: float, seed: int) -> DataFrame:
    """One row per source: its size and target, and which of its blocks and documents go where.

    Documents fall into blocks of about ``BLOCK_WORDS`` words at random; one long document can
    make a block much larger. A source is taken in whole rounds over all its blocks, then in
    blocks in turn while the target allows. Blocks that no longer fit are passed over, and later
    ones that do are taken. What is left is filled up with documents of blocks passed over, the
    longest that still fit first, from as many blocks as that needs. Columns: source,
    source_size, target, blocks, rounds, whole (blocks of the last round up to the first that
    does not fit), later (blocks taken after that one), picked (documents of other blocks, by
    their random number) and shard_of (the shard of each block taken, in turn).
    """
    sized = checkpointed(docs.select("source", _dealt(docs, seed).alias("dealt"), word_count(docs["text"]).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, share)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    plan = plan.withColumn("rounds", rounds).withColumns(
        {
            "rest": F.floor(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long"),
            "blocks": F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS)).cast("int"),
        }
    )
    plan = broadcast_if_small(checkpointed(plan)).alias("plan")
    same = sized["source"].eqNullSafe(F.col("plan.source"))
    dealt = sized.join(plan, same).select(
        "plan.source", "rest", "dealt", "size", F.pmod("dealt", "blocks").cast("int").alias("block")
    )
    blocks = checkpointed(dealt.groupBy("source", "rest", "block").agg(F.sum("size").alias("words")))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("block"))
    fits = blocks.withColumn("upto", upto).where("upto <= rest").groupBy("source")
    fits = fits.agg(F.max("block").alias("last"), F.max("upto").alias("filled"))
    plan = plan.join(fits.alias("fits"), F.col("plan.source").eqNullSafe(F.col("fits.source")), "left").select(
        "plan.*", F.coalesce(F.col("last") + 1, F.lit(0)).alias("whole"), F.coalesce("filled", F.lit(0)).alias("filled")
    )
    plan = plan.withColumn("room", F.col("rest") - F.col("filled")).alias("plan")

    of_plan = F.col("b.source").eqNullSafe(F.col("plan.source"))
    small = (F.col("block") >= F.col("whole")) & (F.col("words") > 0) & (F.col("words") <= F.col("room"))
    item = F.struct(F.col("block").alias("order"), F.col("words").alias("size"), F.col("block").cast("long").alias("id"))
    later = blocks.alias("b").join(plan, of_plan & small).groupBy("plan.source", "room")
    later = later.agg(F.sort_array(F.collect_list(item)).alias("items")).select("source", _in_turn("items", "room").alias("more"))
    plan = plan.join(later.alias("later"), F.col("plan.source").eqNullSafe(F.col("later.source")), "left").select(
        "plan.source", "source_size", "target", "rounds", "blocks", "whole",
        F.coalesce("more.ids", F.array().cast("array<long>")).alias("later"),
        F.coalesce("more.room", "room").alias("room"),
    )
    plan = broadcast_if_small(checkpointed(plan)).alias("plan")

    # Documents with one random number are copies; they are picked together or not at all.
    passed = (F.col("block") >= F.col("whole")) & ~F.array_contains("later", F.col("block").cast("long"))
    left = dealt.alias("d").join(
        plan, F.col("d.source").eqNullSafe(F.col("plan.source")) & passed & (F.col("size") > 0) & (F.col("size") <= F.col("room"))
    )
    left = left.groupBy("plan.source", "room", "block", "dealt").agg(F.sum("size").alias("size")).where("size <= room")
    left = checkpointed(left)
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = left.groupBy("source", "room", "block").agg(F.sum("size").alias("words"))
    opened = opened.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).where("before < room")
    opened = opened.select("source", "block").alias("opened")
    same = F.col("left.source").eqNullSafe(F.col("opened.source")) & (F.col("left.block") == F.col("opened.block"))
    item = F.struct((-F.col("size")).alias("order"), "size", F.col("dealt").alias("id"))
    ends = left.alias("left").join(opened, same, "left_semi").groupBy("source", "room")
    ends = ends.agg(F.sort_array(F.collect_list(item)).alias("items"))
    ends = ends.select("source", _in_turn("items", "room")["ids"].alias("picked")).alias("ends")
    plan = plan.join(ends, F.col("plan.source").eqNullSafe(F.col("ends.source")), "left").select(
        "plan.*", F.coalesce("picked", F.array().cast("array<long>")).alias("picked")
    )
    taken = F.col("rounds") * F.col("blocks") + F.col("whole") + F.size("later") + (F.size("picked") > 0).cast("int")
    plan = checkpointed(plan.withColumn("taken", taken.cast("long")))

    blocks_taken = plan.agg(F.sum("taken")).first()[0] or 0
    shards = 2 ** max(0, ceil(log2(max(1, blocks_taken) / SHARD_BLOCKS)))
    in_order = F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("unnamed"), "source", "taken")))
    tree = shard_quotas(plan.agg(in_order["taken"].alias("quotas")), shards, seed)
    quotas = tree.select("shard", F.posexplode("quotas").alias("number", "quota"))
    parts = F.sort_array(F.collect_list(F.struct("shard", "quota")))
    shard_of = F.flatten(F.transform(parts, lambda x: F.array_repeat(x["shard"], x["quota"].cast("int"))))
    shard_of = quotas.groupBy("number").agg(shard_of.alias("shard_of"))
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return plan.withColumn("number", number).join(shard_of, "number").drop("number", "room", "taken")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, seed: int = 42) -> DataFrame:
    """``docs`` with source_size, target, size and ``shards``: one entry for each time a row is taken.

    Sizes are in words, and ``source_targets`` says what each source should come to. The words
    taken fall short of that by less than the shortest document left out of the blocks that
    were opened to fill the rest. No document is taken more than twice; an empty one goes with its block. Decisions depend
    on the rows and ``seed`` alone. Null texts have no words, and rows without a source are a
    source of their own. New columns replace those of the same name.
    """
    docs = docs.drop("source_size", "target", "size", "shards")
    plan = checkpointed(draw_plan(docs, weights, share, seed))
    at, name = fresh(docs, "dealt"), fresh(docs, "plan")
    plan = broadcast_if_small(plan.select(F.struct(*plan.columns).alias(name)))
    joined = docs.withColumn(at, _dealt(docs, seed)).join(plan, docs["source"].eqNullSafe(F.col(name)["source"]))
    rounds, blocks, whole, later = (F.col(name)[c] for c in ("rounds", "blocks", "whole", "later"))
    block = F.pmod(F.col(at), blocks).cast("int")
    turn = F.array_position(later, block.cast("long")).cast("int")  # from 1; 0 if it is not there
    # The last round has the first blocks, then the later ones, then the picked documents.
    last = (
        F.when(block < whole, block)
        .when(turn > 0, whole + turn - 1)
        .when(F.array_contains(F.col(name)["picked"], F.col(at)), whole + F.size(later))
    )
    times = rounds + last.isNotNull().cast("int")
    turns = F.filter(F.sequence(F.lit(0), F.lit(int(MOST))), lambda i: i < times)
    place = rounds * blocks + last
    shards = F.transform(turns, lambda i: F.get(F.col(name)["shard_of"], F.when(i < rounds, i * blocks + block).otherwise(place)))
    return joined.select(
        *(F.col(f"`{c}`") for c in docs.columns),
        word_count(F.col("text")).alias("size"),
        F.col(name)["source_size"].alias("source_size"),
        F.col(name)["target"].alias("target"),
        shards.alias("shards"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, seed: int = 42) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, in random order by shard.

    Only here do texts move, once, to their shards. A shard lies in ``SHARD_PARTS`` random parts,
    so that later steps can read it with several tasks.
    """
    mixed = mix(docs, weights, share, seed)
    shard, turn = fresh(mixed, "shard"), fresh(mixed, "turn")
    drawn = mixed.select(*docs.columns, F.posexplode("shards").alias(turn, shard))
    order = F.xxhash64(F.lit(seed), turn, "doc_id", F.length("text"))
    part = F.pmod(order, F.lit(SHARD_PARTS))
    return drawn.repartition(F.col(shard), part).sortWithinPartitions(shard, order).select(*docs.columns)
