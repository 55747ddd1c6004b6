"""Mixing sources to target weights by capped water-filling.

Each source should give words in proportion to its weight, but no document more
often than a maximum number of epochs. Sources that reach the maximum are clamped
there and what they cannot give is shared by the others, again in proportion,
until every target is feasible. A source then gives all its documents as often as
whole repetitions fit, and a seeded draw of them once more for the fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratesmith.llm.ordering import with_total_before
from ratesmith.llm.text import stored

_TICKET_BITS, _SLOT_BITS = 52, 12


def sized(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 0) -> DataFrame:
    """Add ``size``, the number of words (0 for null), and ``ticket``, the document's seeded place in draws."""
    words = F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+"))
    ticket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << _TICKET_BITS))
    return documents.withColumns({"size": F.coalesce(words, F.lit(0)).cast("long"), "ticket": ticket})


def repeating_weights(sources: DataFrame, pattern: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Add ``weight``: the values of ``pattern`` in turn, for sources by code point and null last."""
    placed = with_total_before(sources, [F.col("source").asc_nulls_last()], F.lit(1), "place")
    values = F.array(*(F.lit(float(x)) for x in pattern))
    return placed.withColumn("weight", F.get(values, (F.col("place") % len(pattern)).cast("int"))).drop("place")


def targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target``, the words each source gives, for columns ``source_size`` and ``weight``.

    The targets add up to ``total``, or to less if every source with a weight is
    clamped. Each round of water-filling is one sum over the sources.
    """
    cap, level = F.col("source_size") * float(max_epochs), 0.0
    while True:
        full = F.col("weight") * level >= cap
        row = sources.agg(
            F.sum(F.when(full & (F.col("weight") > 0), cap).otherwise(0.0)).alias("clamped"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("free"),
        ).first()
        if not row.free:
            level = None
            break
        raised = (total - row.clamped) / row.free
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    share = cap if level is None else F.least(cap, F.col("weight") * level)
    return sources.withColumn("target", F.when(F.col("weight") > 0, share).otherwise(0.0))


def mixture_plan(measured: DataFrame, share: float, max_epochs: float, pattern: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """One row for each source: its target, its whole repetitions and the last ticket drawn once more.

    ``measured`` has source, size and ticket of every document; it is read several
    times and should be a written table. ``share`` is the size of the mix as a part of all words.
    """
    sources = stored(measured.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    planned = targets(stored(repeating_weights(sources), "weights"), total, max_epochs)
    whole = F.floor(F.try_divide("target", "source_size") + 1e-9)
    planned = planned.withColumn("whole", F.coalesce(whole, F.lit(0)))
    planned = stored(planned.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    # The fraction is drawn by ticket. Sums over slots of tickets find the slot in which it is reached;
    # only that slot's documents are then summed one by one.
    slot = F.shiftright("ticket", _TICKET_BITS - _SLOT_BITS).alias("slot")
    slots = measured.groupBy("source", slot).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slot"))
    slots = slots.withColumn("before", upto - F.col("words"))
    same = planned["source"].eqNullSafe(slots["source"])
    reached = slots.join(planned, same).where("before <= rest AND before + words > rest AND rest > 0")
    reached = reached.select(planned["source"], "slot", "before", "rest")
    docs = measured.select(F.col("source").alias("source_"), "size", "ticket", slot.alias("slot_"))
    inner = docs.join(reached, F.col("source_").eqNullSafe(F.col("source")) & (F.col("slot_") == F.col("slot")))
    within = Window.partitionBy("source").orderBy("ticket").rowsBetween(Window.unboundedPreceding, -1)
    sofar = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    drawn = inner.withColumn("drawn", sofar + F.col("size") / 2 <= F.col("rest"))
    first_slot = F.shiftleft(F.first("slot"), _TICKET_BITS - _SLOT_BITS) - 1
    last = drawn.groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("drawn"), F.col("ticket"))), first_slot).alias("last_ticket")
    )
    last = last.withColumnRenamed("source", "source_")
    planned = planned.join(last, F.col("source").eqNullSafe(F.col("source_")), "left")
    planned = planned.withColumn("last_ticket", F.coalesce("last_ticket", F.lit(-1)))
    return stored(planned.select("source", "source_size", "target", "whole", "last_ticket"), "mixture")


def with_copies(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size and target of the document's source, and ``copies``: how often the mix takes it."""
    plan = plan.withColumnRenamed("source", "source_")
    joined = measured.join(plan, F.col("source").eqNullSafe(F.col("source_")), "left")
    again = (F.col("ticket") <= F.col("last_ticket")).cast("long")
    return joined.withColumn("copies", F.col("whole") + again).drop("source_", "whole", "last_ticket")
