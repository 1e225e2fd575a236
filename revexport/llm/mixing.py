"""Interleave sources at target weights by Pfair scheduling."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.llm.common import group_label, numbered, read_table
from revexport.session import materialize, ship_package

CYCLE = 1000
ROUNDING = 1e-6


def pfair_order(blocks: Sequence[int], weights: Sequence[float]) -> Iterator[tuple[int, int]]:
    """The source and the block of it (from 0) that run in each slot.

    The sources with blocks left share each slot by their weights, which gives every source a fluid
    amount at any time. A block may run from the slot in which that amount reaches its start on and must
    have run when it reaches its end. Running the released block with the earliest deadline meets all
    deadlines, so after any slot each source has had its fluid amount, give or take less than one block.
    """
    # A source is done when its blocks over its weight are; until then the rest share what it leaves.
    ending = sorted((n / w, n, w) for n, w in zip(blocks, weights, strict=True) if n)
    finish = [e[0] for e in ending]
    done = [0, *accumulate(e[1] for e in ending)]
    rate = [*accumulate(e[2] for e in reversed(ending))][::-1]

    def reached(i: int, amount: int) -> float:
        level = amount / weights[i]
        k = bisect_left(finish, level)
        return done[k] + level * rate[k]

    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]
    released: list[tuple[int, int, int]] = []
    for t in range(done[-1]):
        while waiting and waiting[0][0] <= t:
            _, i, j = heapq.heappop(waiting)
            heapq.heappush(released, (math.ceil(reached(i, j + 1) - ROUNDING), i, j))
        _, i, j = heapq.heappop(released)
        yield i, j
        if j + 1 < blocks[i]:
            heapq.heappush(waiting, (math.floor(reached(i, j + 1) + ROUNDING), i, j + 1))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    key: str = "doc_id",
    source: str = "source",
    block_rows: int = 16,
    damping: float = 0.5,
    cycle: int = CYCLE,
) -> DataFrame:
    """Place every row in one training order whose sources follow their target weights.

    Adds ``block`` (the row's block within its source), ``slot`` (the block's place in the mix) and
    ``place`` (the row's place in its block) to the rows of ``docs``; sorted by ``slot, place`` they
    form the mix. Columns of these names are replaced. Any prefix holds each source's share to
    within one block, where sources that ran out leave theirs to the others; every row is placed exactly once.

    ``weights`` names each source's target; sources it lacks raise an error. Without it the target
    is the row count to the power ``damping``, which lifts small sources over their natural share.
    NULL is a source of its own, and there may be any number of sources. One task works out the order of the
    blocks from one row per source and writes it ``cycle`` slots at a time, which has no effect on the
    order. It takes about 1.5 seconds a million blocks, so larger corpora should have larger blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("block", "slot", "place")
    label = group_label(F.col(source))
    sizes = docs.groupBy(F.col(source).alias("source"), label.alias("label")).agg(F.count(F.lit(1)).alias("rows"))

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((tuple(r.values()) for b in batches for r in b.to_pylist()), key=lambda r: (r[0] is None, r[0]))
        targets = [n**damping if weights is None else weights.get(s, 0) for s, _, n in found]
        if missing := [s for (s, _, _), w in zip(found, targets, strict=True) if w <= 0]:
            raise ValueError(f"sources without a positive weight: {missing[:5]}")
        order, start = pfair_order([-(-n // block_rows) for _, _, n in found], targets), 0
        while part := list(islice(order, cycle)):
            columns = [[found[i][1] for i, _ in part], [j for _, j in part], range(start, start + len(part))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], ["label", "block", "slot"])
            start += len(part)

    plan = materialize(sizes.repartition(1).mapInArrow(schedule, "label string, block long, slot long"), spark, "mix-plan")
    rows = numbered(docs, source, [F.xxhash64(F.col(key), F.lit("mix")), key], "place")
    rows = rows.select(
        F.struct(*docs.columns).alias("row"), label.alias("label"),
        F.floor(F.col("place") / block_rows).alias("block"), (F.col("place") % block_rows).alias("place"),
    )
    return rows.join(plan, ["label", "block"]).select("row.*", "block", "slot", "place")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources at damped weights."""
    return mix_sources(read_table(spark, sf_dir, "documents").select("doc_id", "source"))
