"""Resolving parent chains to their top ancestor with pointer jumping.

Each node points to its parent; a top points to itself with zero steps. Every
round replaces a node's pointer by its pointer's pointer and adds the step
counts, so a chain of depth d resolves in about log2(d) rounds of one join
each, whatever the number of nodes. Each round is checkpointed to cut lineage,
and the rounds stop as soon as no pointer moves.

Chains that loop never reach a top, even if their pointers come to rest. After enough rounds every pointer of such
a chain sits on its loop; carrying the smallest id seen along each jump then
identifies the loop's smallest id, which becomes the top, and depths are
measured again with that edge cut.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from storelens.runtime import ensure_spark_checkpoint_dir


def _initial(parents: DataFrame, carry_min: bool) -> DataFrame:
    is_top = F.col("parent").isNull()
    cols = [F.col("node"),
            F.when(is_top, F.col("node")).otherwise(F.col("parent")).alias("ptr"),
            F.when(is_top, F.lit(0)).otherwise(F.lit(1)).alias("steps")]
    if carry_min:
        cols.append(F.least(F.col("node"), F.coalesce(F.col("parent"), F.col("node"))).alias("path_min"))
    return parents.select(*cols)


def _jump(state: DataFrame, max_rounds: int, carry_min: bool) -> DataFrame:
    """Pointer doubling until no pointer moves, or for ``max_rounds``."""
    for _ in range(max_rounds):
        ahead = state.select(F.col("node").alias("_n"), F.col("ptr").alias("_p"), F.col("steps").alias("_s"),
                             *([F.col("path_min").alias("_m")] if carry_min else []))
        joined = state.join(ahead, state["ptr"] == ahead["_n"], "inner")
        cols = [F.col("node"), F.col("_p").alias("ptr"), (F.col("steps") + F.col("_s")).alias("steps"),
                (F.col("_p") != F.col("ptr")).alias("_moved")]
        if carry_min:
            cols.append(F.least(F.col("path_min"), F.col("_m")).alias("path_min"))
        state = joined.select(*cols).checkpoint(eager=True)
        moved = state.filter(F.col("_moved")).limit(1).count() > 0
        state = state.drop("_moved")
        if not moved:
            break
    return state


def resolve_tops(parents: DataFrame) -> DataFrame:
    """``parents``: one row per node ``(node, parent)``, parent NULL or another
    node. Returns ``(node, top, depth)``: the node reached by following parents
    (for loops, the loop's smallest node) and the steps taken to reach it."""
    ensure_spark_checkpoint_dir(parents.sparkSession)
    parents = parents.select("node", "parent").checkpoint(eager=True)
    n = parents.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2))) + 1)

    state = _jump(_initial(parents, False), rounds, carry_min=False)
    tops = parents.filter(F.col("parent").isNull()).select(F.col("node").alias("_top"))
    if state.join(tops, state["ptr"] == tops["_top"], "left_anti").limit(1).count():
        walked = _jump(_initial(parents, True), rounds, carry_min=True)
        # Pointers that are not tops now sit on loops, and cover each loop.
        on_loop = (walked.join(tops, walked["ptr"] == tops["_top"], "left_anti")
                   .select(F.col("ptr").alias("_loop")).distinct())
        loop_min = (walked.join(on_loop, walked["node"] == on_loop["_loop"])
                    .filter(F.col("path_min") == F.col("node")).select(F.col("node").alias("_cut")))
        cut = (parents.join(loop_min, parents["node"] == loop_min["_cut"], "left")
               .select("node", F.when(F.col("_cut").isNotNull(), F.lit(None).cast(parents.schema["parent"].dataType))
                       .otherwise(F.col("parent")).alias("parent")))
        state = _jump(_initial(cut, False), rounds, carry_min=False)
    return state.select("node", F.col("ptr").alias("top"), F.col("steps").cast("int").alias("depth"))
