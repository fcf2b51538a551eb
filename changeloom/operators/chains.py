"""Resolve reference chains in a self-referencing table."""

from pyspark.sql import DataFrame

from changeloom.model import KEY
from changeloom.operators.lookups import salted_join
from changeloom.operators.reuse import materialize


def resolve_chains(pointers_df: DataFrame) -> DataFrame:
    """Resolve ``record_key, target`` pointers into ``record_key, target, steps, ended``.

    A chain has ended when its target, which may be null, is not the key of another pointer. All
    other chains lead into a cycle. The input is read several times, so it should be materialized.

    Uses pointer jumping: each iteration replaces a target with that target's own target, so a chain
    of length n takes about log2(n) iterations. Every unfinished acyclic chain resolves at least one
    pointer per iteration, so only cycles remain once an iteration makes no progress.
    """
    state_df = pointers_df.selectExpr(KEY, "target", "1L AS steps", "false AS ended")
    previous_count = None
    unresolved_count = state_df.count()
    while unresolved_count and unresolved_count != previous_count:
        state_df = materialize(_jump_pointers(state_df))
        previous_count = unresolved_count
        unresolved_count = state_df.filter("NOT ended").count()
    return state_df


def _jump_pointers(state_df: DataFrame) -> DataFrame:
    next_hop_df = state_df.selectExpr(
        "struct(target, steps, ended) AS ahead", f"{KEY} AS target"
    )
    advanced_df = salted_join(
        state_df.filter("NOT ended"), next_hop_df, ["target"], [KEY], "left"
    ).selectExpr(
        KEY,
        "if(ahead IS NULL, target, ahead.target) AS target",
        "steps + zeroifnull(ahead.steps) AS steps",
        "coalesce(ahead.ended, true) AS ended",
    )
    return state_df.filter("ended").unionByName(advanced_df)
