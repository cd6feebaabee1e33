"""Expected total rewards of absorbing Markov chains, solved for many chains at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import filter_by_keys, null_safe_join
from claimloom.sources.storage import materialize


def compute_expected_rewards(
    edges: DataFrame, chain_col: str, max_dense_states: int = 2_000
) -> DataFrame:
    """Compute the expected total reward from each state until absorption.

    Uses Gaussian elimination, so results are exact for any chain size or time to absorption.
    Low-degree states are eliminated with joins until no chain has more than ``max_dense_states``
    left. Each reduced chain is then solved in one task as a dense matrix, up to 32 MB by default.

    Args:
        edges: Distinct rows of ``chain_col``, ``state``, ``target``, ``is_reward`` and ``weight``.
            A reward edge means that each visit to the state yields ``weight`` of the quantity
            ``target``. Any other edge gives the transition probability to the state ``target``.
            Absorption must be possible from every state that can reach a reward.

    Returns:
        ``chain_col``, ``state``, ``quantity`` and ``total`` for each quantity a state can reach.
    """
    edges, eliminated = materialize(edges), []
    while not (
        low_degree_states := _select_states_to_eliminate(
            edges, chain_col, max_dense_states
        )
    ).isEmpty():
        keys = [chain_col, "state"]
        out_edges = _remove_self_loops(
            null_safe_join(edges, low_degree_states, keys, "left_semi"), chain_col
        )
        edges = _eliminate_states(
            null_safe_join(edges, low_degree_states, keys, "left_anti"),
            out_edges,
            chain_col,
        )
        eliminated.append(out_edges)

    totals = _solve_directly(edges, chain_col)
    for out_edges in reversed(eliminated):
        solved = materialize(totals)
        totals = solved.unionByName(
            _eliminate_states(out_edges, solved, chain_col).where("is_reward")
        )
    return totals.drop("is_reward").withColumnsRenamed(
        {"target": "quantity", "weight": "total"}
    )


def _select_states_to_eliminate(
    edges: DataFrame, chain_col: str, max_dense_states: int
) -> DataFrame:
    """Select an independent set of states with locally minimal degree from oversized chains."""
    state_counts = edges.groupBy(chain_col).agg(
        F.count_distinct("state").alias("states")
    )
    oversized = state_counts.where(F.col("states") > max_dense_states)
    if oversized.isEmpty():
        return edges.limit(0)
    edges = filter_by_keys(edges, oversized, chain_col, null_safe=True)
    keys = [chain_col, "state"]
    transitions = edges.where(~F.col("is_reward") & (F.col("state") != F.col("target")))
    adjacency = transitions.select(*keys, "target").union(
        transitions.select(chain_col, "target", "state")
    )
    edge_counts = adjacency.groupBy(keys).count()
    degrees = null_safe_join(edges.select(keys).distinct(), edge_counts, keys, "left")
    sort_key = F.struct("count", F.xxhash64("state"), "state").alias("order")
    states = materialize(degrees.select(*keys, sort_key))
    neighbours = null_safe_join(
        adjacency, states.toDF(chain_col, "target", "rival"), [chain_col, "target"]
    )
    min_neighbours = neighbours.groupBy(keys).agg(F.min("rival").alias("rival"))
    is_local_min = F.isnull("rival") | (F.col("order") < F.col("rival"))
    return materialize(
        null_safe_join(states, min_neighbours, keys, "left")
        .where(is_local_min)
        .select(keys)
    )


def _eliminate_states(
    edges: DataFrame, out_edges: DataFrame, chain_col: str
) -> DataFrame:
    """Replace each transition into a state in ``out_edges`` with that state's outgoing edges."""
    out_edges = out_edges.select(
        chain_col,
        F.col("state").alias("target"),
        F.lit(False).alias("is_reward"),
        F.struct("target", "is_reward", "weight").alias("next"),
    )
    target_cols = (
        F.coalesce(f"next.{name}", name).alias(name) for name in ("target", "is_reward")
    )
    return materialize(
        null_safe_join(edges, out_edges, [chain_col, "target", "is_reward"], "left")
        .groupBy(chain_col, "state", *target_cols)
        .agg(
            F.sum(F.col("weight") * F.coalesce("next.weight", F.lit(1.0))).alias(
                "weight"
            )
        )
    )


def _solve_directly(edges: DataFrame, chain_col: str) -> DataFrame:
    """Solve each chain as a dense linear system and return each state's totals as reward edges."""

    def solve_chain(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        states = pd.Index(pdf["state"].unique())
        quantities = pd.Index(pdf.loc[pdf["is_reward"], "target"].unique())

        def to_matrix(edge_subset: pd.DataFrame, targets: pd.Index) -> np.ndarray:
            pivoted = edge_subset.pivot(
                index="state", columns="target", values="weight"
            )
            return pivoted.reindex(index=states, columns=targets).to_numpy(
                float, na_value=0.0
            )

        transition_matrix = to_matrix(
            pdf[~pdf["is_reward"] & pdf["target"].isin(states)], states
        )
        rewards = to_matrix(pdf[pdf["is_reward"]], quantities)
        reachable = to_matrix(pdf[pdf["is_reward"]].assign(weight=1.0), quantities) > 0
        while (frontier := (transition_matrix @ reachable > 0) & ~reachable).any():
            reachable |= frontier

        # States that reach no reward may loop forever, which would make the system singular.
        transition_matrix[~reachable.any(axis=1)] = 0.0
        totals = np.linalg.solve(np.eye(len(states)) - transition_matrix, rewards)
        row_idx, col_idx = np.nonzero(reachable)
        reward_edges = {
            "state": states[row_idx],
            "target": quantities[col_idx],
            "is_reward": True,
        }
        return pd.DataFrame(
            {chain_col: key[0], **reward_edges, "weight": totals[row_idx, col_idx]}
        )

    chain_type = edges.schema[chain_col].dataType.simpleString()
    schema = f"{chain_col} {chain_type}, state string, target string, is_reward boolean, weight double"
    return edges.groupBy(chain_col).applyInPandas(solve_chain, schema)


def _remove_self_loops(edges: DataFrame, chain_col: str) -> DataFrame:
    """Drop self-loops and scale each state's other edges by the expected visits, 1 / (1 - p)."""
    is_self_loop = ~F.col("is_reward") & (F.col("target") == F.col("state"))
    exit_probs = edges.where(is_self_loop).select(
        chain_col, "state", (1 - F.col("weight")).alias("leaving")
    )
    scaled_weight = F.try_divide("weight", F.coalesce("leaving", F.lit(1.0)))
    non_loop_edges = null_safe_join(
        edges.where(~is_self_loop), exit_probs, [chain_col, "state"], "left"
    )
    return materialize(
        non_loop_edges.withColumn("weight", scaled_weight).drop("leaving")
    )
