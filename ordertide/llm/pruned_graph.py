"""Build and search a robust-pruned directed graph over one shard of unit vectors.

Based on Subramanya et al., "DiskANN" (2019). Points are inserted in batches of increasing size. For
each point, a greedy search finds candidate neighbours, pruning keeps a directionally diverse subset,
and reverse edges are added from that subset. Searches are vectorised across each batch.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_BATCH_SIZE = 256
_ENTRY_POINTS = 16
# A beam slot packs a distance's float bits, a node id and an "expanded" flag into a single sort key.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    An edge is pruned if a selected neighbour is ``alpha`` times closer to its target than its source is.
    """

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


def build_graph(points: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Return each point's adjacency list, padded with ``NO_NODE``. Points should be in random order."""
    # Extra columns hold reverse edges, so a node is only pruned again when they overflow.
    graph = np.full(
        (len(points), config.degree + (config.degree + 1) // 2), NO_NODE, np.int32
    )
    num_inserted = 1
    while num_inserted < len(points):
        nodes = np.arange(
            num_inserted,
            min(len(points), num_inserted + min(_BATCH_SIZE, (num_inserted + 3) // 4)),
        )
        candidates = beam_search(
            points[:num_inserted], graph, points[nodes], config.build_beam
        )
        entry_points = np.tile(
            np.arange(min(num_inserted, _ENTRY_POINTS)), (len(nodes), 1)
        )
        neighbours = robust_prune(
            points, nodes, np.hstack([candidates, entry_points]), config
        )
        graph[nodes, : config.degree] = neighbours
        _add_reverse_edges(points, graph, nodes, neighbours, config)
        num_inserted += len(nodes)
    # Add a ring so that every point stays reachable, even if pruning removed all its incoming edges.
    return np.column_stack([graph, np.roll(np.arange(len(points), dtype=np.int32), -1)])


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return each query's ``beam_width`` nearest nodes visited by a best-first search, nearest first."""
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_NODE] = True
    active = np.arange(len(queries))
    frontier = np.tile(np.arange(min(len(points), _ENTRY_POINTS)), (len(queries), 1))
    while len(active):
        flat_idx = frontier + active[:, None] * visited.shape[1]
        unvisited = np.flatnonzero(~visited.take(flat_idx))
        visited.put(flat_idx, True)
        nodes = frontier.take(unvisited)
        query_idx = active[unvisited // frontier.shape[1]]
        cosines = np.einsum(
            "ij,ij->i", points.take(nodes, axis=0), queries.take(query_idx, axis=0)
        )
        slots = np.full(frontier.shape, _EMPTY_SLOT)
        slots.put(unvisited, _encode_slots(cosines, nodes))
        beam = np.sort(np.hstack([beams[active], slots]), axis=1)[:, :beam_width]
        rows = np.arange(len(active))
        next_idx = (beam & 1).argmin(axis=1)
        next_slots = beam[rows, next_idx]
        beam[rows, next_idx] |= 1
        beams[active] = beam
        active = active[next_slots & 1 == 0]
        frontier = graph[_decode_slot_nodes(next_slots[next_slots & 1 == 0])]
    return _decode_slot_nodes(beams)


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select up to ``degree`` candidates per node, nearest first, skipping those occluded by a selected one.

    A strict pass runs before the alpha-relaxed pass so that a dense cluster cannot use up all edges.
    """
    slots = _encode_slots(
        np.einsum("ijk,ik->ij", points[candidates], points[nodes]), candidates
    )
    slots = np.sort(
        np.where(
            (candidates == NO_NODE) | (candidates == nodes[:, None]), _EMPTY_SLOT, slots
        )
    )
    candidates = _decode_slot_nodes(slots)
    distances = (slots >> 32).astype(np.int32).view(np.float32)
    vectors = points[candidates]
    pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)
    is_valid = (candidates != NO_NODE) & (np.diff(candidates, prepend=NO_NODE) != 0)
    is_selected = np.zeros(candidates.shape, bool)
    capacity = np.full(len(nodes), config.degree)
    # Cosine distance between unit vectors is half the squared Euclidean distance, so alpha is squared.
    for factor in (1, config.alpha**2):
        occludes = factor * pairwise_distances < distances[:, None, :]
        is_eligible = is_valid & ~is_selected
        for i in range(candidates.shape[1]):
            accepted = is_eligible[:, i] & (capacity > 0)
            is_selected[:, i] |= accepted
            capacity -= accepted
            is_eligible &= ~(occludes[:, i] & is_selected[:, i, None])
    neighbours = np.full((len(nodes), config.degree), NO_NODE, np.int32)
    neighbours[np.arange(config.degree) < config.degree - capacity[:, None]] = (
        candidates[is_selected]
    )
    return neighbours


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    nodes: np.ndarray,
    neighbours: np.ndarray,
    config: GraphConfig,
) -> None:
    rows, columns = np.nonzero(neighbours != NO_NODE)
    order = np.argsort(neighbours[rows, columns], kind="stable")
    edge_sources = nodes[rows[order]]
    edge_targets = neighbours[rows, columns][order]
    targets, first_idx, target_idx = np.unique(
        edge_targets, return_index=True, return_inverse=True
    )
    positions = (
        (graph[targets] != NO_NODE).sum(axis=1)[target_idx]
        + np.arange(len(edge_targets))
        - first_idx[target_idx]
    )
    width = graph.shape[1]
    extended = np.full(
        (len(targets), max(width, positions.max()) + 1), NO_NODE, np.int32
    )
    extended[:, :width], extended[target_idx, positions] = graph[targets], edge_sources
    graph[targets] = extended[:, :width]
    degrees = (extended != NO_NODE).sum(axis=1)
    overflowing = np.argsort(degrees)[(degrees <= width).sum() :]
    for start in range(0, len(overflowing), _BATCH_SIZE):
        batch = overflowing[start : start + _BATCH_SIZE]
        pruned = robust_prune(
            points, targets[batch], extended[batch, : degrees[batch].max()], config
        )
        graph[targets[batch]] = np.pad(
            pruned, [(0, 0), (0, width - config.degree)], constant_values=NO_NODE
        )


def _encode_slots(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return (
        np.abs(1 - cosines).view(np.int32).astype(np.int64) << 32
        | nodes.astype(np.int64) << 1
    )


def _decode_slot_nodes(slots: np.ndarray) -> np.ndarray:
    return slots.astype(np.int32) >> 1
