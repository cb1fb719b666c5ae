"""Proximity graphs over unit vectors: building, pruning and searching them, for many vectors at once."""

from __future__ import annotations

import numpy as np

BATCH = 1024
TOGETHER = 64  # queries that walk the graph together


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int, width: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """The nodes nearest to each query that a greedy walk finds, with their similarity, nearest first.

    edges: each node's neighbours, padded with the number of nodes. entry: the
    nodes to start from, one row for all queries or one for each. The walk keeps
    the best `beam` nodes and follows the edges of the best ones not yet
    followed, until all have been.
    """
    if len(queries) > TOGETHER:  # small arrays, since memory is slow to get
        own = lambda k: entry if entry.ndim == 1 else entry[k : k + TOGETHER]
        parts = [beam_search(vectors, edges, queries[k : k + TOGETHER], own(k), beam, width) for k in range(0, len(queries), TOGETHER)]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([near for _, near in parts])
    n, rows = len(edges), np.arange(len(queries))[:, None]
    ids = np.full((len(queries), beam), n)
    entry = np.broadcast_to(entry, (len(queries), entry.shape[-1]))[:, :beam]
    ids[:, : entry.shape[1]] = entry
    near = np.where(ids < n, np.einsum("qbd,qd->qb", vectors[np.minimum(ids, n - 1)], queries), -np.inf)
    followed = ids == n
    seen = np.zeros((len(queries), n + 1), dtype=bool)
    seen[rows, ids] = seen[:, n :] = True
    active = np.arange(len(queries))
    while len(active):
        own, score, done = ids[active], near[active], followed[active]
        pick = np.argsort(np.where(done, np.inf, -score), axis=1, kind="stable")[:, :width]
        line = rows[: len(active)]
        start = np.where(done[line, pick], n, own[line, pick])
        done[line, pick] = True
        found = np.where((start < n)[:, :, None], edges[np.minimum(start, n - 1)], n).reshape(len(active), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = n
        found[seen[active[:, None], found]] = n
        seen[active[:, None], found] = True
        query, slot = np.nonzero(found < n)
        value = np.full(found.shape, -np.inf, dtype=near.dtype)
        value[query, slot] = np.einsum("nd,nd->n", vectors[found[query, slot]], queries[active[query]])
        most = max(1, int((found < n).sum(axis=1).max()))
        first = np.argsort(found, axis=1, kind="stable")[:, :most]  # nodes seen before come last
        found, value = np.take_along_axis(found, first, axis=1), np.take_along_axis(value, first, axis=1)
        own, score = np.concatenate([own, found], axis=1), np.concatenate([score, value], axis=1)
        done = np.concatenate([done, found == n], axis=1)
        best = np.argsort(-score, axis=1, kind="stable")[:, :beam]
        ids[active], near[active], followed[active] = own[line, best], score[line, best], done[line, best]
        active = active[~followed[active].all(axis=1)]
    return ids, near


def prune(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Keep diverse edges: take the nearest candidate, drop those that are `relax` times nearer to it than to the node, and repeat."""
    n, line = len(vectors), np.arange(len(ids))
    there = vectors[np.minimum(ids, n - 1)]
    left = np.where(ids < n, near, -np.inf)
    out = np.full((len(ids), degree), n)
    for k in range(degree):
        best = left.argmax(axis=1)
        some = left[line, best] > -np.inf
        if not some.any():
            break
        out[some, k] = ids[line, best][some]
        between = np.einsum("bcd,bd->bc", there, there[line, best])
        left[relax**2 * (1 - between) <= 1 - near] = -np.inf
        left[line, best] = -np.inf
    return out


def build_graph(vectors: np.ndarray, degree: int = 24, beam: int = 48, relax: float = 1.2) -> np.ndarray:
    """Insert all vectors, a batch at a time: search the graph for neighbours, prune them, and link back.

    A node has up to twice `degree` edges; when links back overflow that, its
    edges are pruned anew.
    """
    n, most = len(vectors), 2 * degree
    edges, used = np.full((n, most), n), np.zeros(n, dtype=np.int64)
    done = 0
    while done < n:
        new = np.arange(done, min(n, done + max(degree, min(BATCH, done // 4))))
        among = vectors[new] @ vectors[new].T
        np.fill_diagonal(among, -np.inf)
        beside = np.argsort(-among, axis=1)[:, :degree]
        ids, near = new[beside], np.take_along_axis(among, beside, axis=1)
        ids = np.where(near > -np.inf, ids, n)
        if done:
            entry = np.linspace(0, done - 1, min(done, 8)).astype(np.int64)
            older = np.where(edges[:done] < n, edges[:done], done)
            found, score = beam_search(vectors[:done], older, vectors[new], entry, beam)
            ids, near = np.concatenate([np.where(score > -np.inf, found, n), ids], axis=1), np.concatenate([score, near], axis=1)
        chosen = prune(vectors, ids, near, degree, relax)
        edges[new, :degree], used[new] = chosen, (chosen < n).sum(axis=1)
        source, target = np.repeat(new, degree), chosen.ravel()
        source, target = source[target < n], target[target < n]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        node, first, count = np.unique(target, return_index=True, return_counts=True)
        turn = np.arange(len(target)) - np.repeat(first, count)
        wide = np.full((len(node), most + int(count.max(initial=0))), n)
        wide[:, :most] = edges[node]
        wide[np.repeat(np.arange(len(node)), count), np.repeat(used[node], count) + turn] = source
        full = used[node] + count > most
        edges[node[~full]], used[node[~full]] = wide[~full, :most], (used[node] + count)[~full]
        for at in np.array_split(np.flatnonzero(full), max(1, int(full.sum()) // BATCH)):
            near = np.einsum("bcd,bd->bc", vectors[np.minimum(wide[at], n - 1)], vectors[node[at]])
            kept = prune(vectors, wide[at], near, degree, relax)
            edges[node[at]], used[node[at]] = n, (kept < n).sum(axis=1)
            edges[node[at], :degree] = kept
        done = int(new[-1]) + 1
    return edges
