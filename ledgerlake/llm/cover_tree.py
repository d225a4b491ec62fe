"""Cover trees over blocks of whole-number vectors, searched for the largest inner products.

A tree and the queries it is searched for are both indexed, and node pairs are ruled out together:
no member of a query node can score better with a member of a data node than the nodes' centres and
covering radii allow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Nodes with this many members or fewer are leaves.
LEAF = 32
#: Where bounds leave more than this share of a data tree, the rest is scored in one matrix product.
DENSE = 0.25
#: Scores computed at once; bounds the working memory.
SCORES = 1 << 21
#: Whole numbers up to this size are exact as doubles.
EXACT = 1 << 53
NO_SCORE = np.iinfo(np.int64).min


@dataclass
class CoverTree:
    """A tree in flat arrays.  Members of node ``n`` are ``points[first[n]:last[n]]``; its children are
    the nodes ``child[n]`` to ``child[n + 1]``, and the nodes of each level follow those of the level before."""

    ids: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        """Split each node by centres that are more than half its radius apart and cover all its members."""
        floats, order = points.astype(float), np.arange(len(points))
        nodes, child = [(0, 0, len(points))], [1]  # centre, first and last member
        radii, at = [], 0
        while at < len(nodes):
            centre, first, last = nodes[at]
            members = order[first:last]
            distance = np.linalg.norm(floats[members] - floats[centre], axis=1)
            radii.append(distance.max(initial=0.0))
            if last - first > LEAF and radii[-1] > 0:
                nearest, owner, heads = distance, np.zeros(len(members), np.int64), [centre]
                while nearest.max() > radii[at] / 2:
                    head = members[int(nearest.argmax())]
                    away = np.linalg.norm(floats[members] - floats[head], axis=1)
                    owner[away < nearest] = len(heads)
                    nearest = np.minimum(nearest, away)
                    heads.append(head)
                    if len(heads) * LEAF > len(members):  # too far apart for smaller nodes to pay
                        break
                by_owner = np.argsort(owner, kind="stable")
                order[first:last] = members[by_owner]
                ends = first + np.cumsum(np.bincount(owner, minlength=len(heads)))
                nodes += [(h, a, b) for h, a, b in zip(heads, np.append(first, ends), ends) if b > a]
            child.append(len(nodes))
            at += 1
        centres, first, last = (np.array(column, np.int64) for column in zip(*nodes))
        return cls(ids[order], points[order], floats[centres], np.array(radii), first, last, np.array(child, np.int64))


class BestMatches:
    """The ``k`` best scores found so far for the members of a query tree, ties to the smaller id."""

    def __init__(self, queries: CoverTree, k: int):
        self.queries, self.k = queries, k
        self.query = np.empty(0, np.int64)
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)
        self.worst = np.full(len(queries.ids), -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids = np.concatenate([self.query, query]), np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        start = np.searchsorted(query, query)
        rank = np.arange(len(query)) - start
        full = rank == self.k - 1
        self.worst[query[full]] = scores[full]
        self.query, self.ids, self.scores = (a[rank < self.k] for a in (query, ids, scores))

    def search(self, data: CoverTree) -> None:
        """Take in the members of ``data`` that are among the best of some query."""
        most = float(np.abs(self.queries.points).max(initial=0)) * float(np.abs(data.points).max(initial=0))
        exact = most * max(1, data.points.shape[1]) < EXACT
        kind = float if exact else object
        points, wanted = data.points.astype(kind), self.queries.points.astype(kind)
        length = np.linalg.norm(data.centre, axis=1)
        todo = [(0, np.array([0]))]  # query nodes with the data nodes that may hold matches for them
        while todo:
            node, near = todo.pop()
            q = self.queries
            first, last, reach = q.first[node], q.last[node], q.radius[node]
            worst, found = self.worst[first:last].min(), []
            size = np.linalg.norm(q.centre[node])
            while len(near):
                best = data.centre[near] @ q.centre[node] + reach * length[near] + data.radius[near] * (size + reach)
                near = near[best * (1 + 1e-9 * np.sign(best)) + 1e-3 >= worst]
                inner = data.child[near + 1] > data.child[near]
                found.append(near[~inner])
                starts, sizes = data.child[near[inner]], data.child[near[inner] + 1] - data.child[near[inner]]
                near = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            leaves = np.concatenate(found)
            if not len(leaves):
                continue
            sizes = data.last[leaves] - data.first[leaves]
            kept, children = sizes.sum(), range(q.child[node], q.child[node + 1])
            if len(children) and kept <= DENSE * len(data.ids):
                todo += [(child, leaves) for child in children]
                continue
            members = np.repeat(data.first[leaves] - np.cumsum(sizes) + sizes, sizes) + np.arange(kept)
            step = max(1, SCORES // len(members))
            for at in range(first, last, step):
                rows = np.arange(at, min(last, at + step))
                scores = (wanted[rows] @ points[members].T).astype(np.int64)
                scores[q.ids[rows][:, None] == data.ids[members]] = NO_SCORE
                floor = self.worst[rows]
                if kept > self.k:
                    floor = np.maximum(floor, np.partition(scores, kept - self.k, axis=1)[:, kept - self.k])
                row, column = np.nonzero((scores >= floor[:, None]) & (scores > NO_SCORE))
                self.add(rows[row], data.ids[members[column]], scores[row, column])
