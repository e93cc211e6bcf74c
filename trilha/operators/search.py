"""Searches of every point among all points, in bounded memory.

The searched points are cut into blocks, one task each.  All stored points pass by every block in small batches
(:func:`against_all`), and a block keeps only what it needs of those seen: its nearest ones, its best partner or running
sums.  So a search writes one row per point, never one per pair, and copies the vectors once per block.

Pairs are screened by matrix products; the distances that are returned come from the differences of the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.session import ship_package

POINTS_PER_BLOCK = 40_000
LEAST_PER_BLOCK = 256  # fewer are not worth a task of their own
ROWS, COLUMNS = 256, 4096  # of the distance matrix held at once
PIECE = 512  # columns of it that are worked on while they are in the processor's cache
PAIRS = 100_000  # whose differences are taken at once

Points = dict[str, np.ndarray]


def vectors_of(batch: pa.RecordBatch) -> np.ndarray:
    numbers = batch.column("vec").flatten().to_numpy(zero_copy_only=False)
    return numbers.reshape(batch.num_rows, len(numbers) // batch.num_rows)


def _points(batch: pa.RecordBatch, columns: list[str]) -> Points:
    return {c: batch.column(c).to_numpy(zero_copy_only=False) for c in columns} | {"vec": vectors_of(batch)}


def against_all(queries: DataFrame, stored: DataFrame, columns: list[str], start: Callable[[Points], object], schema: str,
                order: list[str], block_size: int = POINTS_PER_BLOCK, together: str = "vec") -> DataFrame:
    """Show all ``stored`` points to every block of ``queries``, in ``order``, and return what the blocks found.

    Both tables have vec and ``columns``.  ``start`` makes the search of a block from its points; its ``see`` takes
    the next stored points and its ``result`` gives a record batch of the ``schema``.  Queries that are equal in the
    column ``together`` share a block.
    """
    spark = queries.sparkSession
    ship_package(spark)
    n, tasks = queries.count(), spark.sparkContext.defaultParallelism
    blocks = max(min(tasks, -(-n // LEAST_PER_BLOCK)), 1)
    if n > blocks * block_size:
        blocks *= -(-n // (blocks * block_size))  # all tasks stay busy to the end
    searched = queries.select("vec", *columns, F.lit(0).alias("_side"), F.pmod(F.xxhash64(together), F.lit(blocks)).cast("int").alias("_block"))
    passing = stored.select("vec", *columns, F.lit(1).alias("_side"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, search = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            place = batch.column("_block").to_numpy() * 2 + batch.column("_side").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
            for first, end in zip(cuts, cuts[1:]):
                part = _points(batch.slice(first, end - first), columns)
                if place[first] // 2 != block:
                    if search is not None:
                        yield search.result()
                    block, waiting, search = place[first] // 2, [], None
                if place[first] % 2 == 0:
                    waiting.append(part)
                    continue
                if search is None and waiting:
                    search, waiting = start({c: np.concatenate([w[c] for w in waiting]) for c in part}), []
                if search is not None:
                    search.see(part)
        if search is not None:
            yield search.result()

    dealt = searched.unionByName(passing).repartitionById(blocks, F.col("_block")).sortWithinPartitions("_block", "_side", *order)
    return dealt.mapInArrow(run, schema)


def _pieces(queries: int, stored: int) -> Iterator[tuple[slice, slice]]:
    for c in range(0, stored, PIECE):
        for r in range(0, queries, ROWS):
            yield slice(r, min(r + ROWS, queries)), slice(c, min(c + PIECE, stored))


def squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x)


def sides(x: np.ndarray, x2: np.ndarray, stored: bool) -> np.ndarray:
    """One side of the product in :func:`screened`."""
    return np.column_stack([x, np.ones(len(x)), x2] if stored else [-2 * x, x2, np.ones(len(x))])


def screened(x: np.ndarray, y: np.ndarray, x2: np.ndarray, y2: np.ndarray) -> np.ndarray:
    """Squared distances by one matrix product, off by rounding of the order of :func:`slack`."""
    return sides(x, x2, stored=False) @ sides(y, y2, stored=True).T


def slack(x2: np.ndarray, y2: np.ndarray) -> np.ndarray:
    return 1e-13 * (x2 + y2.max(initial=0.0))


def single_margin(width: int) -> float:
    """More than single precision can be off in a squared distance, as a share of the squares of both vectors."""
    return 2.4e-7 * (width + 8)


def floor_sides(x: np.ndarray, x2: np.ndarray, stored: bool) -> np.ndarray:
    """One side of a product in single precision that gives no more than the squared distances of searched and stored vectors."""
    square, one = (1 - single_margin(x.shape[1])) * x2, np.ones(len(x))
    return np.column_stack([x, one, square] if stored else [-2 * x, square, one]).astype(np.float32)


def pair_distances(x: np.ndarray, y: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Distances of the listed pairs; equal vectors are exactly 0 apart."""
    out = np.empty(len(rows))
    for i in range(0, len(rows), PAIRS):
        out[i:i + PAIRS] = np.sqrt(squares(x[rows[i:i + PAIRS]] - y[cols[i:i + PAIRS]]))
    return out


def distances(x: np.ndarray, y: np.ndarray, radii: Sequence[float] = ()) -> np.ndarray:
    """Distances of all pairs.  Small ones, and those that rounding could move across one of the radii, come from the differences."""
    x2, y2 = squares(x), squares(y)
    found = screened(x, y, x2, y2)
    small = 1e-6 * (x2.max(initial=0.0) + y2.max(initial=0.0))
    doubtful = found <= small if found.min(initial=np.inf) <= small else None
    for radius in radii:
        crossing = np.abs(found - radius ** 2) <= slack(x2, y2)[:, None]
        doubtful = crossing if doubtful is None else doubtful | crossing
    found = np.sqrt(np.maximum(found, 0, out=found), out=found)
    if doubtful is not None:
        rows, cols = np.nonzero(doubtful)
        found[rows, cols] = pair_distances(x, y, rows, cols)
    return found


def within(x: np.ndarray, y: np.ndarray, radius: float) -> np.ndarray:
    """Which pairs are no farther apart than the radius; those that rounding could move come from the differences."""
    x2, y2 = squares(x), squares(y)
    found = screened(x, y, x2, y2)
    near = found <= radius ** 2
    found -= radius ** 2
    rows, cols = np.nonzero(np.abs(found, out=found) <= slack(x2, y2)[:, None])
    near[rows, cols] = pair_distances(x, y, rows, cols) <= radius
    return near


class Cores:
    """Which points have ``samples`` keys within the radius, their own counted; those that have are not compared further."""

    def __init__(self, queries: Points, radius: float, samples: int):
        self.queries, self.radius, self.samples = queries, radius, samples
        self.total = np.zeros(len(queries["pid"]), dtype=np.int64)

    def see(self, stored: Points) -> None:
        for c in range(0, len(stored["pid"]), COLUMNS):
            y, weight = stored["vec"][c:c + COLUMNS], stored["weight"][c:c + COLUMNS]
            open_ = np.flatnonzero(self.total < self.samples)
            for i in range(0, len(open_), ROWS):
                rows = open_[i:i + ROWS]
                self.total[rows] += within(self.queries["vec"][rows], y, self.radius) @ weight

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.queries["pid"]), pa.array(self.total >= self.samples)], ["pid", "core"])


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node index of each node's connected component (edges a-b), by
    min-label propagation with pointer jumping."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if np.array_equal(label, before):
            return label


class Links:
    """Links (u, v) that connect what points within the radius of each other connect: at most one per point and stored point.

    Points that are known to be connected are not compared again.
    """

    def __init__(self, queries: Points, radius: float):
        self.queries, self.radius = queries, radius
        self.label = np.arange(len(queries["pid"]))  # the first point of each component
        self.links: list[np.ndarray] = []

    def see(self, stored: Points) -> None:
        n = len(self.label)
        for c in range(0, len(stored["pid"]), COLUMNS):
            y, ids = stored["vec"][c:c + COLUMNS], stored["pid"][c:c + COLUMNS]
            label = np.concatenate([self.label, np.arange(n, n + len(ids))])
            order = np.argsort(self.label, kind="stable")
            for i in range(0, n, ROWS):
                rows = order[i:i + ROWS]
                known = label[rows[0]] if (label[rows] == label[rows[0]]).all() else -1
                cols = n + np.flatnonzero(label[n:] != known)
                if not len(cols):
                    continue
                near = within(self.queries["vec"][rows], y[cols - n], self.radius)
                while (near := near & (label[rows][:, None] != label[cols])).any():
                    a, b = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                    one = np.concatenate([rows[a], rows[near[:, b].argmax(axis=0)]])
                    other = np.concatenate([cols[near[a].argmax(axis=1)], cols[b]])
                    label = local_roots(len(label), label[one], label[other])[label]
            self.label, found = label[:n], np.flatnonzero(label[n:] < n)
            self.links.append(np.stack([ids[found], self.queries["pid"][label[n + found]]]))

    def result(self) -> pa.RecordBatch:
        u, v = np.hstack([*self.links, np.stack([self.queries["pid"], self.queries["pid"][self.label]])])
        return pa.RecordBatch.from_arrays([pa.array(u[u != v]), pa.array(v[u != v])], ["u", "v"])


class FirstCluster:
    """The smallest cluster with a stored point within the radius; stored points pass by in order of their cluster."""

    def __init__(self, queries: Points, radius: float):
        self.queries, self.radius = queries, radius
        self.cluster = np.full(len(queries["pid"]), -1, dtype=np.int32)

    def see(self, stored: Points) -> None:
        for c in range(0, len(stored["pid"]), COLUMNS):
            open_ = np.flatnonzero(self.cluster < 0)
            for i in range(0, len(open_), ROWS):
                rows = open_[i:i + ROWS]
                near = within(self.queries["vec"][rows], stored["vec"][c:c + COLUMNS], self.radius)
                found = near.any(axis=1)
                self.cluster[rows[found]] = stored["cluster"][c:c + COLUMNS][near[found].argmax(axis=1)]

    def result(self) -> pa.RecordBatch:
        found = self.cluster >= 0
        return pa.RecordBatch.from_arrays([pa.array(self.queries["pid"][found]), pa.array(self.cluster[found])], ["pid", "border_cluster"])


class Nearest:
    """The k nearest other points of each point, equally near ones in the order in which they pass by."""

    def __init__(self, queries: Points, k: int, kept: str = "pid"):
        self.queries, self.k, self.kept = queries, k, kept
        self.x2 = squares(queries["vec"])
        self.left = floor_sides(queries["vec"], self.x2, stored=False)
        self.distance = np.full((len(self.x2), k), np.inf)
        self.found = np.zeros((len(self.x2), k), dtype=np.int64)

    def see(self, stored: Points) -> None:
        y2 = squares(stored["vec"])
        right, margin = floor_sides(stored["vec"], y2, stored=True), 2 * single_margin(stored["vec"].shape[1])
        for r, c in _pieces(len(self.x2), len(y2)):
            x, y, worst = self.queries["vec"][r], stored["vec"][c], self.distance[r, -1]
            least = self.left[r] @ right[c].T
            limit = worst ** 2
            if np.isinf(worst).any() and least.shape[1] > self.k + 1:  # the point itself may be among them
                limit = np.minimum(limit, np.partition(least, self.k, axis=1)[:, self.k] + margin * (self.x2[r] + y2[c].max()))
            near = np.flatnonzero(least.min(axis=1) <= limit)  # soon few points find a nearer one
            rows, cols = np.nonzero(least[near] <= limit[near, None])
            rows = near[rows]
            other = self.queries["pid"][r][rows] != stored["pid"][c][cols]
            rows, cols = rows[other], cols[other]
            away = pair_distances(x, y, rows, cols)
            nearer = away < worst[rows]
            self._keep(r.start, rows[nearer], away[nearer], stored[self.kept][c][cols[nearer]])

    def _keep(self, first: int, rows: np.ndarray, away: np.ndarray, values: np.ndarray) -> None:
        if not len(rows):
            return
        touched, begin, place, count = np.unique(rows, return_index=True, return_inverse=True, return_counts=True)
        at = np.arange(len(rows)) - begin[place]
        distance, found = np.full((len(touched), count.max()), np.inf), np.zeros((len(touched), count.max()), dtype=np.int64)
        distance[place, at], found[place, at] = away, values
        distance = np.hstack([self.distance[first + touched], distance])
        found = np.hstack([self.found[first + touched], found])
        order = np.argsort(distance, axis=1, kind="stable")[:, :self.k]
        self.distance[first + touched] = np.take_along_axis(distance, order, axis=1)
        self.found[first + touched] = np.take_along_axis(found, order, axis=1)

    def result(self) -> pa.RecordBatch:
        """(pid, npids, distances) with as many entries as there are other points, at most k."""
        known = np.isfinite(self.distance)
        ends = pa.array(np.concatenate([[0], np.cumsum(known.sum(axis=1))]), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(self.queries["pid"]), pa.ListArray.from_arrays(ends, pa.array(self.found[known])),
                                           pa.ListArray.from_arrays(ends, pa.array(self.distance[known]))], ["pid", "npids", "distances"])


class Reach(Nearest):
    """The distance within which each point has ``samples`` keys, its own counted; ``weight`` is a point's number of keys."""

    def __init__(self, queries: Points, samples: int):
        super().__init__(queries, max(samples - 1, 1), "weight")
        self.samples = samples

    def result(self) -> pa.RecordBatch:
        distance = np.hstack([np.zeros((len(self.x2), 1)), self.distance])
        weight = np.where(np.isfinite(distance), np.hstack([self.queries["weight"][:, None], self.found]), 0)
        enough = weight.cumsum(axis=1) >= self.samples
        known = enough.any(axis=1)
        reach = distance[np.arange(len(distance)), enough.argmax(axis=1)]
        return pa.RecordBatch.from_arrays([pa.array(self.queries["pid"][known]), pa.array(reach[known])], ["pid", "reach"])


class Partner:
    """The cluster with which each cluster merges at the least cost nₐn_b/(nₐ+n_b)‖cₐ−c_b‖²; on ties the smallest id.

    A single-precision product gives a lower limit of every cost, and only pairs that may be the best are looked at again.
    """

    def __init__(self, queries: Points):
        self.queries, self.size, x = queries, queries["size"].astype(float), queries["vec"]
        self.by_id = np.argsort(queries["pid"])
        self.left, self.share = floor_sides(x, squares(x), stored=False), (1 / self.size).astype(np.float32)
        self.cost, self.partner = np.full(len(x), np.inf), np.zeros(len(x), dtype=np.int64)

    def see(self, stored: Points) -> None:
        y, ids, own_ids = stored["vec"], stored["pid"], self.queries["pid"][self.by_id]
        right, share = floor_sides(y, squares(y), stored=True), (1 / stored["size"]).astype(np.float32)
        place = np.minimum(np.searchsorted(own_ids, ids), len(own_ids) - 1)
        itself = np.where(own_ids[place] == ids, self.by_id[place], -1)
        for r, c in _pieces(len(self.left), len(y)):
            least = self.left[r] @ right[c].T
            least /= self.share[r][:, None] + share[c]
            here = np.flatnonzero((itself[c] >= r.start) & (itself[c] < r.stop))
            least[itself[c][here] - r.start, here] = np.inf
            first = least.argmin(axis=1)
            lowest = least[np.arange(len(first)), first]
            rows = np.flatnonzero((lowest <= self._limit(self.cost[r])) & np.isfinite(lowest))  # soon few find a better one
            if len(rows):
                limit = np.minimum(self.cost[r][rows], self._costs(stored, r.start + rows, c.start + first[rows]))
                at, cols = np.nonzero(least[rows] <= self._limit(limit)[:, None])
                self._keep(stored, r.start + rows[at], c.start + cols)

    @staticmethod
    def _limit(cost: np.ndarray) -> np.ndarray:
        return (cost * (1 + 1e-6)).astype(np.float32)  # more than the division can be off

    def _costs(self, stored: Points, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        n, m = self.size[rows], stored["size"][cols].astype(float)
        return pair_distances(self.queries["vec"], stored["vec"], rows, cols) ** 2 * (n * m / (n + m))

    def _keep(self, stored: Points, rows: np.ndarray, cols: np.ndarray) -> None:
        cost, partner = self._costs(stored, rows, cols), stored["pid"][cols]
        order = np.lexsort((partner, cost, rows))
        rows, first = np.unique(rows[order], return_index=True)
        cost, partner = cost[order][first], partner[order][first]
        better = (cost < self.cost[rows]) | ((cost == self.cost[rows]) & (partner < self.partner[rows]))
        self.cost[rows[better]], self.partner[rows[better]] = cost[better], partner[better]

    def result(self) -> pa.RecordBatch:
        known = np.isfinite(self.cost)
        return pa.RecordBatch.from_arrays([pa.array(self.queries["pid"][known]), pa.array(self.partner[known]), pa.array(self.cost[known])],
                                          ["cid", "partner", "cost"])


def agglomerate(ids: np.ndarray, sizes: np.ndarray, centroids: np.ndarray,
                outer: np.ndarray | None = None) -> tuple[list[tuple[int, int, float]], np.ndarray, np.ndarray, np.ndarray]:
    """Ward agglomeration by the nearest-neighbour chain: merges (a, b, cost), and the ids, sizes and centroids that are left.

    ``outer`` has for each cluster a cost below that of merging it with any cluster that is not given here.  Only
    merges that cost no more are made, and Ward linkage is reducible, so they are merges of the hierarchy of all
    clusters.  A merged cluster has the smaller id of its parts; cost ties go to the smaller partner id.
    """
    order = np.argsort(ids)
    ids, n, x = ids[order].astype(np.int64), sizes[order].astype(float), centroids[order].astype(float)
    outer = np.full(len(ids), np.inf) if outer is None else outer[order].astype(float)
    x2, gone, stuck = squares(x), np.zeros(len(ids)), np.zeros(len(ids), dtype=bool)  # gone: infinite for merged ones
    merges: list[tuple[int, int, float]] = []
    chain: list[int] = []
    first, left = 0, len(ids)
    while left > 1:
        if left < len(ids) // 2:  # go on with those that are left
            kept = np.flatnonzero(gone == 0)
            chain = np.searchsorted(kept, chain).tolist()
            ids, n, x, x2, outer, gone, stuck, first = ids[kept], n[kept], x[kept], x2[kept], outer[kept], gone[kept], stuck[kept], 0
        if not chain:
            while first < len(ids) and (gone[first] or stuck[first]):
                first += 1
            if first == len(ids):
                break
            chain.append(first)
        top = chain[-1]
        cost = (x2 + x2[top] - 2 * (x @ x[top])) * (n * n[top] / (n + n[top])) + gone
        cost[top] = np.inf
        near = np.flatnonzero(cost <= cost.min() + 4e-13 * (x2[top] + x2.max()) * n[top])
        exact = squares(x[near] - x[top]) * (n[near] * n[top] / (n[near] + n[top]))
        best = exact.min()
        nearest = near[exact == best].tolist()
        partner = chain[-2] if len(chain) > 1 and chain[-2] in nearest else nearest[0]  # on ties the chain closes, which keeps it finite
        if best > outer[top] or stuck[partner]:
            stuck[chain] = True  # the nearest cluster of each may be elsewhere, or waits for one that is
            chain = []
        elif len(chain) > 1 and partner == chain[-2]:
            del chain[-2:]
            a, b = min(top, partner), max(top, partner)
            merges.append((int(ids[a]), int(ids[b]), float(best)))
            total = n[a] + n[b]
            x[a] = (x[a] * n[a] + x[b] * n[b]) / total
            outer[a] = ((n[a] + 1) * outer[a] + (n[b] + 1) * outer[b] - best) / (total + 1)  # the merged cost with a cluster of one point
            n[a], x2[a], gone[b] = total, x[a] @ x[a], np.inf
            first, left = min(first, a), left - 1
        else:
            chain.append(partner)
    kept = gone == 0
    return merges, ids[kept], n[kept], x[kept]


class CellMerges:
    """Ward merges within cells of clusters, as far as no cluster of another cell may be nearer.

    The others pass by first, and only the least cost of merging with one of them is kept for each cluster.
    """

    def __init__(self, queries: Points, cell_size: int):
        order = np.lexsort((queries["pid"], queries["cell"]))
        self.queries = {c: v[order] for c, v in queries.items()}
        cells = self.queries["cell"]
        at = np.arange(len(cells)) - np.searchsorted(cells, cells)
        self.cell = np.cumsum(np.diff(cells, prepend=cells[:1]).astype(bool) | (at % cell_size == 0)) - 1  # large cells are cut
        self.by_id = np.argsort(self.queries["pid"])
        x = self.queries["vec"]
        self.left = floor_sides(x, squares(x), stored=False)
        self.share = (1 / self.queries["size"]).astype(np.float32)
        self.outer = np.full(len(x), np.inf, dtype=np.float32)

    def see(self, stored: Points) -> None:
        y, ids = stored["vec"], self.queries["pid"][self.by_id]
        right = floor_sides(y, squares(y), stored=True)
        share = (1 / stored["size"]).astype(np.float32)
        place = np.minimum(np.searchsorted(ids, stored["pid"]), len(ids) - 1)
        cell = np.where(ids[place] == stored["pid"], self.cell[self.by_id[place]], -1)
        for r, c in _pieces(len(self.left), len(y)):
            cost = self.left[r] @ right[c].T
            alike = share[c][0] == share[c][-1]  # they pass by in order of size
            if not alike:
                cost /= self.share[r][:, None] + share[c]
            here = np.flatnonzero(cell[c] >= self.cell[r.start])
            rows, cols = np.nonzero(self.cell[r][:, None] == cell[c][here])
            cost[rows, here[cols]] = np.inf
            least = cost.min(axis=1)
            np.minimum(self.outer[r], least / (self.share[r] + share[c][0]) if alike else least, out=self.outer[r])

    def result(self) -> pa.RecordBatch:
        """(cid, size, centroid) of the clusters that are left, and (cid, partner, cost) of the merges."""
        cuts = np.flatnonzero(np.diff(self.cell, prepend=-1, append=-1)).tolist()
        outer = self.outer * (1 - 1e-6)
        found = [agglomerate(*(self.queries[c][i:j] for c in ("pid", "size", "vec")), outer[i:j]) for i, j in zip(cuts, cuts[1:])]
        merges = [m for merged, *_ in found for m in merged]
        ids, sizes, centroids = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3))
        none, width = [None] * len(merges), centroids.shape[1]
        ends = np.concatenate([np.arange(len(ids) + 1), np.full(len(merges), len(ids))]) * width
        return pa.RecordBatch.from_arrays([
            pa.array([*ids.tolist(), *(m[0] for m in merges)], pa.int64()), pa.array([*sizes.astype(int).tolist(), *none], pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(centroids.ravel())),
            pa.array([None] * len(ids) + [m[1] for m in merges], pa.int64()), pa.array([None] * len(ids) + [m[2] for m in merges], pa.float64())],
            ["cid", "size", "centroid", "partner", "cost"])


class Silhouette:
    """Silhouettes of points; the stored points pass by cluster by cluster, so only the sums of one cluster are held."""

    def __init__(self, queries: Points):
        self.queries, self.clusters, self.current, self.count = queries, 0, None, 0
        n, self.x2 = len(queries["vec"]), squares(queries["vec"])
        self.left = sides(queries["vec"], self.x2, stored=False)
        self.sums, self.inner, self.outer, self.single = np.zeros(n), np.zeros(n), np.full(n, np.inf), np.zeros(n, dtype=bool)

    def see(self, stored: Points) -> None:
        labels = stored["cluster"]
        cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
        sums = np.zeros((len(self.sums), len(cuts) - 1))
        share = np.zeros((len(labels), len(cuts) - 1))
        for i, (first, end) in enumerate(zip(cuts, cuts[1:])):
            share[first:end, i] = stored["weight"][first:end]
        y2 = squares(stored["vec"])
        right, small = sides(stored["vec"], y2, stored=True), 1e-6 * (self.x2.max(initial=0.0) + y2.max(initial=0.0))
        for r, c in _pieces(len(self.sums), len(labels)):
            apart = self.left[r] @ right[c].T
            if apart.min() <= small:  # where rounding shows, the differences are taken
                rows, cols = np.nonzero(apart <= small)
                apart[rows, cols] = pair_distances(self.queries["vec"][r], stored["vec"][c], rows, cols) ** 2
            sums[r] += np.sqrt(apart, out=apart) @ share[c]
        for i, first in enumerate(cuts[:-1]):
            if labels[first] != self.current:
                self._close()
                self.current = labels[first]
            self.sums += sums[:, i]
            self.count += int(share[:, i].sum())

    def _close(self) -> None:
        if self.current is None:
            return
        own = self.queries["cluster"] == self.current
        self.inner[own] = self.sums[own] / max(self.count - 1, 1)
        self.single |= own & (self.count < 2)
        self.outer[~own] = np.minimum(self.outer[~own], self.sums[~own] / self.count)
        self.clusters += 1
        self.sums, self.count = np.zeros(len(own)), 0

    def result(self) -> pa.RecordBatch:
        """(total, weight, clusters) of the block."""
        self._close()
        self.current = None
        weight, larger = self.queries["weight"], np.maximum(self.inner, self.outer)
        scored = ~self.single & (larger > 0) & np.isfinite(larger)
        value = (self.outer[scored] - self.inner[scored]) / larger[scored]
        return pa.RecordBatch.from_arrays([pa.array([float(value @ weight[scored])]), pa.array([int(weight.sum())]), pa.array([self.clusters], pa.int64())],
                                          ["total", "weight", "clusters"])
