"""All pairs of similar vectors, found by traversing two cover trees at once.

A cover tree groups points into balls whose radii halve from level to level, and a
ball's centre is one of its points. Two balls whose centres are further apart than the
distance sought plus both covering radii hold no pair; two balls that lie within that
distance as a whole are linked without looking at their points. Only what is left is
compared further down, at last point by point, so the pairs are exact.

On the cluster, the top of the tree is laid over a bounded sample of pivots. It deals
the vectors out into regions of similar size, a dense spot being split over several.
Every region gets its own tree in one task, and each pair of regions that its balls
don't rule out is one more task. Pairs are never listed: tasks return the number of
links per vector and one link per pair of groups that they connect.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.checkpoints import checkpointed
from timeledger.llm.components import connected_components
from timeledger.llm.vectors import components, is_finite_vector

#: Centres compared in one matrix product.
BLOCK = 512
#: Balls with fewer points, or smaller than this, are not covered by smaller balls.
LEAF_POINTS, LEAF_RADIUS = 12, 1e-6
#: Rounding of distances that are worked out from cosines.
SLACK = 1e-7


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class CoverTree:
    """Unit vectors in tree order. Row ``i`` of ``nodes`` is a ball: the first and the last but
    one of its points, the centre being the first, and the same for its child balls."""

    points: np.ndarray
    nodes: np.ndarray
    radius: np.ndarray

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """The child balls of ``nodes``; a ball without any stands for itself."""
        return np.concatenate([np.arange(a, b) if b > a else [n] for n, a, b in zip(nodes, *self.nodes[nodes, 2:].T)]).astype(int)


def _balls(points: np.ndarray, members: np.ndarray, radius: float) -> list[np.ndarray]:
    """Split ``members`` into balls around points that are further apart than ``radius``; the first member stays a centre."""
    least, free, found = 1 - radius * radius / 2, np.ones(len(members), bool), []
    for start in range(0, len(members), BLOCK):
        ahead = start + np.flatnonzero(free[start : start + BLOCK])
        for centre, near in zip(ahead, points[members[ahead]] @ points[members].T >= least):
            if free[centre]:
                free[centre] = False
                mine = np.flatnonzero(near & free)
                free[mine] = False
                found.append(members[np.concatenate([[centre], mine])])
    return found


def build(vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """The tree over non-zero vectors, and the vectors' order in it."""
    points, order = unit(vectors), np.arange(len(vectors))
    middle = int(np.argmax(points @ points.mean(axis=0)))
    order[[0, middle]] = order[[middle, 0]]
    nodes, radii, depth = [[0, len(order), 0, 0]], [], [0]
    for n, (start, end, _, _) in enumerate(nodes):  # grows while it is read: balls level by level
        members = order[start:end]
        cosines = points[members] @ points[members[0]]
        radii.append(0.0 if len(members) == 1 else float(np.sqrt(max(0.0, 2 - 2 * cosines.min()))))
        depth_here, parts = depth[n], [members]
        if len(members) == 1:
            continue
        if len(members) <= LEAF_POINTS or radii[n] <= LEAF_RADIUS:
            parts = [members[i : i + 1] for i in range(len(members))]
        while len(parts) == 1:
            depth_here += 1
            parts = _balls(points, members, 2 / 2**depth_here)
        order[start:end] = np.concatenate(parts)
        nodes[n][2:] = len(nodes), len(nodes) + len(parts)
        for part in parts:
            nodes.append([start, start + len(part), 0, 0])
            depth.append(depth_here)
            start += len(part)
    return CoverTree(points[order], np.array(nodes), np.array(radii)), order


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each ``a`` and ``b``; a group's root is its smallest member."""
    while len(a):
        while (parent != (up := parent[parent])).any():
            parent[:] = up
        a, b = parent[a], parent[b]
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        parent[b] = a


def links(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the points of two trees, or within one if ``a`` is ``b``.

    Returns the number of links per point and the groups they form, as the smallest
    point of each one's group; the points of ``b`` follow those of ``a``.
    """
    within, size = a is b, len(a.points)
    total = size if within else size + len(b.points)
    shift, reach = (0 if within else size), float(np.sqrt(2 - 2 * cosine))
    change, parent, connected = np.zeros(total + 1, np.int64), np.arange(total), np.zeros(total, np.int64)

    def linked(tree_i, i, tree_j, j, shift_i, shift_j):
        """All points of balls ``i`` are links of all points of balls ``j``."""
        for tree, n, moved, other in ((tree_i, i, shift_i, tree_j.nodes[j]), (tree_j, j, shift_j, tree_i.nodes[i])):
            start, end = tree.nodes[n, 0] + moved, tree.nodes[n, 1] + moved
            np.add.at(change, start, other[:, 1] - other[:, 0])
            np.add.at(change, end, other[:, 0] - other[:, 1])
            np.maximum.at(connected, start, end - start)
        unite(parent, tree_i.nodes[i, 0] + shift_i, tree_j.nodes[j, 0] + shift_j)

    waiting = [(np.array([0]), np.array([0]), within)]
    while waiting:
        mine, theirs, same = waiting.pop()
        if same:
            for n in mine[a.nodes[mine, 3] > 0]:
                if a.radius[n] * 2 <= reach - SLACK:
                    start, end = a.nodes[n, :2]
                    change[[start, end]] += (end - start - 1) * np.array([1, -1])
                    connected[start] = max(connected[start], end - start)
                else:
                    inside = a.children(np.array([n]))
                    waiting.append((inside, inside, True))
        # Balls of one point are settled by their cosine alone; most are of this kind.
        for i_all in (mine[a.nodes[mine, 3] == 0], mine[a.nodes[mine, 3] > 0]):
            for j_all in (theirs[b.nodes[theirs, 3] == 0], theirs[b.nodes[theirs, 3] > 0]):
                if not len(i_all) or not len(j_all):
                    continue
                points_only = not a.nodes[i_all[0], 3] and not b.nodes[j_all[0], 3]
                ends = b.points[b.nodes[j_all, 0]].T
                for start in range(0, len(i_all), BLOCK):
                    i_some = i_all[start : start + BLOCK]
                    cosines = a.points[a.nodes[i_some, 0]] @ ends
                    if points_only:
                        i, j = np.nonzero(cosines >= cosine)
                    else:
                        far = np.minimum(reach + SLACK + a.radius[i_some][:, None] + b.radius[j_all], 2)
                        i, j = np.nonzero(cosines >= 1 - far * far / 2 - SLACK * SLACK)
                    gap = np.sqrt(np.maximum(0, 2 - 2 * cosines[i, j]))
                    i, j = i_some[i], j_all[j]
                    if same:
                        once = i < j
                        i, j, gap = i[once], j[once], gap[once]
                    if points_only:
                        linked(a, i, b, j, 0, shift)
                        continue
                    whole = gap + a.radius[i] + b.radius[j] <= reach - SLACK
                    linked(a, i[whole], b, j[whole], 0, shift)
                    i, j = i[~whole], j[~whole]
                    order = np.argsort(i, kind="stable")
                    cuts = np.flatnonzero(np.diff(i[order])) + 1
                    waiting += [(a.children(i[g[:1]]), b.children(j[g]), False) for g in np.split(order, cuts) if len(g)]
    for start in np.flatnonzero(connected > 1):
        unite(parent, np.full(connected[start] - 1, start), np.arange(start + 1, start + connected[start]))
    while (parent != (up := parent[parent])).any():
        parent = up
    return np.cumsum(change[:-1]), parent


REGION = "region long, centre array<double>, reach double, rows binary, vectors binary, nodes binary, radius binary, roots binary, links binary"


def _region(cosine: float, width: int):
    """One region's vectors as one row: its tree, and the links and groups inside the region."""

    def run(table: pa.Table) -> pa.Table:
        vectors = table.column("vector").combine_chunks()
        tree, order = build(components(vectors, width))
        counts, parent = links(tree, tree, cosine)
        rows = table.column("row").to_numpy()[order]
        stored = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)[order]
        arrays = [[np.ascontiguousarray(x).tobytes()] for x in (rows, stored, tree.nodes, tree.radius, rows[parent], counts)]
        return pa.table([[table.column("region")[0].as_py()], [tree.points[0].tolist()], [tree.radius[0]], *arrays], names=[f.split()[0] for f in REGION.split(", ")])

    return run


def _members(batches):
    """Each vector of a region with its links inside the region and the root of its group there."""
    for batch in batches:
        for i in range(batch.num_rows):
            rows, found, root = (np.frombuffer(batch.column(c)[i].as_py(), np.int64) for c in range(3))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(found), pa.array(root)], ["row", "links", "root"])


def _between(cosine: float, width: int, dtype: str):
    """Links between two regions: their number per vector, and which groups they join."""

    def run(table: pa.Table) -> pa.Table:
        stored = table.sort_by("region").to_pylist()
        array = lambda r, name, kind=np.int64: np.frombuffer(r[name], kind)
        trees = [CoverTree(unit(array(r, "vectors", dtype).reshape(-1, width).astype(np.float64)), array(r, "nodes").reshape(-1, 4), array(r, "radius", np.float64)) for r in stored]
        rows, roots = (np.concatenate([array(r, name) for r in stored]) for name in ("rows", "roots"))
        counts, parent = links(*trees, cosine)
        touched = counts > 0
        joined = np.unique(np.column_stack([roots, roots[parent]])[roots != roots[parent]], axis=0)
        counted = pa.table([rows[touched], counts[touched]], names=["row", "links"])
        return pa.concat_tables([counted, pa.table([joined[:, 0], joined[:, 1]], names=["a", "b"])], promote_options="default")

    return run


def _placed(vectors: DataFrame, width: int, pivots: int) -> DataFrame:
    """Add each vector's place: its nearest pivot in tree order, and how far it is from that.

    Copies would share a place, so a tiny part of it depends on the row alone, and no
    range of places holds more than its share of them.
    """
    sample = vectors.orderBy(F.xxhash64("row"), "row").limit(pivots).collect()
    tree, _ = build(np.array([r.vector for r in sample], np.float64))

    def place(batches):
        for batch in batches:
            near = unit(components(batch.column(1), width)) @ tree.points.T
            pivot = near.argmax(axis=1)
            gap = np.sqrt(np.maximum(0, 2 - 2 * near[np.arange(len(near)), pivot]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot + 0.49 * gap)], ["row", "vector", "place"])

    placed = vectors.mapInArrow(place, vectors.withColumn("place", F.lit(0.0)).schema)
    return placed.withColumn("place", F.col("place") + F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / F.lit(1 << 30))


def _cut(placed: DataFrame, regions: int) -> DataFrame:
    """Add ``region``: ranges of places with about equally many vectors."""
    cuts = placed.approxQuantile("place", [i / regions for i in range(1, regions)], 0.1 / regions) if regions > 1 else []

    def run(batches):
        for batch in batches:
            region = np.searchsorted(cuts, batch.column(2).to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(region)], ["row", "vector", "region"])

    return placed.mapInArrow(run, placed.select("row", "vector", F.lit(0).cast("long").alias("region")).schema)


def _near_regions(regions: DataFrame, cosine: float) -> DataFrame:
    """For each region those whose balls are near enough to hold a link."""
    balls = regions.select("region", "centre", "reach").orderBy("region").collect()  # one row per region, whose number is bounded
    centres, reach = np.array([b.centre for b in balls]), np.array([b.reach for b in balls])
    gap = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    near = gap <= np.sqrt(2 - 2 * cosine) + reach[:, None] + reach + SLACK
    np.fill_diagonal(near, False)
    names = np.array([b.region for b in balls])
    return regions.sparkSession.createDataFrame(pd.DataFrame({"region": names, "other": [names[n].tolist() for n in near]}), "region long, other array<long>")


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", region_vectors: int = 8192, max_regions: int = 4096, pivots: int = 1024) -> DataFrame:
    """Link all vectors with a cosine of at least ``cosine`` and group what links connect.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows it is linked
    with), ``component_id`` (the smallest id that links reach, its own included) and
    ``kept`` (whether that is its own).

    Null and zero vectors, and those with null or non-finite components, link with
    nothing; so do vectors with another number of components than the first usable
    one by id. Repeated rows are linked like any other. A null id never names a group
    that has another id. Other columns are ignored; an empty table gives no rows.

    ``pivots`` bounds the sample that shapes the regions; it affects speed alone. A
    region has about ``region_vectors`` vectors, more only beyond ``max_regions`` regions.
    """
    kind = vectors.schema[vector_col].dataType.elementType.simpleString()
    kind, dtype = ("float", "float32") if kind == "float" else ("double", "float64")
    known = checkpointed(vectors.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.when(is_finite_vector(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0), F.col(vector_col).cast(f"array<{kind}>")).alias("vector")))
    usable = known.where("vector is not null").select("row", "vector", "id")
    first = usable.orderBy("id", "row").limit(1).collect()
    if not first:
        return known.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    width = len(first[0].vector)
    usable = usable.where(F.size("vector") == width).drop("id")
    size = usable.count()
    count = min(max_regions, max(-(-size // region_vectors), min(10, 1 + size // 500)))

    regions = checkpointed(_cut(checkpointed(_placed(usable, width, pivots)), count).groupBy("region").applyInArrow(_region(cosine, width), REGION))
    meetings = regions.join(F.broadcast(_near_regions(regions, cosine)), "region").withColumn("other", F.explode("other"))
    pairs = meetings.groupBy(F.least("region", "other").alias("a"), F.greatest("region", "other").alias("b"))
    found = checkpointed(pairs.applyInArrow(_between(cosine, width, dtype), "row long, links long, a long, b long"))

    members = regions.select("rows", "links", "roots").mapInArrow(_members, "row long, links long, root long")
    counted = members.select("row", "links").union(found.where("row is not null").select("row", "links")).groupBy("row").agg(F.sum("links").alias("links"))
    named = checkpointed(known.select("id", "row").join(members.select("row", "root"), "row", "left").join(counted, "row", "left"))
    # A group inside a region has at most the region's rows, and a component few groups a region.
    groups = named.where("root is not null").groupBy("root").agg(F.min("id").alias("low"))
    labels = connected_components(found.where("a is not null").select("a", "b")).withColumnRenamed("node", "root")
    groups = checkpointed(groups.join(labels, "root", "left").withColumn("component", F.coalesce("component", "root")))
    lowest = groups.groupBy("component").agg(F.min("low").alias("component_id"))
    result = named.join(groups.join(lowest, "component").select("root", "component_id"), "root", "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
