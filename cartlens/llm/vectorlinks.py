"""Near-duplicate embeddings, found with a forest of random-projection trees.

Every tree splits the vectors of a label along random directions, again and again. Vectors near
a split go to both sides, so that close pairs part in few trees. Leaves are compared exactly, all trees are
united, and links and groups are counted over whole classes of equal vectors. A crowd, which is a dense node or leaf
with too many links to list, is not split: its vectors are dealt into blocks, and every two blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components, stored

SIMILARITY = 0.93
TREES = 10
LEAF = 400
# Vectors on either side of a median, as a share of the node, that go to both sides.
SPILL = 0.05
# Mean cosine of all pairs from which a node counts as one group.
DENSE = 0.3
# Nodes with more vectors are split by Spark, or compared in blocks, as one task takes no more.
NODE = 20_000
# Leaves with more vectors are crowds: their links are counted in blocks, not listed.
CROWD = 500
_DEPTH = 48
_NODE = ["tree", "label", "node"]


def _direction(size: int, *seed: int) -> np.ndarray:
    return np.random.default_rng([value & 0xFFFFFFFFFFFFFFFF for value in seed]).standard_normal(size)


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of length 1 in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    # Scaled by the largest component first, so that no square overflows or vanishes.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def leaves(vectors: np.ndarray, rng: np.random.Generator, leaf: int, spill: float) -> list[np.ndarray]:
    """Row numbers of the leaves of one tree over ``vectors``.

    A split falls where fewest vectors are, between the second and the eighth tenth, so that it rarely cuts through
    a group. A node that mostly is one group, by the mean cosine of its pairs, is a leaf whatever its size.
    """
    done, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf or (vectors[rows].mean(axis=0) ** 2).sum() >= DENSE:
            done.append(rows)
            continue
        along = vectors[rows] @ rng.standard_normal(vectors.shape[1])
        order = np.argsort(along, kind="stable")
        near, low, high = max(1, len(rows) // 50), len(rows) // 5, len(rows) * 4 // 5
        along = along[order]
        cut = low + int((along[low + near:high + near] - along[low - near:high - near]).argmax())
        both = int(len(rows) * spill)
        todo += [rows[order[:cut + both]], rows[order[cut - both:]]]
    return done


def _inside(crowds: pa.Array, before: int | None = None) -> np.ndarray:
    """Which crowds each vector is in, one column per crowd; with ``before`` only those of a lower number."""
    of, crowd = pc.list_parent_indices(crowds).to_numpy(), crowds.flatten().to_numpy()
    if before is not None:
        of, crowd = of[crowd < before], crowd[crowd < before]
    known, column = np.unique(crowd, return_inverse=True)
    inside = np.zeros((len(crowds), len(known)), np.float32)
    inside[of, column] = 1
    return inside


def _near(vectors: np.ndarray, inside: np.ndarray, some: np.ndarray, rows: np.ndarray, similarity: float) -> np.ndarray:
    """Which of ``some`` and ``rows`` link and share no crowd of ``inside``, where they were counted already."""
    near = vectors[some] @ vectors[rows].T >= similarity
    return near & (inside[some] @ inside[rows].T == 0) if inside.shape[1] else near


def _leaves_of(key: tuple, node: pa.Table, leaf: int, spill: float) -> tuple[pa.Table, np.ndarray, list[np.ndarray]]:
    """The rows of a node in order of ``point``, their unit vectors, and its leaves, which are the same in every call."""
    node = node.sort_by("point")
    vectors = _unit(node["embedding"].combine_chunks())
    rng = np.random.default_rng([int(part.as_py()) & 0xFFFFFFFFFFFFFFFF for part in key])
    return node, vectors, leaves(vectors, rng, leaf, spill)


def _crowded(key: tuple, node: pa.Table, leaf: int, spill: float, crowd: int) -> pa.Table:
    """The vectors of all leaves of a node that hold more than ``crowd``, with the number of their leaf."""
    node, _, found = _leaves_of(key, node, leaf, spill)
    large = [(number, rows) for number, rows in enumerate(found) if len(rows) > crowd]
    numbers = np.concatenate([np.zeros(0, np.int64), *(np.full(len(rows), number) for number, rows in large)])
    chosen = node.take(np.concatenate([np.zeros(0, np.int64), *(rows for _, rows in large)]))
    return chosen.select([*_NODE, "point", "copies", "embedding"]).append_column("leaf", pa.array(numbers, pa.int64()))


def dense_leaves(nodes: DataFrame, leaf: int, spill: float, crowd: int) -> DataFrame:
    """The vectors ``(crowd, point, copies, embedding)`` of all leaves of more than ``crowd``; smaller nodes are not read."""
    large = nodes.groupBy(_NODE).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > crowd)
    kind = nodes.schema["embedding"].dataType.simpleString()
    found = nodes.join(large, _NODE, "left_semi").groupBy(_NODE).applyInArrow(
        lambda key, table: _crowded(key, table, leaf, spill, crowd),
        f"tree int, label long, node long, point long, copies long, embedding {kind}, leaf long")
    return found.select(F.xxhash64(*_NODE, "leaf").alias("crowd"), "point", "copies", "embedding")


def _compare(key: tuple, node: pa.Table, similarity: float, leaf: int, spill: float) -> pa.Table:
    """Neighbours of every vector of a node within the leaves of its tree, and the smallest vector it reaches there.

    Pairs of one crowd are left out, as they are counted there.
    """
    node, vectors, found = _leaves_of(key, node, leaf, spill)
    points, copies = node["point"].to_numpy(), node["copies"].to_numpy()
    inside = _inside(node["crowds"].combine_chunks())
    pairs = [np.zeros(0, np.int64)]
    for rows in found:
        if inside[rows].all(axis=0).any():
            continue
        for at in range(0, len(rows), leaf):
            a, b = np.nonzero(_near(vectors, inside, rows[at:at + leaf], rows, similarity))
            pairs.append(rows[at + a] * len(points) + rows[b])
    one, other = np.divmod(np.unique(np.concatenate(pairs)), max(len(points), 1))
    one, other = one[one != other], other[one != other]
    linked, first = np.unique(one, return_index=True)
    root, old = np.arange(len(points)), None
    while len(linked) and not np.array_equal(root, old):
        old = root.copy()
        root[linked] = np.minimum(root[linked], np.minimum.reduceat(root[other], first))
    others = pa.ListArray.from_arrays(
        pa.array(np.append(first, len(one)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(points[other], pa.int64()), pa.array(copies[other], pa.int64())], ["point", "copies"]))
    return pa.table({"point": pa.array(points[linked], pa.int64()), "others": others,
                     "root": pa.array(points[root[linked]], pa.int64())})


def _compare_blocks(key: tuple, table: pa.Table, similarity: float, leaf: int) -> pa.Table:
    """Number of links of every vector of one block of a crowd to another block, and a vector that it reaches there.

    Links are counted, not listed, as a crowd has almost as many as pairs. A pair in several crowds counts in the first.
    """
    crowd, low, high = (part.as_py() for part in key)
    points, copies, block = (table[name].to_numpy() for name in ("point", "copies", "block"))
    vectors, inside = _unit(table["embedding"].combine_chunks()), _inside(table["crowds"].combine_chunks(), crowd)
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    near = np.zeros((len(left), len(right)), bool)
    links = np.zeros(len(points))
    for at in range(0, len(left), leaf):
        some = left[at:at + leaf]
        part = _near(vectors, inside, some, right, similarity)
        if low == high:
            part[np.arange(len(some)), at + np.arange(len(some))] = False
        else:
            links[right] += copies[some].astype(float) @ part
        links[some] += part @ copies[right].astype(float)
        near[at:at + leaf] = part
    if low == high:
        # Each vector is on both sides, and is joined to itself.
        np.fill_diagonal(near, True)
    roots, reached = np.full(len(left), -1), np.full(len(right), -1)
    for start in range(len(left)):
        fresh = np.array([start] if roots[start] < 0 else [], int)
        while len(fresh):
            roots[fresh] = start
            across = np.flatnonzero(near[fresh].any(axis=0) & (reached < 0))
            reached[across] = start
            fresh = np.flatnonzero(near[:, across].any(axis=1) & (roots < 0))
    root = np.zeros(len(points), np.int64)
    root[right], root[left] = points[left[reached]], points[left[roots]]
    linked = links > 0
    return pa.table({"point": pa.array(points[linked], pa.int64()), "links": pa.array(links[linked].astype(np.int64)),
                     "root": pa.array(root[linked], pa.int64())})


def compare_crowds(crowds: DataFrame, similarity: float, leaf: int, block: int) -> DataFrame:
    """Rows ``(point, links, root)`` of all pairs inside each crowd, in tasks of two blocks of about ``block`` vectors."""
    sizes = crowds.groupBy("crowd").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own, other = F.col("block"), F.col("other")
    dealt = crowds.join(sizes, "crowd").withColumn("block", F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"low": F.least(own, other), "high": F.greatest(own, other)}).drop("other", "blocks")
    return dealt.groupBy("crowd", "low", "high").applyInArrow(
        lambda key, table: _compare_blocks(key, table, similarity, leaf), "point long, links long, root long")


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the unit vectors of each node, and their number."""
    sums: dict[tuple, list] = {}
    for batch in batches:
        if batch.num_rows:
            vectors = _unit(batch.column("embedding"))
            nodes, of = np.unique(np.stack([batch.column(name).to_numpy() for name in _NODE]), axis=1, return_inverse=True)
            for number, node in enumerate(nodes.T.tolist()):
                rows = vectors[of == number]
                total = sums.setdefault(tuple(node), [0.0, 0])
                total[0], total[1] = total[0] + rows.sum(axis=0), total[1] + len(rows)
    yield pa.RecordBatch.from_pylist([dict(zip(_NODE, node), total=total.tolist(), size=size) for node, (total, size) in sums.items()],
                                     pa.schema([("tree", pa.int32()), ("label", pa.int64()), ("node", pa.int64()),
                                                ("total", pa.list_(pa.float64())), ("size", pa.int64())]))


def _density(key: tuple, sums: pa.Table) -> pa.Table:
    """The mean cosine of all pairs of a node."""
    mean = np.sum(sums["total"].to_pylist(), axis=0) / sum(sums["size"].to_pylist())
    return pa.table({name: pa.array([part.as_py()], part.type) for name, part in zip(_NODE, key)} | {"density": [float(mean @ mean)]})


def _projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's place along the random direction of its node."""
    for batch in batches:
        vectors = _unit(batch.column("embedding")) if batch.num_rows else np.zeros((0, 1))
        seeds = list(zip(batch.column("tree").to_pylist(), batch.column("node").to_pylist()))
        directions = {seed: _direction(vectors.shape[1], *seed) for seed in set(seeds)}
        along = np.array([vector @ directions[seed] for vector, seed in zip(vectors, seeds)], float)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(along)], [*batch.schema.names, "along"])


def split_nodes(nodes: DataFrame, folder: str, limit: int, spill: float) -> tuple[DataFrame, DataFrame | None]:
    """Split nodes of more than ``limit`` vectors until none is left; one round splits all of them once.

    The medians come from a distributed quantile sketch. A node that mostly is one group, by the mean cosine of its
    pairs, is not split: it is taken out as a crowd. Returns the other nodes, and the vectors of each crowd, if any.
    """
    parts, crowds = [], []
    for depth in range(_DEPTH):
        sizes = nodes.groupBy(_NODE).agg(F.count(F.lit(1)).alias("size"))
        large = sizes.where(F.col("size") > limit).drop("size")
        if large.isEmpty():
            break
        parts.append(nodes.join(large, _NODE, "left_anti"))
        kept = nodes.join(large, _NODE)
        density = stored(kept.mapInArrow(_sums, "tree int, label long, node long, total array<double>, size long").groupBy(_NODE)
                         .applyInArrow(_density, "tree int, label long, node long, density double"), f"{folder}/density-{depth}")
        dense = density.where(F.col("density") >= DENSE).drop("density")
        if not dense.isEmpty():
            # Before the first split all trees hold the same nodes.
            crowds.append(kept.join(dense if depth else dense.where("tree = 0"), _NODE)
                          .select(F.xxhash64(*_NODE).alias("crowd"), "point", "copies", "embedding"))
            kept = kept.join(dense, _NODE, "left_anti")
        along = kept.mapInArrow(_projected, ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in kept.schema) + ", along double")
        along = stored(along, f"{folder}/along-{depth}")
        edges = along.groupBy(_NODE).agg(
            F.percentile_approx("along", F.array(F.lit(0.5 - spill), F.lit(0.5 + spill)), 1000).alias("edge"))
        sides = F.array_compact(F.array(F.when(F.col("along") <= F.col("edge")[1], F.lit(0)),
                                        F.when(F.col("along") >= F.col("edge")[0], F.lit(1))))
        nodes = stored(along.join(edges, _NODE).withColumn("side", F.explode(sides)).withColumn(
            "node", F.xxhash64("node", "side")).select(*nodes.columns), f"{folder}/nodes-{depth}")
    for part in parts:
        nodes = nodes.unionByName(part)
    return nodes, stored(reduce(DataFrame.unionByName, crowds), f"{folder}/crowds") if crowds else None


def near_duplicates(vectors: DataFrame, folder: str, similarity: float = SIMILARITY, trees: int = TREES,
                    leaf: int = LEAF, spill: float = SPILL, node: int = NODE, crowd: int = CROWD) -> DataFrame:
    """Rows ``(vec_id, n_links, component_id, kept)``, one per row of ``vectors(vec_id, embedding, label)``.

    Vectors of the same label and size link if their cosine, in double precision, is at least ``similarity``.
    Every link is verified; a link can only be missed if its ends part in all ``trees``. A null label, and a vector
    that is null, empty, zero or holds null or non-finite components, links with nothing and is its own group.
    Repeated rows are separate vectors. ``folder`` takes what passes between steps.
    """
    number = F.col("embedding")
    good = F.coalesce(F.col("label").isNotNull() & (F.size(number) > 0) & F.exists(number, lambda x: x != 0)
                      & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.select("vec_id", F.when(good, F.col("label")).alias("label"), F.when(good, number).alias("embedding"))
    classes = stored(rows.where("embedding is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("lowest"), F.count(F.lit(1)).alias("copies"))
        .withColumn("point", F.monotonically_increasing_id()), f"{folder}/classes")
    roots = classes.select("point", "copies", "embedding", F.xxhash64("label").alias("label"),
                           F.size("embedding").cast("long").alias("node"),
                           F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    nodes, crowds = split_nodes(roots, folder, node, spill)
    dense = stored(dense_leaves(nodes, leaf, spill, crowd), f"{folder}/dense")
    if not dense.isEmpty():
        crowds = dense if crowds is None else crowds.unionByName(dense)
    if crowds is None:
        nodes = nodes.withColumn("crowds", F.array().cast("array<long>"))
    else:
        inside = crowds.groupBy("point").agg(F.collect_list("crowd").alias("crowds"))
        nodes = nodes.join(inside, "point", "left").withColumn("crowds", F.coalesce("crowds", F.array().cast("array<long>")))
        crowds = stored(compare_crowds(crowds.join(inside, "point"), similarity, leaf, max(1, node // 2)), f"{folder}/crowd-links")
    compared = nodes.groupBy(_NODE).applyInArrow(
        lambda key, table: _compare(key, table, similarity, leaf, spill),
        "point long, others array<struct<point: long, copies: long>>, root long")
    found = stored(compared, f"{folder}/neighbours")
    # Trees repeat neighbours; in order, each counts where it first comes.
    neighbours = F.sort_array(F.flatten(F.collect_list("others")))
    linked = found.groupBy("point").agg(neighbours.alias("others")).select("point", F.aggregate(
        "others", F.struct(F.lit(-1).cast("long").alias("last"), F.lit(0).cast("long").alias("links")),
        lambda seen, other: F.struct(other.point.alias("last"), (seen.links + F.when(
            other.point == seen.last, F.lit(0).cast("long")).otherwise(other.copies)).alias("links")),
        lambda seen: seen.links).alias("links"))
    reached = found.select("point", "root")
    if crowds is not None:
        linked = linked.unionByName(crowds.select("point", "links")).groupBy("point").agg(F.sum("links").alias("links"))
        reached = reached.unionByName(crowds.select("point", "root"))
    groups = connected_components(reached.toDF("a", "b"), folder)
    placed = classes.join(groups.withColumnRenamed("node", "point"), "point", "left").join(linked, "point", "left") \
        .withColumn("root", F.coalesce("root", "point"))
    lowest = placed.groupBy("root").agg(F.min("lowest").alias("component_id"))
    known = placed.join(lowest, "root").select(
        "label", "embedding", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
