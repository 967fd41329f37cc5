"""Near-duplicate embeddings within a label, through a forest of random-projection trees.

Each tree cuts the vectors in two again and again, at every level by a new random
direction and in every node at the median.  Vectors close to a cut go to both sides, so
near vectors seldom part, and several trees make up for those that do.  Vectors are
compared within leaves only.  Equal vectors are one class and are compared once.

The medians are fitted on a bounded sample; every vector is routed through all trees.
Nodes too deep for the sample are cut at its median along their level's direction, so
trees grow with the data and leaves don't.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import components
from streamlens.llm.stored import stored

#: Trees, vectors that the cuts are fitted on, and those that a node needs for a median of its own.
TREES = 6
FIT_ON = 50_000
LEAST_IN_NODE = 16
#: Classes of vectors that a leaf should hold.
IN_LEAF = 128
#: Distance from a cut, on unit vectors, within which a vector goes to both sides.
SPILL = 0.02
#: Vectors of a leaf compared at once; larger leaves are compared piece by piece.
PIECE = 2_000


class Tree(NamedTuple):
    directions: np.ndarray  # level, dimension
    middles: np.ndarray  # level; the whole sample's median
    cuts: np.ndarray  # node, level by level, as far down as the sample reaches


def fitted(sample: np.ndarray, depth: int, seed: int) -> Tree:
    """A tree of ``depth`` levels, cut at the medians of the sample's vectors."""
    directions = np.random.default_rng(seed).normal(size=(depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    along = sample @ directions.T
    middles = np.median(along, axis=0) if len(sample) else np.zeros(depth)
    own_levels = min(depth, int(np.log2(max(len(sample) // LEAST_IN_NODE, 1))))
    cuts = np.repeat(middles[:own_levels], 1 << np.arange(own_levels))
    node = np.zeros(len(sample), np.int64)
    for level in range(own_levels):
        inside = pd.Series(along[:, level]).groupby(node)
        medians = inside.median()[inside.size() >= LEAST_IN_NODE]
        cuts[medians.index] = medians
        node = 2 * node + 1 + (along[:, level] > cuts[node])
    return Tree(directions, middles, cuts)


def leaves(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf that each unit vector reaches."""
    rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for level, direction in enumerate(tree.directions):
        cut = tree.cuts[nodes] if (1 << level) <= len(tree.cuts) else tree.middles[level]
        away = (vectors @ direction)[rows] - cut
        low, high = away <= SPILL, away >= -SPILL
        rows, nodes = np.concatenate([rows[low], rows[high]]), np.concatenate([2 * nodes[low] + 1, 2 * nodes[high] + 2])
    return rows, nodes


def unit_vectors(data: pd.Series, size: int) -> np.ndarray:
    """The vectors at length 1, in double precision, cut or filled with zeros to ``size`` numbers."""
    out = np.zeros((len(data), size))
    for i, v in enumerate(data):
        out[i, : min(len(v), size)] = np.asarray(v, np.float64)[:size]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def grouped(links: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links the smallest row that each row is linked to over any number of links."""
    a, b = np.nonzero(links | np.eye(len(links), dtype=bool))
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    least = np.arange(len(links))
    while True:
        after = np.minimum.reduceat(least[b], starts)
        after = after[after]
        if np.array_equal(after, least):
            return least
        least = after


def near_vectors(vectors: DataFrame, least_cosine: float = 0.93, in_leaf: int = IN_LEAF) -> DataFrame:
    """Every vector of ``vectors`` (vec_id, embedding, label) with its near-duplicates of the same label.

    vec_id; n_links, other vectors with a cosine of ``least_cosine`` or more, as far
    as found; component_id, the smallest vec_id reachable over links; kept, whether
    that is the vector itself.  Vectors link with nothing if they or their label are
    null, if all their numbers are zero, or if one is null or not finite; vectors of
    different lengths don't link.  Repeated rows are equal vectors.  Trees are cut
    until a leaf holds about ``in_leaf`` distinct vectors; smaller leaves may miss more links.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False))
    classes = stored(rows.where(usable).groupBy("label", "v").agg(F.count("*").alias("size"), F.min("vec_id").alias("least")).withColumn(
        "node", F.monotonically_increasing_id()), "vector-classes")
    n, dimensions = classes.agg(F.count("*"), F.max(F.size("v"))).first()
    sample = unit_vectors(classes.select("v").orderBy(F.xxhash64("v")).limit(FIT_ON).toPandas()["v"], dimensions or 1)  # FIT_ON rows at most
    depth = max(0, int(np.ceil(np.log2(max(n, 1) / in_leaf))))
    forest = [fitted(sample, depth, seed) for seed in range(TREES)]

    def routed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            unit = unit_vectors(frame["v"], dimensions)
            found = [leaves(tree, unit) for tree in forest]
            row = np.concatenate([r for r, _ in found])
            leaf = np.concatenate([at + (i << 32) for i, (_, at) in enumerate(found)])
            order = np.lexsort((leaf, row))
            row, leaf = row[order], leaf[order]
            every = [part.tobytes() for part in np.split(leaf, np.searchsorted(row, np.arange(1, len(frame))))]
            out = frame.iloc[row]
            yield out.assign(leaf=leaf, leaves=[every[r] for r in row])

    placed = stored(classes.drop("least").mapInPandas(routed, "label int, v array<double>, size long, node long, leaf long, leaves binary".replace(
        "label int", f"label {vectors.schema['label'].dataType.simpleString()}")), "vector-leaves")
    place = ["label", "leaf"]
    sizes = placed.groupBy(*place).agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces"))
    # A row meets every piece of its leaf: piece p meets q in the group (smaller, larger).
    piece = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    pieced = placed.join(sizes, place).withColumn("piece", piece).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).withColumns(
        {"low": F.least("piece", "other"), "high": F.greatest("piece", "other")}).drop("pieces", "other")

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        sizes = frame["v"].map(len).to_numpy()
        unit = unit_vectors(frame["v"], int(sizes.max()))
        links = (unit @ unit.T >= least_cosine) & (sizes[:, None] == sizes)
        np.fill_diagonal(links, False)
        nodes = frame["node"].to_numpy()
        roots = nodes[grouped(links)]
        # Each link counts once: in the first leaf that both vectors reach, and between pieces only across.
        own = frame["leaf"].iloc[0]
        before = [x[x < own] for x in (np.frombuffer(b, np.int64) for b in frame["leaves"])]
        known = np.unique(np.concatenate(before))
        if len(known):
            reached = np.zeros((len(frame), len(known)), np.float32)
            reached[np.repeat(np.arange(len(frame)), [len(x) for x in before]), np.searchsorted(known, np.concatenate(before))] = 1
            links &= reached @ reached.T == 0
        if frame["low"].iloc[0] != frame["high"].iloc[0]:
            piece = frame["piece"].to_numpy()
            links &= piece[:, None] != piece
        return pd.DataFrame({"node": nodes, "root": roots, "links": links @ frame["size"].to_numpy()})

    found = stored(pieced.groupBy(*place, "low", "high").applyInPandas(compared, "node long, root long, links long").where("links > 0 or node <> root"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = classes.join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    of_class = known.join(least, "component").select("label", "v", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.where(usable).join(of_class, ["label", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
