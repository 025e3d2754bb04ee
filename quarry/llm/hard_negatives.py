"""Hard negatives for training embeddings, found with cover trees.

For an anchor the closest rows of its own label are its positives; rows of other
labels that come nearly as close are hard negatives. Closeness is the inner
product. One more coordinate lifts all vectors to the same norm, so that the
distance from a node's centre bounds the inner products of all rows that the
node covers, from above and below.

The top of the tree is a net of centres picked from a bounded sample. Every row
is dealt to its nearest centre, and large nodes are cut into parts of bounded
size. Each part grows its own lower levels. An anchor visits the parts whose
bounds reach into its windows of wanted scores, descends best bound first,
passes over nodes outside its windows, and compares whole leaves exactly.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import ship_by_value, shuffle_partitions
from quarry.llm.staging import staged

#: Rows that the top centres are picked from, and the most centres.
SAMPLE_ROWS, MAX_CENTRES = 4_096, 1_024
#: Rows of a part, and anchors that meet it in one task.
PART_ROWS, ANCHOR_BLOCK = 8_192, 8_192
#: Children of a node, and rows of a leaf.
FANOUT, LEAF_ROWS = 16, 256
#: Vectors are compared as whole numbers: the floor of this times each component.
SCALE = 256
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

_POINT = "id long, label long, vector array<long>"


def _matrix(column: pa.ChunkedArray | pa.Array, width: int, exact: type) -> np.ndarray:
    """A list column as rows of ``width`` numbers; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), exact)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """The vectors with one more coordinate, which gives all of them the same norm."""
    vectors = vectors.astype(float)
    rest = np.maximum(norm**2 - (vectors**2).sum(axis=1), 0)
    return np.column_stack((vectors, np.sqrt(rest)))


def net(points: np.ndarray, most: int, radius: float) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Centres that cover ``points`` within ``radius`` if ``most`` of them suffice; each point's centre and distance."""
    centres = [0]
    distance = np.linalg.norm(points - points[0], axis=1)
    nearest = np.zeros(len(points), np.int64)
    while len(centres) < most and (far := distance > radius).any():
        centre = int(far.argmax())
        other = np.linalg.norm(points - points[centre], axis=1)
        closer = other < distance
        nearest[closer], distance[closer] = len(centres), other[closer]
        centres.append(centre)
    return centres, nearest, distance


@dataclass
class Node:
    """A ball around ``centre``; either its rows or its children, with their centres and radii side by side."""

    rows: np.ndarray | None
    children: list[Node]
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def cover_tree(points: np.ndarray, rows: np.ndarray, radius: float) -> Node:
    """The cover tree of ``points[rows]``: each level halves the radius as far as ``FANOUT`` centres can."""
    if len(rows) <= LEAF_ROWS or radius == 0:
        return Node(rows, [])
    centres, nearest, distance = net(points[rows], FANOUT, radius / 2)
    own = [nearest == i for i in range(len(centres))]
    radii = np.array([distance[o].max() for o in own])
    return Node(None, [cover_tree(points, rows[o], r) for o, r in zip(own, radii, strict=True)], points[rows[centres]], radii)


@dataclass(frozen=True)
class Space:
    """What all tasks know of the vectors: their width, largest norm, and the type in which products are exact."""

    width: int
    norm: float

    @property
    def exact(self) -> type:
        return np.float64 if self.norm**2 < 2**53 else np.int64

    def reach(self, anchor_norm: np.ndarray | float, radius: np.ndarray) -> np.ndarray:
        """How far inner products with rows in a ball may lie from that with its centre."""
        return anchor_norm * (radius + 1e-9 * self.norm) + 1e-3


def best_in_windows(tree: Node, vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
                    windows: list[tuple[int, int]], top: int, space: Space) -> list[list[tuple[int, int]]]:
    """For each window of scores the ``top`` best rows in it, as (negative score, id), best first."""
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    floors, highs = [low for low, _ in windows], [high for _, high in windows]
    size, order = float(np.linalg.norm(anchor)), 0
    waiting = [(-np.inf, order, -np.inf, tree)]  # best bound first
    while waiting:
        bound, _, least, node = heapq.heappop(waiting)
        if not any(f <= -bound and least <= h for f, h in zip(floors, highs, strict=True)):
            continue
        if node.rows is None:
            middle, reach = node.centres[:, :-1] @ anchor, space.reach(size, node.radii)
            for child, m, r in zip(node.children, middle.tolist(), reach.tolist(), strict=True):
                order += 1
                heapq.heappush(waiting, (-(m + r), order, m - r, child))
            continue
        scores = vectors[node.rows] @ anchor
        near = np.flatnonzero((scores >= min(floors)) & (scores <= max(highs)) & allowed[node.rows])
        if not len(near):
            continue
        near_scores, near_ids = scores[near].astype(np.int64), ids[node.rows[near]]
        for i, (floor, most) in enumerate(zip(floors, highs, strict=True)):
            inside = (near_scores >= floor) & (near_scores <= most)
            if inside.any():
                found[i] = heapq.nsmallest(top, [*found[i], *zip((-near_scores[inside]).tolist(), near_ids[inside].tolist(), strict=True)])
                if len(found[i]) == top:
                    floors[i] = max(floor, -found[i][-1][0])
    return found


@dataclass(frozen=True)
class Sample:
    """Some rows of the table, known to every task."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def floors(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, top: int) -> np.ndarray:
        """A score that ``top`` other rows of each anchor's label surely reach: the sample holds that many."""
        if len(self.ids) < top:
            return np.full(len(ids), LOWEST)
        scores = np.where((self.labels == labels[:, None]) & (self.ids != ids[:, None]), vectors @ self.vectors.T, LOWEST)
        return np.sort(scores, axis=1)[:, -top].astype(np.int64)


class Index:
    """All rows of a table dealt to parts of the tree's top nodes."""

    def __init__(self, points: DataFrame, space: Space, count: int):
        self.space = space
        partitions = shuffle_partitions(points.sparkSession)
        self.part_rows = min(PART_ROWS, max(2 * LEAF_ROWS, count // partitions))
        sample = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
        self.sample = Sample(sample["id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["vector"], space.width, space.exact))
        lifted = _lifted(self.sample.vectors, space.norm)
        self.centres = lifted[net(lifted, min(MAX_CENTRES, -(-count // self.part_rows)), 0.0)[0]]
        nodes = staged(points.mapInArrow(self._deal(), f"{_POINT}, node int, distance double"), "cover_nodes")
        sizes = {r.node: r for r in nodes.groupBy("node").agg(F.count("*").alias("rows"), F.max("distance").alias("radius")).collect()}
        pieces = np.array([-(-sizes[i].rows // self.part_rows) if i in sizes else 0 for i in range(len(self.centres))])
        self.radii = np.array([sizes[i].radius if i in sizes else 0.0 for i in range(len(self.centres))])
        self.first = np.concatenate(([0], np.cumsum(pieces)))
        cuts = points.sparkSession.createDataFrame(
            [(i, int(self.first[i]), int(n)) for i, n in enumerate(pieces) if n], "node int, first int, pieces int")
        self.parts = nodes.join(F.broadcast(cuts), "node").select(
            (F.col("first") + F.pmod(F.xxhash64("id"), F.col("pieces"))).cast("int").alias("part"), "id", "label", "vector")

    def _deal(self):
        space, centres = self.space, self.centres

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lifted = _lifted(_matrix(batch.column(2), space.width, space.exact), space.norm)
                node = (lifted @ centres.T).argmax(axis=1)  # all norms are equal, so the largest product is the nearest
                distance = np.linalg.norm(lifted - centres[node], axis=1)
                yield batch.append_column("node", pa.array(node.astype(np.int32))).append_column("distance", pa.array(distance))

        return deal

    def search(self, anchors: DataFrame, count: int, top: int, same_label: bool) -> DataFrame:
        """``anchor``, ``slot``, ``id`` and ``score``: the ``top`` best rows in each of an anchor's windows.

        ``anchors`` has their points and ``windows`` (``low``, ``high``). Rows of
        the anchor's label take part if ``same_label``, else those of other labels;
        the anchor never does.
        """
        space, centres, radii, first, sample = self.space, self.centres, self.radii, self.first, self.sample
        blocks = -(-max(1, count) // ANCHOR_BLOCK)
        visit_schema = f"part int, block int, {_POINT}, lows array<long>, highs array<long>"

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                table = pa.Table.from_batches([batch])
                vectors = _matrix(table["vector"], space.width, space.exact)
                lows, highs = table["lows"].to_pylist(), table["highs"].to_pylist()
                if same_label:
                    sure = sample.floors(table["id"].to_numpy(), table["label"].to_numpy(), vectors, top).tolist()
                    lows = [[max(x, s) for x in low] for low, s in zip(lows, sure, strict=True)]
                wanted = list(zip(lows, highs, strict=True))
                middle = vectors @ centres[:, :-1].T
                reach = space.reach(np.linalg.norm(vectors.astype(float), axis=1)[:, None], radii)
                rows, parts = [], []
                for i, (low, high) in enumerate(wanted):
                    into = np.zeros(len(centres), bool)
                    for a, b in zip(low, high, strict=True):
                        into |= (middle[i] + reach[i] >= a) & (middle[i] - reach[i] <= b)
                    for node in np.flatnonzero(into):
                        parts += range(first[node], first[node + 1])
                        rows += [i] * int(first[node + 1] - first[node])
                chosen = table.take(pa.array(rows, pa.int64()))
                yield from pa.table({
                    "part": pa.array(parts, pa.int32()), "block": chosen["block"], "id": chosen["id"], "label": chosen["label"],
                    "vector": chosen["vector"], "lows": pa.array([wanted[i][0] for i in rows], pa.list_(pa.int64())),
                    "highs": pa.array([wanted[i][1] for i in rows], pa.list_(pa.int64()))}).to_batches()

        def compare(points: pa.Table, visits: pa.Table) -> pa.Table:
            out = []
            if len(points) and len(visits):
                vectors, ids = _matrix(points["vector"], space.width, space.exact), points["id"].to_numpy()
                labels, lifted = points["label"].to_numpy(), _lifted(vectors, space.norm)
                tree = cover_tree(lifted, np.arange(len(ids)), 2 * space.norm)
                anchors = _matrix(visits["vector"], space.width, space.exact)
                of_label = {x: (labels == x) == same_label for x in set(visits["label"].to_pylist())}
                for anchor, own, label, lows, highs in zip(anchors, *(visits[c].to_pylist() for c in ("id", "label", "lows", "highs")), strict=True):
                    best = best_in_windows(tree, vectors, ids, of_label[label] & (ids != own), anchor,
                                           list(zip(lows, highs, strict=True)), top, space)
                    out += [(own, slot, i, -s) for slot, rows in enumerate(best) for s, i in rows]
            return pa.table(dict(zip(("anchor", "slot", "id", "score"), map(pa.array, zip(*out, strict=True) if out else [[]] * 4), strict=True))).cast(
                pa.schema([("anchor", pa.int64()), ("slot", pa.int32()), ("id", pa.int64()), ("score", pa.int64())]))

        asked = anchors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "label", "vector",
                               F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs"))
        points = self.parts.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        found = (points.groupBy("part", "block").cogroup(asked.mapInArrow(visit, visit_schema).groupBy("part", "block"))
                 .applyInArrow(compare, "anchor long, slot int, id long, score long"))
        best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives for every anchor and positive.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Scores are inner products of the
    vectors as whole numbers (``SCALE`` times a component, rounded down). An
    anchor's positives are its ``positives`` best other rows of the same label;
    each one's negatives are the ``negatives`` best rows of other labels that
    score at least ``least_percent`` of the positive's score and no more than it.
    Equal scores rank by ascending id.

    Ids and labels are whole numbers, and scores must fit in 64 bits. Rows with a null id or label, a null
    vector or a null or infinite component take no part. Vectors shorter than
    the longest end in zeros. Of rows that share an id the smallest by label and
    vector counts. Other columns are not read; an empty table gives an empty result.
    """
    ship_by_value(sys.modules[__name__])
    unusable = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~unusable)
    points = staged(usable.groupBy(F.col(id_col).cast("long").alias("id"))
                    .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector"))).alias("row"),
                         F.max(F.coalesce(is_anchor, F.lit(False))).alias("is_anchor"))
                    .select("id", "row.*", "is_anchor"), "points")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, anchor_count, width, norm = points.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    if not anchor_count:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    index = Index(points.drop("is_anchor"), Space(width, norm), count)
    anchors = points.where("is_anchor").drop("is_anchor")
    # No row scores both at least and at most a share of a negative score.
    everything = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(HIGHEST).alias("high")))
    close = staged(index.search(anchors.withColumn("windows", everything), anchor_count, positives, same_label=True)
                   .groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")), "positives")
    window = F.expr(f"transform(positives, p -> struct(p.score div 100 * {least_percent} + "
                    f"(p.score % 100 * {least_percent} + 99) div 100 AS low, p.score AS high))")
    asked = anchors.join(close, anchors["id"] == close["anchor"]).select("id", "label", "vector", window.alias("windows"))
    found = index.search(asked, anchor_count, negatives, same_label=False)
    return found.join(close, "anchor").select(
        F.col("anchor").alias("anchor_id"), F.get("positives", F.col("slot"))["id"].alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.get("positives", F.col("slot"))["score"].alias("positive_score"),
        F.col("score").alias("negative_score"))
