"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Rows are searched with cover trees. A node's centre stands for all points within a
covering radius, which is halved from level to level. With one more component every
vector gets the same length, and inner products then follow from distances: no
point of a node scores further from its centre's score than the radius times the
anchor's length. So a search goes to the most promising node first, skips those
outside the scores asked for, and computes the exact score of the rows that remain.

All rows are dealt into parts. Each task grows the trees of its part and lets the
anchors stream past, many at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billbook.functions.distributed import top_k_per_key
from billbook.session import checkpoint_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95
TREE_ROWS = 1_024
PART_VALUES = 1 << 23
"""Vector components in a part: 64 MB in memory."""
ANCHORS_IN_PART = 500_000
"""Anchors that one task compares with its part; more are dealt to further tasks."""
ANCHORS_AT_ONCE = 128
LEAF_ROWS = 16
HUGE = 1e150
"""Larger components count as this, so that no score overflows."""
MOST = 1 << 62


@dataclass
class Node:
    """Rows to score one by one, and smaller nodes by the row at their centre and their covering radius."""

    rows: np.ndarray
    centres: np.ndarray = field(default_factory=lambda: np.zeros(0, int))
    radii: np.ndarray = field(default_factory=lambda: np.zeros(0))
    below: list[Node] = field(default_factory=list)


def of_equal_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component, which makes all as long as the longest."""
    squares = (vectors * vectors).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)])


def grow_tree(points: np.ndarray, rows: np.ndarray, radius: float = np.inf) -> Node:
    """A cover tree of the given rows of ``points``; the first row is the centre of them all, ``radius`` away at most."""
    if len(rows) <= LEAF_ROWS or radius == 0:
        return Node(rows)
    if radius == np.inf:
        radius = np.linalg.norm(points[rows] - points[rows[0]], axis=1).max()
        return grow_tree(points, rows, radius)
    alone, groups, rest = [], [], rows
    while len(rest):
        distances = np.linalg.norm(points[rest] - points[rest[0]], axis=1)
        near = distances <= radius / 2
        near[0] = True
        group = rest[near]
        if len(group) == 1:
            alone.append(group[0])
        else:
            groups.append((group, distances[near].max()))
        rest = rest[~near]
    return Node(
        np.array(alone, int),
        np.array([group[0] for group, _ in groups], int),
        np.array([reach for _, reach in groups]),
        [grow_tree(points, group, reach) for group, reach in groups],
    )


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``; the shorter vectors count as filled up with zeros."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


class Part:
    """Rows with their cover trees."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        # Copies of a row count once. They share an id, so they are in the same part.
        first = {(i, lab, v.tobytes()): k for k, (i, lab, v) in enumerate(zip(ids.tolist(), labels.tolist(), vectors, strict=True))}
        kept = np.array(sorted(first.values()), int)
        self.ids, self.labels, self.vectors = ids[kept], labels[kept], vectors[kept]
        points = of_equal_length(self.vectors)
        starts = range(0, len(kept), TREE_ROWS)
        self.trees = [grow_tree(points, np.arange(start, min(start + TREE_ROWS, len(kept)))) for start in starts]

    def best(
        self,
        anchors: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        asked: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        most: int,
        same_label: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each question, the ``most`` rows with the highest scores from ``low`` to ``high``.

        ``asked`` names the anchor that each question is about. Returns the
        questions, the ids of the rows found and their scores.
        """
        lengths = np.linalg.norm(vectors, axis=1)[asked]
        scores = np.full((len(asked), most), -np.inf)
        found = np.zeros((len(asked), most), np.int64)

        def score(questions: np.ndarray, rows: np.ndarray) -> np.ndarray:
            used, at = np.unique(asked[questions], return_inverse=True)
            return _product(vectors[used], self.vectors[rows])[at]

        def offer(questions: np.ndarray, rows: np.ndarray) -> None:
            new = score(questions, rows)
            about = asked[questions][:, None]
            fits = (self.labels[rows] == labels[about]) == same_label
            fits &= (self.ids[rows] != anchors[about]) & (new <= high[questions, None])
            new = np.where(fits, new, -np.inf)
            least = np.maximum(low[questions], scores[questions, -1])
            if len(rows) > most:
                least = np.maximum(least, np.partition(new, -most, axis=1)[:, -most])
            which, row = np.nonzero((new >= least[:, None]) & fits)
            touched = np.unique(which)
            # The new rows and those found before, in order; the first ones of each question stay.
            question = np.concatenate([questions[which], np.repeat(questions[touched], most)])
            ids = np.concatenate([self.ids[rows[row]], found[questions[touched]].ravel()])
            values = np.concatenate([new[which, row], scores[questions[touched]].ravel()])
            order = np.lexsort([ids, -values, question])
            question = question[order]
            place = np.arange(len(order)) - np.searchsorted(question, question)
            order, question, place = (x[place < most] for x in (order, question, place))
            found[question, place], scores[question, place] = ids[order], values[order]

        todo = [(-np.inf, k, tree, np.arange(len(asked)), np.full(len(asked), np.inf)) for k, tree in enumerate(self.trees)]
        count = len(todo)
        while todo:
            _, _, node, questions, highest = heapq.heappop(todo)
            questions = questions[highest >= np.maximum(low, scores[:, -1])[questions]]
            if not len(questions):
                continue
            if len(node.rows):
                offer(questions, node.rows)
            if not node.below:
                continue
            centre = score(questions, node.centres)
            # A little more than the radius, as it is rounded.
            reach = lengths[questions][:, None] * (node.radii * (1 + 1e-9)) + 1e-6
            least = np.maximum(low, scores[:, -1])[questions, None]
            promising = (centre + reach >= least) & (centre - reach <= high[questions, None])
            for k in np.flatnonzero(promising.any(axis=0)):
                chosen = promising[:, k]
                highest = (centre + reach)[chosen, k]
                count += 1
                heapq.heappush(todo, (-highest.max(), count, node.below[k], questions[chosen], highest))
        question, place = np.nonzero(scores > -np.inf)
        return question, found[question, place], scores[question, place]


def _matrix(vectors: pa.ListArray, scale: float) -> np.ndarray:
    """The scaled vectors, rounded down and filled up with zeros to the same number of components."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(vectors), lengths.max(initial=0)))
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(np.clip(filled * scale, -HUGE, HUGE))


def _search(rows: DataFrame, questions: DataFrame, scale: float, most: int, same_label: bool) -> DataFrame:
    """The best rows for each question of each anchor: ``anchor_id, about, found_id, score``.

    ``rows`` has ``id, label, vector``; ``questions`` also has ``asked``, an array of
    ``about, low, high``. Every row is compared with every question, in parts.
    """
    spark = rows.sparkSession
    n_rows, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    n_anchors = questions.count()
    spread = min(-(-n_rows // TREE_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    parts = max(1, spread, -(-n_rows * (width or 1) // PART_VALUES))
    groups = max(1, -(-n_anchors // ANCHORS_IN_PART))

    def one_of(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def each_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    nothing = F.lit(None).cast(questions.schema["asked"].dataType).alias("asked")
    trees = rows.select(one_of(parts).alias("part"), each_of(groups).alias("group"), "id", "label", "vector", nothing)
    anchors = questions.select(each_of(parts).alias("part"), one_of(groups).alias("group"), "id", "label", "vector", "asked")
    dealt = trees.union(anchors).withColumn("is_anchor", F.isnotnull("asked"))
    key = ["part", "group", "is_anchor"]

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, part = None, [], None
        for batch in batches:
            places = list(zip(*(batch.column(name).to_pylist() for name in key), strict=True))
            start = 0
            while start < len(places):
                *here, is_anchor = places[start]
                stop = start + 1
                while stop < len(places) and places[stop] == places[start] and not (is_anchor and stop - start >= ANCHORS_AT_ONCE):
                    stop += 1
                piece = batch.slice(start, stop - start)
                start = stop
                if here != at:
                    at, held, part = here, [], None
                if not is_anchor:
                    held.append(piece)
                    continue
                if part is None and held:
                    part = Part(*_columns(pa.Table.from_batches(held), scale))
                    held = []
                if part is not None:
                    yield _answer(part, piece)

    def _answer(part: Part, piece: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels, vectors = _columns(pa.Table.from_batches([piece]), scale)
        asked = piece.column("asked")
        about, low, high = (asked.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
        owner = np.repeat(np.arange(len(ids)), asked.value_lengths().to_numpy(zero_copy_only=False))
        question, found, scores = part.best(ids, labels, vectors, owner, low.astype(float), high.astype(float), most, same_label)
        scores = np.clip(scores, -MOST, MOST).astype(np.int64)
        columns = [ids[owner[question]], about[question], found, scores]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "about", "found_id", "score"])

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(parts * groups, 10_000))
    dealt = dealt.repartition(tasks, "part", "group").sortWithinPartitions(*key, "id")
    return dealt.mapInArrow(answers, "anchor_id long, about long, found_id long, score long")


def _columns(rows: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (rows.column(name).to_numpy() for name in ("id", "label"))
    return ids, labels, _matrix(rows.column("vector").combine_chunks(), scale)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | Column = "label",
    scale: float = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest_percent: int = LOWEST_PERCENT,
    highest_percent: int = HIGHEST_PERCENT,
) -> DataFrame:
    """The hardest negatives for each anchor and each of its best positives.

    Components are multiplied by ``scale`` and rounded down, so that inner products
    are whole numbers and exact up to 2**53. Higher scores come first, and of equal
    ones the smaller id. An anchor's positives are its first ``positives`` other
    rows of the same label. Its negatives for one of them are the first
    ``negatives`` rows of other labels whose score is from ``lowest_percent`` to
    ``highest_percent`` of the positive's. Fewer are returned where there are no
    more. Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows with a NULL id, label or vector, or with a component that is NULL or not
    finite, take no part. Vectors of unequal length count as filled up with zeros.
    Repeated rows count once. Where different rows share an id, the anchor is the
    first by label and vector. Labels are whole numbers.
    """
    checkpoint_dir(embeddings.sparkSession)
    label = F.col(label_column) if isinstance(label_column, str) else label_column
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        label.cast("long").alias("label"),
        F.col(vector_column).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("chosen"),
        finite.alias("finite"),
    ).where("id is not null and label is not null and finite")
    anchors = rows.where("chosen").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")
    rows = rows.select("id", "label", "vector")

    def asked(about: Column, low: Column, high: Column) -> Column:
        return F.struct(about.cast("long").alias("about"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anything = F.array(asked(F.lit(0), F.lit(-MOST), F.lit(MOST))).alias("asked")
    similar = _search(rows, anchors.select("*", anything), scale, positives, same_label=True)
    order = [F.col("score").desc(), F.col("found_id")]
    similar = top_k_per_key(similar, ["anchor_id"], order, positives).select("anchor_id", "found_id", "score").checkpoint()

    # The least and the greatest whole score within the percentages.
    exact = F.col("score").cast("decimal(20, 0)")
    low, high = F.ceil(exact * lowest_percent / 100), F.floor(exact * highest_percent / 100)
    wanted = similar.where(low <= high).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(asked(F.col("found_id"), low, high)).alias("asked")
    )
    others = _search(rows, anchors.join(wanted, "id"), scale, negatives, same_label=False)
    others = top_k_per_key(others, ["anchor_id", "about"], order, negatives)
    chosen = similar.select("anchor_id", F.col("found_id").alias("about"), F.col("score").alias("positive_score"))
    return others.join(chosen, ["anchor_id", "about"]).select(
        "anchor_id",
        F.col("about").alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
