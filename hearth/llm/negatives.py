"""Hard-negative mining: for each anchor its closest rows of the same label, and close rows of other labels.

The search is exact. Anchors are grouped by direction. For a group, the angle between a
row and the group's centre, less the widest angle of a member, bounds the row's inner
product with every member. So one list of rows, sorted by that bound, serves the whole
group: each member walks it until no later row can still count.

Rows and anchors are dealt into a grid. Each cell holds a bounded number of both and is
searched by one task; the best of all cells are merged with a window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.storage import stored

# A cell of the grid holds about this many rows and anchors at most. Small tables are dealt into MIN_TILES.
CELL_ROWS = 1 << 17
MIN_TILES = 32
# Rows of a shared list that are scored at once.
STEP = 512

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_ANCHOR = "id long, label long, vector array<long>, mark long, block int, cluster int"
_FOUND = "anchor_id long, goal long, high long, other_id long, score long"


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _once(rows: pa.Table) -> pa.Table:
    """One row of each id; ``mark`` decides between different rows."""
    rows = rows.sort_by([("id", "ascending"), ("mark", "ascending")])
    return rows.take(np.unique(rows["id"].to_numpy(), return_index=True)[1])


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    return (vectors / np.maximum(lengths, 1)[:, None]).astype(np.float32), lengths


def _cluster(anchors: pa.Table) -> pa.Table:
    """Groups the anchors of a block by direction, with a few rounds of k-means."""
    anchors = _once(anchors)
    units, _ = _directions(_matrix(anchors["vector"]))
    count = int(np.ceil(np.sqrt(len(units))))
    centres = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(5):
        own = np.concatenate([(units[k : k + 8192] @ centres.T).argmax(axis=1) for k in range(0, len(units), 8192)])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
    return anchors.append_column("cluster", pa.array(own.astype(np.int32)))


def _best(walker: np.ndarray, score: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """Which entries are among the first ``count`` of their walker: by score, then by row number, as rows are in order of id."""
    order = np.lexsort((row, -score, walker))
    first = np.searchsorted(walker[order], walker[order])
    return order[np.arange(len(order)) - first < count]


def _search(anchors: pa.Table, rows: pa.Table, count: int, same_label: bool) -> pa.Table:
    """The first ``count`` rows for every goal of every anchor: scores within the goal's bounds, labels equal or different."""
    rows = _once(rows)
    width = max(_matrix(anchors["vector"]).shape[1], _matrix(rows["vector"]).shape[1])
    queries, vectors = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    (query_units, query_lengths), (units, lengths) = _directions(queries), _directions(vectors)
    # Sums of products stay exact in the narrowest type that holds the largest possible one.
    largest = query_lengths.max(initial=0) * lengths.max(initial=0)
    exact = np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    query_ids, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
    query_labels, labels = anchors["label"].to_numpy(), rows["label"].to_numpy()

    # One walker for each goal of each anchor.
    goals = anchors["goals"].combine_chunks()
    owner = np.repeat(np.arange(len(queries)), goals.value_lengths().to_numpy(zero_copy_only=False))
    goal, low, high = (goals.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("goal", "low", "high"))
    clusters = anchors["cluster"].to_numpy()[owner]
    kept = []
    for cluster in np.unique(clusters):
        walkers = np.flatnonzero(clusters == cluster)
        members = np.unique(owner[walkers])
        members = members[query_lengths[members] > 0] if query_lengths[members].any() else members
        centre = query_units[members].sum(axis=0)
        centre /= max(np.linalg.norm(centre), 1e-9)
        widest = np.arccos(np.clip((query_units[members] @ centre).min(), -1, 1))
        apart = np.arccos(np.clip(units @ centre, -1, 1)) - widest
        bound = lengths * np.minimum(1, np.cos(np.maximum(apart, 0)) + 1e-5)
        shared = np.argsort(-bound, kind="stable")
        needed = low[walkers].copy()
        walker, score, row = (np.zeros(0, dtype=np.int64) for _ in range(3))
        for start in range(0, len(shared), STEP):
            reach = query_lengths[owner[walkers]] * bound[shared[start]]
            going = np.flatnonzero(reach >= needed)
            if not len(going):
                break
            part = shared[start : start + STEP]
            asked, which = np.unique(owner[walkers[going]], return_inverse=True)
            scores = (queries[asked] @ vectors[part].T).astype(np.int64)[which]
            at = walkers[going]
            fits = (scores >= needed[going, None]) & (scores <= high[at, None])
            fits &= (query_labels[owner[at], None] == labels[part]) == same_label
            fits &= query_ids[owner[at], None] != ids[part]
            i, j = np.nonzero(fits)
            walker, score, row = np.append(walker, going[i]), np.append(score, scores[i, j]), np.append(row, part[j])
            top = _best(walker, score, row, count)
            walker, score, row = walker[top], score[top], row[top]
            full = np.flatnonzero(np.bincount(walker, minlength=len(walkers)) == count)
            needed[full] = score[np.searchsorted(walker, full, side="right") - 1]
        kept.append((walkers[walker], score, row))
    walker, score, row = (np.concatenate([k[n] for k in kept]) if kept else np.zeros(0, dtype=np.int64) for n in range(3))
    columns = [query_ids[owner[walker]], goal[walker], high[walker], ids[row], score]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "goal", "high", "other_id", "score"])


def _first_rows(anchors: DataFrame, rows: DataFrame, tiles: int, blocks: int, count: int, same_label: bool) -> DataFrame:
    """Searches every cell and keeps the first ``count`` rows of each (anchor, goal), with their ``rank``."""
    left = anchors.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    right = rows.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int"))
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        return _search(a, b, count, same_label)

    found = left.groupBy("tile", "block").cogroup(right.groupBy("tile", "block")).applyInArrow(search, _FOUND)
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.col("score").desc(), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor for each of its positives.

    ``rows`` has ``id``, ``label`` and ``vector`` (whole numbers). Scores are inner
    products, which must fit a long; higher ones come first, ties by smaller id. An
    anchor's positives are its first ``positives`` other rows of the same label. For
    each, the first ``negatives`` rows of other labels follow whose score is at most
    the positive's and at least ``least_percent`` of it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null in any column or in
    the vector take no part. Rows that repeat an id count once. A vector shorter than
    another counts as filled up with zeros. Other columns are not read.
    """
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = rows.select("id", F.col("label").cast("long").alias("label"), "vector").where(whole)
    rows = rows.withColumn("mark", F.xxhash64("label", "vector"))
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count(F.when(is_anchor, 1))).first()
    tiles, blocks = max(MIN_TILES, -(-n_rows // CELL_ROWS)), max(1, -(-n_anchors // CELL_ROWS))
    anchors = rows.where(is_anchor).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    anchors = stored(anchors.groupBy("block").applyInArrow(_cluster, _ANCHOR))

    goal = F.struct(F.col("id").alias("goal"), F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high"))
    near = _first_rows(anchors.withColumn("goals", F.array(goal)), rows, tiles, blocks, positives, True)
    # A negative score leaves no room between its share and itself.
    near = near.where("score >= 0").withColumn("low", F.expr(f"(score * {least_percent} + 99) div 100"))
    goals = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("other_id").alias("goal"), "low", F.col("score").alias("high"))).alias("goals"))
    asked = stored(anchors.join(goals, anchors["id"] == goals["anchor_id"]).drop("anchor_id"))
    hard = _first_rows(asked, rows, tiles, blocks, negatives, False)
    return hard.select(
        "anchor_id", F.col("goal").alias("positive_id"), "rank", F.col("other_id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"),
    )
