"""Hard negatives for contrastive training: rows of another label that score almost as high as an anchor's positives.

Each row stores its angles to a few reference directions. By the triangle
inequality they confine its angle to any anchor, and so the cosine; multiplied
by the norms, that gives bounds of the inner product. Rows that lie alike form
tiles, with the range of their angles and norms. A tile whose bounds, rounded
outward, miss all windows of an anchor is skipped. For the others the integer
inner products decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import map_batches
from tillbook.llm.blocks import Search, against_blocks, matrix
from tillbook.llm.storage import stored
from tillbook.llm.vector_search import quantised

SCALE = 256
#: Reference directions: the rows with the smallest hashes of their ids.
REFERENCES = 16
BLOCK_ROWS, TILE_ROWS, PART_ROWS = 1 << 14, 256, 512
#: More than the error of a computed angle, in radians.
SLACK = 1e-6
#: Inner products below this are exact in floating point.
EXACT = 1 << 53


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each vector to each reference direction; 0 for a vector of zeros, which scores 0 whatever it is."""
    vectors, references = vectors.astype(float), references.astype(float)
    sizes = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(references, axis=1)
    return np.arccos(np.clip(vectors @ references.T / np.where(sizes > 0, sizes, np.inf), -1, 1)) * (sizes > 0)


def stacked(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


class Tiles:
    """Rows in groups that lie alike, with bounds of their inner products with any vector."""

    def __init__(self, block: pa.Table):
        vectors, directions = matrix(block["vector"]), stacked(block["angles"].combine_chunks())
        near = directions.argmin(1)
        order = np.lexsort((directions[np.arange(len(near)), near], near, block["label"].to_numpy()))
        self.ids, self.labels = block["vec_id"].to_numpy()[order], block["label"].to_numpy()[order]
        self.vectors, self.starts = vectors[order], np.arange(0, len(order), TILE_ROWS)
        norms = np.linalg.norm(self.vectors.astype(float), axis=1)
        ranges = lambda x: (np.minimum.reduceat(x, self.starts), np.maximum.reduceat(x, self.starts))
        self.norms, self.angles, self.kinds = ranges(norms), ranges(directions[order]), ranges(self.labels)

    def bounds(self, norms: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest inner product that each vector can have with a row of each tile."""
        (low, high), own = self.angles, directions[:, None]
        nearest = np.maximum(own - high, low - own).max(2, initial=0) - SLACK
        farthest = np.minimum(own + high, 2 * np.pi - own - low).min(2, initial=np.pi) + SLACK
        least, most = np.cos(np.minimum(farthest, np.pi)), np.cos(np.maximum(nearest, 0))
        (small, large), own = self.norms, norms[:, None]
        least, most = least * own * np.where(least > 0, small, large), most * own * np.where(most > 0, large, small)
        return np.floor(least - 1e-9 * np.abs(least)), np.ceil(most + 1e-9 * np.abs(most))

    def products(self, vectors: np.ndarray, tile: int) -> np.ndarray:
        """Exact inner products with the rows of a tile."""
        rows = self.vectors[self.starts[tile] : self.starts[tile] + TILE_ROWS]
        width = min(rows.shape[1], vectors.shape[1])
        rows, vectors = rows[:, :width], vectors[:, :width]
        if np.linalg.norm(vectors.astype(float), axis=1).max(initial=0) * self.norms[1][tile] < EXACT:
            return (vectors.astype(float) @ rows.T.astype(float)).astype(np.int64)
        return vectors @ rows.T


def best_in_windows(tiles: Tiles, asks: pa.RecordBatch, same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window, row id and score of the ``k`` best rows in each window of some asks.

    An ask has ``vec_id``, ``label``, ``vector``, ``angles`` and lists ``low`` and ``high`` of its
    windows' ends. Rows of its own label are wanted, or all others if not ``same``.
    """
    vectors, ids, labels = matrix(asks["vector"]), asks["vec_id"].to_numpy(), asks["label"].to_numpy()
    owner = np.repeat(np.arange(len(ids)), np.asarray(asks["low"].value_lengths()))
    low, high = (np.array(asks[c].flatten()) for c in ("low", "high"))
    least, most = tiles.bounds(np.linalg.norm(vectors.astype(float), axis=1), stacked(asks["angles"]))
    first, last = tiles.kinds
    possible = (first <= labels[:, None]) & (labels[:, None] <= last) if same else (first != labels[:, None]) | (last != labels[:, None])
    window, row, score = (np.zeros(0, np.int64) for _ in range(3))
    for tile in np.argsort(-most.sum(0)):
        live = np.flatnonzero(possible[owner, tile] & (most[owner, tile] >= low) & (least[owner, tile] <= high))
        if not len(live):
            continue
        wanted, own = np.unique(owner[live], return_inverse=True)
        found = tiles.products(vectors[wanted], tile)[own]
        rows = slice(tiles.starts[tile], tiles.starts[tile] + TILE_ROWS)
        mine = labels[owner[live], None] == tiles.labels[rows]
        fits = (found >= low[live, None]) & (found <= high[live, None]) & (mine == same) & (ids[owner[live], None] != tiles.ids[rows])
        at, column = np.nonzero(fits)
        window, row, score = np.append(window, live[at]), np.append(row, tiles.ids[rows][column]), np.append(score, found[at, column])
        order = np.lexsort((row, -score, window))
        window, row, score = window[order], row[order], score[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        # From now on a row must reach the k-th best of its window.
        low[window[place == k - 1]] = score[place == k - 1]
        window, row, score = window[place < k], row[place < k], score[place < k]
    return window, row, score


def _best(rows: DataFrame, asks: DataFrame, same: bool, k: int) -> DataFrame:
    """``anchor_id``, ``window`` (from 0), ``vec_id`` and ``score`` of the ``k`` best rows in each window, and their ``rank``."""

    def prepare(block: pa.Table) -> Search:
        tiles = Tiles(block)

        def search(asks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for a in range(0, len(asks), PART_ROWS):
                part = asks.slice(a, PART_ROWS)
                sizes = np.asarray(part["low"].value_lengths()).astype(np.int64)
                window, row, score = best_in_windows(tiles, part, same, k)
                owner = np.repeat(np.arange(len(part)), sizes)[window]
                columns = [part["vec_id"].to_numpy()[owner], window - (np.cumsum(sizes) - sizes)[owner], row, score]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "window", "vec_id", "score"])

        return search

    found = against_blocks(rows, asks, prepare, "anchor_id long, window long, vec_id long, score long", BLOCK_ROWS)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def with_angles(vectors: DataFrame, references: int = REFERENCES) -> DataFrame:
    """Add ``angles`` to the reference directions, which are rows of ``vectors`` themselves."""
    chosen = vectors.where("exists(vector, x -> x <> 0)").orderBy(F.xxhash64("vec_id"), "vec_id").limit(references).toArrow()
    directions = matrix(chosen["vector"]) if chosen.num_rows else np.ones((1, 1), np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch["vector"])
            width = max(own.shape[1], directions.shape[1])
            found = angles(*(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (own, directions)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))], [*batch.schema.names, "angles"])

    return map_batches(vectors, measure, vectors.withColumn("angles", F.array(F.lit(0.0))).schema)


def hard_negatives(embeddings: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score within ``percent`` of it.

    ``embeddings`` has unique ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a condition on
    its ``vec_id``. Components become floor(256 * x), and a score is the integer inner
    product with the anchor, which must fit 64 bits. Higher scores come first, then
    smaller ids. Rows with a null id, label or vector, or a null or non-finite
    component, take no part; a shorter vector counts as followed by zeros. An
    anchor without positives, or a positive without negatives, has no rows, and
    a positive with a negative score can't have any.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.
    """
    rows = quantised(embeddings.where("label is not null"), SCALE, "label").withColumn("label", F.col("label").cast("long"))
    rows = stored(with_angles(stored(rows)))
    chosen = rows.where(anchors)
    ends = {"low": F.array(F.lit(-(1 << 63))), "high": F.array(F.lit((1 << 63) - 1))}
    best = _best(rows, chosen.withColumns(ends), True, positives)
    found = stored(best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")))
    windows = {
        "low": F.expr(f"transform(positives, p -> bigint(ceil(p.score * {percent[0]}bd / 100)))"),
        "high": F.expr(f"transform(positives, p -> bigint(floor(p.score * {percent[1]}bd / 100)))"),
    }
    asks = chosen.join(found.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumns(windows).drop("positives")
    near = _best(rows, asks, False, negatives)
    return near.join(found, "anchor_id").withColumn("positive", F.expr("positives[int(window)]")).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
