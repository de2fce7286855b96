"""Hard negatives for contrastive training, mined with Fagin's threshold algorithm.

For an anchor, vectors of its own label that lie nearest are its positives;
vectors of other labels that score somewhat below a positive are its hard
negatives.  Vectors are dealt into parts of bounded size.  A part sorts its
vectors by every dimension; an anchor reads these lists from the end that its
sign prefers, scores what it meets, and stops as soon as no vector left unread
can still belong to its results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinframe.llm.storage import stored

# Vectors that one part holds in memory, and anchors that search a part in one task.
PART_ROWS, ANCHOR_BLOCK = 20_000, 16_384
# Largest scaled component; products of such vectors fit a long.
LARGEST = 1 << 26
FIRST_DEPTH = 32
ANY_SCORE = [(None, None)]


class Part:
    """Candidate vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        exact = vectors.shape[1] * float(np.abs(vectors).max(initial=0)) ** 2 < 2.0**53
        self.ids, self.labels, self.v = ids, labels, vectors.astype(np.float64 if exact else np.int64)
        self.order = np.argsort(self.v, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(self.v, self.order.T, axis=0).T

    def search(self, anchor: int, label: int, vector: np.ndarray, same: bool,
               ranges: list[tuple[int | None, int | None]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores the ids and scores of its first ``k`` vectors, of the same or another label."""
        size, vector = len(self.ids), vector.astype(self.v.dtype)
        dims = np.flatnonzero(vector)
        down = vector[dims] > 0
        wanted = ((self.labels == label) == same) & (self.ids != anchor)
        seen, scores = np.zeros(size, bool), np.zeros(size, self.v.dtype)
        depth, step, done = 0, FIRST_DEPTH, [False] * len(ranges)
        results: list = [(self.ids[:0], scores[:0])] * len(ranges)
        while depth < size and not all(done):
            if len(dims):
                until = min(size, depth + step)
                places = np.where(down[:, None], np.arange(size - 1 - depth, size - 1 - until, -1), np.arange(depth, until))
                met = np.zeros(size, bool)
                met[self.order[dims[:, None], places]] = True
                last = self.sorted[dims, places[:, -1]]
                threshold = (vector[dims] * last).sum()
            else:
                until, met, threshold = size, np.ones(size, bool), 0
            fresh = np.flatnonzero(met & ~seen)
            seen[fresh] = True
            scores[fresh] = self.v[fresh] @ vector
            depth, step = until, step * 2
            pool = np.flatnonzero(seen & wanted)
            for i, (low, high) in enumerate(ranges):
                if done[i]:
                    continue
                fits = pool
                if low is not None:
                    fits = pool[(scores[pool] >= low) & (scores[pool] <= high)]
                if len(fits) > k:
                    edge = np.partition(scores[fits], len(fits) - k)[len(fits) - k]
                    fits = fits[scores[fits] >= edge]
                fits = fits[np.lexsort((self.ids[fits], -scores[fits]))][:k]
                results[i] = self.ids[fits], scores[fits]
                # What is unread scores the threshold at most; an equal score could still win by its id.
                done[i] = (len(fits) == k and threshold < scores[fits[-1]]) or (low is not None and threshold < low)
        return results


def _batches(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Runs of equal group and kind, in order."""
    for batch in rows:
        groups, kinds = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        cuts = [0, *(np.flatnonzero((np.diff(groups) != 0) | (np.diff(kinds) != 0)) + 1).tolist(), len(groups)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield int(groups[start]), int(kinds[start]), batch.slice(start, end - start)


def _search(same: bool, k: int, low: int, high: int):
    """Anchors of a group stream past the group's candidates, which come first."""
    def searched(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, part, held = None, None, []
        for number, kind, batch in _batches(rows):
            if number != group:
                group, part, held = number, None, []
            ids, labels = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            vectors = batch.column(4).flatten().to_numpy().reshape(len(ids), -1)
            if kind == 0:
                held.append((ids, labels, vectors))
                continue
            if part is None:
                if not held:
                    continue
                part, held = Part(*(np.concatenate(c) for c in zip(*held))), []
            for anchor, label, vector, positives in zip(ids.tolist(), labels.tolist(), vectors, batch.column(5).to_pylist()):
                ranges = ANY_SCORE if same else [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
                found = part.search(anchor, label, vector, same, ranges, k)
                sizes = [len(i) for i, _ in found]
                if sum(sizes):
                    of = [None] * sum(sizes) if same else np.repeat([p["id"] for p in positives], sizes).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([anchor] * sum(sizes), pa.int64()), pa.array(of, pa.int64()),
                         pa.array(np.concatenate([i for i, _ in found])), pa.array(np.concatenate([s for _, s in found]).astype(np.int64))],
                        names=["anchor_id", "positive_id", "id", "score"])
    return searched


def hard_negatives(vectors: DataFrame, anchor_every: int = 100, positives: int = 5, k: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of each anchor's positives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are scaled by ``scale`` and rounded down, so scores are exact
    integer inner products; higher ones come first, ties go to the smaller id.
    Anchors are the rows whose id is divisible by ``anchor_every``, their
    positives the first ``positives`` other rows of the same label.  A positive's
    negatives are the first ``k`` rows of other labels that score from ``low``
    to ``high`` percent of it.

    Rows take no part if their id, label, vector or a component is null, a
    component is not finite or beyond 2**26 when scaled, or the vector is empty
    or not of the greatest length.  Rows that repeat an id count as one, the least by label, then
    vector.  Without anchors, positives or negatives the result is empty.
    """
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(scale * x.cast("double")))
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("given"),
                           scaled.alias("v"))
    usable = F.forall("given", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(scale * x.cast("double")) <= LARGEST))
    sound = stored(given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("given") > 0) & usable)
                   .groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v"), "scaled")
    size, = sound.agg(F.max(F.size("v"))).first()
    sound = sound.where(F.size("v") == F.lit(size))
    anchors = sound.where(F.col("id") % anchor_every == 0)
    parts, blocks = max(1, -(-sound.count() // PART_ROWS)), max(1, -(-anchors.count() // ANCHOR_BLOCK))
    share = F.xxhash64("id")

    def searched(asked: DataFrame, same: bool, count: int) -> DataFrame:
        """Every block of anchors meets every part of the vectors; the best of all parts are merged."""
        candidates = sound.select(F.pmod(share, F.lit(parts)).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                  F.lit(0).alias("kind"), "id", "label", "v", F.array().cast("array<struct<id:long,score:long>>").alias("positives"))
        asking = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1))).alias("part"), F.pmod(share, F.lit(blocks)).cast("int").alias("block"),
                              F.lit(1).alias("kind"), "id", "label", "v", "positives")
        found = (candidates.union(asking).select((F.col("part") * blocks + F.col("block")).alias("group"), "kind", "id", "label", "v", "positives")
                 .repartition("group").sortWithinPartitions("group", "kind")
                 .mapInArrow(_search(same, count, low, high), "anchor_id long, positive_id long, id long, score long"))
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    near = stored(searched(anchors.withColumn("positives", F.array().cast("array<struct<id:long,score:long>>")), True, positives), "positives")
    pairs = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    negatives = searched(anchors.join(pairs, F.col("id") == F.col("anchor_id")), False, k)
    return (negatives.alias("n").join(near.alias("p"), (F.col("n.anchor_id") == F.col("p.anchor_id")) & (F.col("n.positive_id") == F.col("p.id")))
            .select("n.anchor_id", "n.positive_id", "n.rank", F.col("n.id").alias("negative_id"),
                    F.col("p.score").alias("positive_score"), F.col("n.score").alias("negative_score")))
