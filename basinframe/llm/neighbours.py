"""Approximate nearest neighbours by multiprobe p-stable hashing, with exact reranking.

Vectors are put on a sphere where the largest inner product is the smallest
distance, projected on random directions and cut into slots.  A query visits
perturbed buckets in the order of their estimated chance of holding a
neighbour, until the chances add up to the wanted success.  Queries whose
neighbours are fewer or farther than expected are compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinframe.llm.storage import stored

# Queries that one task compares at a time, and rows of the sample that sets the neighbour distance.
QUERY_BLOCK, SAMPLE = 16_384, 2_000
REACH = 2
_cdf = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))), otypes=[float])


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0))


class Hashes:
    """Random projections of one fitted index, the same on every machine."""

    def __init__(self, size: int, norm: float, near: float, tables: int, width: float, directions: int, success: float):
        rng = np.random.default_rng(12)
        self.norm, self.near, self.width, self.tables = norm, near, width, tables
        self.lines = [np.linalg.qr(rng.standard_normal((size + 1, size + 1)))[0][:, :min(directions, size + 1)] * sqrt(size + 1)
                      for _ in range(tables)]
        self.offsets = rng.random((tables, self.lines[0].shape[1])) * width
        self.mixer = rng.integers(1, 1 << 62, self.lines[0].shape[1]) | 1
        # Chance that one table must reach, for all of them together to reach the wanted success.
        self.success = 1 - (1 - success) ** (1 / tables)

    def placed(self, vectors: np.ndarray, table: int, queries: bool) -> np.ndarray:
        """Projections in slot widths."""
        size = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit = vectors / (size if queries else self.norm)
        rest = np.zeros_like(size) if queries else np.sqrt(np.maximum(0, 1 - (size / self.norm) ** 2))
        return (np.hstack((unit, rest)) @ self.lines[table] + self.offsets[table]) / self.width

    def bucket(self, slots: np.ndarray, table: int) -> np.ndarray:
        return (slots.astype(np.int64) * self.mixer).sum(axis=-1) * self.tables + table

    def probes(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Buckets that each query visits, most promising first."""
        places = self.placed(vectors, table, True)
        slots = np.floor(places)
        steps = np.arange(-REACH, REACH + 1)
        edges = (slots - places)[..., None] + np.arange(-REACH, REACH + 2)
        chance = np.diff(_cdf(edges * self.width / self.near), axis=-1)
        out = []
        for slot, one in zip(slots, chance):
            joint, moves = one[0], steps[:, None]
            for next_ in one[1:]:
                joint = np.outer(joint, next_).ravel()
                moves = np.hstack((np.repeat(moves, len(steps), axis=0), np.tile(steps, len(moves))[:, None]))
            order = np.argsort(-joint, kind="stable")
            some = order[:int(np.searchsorted(np.cumsum(joint[order]), self.success)) + 1]
            out.append(self.bucket(slot + moves[some], table))
        return out


def nearest(vectors: DataFrame, query_every: int = 20, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            success: float = 0.97, tables: int = 2, directions: int = 5) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query: ``query_id``, ``rank``, id and ``score``.

    Queries are the rows whose id is divisible by ``query_every``; every other
    row is a candidate.  Ties go to the smaller id.  ``success`` is the estimated
    chance of finding a neighbour; where neighbours are no nearer than most
    rows, that takes a good share of all buckets.  The expected distance of a
    neighbour comes from a sample of at most 2,000 vectors; all are indexed.
    Queries with fewer than ``k`` results, or whose last one lies beyond that
    distance, get exact results.
    Rows with a null id, and vectors that are null, empty, zero, of another length than
    the longest or not finite throughout, take no part.  Repeated ids count once, with their best score.
    """
    given = F.col(vector_col)
    sound = vectors.select(F.col(id_col).cast("long").alias("id"), given.cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & (F.size("v") > 0) & F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sound = stored(sound, "vectors")
    size, = sound.agg(F.max(F.size("v"))).first()
    fields = f"query_id long, rank int, {id_col} long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], fields)
    sound = sound.where(F.size("v") == size)
    rows, queries, norm = sound.agg(F.count(F.lit(1)), F.count(F.when(F.col("id") % query_every == 0, 1)), F.max(F.sqrt(
        F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()
    sample = np.array([r[0] for r in sound.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").collect()])
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    # Each sampled vector's neighbours are as far as they are; most queries must be served, not the densest.
    close = np.sort(np.where(np.eye(len(sample), dtype=bool), -1, unit @ sample.T / norm), axis=1)[:, ::-1]
    typical = np.quantile(close[:, min(len(sample) - 1, int(len(sample) * k / rows))], 0.1)
    near = max(0.05, sqrt(max(0.0, 2 - 2 * typical)))
    index = Hashes(size, norm, near, tables, 1.5 * near, directions, success)
    blocks, parts = -(-queries // QUERY_BLOCK), max(8, -(-rows * tables // 20_000))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per table and block for candidates; per table and part for queries, with the buckets they visit."""
        for batch in batches:
            ids, v = batch.column(0).to_numpy(), _matrix(batch.column(1))
            for table in range(tables):
                bucket = index.bucket(np.floor(index.placed(v, table, False)), table)
                for block in range(blocks):
                    group = (bucket % parts) * blocks + block
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group), pa.array(np.ones(len(ids), np.int32)), batch.column(0), batch.column(1),
                         pa.array(bucket[:, None].tolist(), pa.list_(pa.int64()))], names=["group", "kind", "id", "v", "buckets"])
                asked = np.flatnonzero(ids % query_every == 0)
                out = {"group": [], "at": [], "buckets": []}
                for at, visited in zip(asked, index.probes(v[asked], table)):
                    part = visited % parts
                    order = np.argsort(part, kind="stable")
                    for some in np.split(visited[order], np.flatnonzero(np.diff(part[order])) + 1):
                        out["group"].append(int(some[0] % parts * blocks + ids[at] // query_every % blocks))
                        out["at"].append(at)
                        out["buckets"].append(some)
                if out["at"]:
                    chosen = pa.array(out["at"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(out["group"]), pa.array(np.zeros(len(chosen), np.int32)), batch.column(0).take(chosen),
                         batch.column(1).take(chosen), pa.array(out["buckets"], pa.list_(pa.int64()))],
                        names=["group", "kind", "id", "v", "buckets"])

    def best(q: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((ids, -scores, q))
        q, ids, scores = q[order], ids[order], scores[order]
        first = np.flatnonzero(np.concatenate(([True], q[1:] != q[:-1])))
        place = np.arange(len(q)) - np.repeat(first, np.diff(np.append(first, len(q))))
        return q[place < k], ids[place < k], scores[place < k]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Within each group queries come first and stay; candidates stream past them."""
        state: dict = {"group": None}

        def begin(group: int) -> None:
            state.update(group=group, ids=[], v=[], buckets=[], ready=False, kept=(np.empty(0, np.int64),) * 2 + (np.empty(0),))

        def finish() -> Iterator[pa.RecordBatch]:
            if state["group"] is not None and len(state["kept"][0]):
                q, ids, scores = state["kept"]
                yield pa.RecordBatch.from_arrays([pa.array(state["ids"][q]), pa.array(ids), pa.array(scores)], names=["query_id", "id", "score"])

        def candidates(ids: np.ndarray, v: np.ndarray, bucket: np.ndarray) -> None:
            if not state["ready"]:
                if not state["ids"]:
                    return
                state.update(ready=True, ids=np.concatenate(state["ids"]), v=np.concatenate(state["v"]))
                state["known"], flat = np.unique(np.concatenate([b for some in state["buckets"] for b in some]), return_inverse=True)
                sizes = [len(b) for some in state["buckets"] for b in some]
                state["visits"] = np.zeros((len(state["ids"]), len(state["known"]) + 1), bool)
                state["visits"][np.repeat(np.arange(len(sizes)), sizes), flat] = True
                state["least"] = np.full(len(state["ids"]), -np.inf)
            if isinstance(state["ids"], list):
                return
            place = np.minimum(np.searchsorted(state["known"], bucket), len(state["known"]) - 1)
            place = np.where(state["known"][place] == bucket, place, len(state["known"]))
            scores = state["v"] @ v.T
            # Rounding may set a product of whole matrices apart from that of two vectors, which counts.
            slack = 1e-9 * norm * norm
            q, c = np.nonzero(state["visits"][:, place] & (scores >= state["least"][:, None] - slack) & (state["ids"][:, None] != ids))
            exact = np.concatenate([np.einsum("ij,ij->i", state["v"][q[s:s + 65536]], v[c[s:s + 65536]]) for s in range(0, len(q), 65536)] or [np.empty(0)])
            old = state["kept"]
            state["kept"] = best(np.concatenate((old[0], q)), np.concatenate((old[1], ids[c])), np.concatenate((old[2], exact)))
            found, number = np.unique(state["kept"][0], return_counts=True)
            last = np.cumsum(number) - 1
            state["least"][found[number == k]] = state["kept"][2][last[number == k]]

        for batch in batches:
            groups, kinds = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            cuts = [0, *(np.flatnonzero((np.diff(groups) != 0) | (np.diff(kinds) != 0)) + 1).tolist(), len(groups)]
            for start, end in zip(cuts, cuts[1:]):
                for at in range(start, end, 512):
                    part = batch.slice(at, min(512, end - at))
                    if groups[at] != state["group"]:
                        yield from finish()
                        begin(groups[at])
                    ids, v = part.column(2).to_numpy(), _matrix(part.column(3))
                    if kinds[at] == 0:
                        state["ids"].append(ids)
                        state["v"].append(v)
                        state["buckets"].append([np.asarray(b) for b in part.column(4).to_numpy(zero_copy_only=False)])
                    else:
                        candidates(ids, v, part.column(4).flatten().to_numpy())
        yield from finish()

    layout = "group long, kind int, id long, v array<double>, buckets array<long>"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def ranked(placed: DataFrame) -> DataFrame:
        found = (placed.repartition("group").sortWithinPartitions("group", "kind")
                 .mapInArrow(compared, "query_id long, id long, score double"))
        return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    near_ones = stored(ranked(sound.mapInArrow(indexed, layout)), "neighbours")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    asked = sound.where(F.col("id") % query_every == 0).groupBy(F.col("id").alias("query_id")).agg(F.max(length).alias("length"))
    reached = near_ones.groupBy("query_id").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("last"))
    open_ = stored(asked.join(reached, "query_id", "left").where(
        F.col("found").isNull() | (F.col("found") < k) | (F.col("last") < (1 - near * near / 2) * norm * F.col("length")))
        .select("query_id"), "open-queries")
    left = open_.count()
    # Every block of open queries meets every share of the vectors, all in one bucket.
    sides, shares = max(1, -(-left // QUERY_BLOCK)), max(8, -(-rows // 20_000))
    side, share = F.pmod(F.xxhash64("id"), F.lit(sides)), F.pmod(F.xxhash64("id"), F.lit(shares))
    bucket = F.array(F.lit(0).cast("long")).alias("buckets")

    def dealt(some: DataFrame, kind: int, own: Column, others: int, group: Callable[[Column, Column], Column]) -> DataFrame:
        return (some.select("id", "v", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other"))
                .select(group(F.col("own"), F.col("other")).cast("long").alias("group"), F.lit(kind).alias("kind"), "id", "v", bucket))

    results = near_ones
    if left:
        queries_left = sound.join(open_, sound["id"] == open_["query_id"], "left_semi")
        everything = dealt(queries_left, 0, side, shares, lambda own, other: other * sides + own).union(
            dealt(sound, 1, share, sides, lambda own, other: own * sides + other))
        results = near_ones.join(open_, "query_id", "left_anti").unionByName(ranked(everything))
    return results.select("query_id", "rank", F.col("id").alias(id_col), "score")
