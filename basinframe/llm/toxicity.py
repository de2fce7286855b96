"""Toxicity by a classifier chain: one linear model per category, each fed the categories before it.

Later models are trained on out-of-fold probabilities of the earlier ones, so
they learn from predictions as uncertain as those that they will see.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.llm.storage import stored
from basinframe.llm.tokens import LETTERS, text_groups, word_hashes


def _hits(texts: list[bytes], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ascending ``known`` word hashes each text holds: text numbers and places."""
    words, owner = word_hashes(texts, LETTERS)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    hit = known[at] == words
    both = np.unique(owner[hit] * len(known) + at[hit])
    return both // len(known), both % len(known)


def telling_words(sample: DataFrame, categories: list[str], most: int) -> np.ndarray:
    """Hashes of the words whose presence tells most about any category, by chi-square, ascending."""
    flags = ", ".join(f"c{i} double" for i in range(len(categories)))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch.column(0)):
                words, owner = word_hashes(texts, LETTERS)
                order = np.lexsort((words, owner))
                words, owner = words[order], owner[order]
                new = np.concatenate((np.ones(min(1, len(words)), bool), (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])))
                rows = pa.array(owner[new] + start)
                yield pa.RecordBatch.from_arrays([pa.array(words[new].view(np.int64)), *(c.take(rows) for c in batch.columns[1:])],
                                                 names=["word", *(f"c{i}" for i in range(len(categories)))])

    total, *yes = sample.agg(F.count(F.lit(1)), *[F.sum(c) for c in categories]).first()
    counts = (sample.select("text", *categories).mapInArrow(present, f"word long, {flags}").groupBy("word")
              .agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(categories))]).where("n >= 3"))
    scores = []
    for i, y in enumerate(yes):
        expected = F.col("n") * (y / total)
        scores.append((F.col(f"c{i}") - expected) ** 2 / (expected * (1 - F.col("n") / (total + 1)) + 1e-9))
    best = {r[0] for s in scores for r in counts.orderBy(s.desc(), "word").limit(most).select("word").collect()}
    return np.sort(np.array([*best], np.int64).view(np.uint64))


class Chain:
    """Fitted weights: per category one per word, one per earlier category, and a constant."""

    def __init__(self, words: np.ndarray, weights: list[np.ndarray]):
        self.words, self.weights = words, weights

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        owner, place = _hits(texts, self.words) if len(self.words) else (np.empty(0, np.int64),) * 2
        earlier = np.zeros((len(texts), 0))
        for w in self.weights:
            logit = np.bincount(owner, w[place], minlength=len(texts)) + earlier @ w[len(self.words):-1] + w[-1]
            earlier = np.hstack((earlier, 1 / (1 + np.exp(-np.clip(logit, -50, 50)))[:, None]))
        return earlier


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
              training_rows: int = 20_000, words: int = 1_000, folds: int = 3) -> Chain:
    """Fit the chain on at most about ``training_rows`` labelled documents, drawn by a hash of the id.

    ``labels`` has the id and one 0/1 column per category, in the chain's order; rows with a null
    label are left out.  A category without both labels in the sample gets its constant share.
    """
    judged = labels.select(F.col(id_col).alias("judged"), *[F.col(c).cast("double").alias(c) for c in categories]).dropna().dropDuplicates(["judged"])
    share = min(1.0, training_rows / max(1, judged.count()))
    judged = judged.where(F.pmod(F.xxhash64("judged"), F.lit(1_000_003)) < 1_000_003 * share)
    sample = stored(docs.select(F.col(id_col).alias("judged"), F.col(text_col).alias("text"))
                    .join(F.broadcast(stored(judged, "judged")), "judged"), "sample")
    if sample.isEmpty():
        return Chain(np.empty(0, np.uint64), [np.array([0.0] * i + [-50.0]) for i in range(len(categories))])
    known = telling_words(sample, categories, words)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch.column(1)):
                table = np.zeros((len(texts), len(known)))
                if len(known):
                    table[_hits(texts, known)] = 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array([*table], pa.list_(pa.float64())),
                     *(c.slice(start, len(texts)) for c in batch.columns[2:])], names=["judged", "x", *categories])

    kind = sample.schema["judged"].dataType.simpleString()
    table = sample.select("judged", "text", *categories).mapInArrow(
        dense, f"judged {kind}, x array<double>, " + ", ".join(f"`{c}` double" for c in categories))
    table = stored(table.withColumn("fold", F.pmod(F.xxhash64("judged", F.lit(1)), F.lit(folds))).repartition(4, "judged"), "features")
    weights = []
    for i, category in enumerate(categories):
        total, yes = table.agg(F.count(F.lit(1)), F.sum(category)).first()
        if yes in (0, total):
            weights.append(np.array([0.0] * (len(known) + i) + [50.0 if yes else -50.0]))
            table = table.withColumn("x", F.concat("x", F.array(F.lit(1.0 if yes else 0.0))))
            continue
        ready = table.withColumns({"features": array_to_vector("x"), "weight": F.when(F.col(category) == 1, total / (2 * yes)).otherwise(total / (2 * (total - yes)))})
        learner = LogisticRegression(labelCol=category, weightCol="weight", regParam=0.0004, elasticNetParam=0.5, maxIter=40, standardization=False)
        model = learner.fit(ready)
        weights.append(np.append(model.coefficients.toArray(), model.intercept))
        if i + 1 < len(categories):
            parts = [learner.fit(ready.where(F.col("fold") != f)).transform(ready.where(F.col("fold") == f)) for f in range(folds)]
            unseen = parts[0]
            for part in parts[1:]:
                unseen = unseen.union(part)
            table = stored(unseen.select("judged", F.concat("x", F.array(vector_to_array("probability")[1])).alias("x"), *categories, "fold"), "features")
    return Chain(known, weights)


def classify(docs: DataFrame, chain: Chain, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: id and the probability of each category.  Null texts have no words."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *map(pa.array, chain.probabilities(texts).T.copy())],
                                                 names=["id", *(f"p{i}" for i in range(len(categories)))])

    scored = source.mapInArrow(judge, f"id {kind}, " + ", ".join(f"p{i} double" for i in range(len(categories))))
    return scored.select(F.col("id").alias(id_col), *[F.col(f"p{i}").alias(c) for i, c in enumerate(categories)])
