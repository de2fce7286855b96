"""Quality selection by importance resampling.

Two generative models of hashed n-grams, one of good texts and one of all raw
texts, give each document an importance weight: how much likelier its n-grams
are under the first.  Gumbel noise on the logarithm of the weights and a top-k
cut draw that many documents without replacement, in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe.llm.storage import stored, text_key
from basinframe.llm.tokens import SIGNS, mix, text_groups, word_hashes

BITS = 16
BUCKETS = 1 << BITS


def ngram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, signs and pairs of them, and each one's text number.

    A pair of equal words has a bucket of its own whatever the word, so texts
    that repeat themselves look alike.
    """
    words, owner = word_hashes(texts, SIGNS)
    inside = owner[1:] == owner[:-1]
    left, right = words[:-1][inside], words[1:][inside]
    pairs = np.where(left == right, np.uint64(1), mix(left * np.uint64(3) + right))
    shift = np.uint64(64 - BITS)
    return (np.concatenate((words >> shift, mix(pairs) >> shift)).astype(np.int64), np.concatenate((owner, owner[1:][inside])))


def ngram_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts; the result has a fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, group in text_groups(batch.column(0)):
                total += np.bincount(ngram_buckets(group)[0], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for bucket, n in texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def log_weights(docs: DataFrame, ratio: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: id, text ``key`` and ``log_weight``, 0 for a text without words."""
    source = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch.column(2)):
                buckets, owner = ngram_buckets(texts)
                weight = np.bincount(owner, ratio[buckets], minlength=len(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), batch.column(1).slice(start, len(texts)), pa.array(weight)],
                                                 names=["id", "key", "log_weight"])

    return source.mapInArrow(weigh, f"id {kind}, key long, log_weight double")


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value, found by counting in ever finer intervals."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    left = k
    while low < high:
        step = (high - low) / 1024
        if step == 0 or low + step == low:
            break
        inside = values.where((F.col(column) >= low) & (F.col(column) <= high))
        slot = F.least(F.floor((F.col(column) - low) / step), F.lit(1023)).alias("slot")
        found = inside.groupBy(slot).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(found.collect(), key=lambda r: -r["slot"]):
            if left <= row["n"]:
                low, high = row["low"], row["high"]
                break
            left -= row["n"]
    return low


def gumbel_noise(*keys: Column, seed: int = 5) -> Column:
    """Standard Gumbel noise that the same row always gets."""
    even = (F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return -F.log(-F.log(even))


def resampled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", good_col: str = "quality",
              sample_size: int | None = None, training_rows: int = 20_000) -> DataFrame:
    """One row per document row: id, text ``key``, ``log_weight`` and ``selected``.

    The target model learns from at most about ``training_rows`` documents with
    label 1, the raw model from every document.  ``sample_size`` is k of the
    draw; without it, k is the number of documents whose weight lies above the
    cut that parts labelled good and bad documents best.  Without labelled good
    documents all are selected.  Null and empty texts weigh 0.  Rows of equal id
    and text share their fate, so ties at the cut all stay.
    """
    judged = labels.select(F.col(id_col).alias("judged"), (F.col(good_col) == 1).alias("good")).where("judged is not null and good is not null")
    judged = judged.groupBy("judged").agg(F.min("good").alias("good"))
    total = judged.count()
    part = F.pmod(F.xxhash64("judged"), F.lit(1_000_003)) < 1_000_003 * min(1.0, training_rows / max(1, total))
    sample = F.broadcast(stored(judged.where(part), "judged"))
    chosen = docs.select(F.col(id_col).alias("judged"), F.col(text_col).alias("text")).join(sample, "judged")
    target, raw = ngram_counts(chosen.where("good")), ngram_counts(docs, text_col)
    spread = 0.5
    ratio = (np.log((target + spread) / (target.sum() + spread * BUCKETS)) - np.log((raw + spread) / (raw.sum() + spread * BUCKETS))
             if target.sum() else np.zeros(BUCKETS))
    weights = stored(log_weights(docs, ratio, id_col, text_col), "weights")
    if not target.sum():
        return weights.select(F.col("id").alias(id_col), "key", "log_weight", F.lit(True).alias("selected"))
    if sample_size is None:
        known = np.array(weights.join(sample, F.col("id") == F.col("judged")).select("log_weight", F.col("good").cast("double")).collect())
        sample_size = weights.where(F.col("log_weight") >= best_cut(known[:, 0], known[:, 1] == 1)).count()
    drawn = stored(weights.withColumn("drawn", F.col("log_weight") + gumbel_noise("id", "key")), "drawn")
    least = kth_largest(drawn, "drawn", sample_size) if sample_size else float("inf")
    return drawn.select(F.col("id").alias(id_col), "key", "log_weight", (F.col("drawn") >= least).alias("selected"))


def best_cut(values: np.ndarray, good: np.ndarray) -> float:
    """The cut with the best mean of the shares of good values above and bad ones below it."""
    order = np.argsort(values)
    values, good = values[order], good[order]
    bad_below = np.concatenate(([0], np.cumsum(~good))) / max(1, (~good).sum())
    good_above = 1 - np.concatenate(([0], np.cumsum(good))) / max(1, good.sum())
    at = int(np.argmax(bad_below + good_above))
    return float(values[0]) if at == 0 else float(values[-1]) if at == len(values) else float(values[at - 1] + values[at]) / 2


def select_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The selected documents with all their columns."""
    kept = resampled(docs, labels, id_col, text_col, **options).where("selected").select(F.col(id_col).alias("_id"), F.col("key").alias("_key"))
    return docs.join(kept.distinct(), docs[id_col].eqNullSafe(F.col("_id")) & (text_key(docs[text_col]) == F.col("_key")), "left_semi")
