"""The corpus operators applied to whole stored tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe.llm import (bpe, decontaminate, language_model, line_dedup, neighbours, personal_data as pii, quality, secrets, simhash, toxicity,
                            url_filter)
from basinframe.session import share_package
from basinframe.sources.tables import read_table

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
CATEGORIES = ["low_quality", "toxic"]
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return read_table(spark, folder, name)


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR'].rstrip('/')}/{TOKENIZER}"


def fuzzy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat, or nearly repeat, earlier ones, and how many went."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs, count_col="lines_dropped")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by rules first and boosted trees for the rest."""
    return url_filter.judged_urls(_table(spark, folder, "pages"), URL_RULES)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def linked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and digests of where they stand."""
    found = secrets.secret_spans(_table(spark, folder, "documents"))
    counts = [_count(kind) for kind, *_ in secrets.STRONG]
    base = secrets.written_spans(F.col("strong"))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        secrets.written_spans(F.array_sort(F.concat("strong", "linked"))).alias("spans"))


def _count(kind: str):
    return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document and whether the draw keeps it."""
    found = quality.resampled(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return found.select("doc_id", "log_weight", "selected")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model that saw four fifths of them."""
    return language_model.held_out_scores(_table(spark, folder, "documents")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in spans shared with benchmark items, and which items."""
    found = decontaminate.contaminated_words(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), query_every=20, k=20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each category for every document, and whether it counts as toxic."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scores = toxicity.classify(docs, toxicity.fit_chain(docs, labels, CATEGORIES), CATEGORIES)
    return scores.select("doc_id", F.col("low_quality").alias("p_low_quality"), F.col("toxic").alias("p_toxic"),
                         (F.col("toxic") >= 0.5).alias("toxic"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and the text that they decode to, as digests."""
    return digests(bpe.encode_and_decode(_table(spark, folder, "documents"), tokenizer_path()))


def digests(encoded: DataFrame) -> DataFrame:
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and where it stands."""
    found = pii.personal_spans(_table(spark, folder, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.written_spans(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        secrets.written_spans(F.array_sort(F.concat("base", "linked"))).alias("spans"))
