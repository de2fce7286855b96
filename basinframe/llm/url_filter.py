"""URL filter: host and path rules, and gradient-boosted trees on lexical features for the rest.

URLs that a rule judges are the labelled ones; the trees learn from them what
blocked URLs look like and judge every URL that no rule fits.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinframe.llm.storage import ascii_lower, stored

FEATURES = ["url_length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "suffix_pages", "suffix_blocked"]
FOLDS = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.coalesce(ascii_lower(F.regexp_extract(url, pattern, 1)), F.lit("")),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]], result: int) -> Column:
    """The longest rule that fits, or its verdict: ``result`` picks the entry of (rule, verdict)."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule[0].partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        chosen = F.when(fits, F.lit(rule[result])).otherwise(chosen)
    return chosen


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    each = F.transform(F.array_distinct(F.split(text, "")), lambda c: size - F.length(F.replace(text, c, F.lit(""))))
    total = F.aggregate(F.filter(each, lambda n: n > 0), F.lit(0.0), lambda a, n: a + n * F.log2(n.cast("double")))
    return F.when(size > 0, F.log2(size.cast("double")) - total / size).otherwise(0.0)


def _lexical(pages: DataFrame, id_col: str, url_col: str, rules: list[tuple[str, str]]) -> DataFrame:
    host, path = url_parts(F.col(url_col))
    url, size = F.coalesce(F.col("url"), F.lit("")), F.greatest(F.length("url"), F.lit(1))
    parts = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                         host.alias("host"), path.alias("path"))
    return parts.select(
        "id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules, 0).alias("rule"),
        fitting_rule(F.col("host"), F.col("path"), rules, 1).alias("given"),
        F.substring_index("host", ".", -1).alias("suffix"), F.xxhash64("url").alias("draw"),
        F.pmod(F.xxhash64("url", F.lit("fold")), F.lit(FOLDS)).alias("fold"),
        F.length("url").cast("double").alias("url_length"),
        (F.length("path") - F.length(F.replace(F.col("path"), F.lit("/"), F.lit("")))).cast("double").alias("depth"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / size).alias("digit_ratio"), _entropy(F.col("url")).alias("entropy"),
        F.length(F.regexp_replace(url, "[^=]", "")).cast("double").alias("parameters"),
        (F.length(F.regexp_replace("host", "[^.]", "")) + 1).cast("double").alias("host_labels"))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
                training_rows: int = 20_000) -> DataFrame:
    """One row per page row: id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    ``rules`` holds (``host/path``, ``allow`` or ``block``); a rule fits its host
    and all subdomains where the path starts with the rule's, and the longest
    wins.  Pages without a fitting rule get the trees' verdict; the
    probability is null where a rule decides.  The trees are fitted on at most
    about ``training_rows`` of the pages that rules judge, drawn by a hash of
    the URL; both verdicts weigh the same.  Without judged pages of both kinds every other page takes the only
    verdict seen, or ``allow``.
    """
    found = stored(_lexical(pages, id_col, url_col, rules), "urls")
    blocked = (F.col("given") == "block").cast("double")
    whole = Window.partitionBy("suffix")
    counts = found.groupBy("suffix", "fold").agg(F.count(F.lit(1)).alias("pages"), F.count("given").alias("known"), F.coalesce(F.sum(blocked), F.lit(0.0)).alias("bad"))
    seen = stored(counts.select("suffix", "fold", "pages", "known", "bad", *[
        (F.sum(c).over(whole) - F.col(c)).alias(f"other_{c}") for c in ("pages", "known", "bad")]), "suffixes")
    pages_all, known, bad = seen.agg(F.sum("pages"), F.sum("known"), F.sum("bad")).first()
    if not known or bad in (0, known):
        other = "block" if known and bad else "allow"
        return found.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("given", F.lit(other)).alias("verdict"),
                            F.lit(None).cast("double").alias("block_probability"))
    # Suffixes are judged by the other folds' pages, so a page's own label does not show in its features.
    table = found.join(seen.drop("pages", "known", "bad"), ["suffix", "fold"]).select(
        "id", "host", "path", "rule", "given", "draw", *FEATURES[:-2],
        F.log2((F.col("other_pages") + 1) / F.lit(float(pages_all))).alias("suffix_pages"),
        ((F.col("other_bad") + 10 * bad / known) / (F.col("other_known") + 10)).alias("suffix_blocked"))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    share = min(1.0, training_rows / known)
    training = stored(assembled.where(F.col("given").isNotNull() & (F.pmod("draw", F.lit(1_000_003)) < share * 1_000_003))
                      .select("features", blocked.alias("label"),
                              F.when(blocked == 1, known / (2 * bad)).otherwise(known / (2 * (known - bad))).alias("weight"))
                      .repartition(4, "features"), "training")
    model = GBTClassifier(weightCol="weight", maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(training)
    scored = model.transform(assembled)
    return scored.select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("given", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("given").isNull(), vector_to_array("probability")[1]).alias("block_probability"))
