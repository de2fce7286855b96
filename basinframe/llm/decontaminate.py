"""Benchmark decontamination by winnowing: find every long word span that a corpus shares with test items.

Of every run of consecutive word hashes the smallest k-gram hash is kept, so
two texts that share a span of ``window`` words keep at least one common hash
at the same place in it.  Documents and items meet on these few hashes only;
the hits are then extended to whole windows and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe.llm.storage import ascii_lower, once, stored, text_key

# ASCII characters that part words; everything outside ASCII belongs to words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bits of a fingerprint that hold the word's place in its text; no text can have more words.
PLACE_BITS = 30


def word_array(text: Column) -> Column:
    """Lower-cased words of a text; none for null."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _minima(words: Column, gram: int, span: int) -> Column:
    """Winnowed fingerprints of an array of words, hash above place.

    ``span`` words hold ``span - gram + 1`` grams; the smallest of each span's
    grams stays, the leftmost of equals.
    """
    n, choices = F.size(words), span - gram + 1

    def gram_at(i: Column) -> Column:
        parts = [F.get(words, i + F.lit(j)) for j in range(gram)]
        high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(*parts), PLACE_BITS + 1), PLACE_BITS)
        return high.bitwiseOR(i.cast("long"))

    grams = F.transform(F.sequence(F.lit(0), n - gram), gram_at)
    smallest = grams if choices == 1 else once(grams, lambda g: F.array_distinct(F.transform(
        F.sequence(F.lit(0), n - span), lambda i: F.least(*[F.get(g, i + F.lit(j)) for j in range(choices)]))))
    return F.when(n >= span, smallest).otherwise(F.array().cast("array<long>"))


def _gram(span: int, window: int) -> int:
    """Words per gram: half of a full window; the whole of a shorter one, which one gram must find."""
    return (span + 1) // 2 if span == window else span


def _fingerprints(words: Column, spans: list[int], window: int) -> Column:
    """Array of the kept fingerprints: span length, hash and the place of its gram."""
    return F.concat(*[F.transform(_minima(words, _gram(span, window), span), lambda v: F.struct(
        F.lit(span).alias("span"), F.shiftright(v, PLACE_BITS).alias("hash"),
        v.bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias("place"))) for span in spans])


def _windows(words: Column, start: Column, span: Column) -> Column:
    """Words of a window, joined.  ``slice`` would copy the whole text for each window."""
    return F.array_join(F.transform(F.sequence(start, start + span - 1), lambda i: F.get(words, i)), " ")


def contaminated_words(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """One row per document row: id, text ``key``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window.  A document word inside any occurrence of a window is
    hit.  ``spans`` lists the windows found as (first word, words), from 0;
    ``item_ids`` the items they come from, as sorted text.  Null texts have no
    words.  Items without an id mark words but are not listed; items that
    repeat an id count once.  Documents that repeat an id are kept apart by
    their texts.
    """
    tests = stored(items.select(F.col(item_id_col).cast("string").alias("item"),
                                word_array(F.col(item_text_col)).alias("words")).where(F.size("words") > 0), "items")
    lengths = sorted(r[0] for r in tests.select(F.least(F.size("words"), F.lit(window))).distinct().collect())
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", text_key(F.col("text")))
    none = F.array()
    if not lengths:
        return source.select(F.col("id").alias(id_col), "key", F.size(word_array(F.col("text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                              none.cast("array<string>").alias("item_ids"),
                              none.cast("array<struct<start:int,words:int>>").alias("spans"))
    long_enough = tests.withColumn("span", F.least(F.size("words"), F.lit(window)))
    wanted = stored(long_enough.select("span", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("span"))).alias("at"),
                                       "words")
                    .select("span", _windows(F.col("words"), F.col("at"), F.col("span")).alias("content"))
                    .distinct(), "windows")
    owners = (long_enough.select("item", "span", "words",
                                 F.explode(F.sequence(F.lit(0), F.size("words") - F.col("span"))).alias("at"))
              .select("item", _windows(F.col("words"), F.col("at"), F.col("span")).alias("content"))
              .groupBy("content").agg(F.collect_set("item").alias("items")))
    owners = stored(wanted.join(owners, "content").select("content", "items"), "owners")
    marks = stored(wanted.select(F.explode(_fingerprints(F.split("content", " "), lengths, window)).alias("f"))
                   .select("f.span", "f.hash").distinct().withColumn("known", F.lit(True)), "marks")
    # One more entry per document, of span 0, carries its number of words through the join.
    prints = source.select("id", "key", F.explode(once(word_array(F.col("text")), lambda words: F.concat(
        F.array(F.struct(F.lit(0).alias("span"), F.size(words).cast("long").alias("hash"), F.lit(0).alias("place"))),
        _fingerprints(words, lengths, window)))).alias("f")).select("id", "key", "f.*")
    whole = F.col("span") == 0
    met = stored(prints.join(marks, ["span", "hash"], "left").where(whole | F.col("known"))
                 .groupBy("id", "key").agg(F.max(F.when(whole, F.col("hash"))).alias("n_words"),
                                           F.count(F.when(whole, 1)).alias("rows"),
                                           F.collect_set(F.when(~whole, F.struct("place", "span"))).alias("hits")), "hits")
    # A window holds the gram that was kept for it, which tells where the window can start.
    starts = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.transform(
        F.sequence(F.greatest(h["place"] - F.when(h["span"] == window, window - _gram(window, window)).otherwise(0),
                              F.lit(0)), h["place"]),
        lambda s: F.struct(s.alias("start"), h["span"].alias("words"))))))
    texts = (source.alias("d").join(met.where(F.size("hits") > 0).select("id", "key", "hits").alias("m"), F.col("d.id").eqNullSafe(F.col("m.id")) & (F.col("d.key") == F.col("m.key")))
              .select("d.id", "d.key", "text", "hits"))
    near = texts.select("id", "key", F.explode(once(word_array(F.col("text")), lambda words: F.transform(
        F.filter(starts, lambda s: s["start"] + s["words"] <= F.size(words)),
        lambda s: F.struct(s.alias("span"), _windows(words, s["start"], s["words"]).alias("content"))))).alias("w"))
    found = (near.select("id", "key", "w.span", "w.content").join(owners, "content")
             .groupBy("id", "key").agg(F.array_sort(F.collect_set("span")).alias("spans"),
                                       F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")), lambda a, s: F.struct(
        F.greatest(a["end"], s["start"] + s["words"]).alias("end"),
        (a["total"] + F.greatest(F.lit(0), s["start"] + s["words"] - F.greatest(a["end"], s["start"]))).alias("total")),
        lambda a: a["total"].cast("long"))
    return (met.drop("hits").withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).alias("c").join(found.alias("f"), F.col("c.id").eqNullSafe(F.col("f.id")) & (F.col("c.key") == F.col("f.key")), "left")
            .select(F.col("c.id").alias(id_col), F.col("c.key").alias("key"), "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", none.cast("array<string>")).alias("item_ids"),
                    F.coalesce("spans", none.cast("array<struct<start:int,words:int>>")).alias("spans")))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         window: int = 10, **item_columns) -> DataFrame:
    """The documents, with all their columns, that share no window of words with an item."""
    found = contaminated_words(docs.select(id_col, text_col), items, id_col, text_col, window=window, **item_columns)
    leaks = stored(found.where("n_hit > 0").select(F.col(id_col).alias("_id"), F.col("key").alias("_key")).distinct(), "leaks")
    return docs.join(leaks, docs[id_col].eqNullSafe(F.col("_id")) & (text_key(docs[text_col]) == F.col("_key")), "left_anti")
