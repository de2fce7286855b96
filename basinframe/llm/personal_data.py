"""Personal data in texts, found by patterns and by the words that stand before them.

E-mail addresses, IP addresses, payment cards and phone numbers have forms of
their own.  Other numbers and codes look like any number; they count as
personal where they stand in contexts that otherwise hold known personal data.
Known entities score the contexts they occur in, good contexts score the
unknown numbers in them, and these score further contexts, for a few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe.llm.spans import matches
from basinframe.llm.storage import once, stored, text_key

# Kinds with their patterns, in order of output.  Possessive repeats keep long runs of digits from being tried again.
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
# Numbers and codes that no pattern tells from harmless ones: up to three capitals, then five digits or more with signs between.
UNKNOWN = r"(?<![A-Za-z0-9./+-])[A-Z]{0,3}[0-9](?:[./-]?[0-9]){4,}+(?![A-Za-z0-9@])"
SPAN = "array<struct<start:int,place:int,kind:string,end:int>>"
ENTRY = "array<struct<start:int,place:int,end:int,instance:long,contexts:array<long>>>"


def _holds(kind: str, found: Column) -> Column:
    """What a match must fulfil besides its pattern."""
    def digits(text: Column) -> Column:
        return F.regexp_replace(text, "[^0-9]+", "")

    if kind == "ip":
        return found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return once(digits(found), lambda d: F.length(d).between(14, 19) & F.call_function("luhn_check", d))
    if kind == "phone":
        return F.length(digits(found)).between(10, 15)
    return F.lit(True)


def _contexts(before: Column) -> Column:
    """Keys of the last word and of the last two words before an entity."""
    words = F.split(F.trim(F.lower(F.right(before, F.lit(60)))), r"\s+")
    last = once(words, lambda w: F.slice(w, F.greatest(F.size(w) - 1, F.lit(1)), 2))
    return once(last, lambda w: F.transform(w, lambda _, i: F.xxhash64(F.array_join(F.slice(w, -(i + 1), i + 1), " "))))


def _entries(text: Column, pattern: str, place: int, kind: str | None) -> Column:
    found = matches(text, pattern)
    if kind:
        found = F.filter(found, lambda m: _holds(kind, m["found"]))
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"),
        F.xxhash64(F.lower(m["found"])).alias("instance"),
        F.when(F.trim(m["before"]) == "", F.array().cast("array<long>")).otherwise(_contexts(m["before"])).alias("contexts"))).cast(ENTRY)


def _discovered(entries: DataFrame, rounds: int, confidence: float, least: int) -> DataFrame:
    """Rows ``(instance, place)``: unknown instances and the kind that their contexts give them."""
    edges = stored(entries.select("e.instance", "e.place", F.explode("e.contexts").alias("context"))
                   .groupBy("context", "instance").agg(F.min("place").alias("place"))
                   .withColumn("place", F.when(F.col("place") < len(KINDS), F.col("place"))), "contexts")
    known = edges.withColumn("score", F.col("place").isNotNull().cast("double"))
    found = None
    for _ in range(rounds):
        # The share of a context's different instances that are of one kind, as far as they are known.
        sums = [F.sum(F.when(F.col("place") == i, F.col("score")).otherwise(0.0)) for i in range(len(KINDS))]
        scored = (known.groupBy("context").agg(F.count(F.lit(1)).alias("all"), F.array(*sums).alias("sums"))
                  .select("context", "all", F.array_max("sums").alias("most"), F.array_position("sums", F.array_max("sums")).alias("at"))
                  .select("context", (F.col("at") - 1).cast("int").alias("kind"), "most", (F.col("most") / (F.col("all") + 1)).alias("share"))
                  .where((F.col("share") >= confidence) & (F.col("most") >= least)))
        found = stored(edges.where("place is null").join(scored, "context").groupBy("instance")
                       .agg(F.max_by("kind", F.struct("share", -F.col("kind"))).alias("kind"),
                            (1 - F.exp(F.sum(F.log(1 - F.col("share"))))).alias("chance")), "found")
        known = edges.join(found, "instance", "left").select(
            "context", "instance", F.coalesce("place", "kind").alias("place"),
            F.when(F.col("place").isNotNull(), 1.0).otherwise(F.coalesce("chance", F.lit(0.0))).alias("score"))
    return found.select("instance", F.col("kind").alias("place"))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3,
                   confidence: float = 0.8, least: int = 4) -> DataFrame:
    """One row per document row: id, ``base`` and ``linked``, arrays of spans by start, then kind.

    ``base`` holds what the patterns find, ``linked`` the numbers and codes
    outside it that contexts reveal.  A context is the last word, or the last
    two words, before an entity.  It counts if at least ``least`` different
    entities of one kind stand in it and make up the share ``confidence`` of all
    numbers and entities there.  Null and empty texts have no spans, an empty
    table gives an empty result.  Documents that repeat an id are kept apart
    by their texts; copies of a text add nothing to a context's score.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = stored(docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"),
        F.array_sort(F.concat(*[_entries(text, pattern, i, kind) for i, (kind, pattern) in enumerate(PATTERNS.items())])).alias("known"),
        _entries(text, UNKNOWN, len(KINDS), None).alias("unknown")), "entities")
    apart = F.when(F.size("unknown") > 0, F.filter("unknown", lambda u: ~F.exists(
        "known", lambda k: (k["start"] < u["end"]) & (u["start"] < k["end"])))).otherwise(F.col("unknown"))
    entries = scanned.select("id", "key", F.explode(F.concat("known", apart)).alias("e"))
    new = _discovered(entries, rounds, confidence, least)
    linked = (entries.where(F.col("e.place") == len(KINDS)).distinct().select("id", "key", "e.start", "e.end", "e.instance")
              .join(new, "instance").groupBy("id", "key").agg(F.collect_list(F.struct("start", "place", "end")).alias("linked")))

    def named(spans: Column) -> Column:
        kinds = F.array(*[F.lit(k) for k in KINDS])
        return F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["place"].alias("place"), F.get(kinds, s["place"]).alias("kind"), s["end"].alias("end"))).cast(SPAN))

    return (scanned.alias("a").join(linked.alias("b"), F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.key") == F.col("b.key")), "left")
            .select(F.col("a.id").alias(id_col), named(F.col("known")).alias("base"),
                    F.coalesce(named(F.col("linked")), F.array().cast(SPAN)).alias("linked")))
