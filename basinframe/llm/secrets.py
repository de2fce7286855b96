"""Secret scans that link the parts of a credential.

Strong patterns (an assignment to a secret's name, an access identifier, a long
hexadecimal run) are reported on their own.  Weak candidates (an account name, a
40-character key, an endpoint) are common in harmless text; they are reported
only where complementary parts lie within the same scope of characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinframe.llm.storage import stored, text_key

# Kind, role, pattern, the group whose length counts and its least length; listed in order of output.
STRONG = [
    ("assign", "secret",
     r"""(?:(?i)(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", "identifier", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "secret", r"[0-9a-f]{24,}", 0, 24),
]
WEAK = [
    ("account", "identifier", r"""(?i)(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([a-z0-9._@-]+)""", 1, 3),
    ("key", "secret", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("endpoint", "endpoint", r"""[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\s"'<>]+""", 0, 8),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]
SPAN = "array<struct<start:int,place:int,kind:string,end:int,role:string>>"


def _spans(text: Column, kind: str, role: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one pattern with code-point offsets, end exclusive.

    Splitting by the pattern gives the text between matches, so running sums of
    lengths give every match's place.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    counted = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    moved = F.aggregate(
        F.arrays_zip(between.alias("gap"), whole.alias("size"), counted.alias("counted")),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found")),
        lambda a, m: F.struct(
            (a["at"] + m["gap"] + F.coalesce(m["size"], F.lit(0))).alias("at"),
            F.when(m["counted"] >= least, F.concat(a["found"], F.array(F.struct(
                (a["at"] + m["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("place"), F.lit(kind).alias("kind"),
                (a["at"] + m["gap"] + m["size"]).alias("end"), F.lit(role).alias("role"))))).otherwise(a["found"]).alias("found")),
        lambda a: a["found"])
    return F.when(text.rlike(pattern), moved).otherwise(F.array().cast(SPAN))


def _all_spans(text: Column, patterns: list[tuple]) -> Column:
    return F.array_sort(F.concat(*[_spans(text, *p) for p in patterns]))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 300) -> DataFrame:
    """One row per document row: id, ``strong`` and ``linked``, arrays of spans by start, then kind.

    An account name is reported if a secret starts within ``scope`` characters of its start,
    a key if an identifier or endpoint does, an endpoint if both an identifier
    and a secret do.  Null and empty texts have no spans.  Documents that
    repeat an id are kept apart by their texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = stored(docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"),
                                 _all_spans(text, STRONG).alias("strong"), _all_spans(text, WEAK).alias("weak")), "spans")
    parts = (scanned.where((F.size("weak") > 0) & (F.size("strong") + F.size("weak") > 1)).dropDuplicates(["id", "key"])
             .select("id", "key", F.explode(F.concat("strong", "weak")).alias("s")))
    near = Window.partitionBy("id", "key").orderBy("s.start").rangeBetween(-scope, scope)

    def has(role: str) -> Column:
        return F.max(F.col("s.role") == role).over(near)

    linked = (parts.select("id", "key", "s", has("identifier").alias("identifier"), has("secret").alias("secret"),
                           has("endpoint").alias("endpoint"))
              .where(F.col("s.place") >= len(STRONG))
              .where(F.when(F.col("s.role") == "identifier", F.col("secret"))
                     .when(F.col("s.role") == "secret", F.col("identifier") | F.col("endpoint"))
                     .otherwise(F.col("identifier") & F.col("secret")))
              .groupBy("id", "key").agg(F.array_sort(F.collect_list("s")).alias("linked")))
    return (scanned.alias("a").join(linked.alias("b"), F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.key") == F.col("b.key")), "left")
            .select(F.col("a.id").alias(id_col), "strong", F.coalesce("linked", F.array().cast(SPAN)).alias("linked")))


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
