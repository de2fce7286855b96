"""Fuzzy line deduplication across a corpus.

Lines are compared in lower case.  Lines that share a key are compared by
edit similarity; of every connected group one occurrence stays, the first.
Keys come from MinHashes of word pairs, which an edit changes only
where it stands.  Short lines have few such pairs and share pieces instead: of
one piece more than the edits allowed, one is in both lines.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from basinframe.llm import edits
from basinframe.llm.components import connected_components
from basinframe.llm.simhash import signed
from basinframe.llm.storage import once, stored, text_key

# Candidate lines, 8 bytes each, that may be broadcast; more are joined by shuffle.
BROADCAST_LINES = 2_000_000
# Lines of one block that meet all its others in one task.
MEETING = 1024
# MinHashes stand in a grid of ROWS x SIDE; a key takes one of each row, and two keys share one at most.
ROWS, SIDE, SLOPES = 3, 5, 3
KEYS = [[row * SIDE + (slope * row + first) % SIDE for row in range(ROWS)] for slope in range(SLOPES) for first in range(SIDE)]
# A line whose pairs of words occur this many times on average is repetitive.
REPETITIVE = 1.5
# Longest line whose pieces are keys.
SHORT = 24


def normalised_lines(text: Column) -> Column:
    """Lower-cased lines without blanks at their ends."""
    return F.transform(F.split(F.lower(text), "\n"), lambda line: F.trim(line))


def _edits(size: Column, similarity: float) -> Column:
    """Edits that two lines may differ in, the longer one of this size."""
    return F.floor(size * (1 - similarity) + 1e-9).cast("int")


def _min_hash_keys(hashed: DataFrame) -> DataFrame:
    """Keys ``(line, block)`` from rows ``(line, h)``."""
    seeds = [signed(0x9E3779B97F4A7C15 * (i + 1) % (1 << 64)) for i in range(ROWS * SIDE)]
    least = hashed.groupBy("line").agg(*[F.min(F.col("h").bitwiseXOR(F.lit(seed))).alias(f"m{i}") for i, seed in enumerate(seeds)])
    return least.select("line", F.explode(F.array(*[F.xxhash64(F.lit(n), *[f"m{i}" for i in key]) for n, key in enumerate(KEYS)])).alias("block"))


def _pair_keys(lines: DataFrame) -> DataFrame:
    """Rows ``(line, block)``: the keys of every line from its pairs of neighbouring words.

    Lines that repeat few pairs get further keys, for which the first, second
    and later occurrences of a pair differ: one new word would else outweigh all others.
    """
    pairs = once(F.split("written", " "), lambda words: F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))))
    hashed = lines.select("line", pairs.alias("hashes"))
    repetitive = hashed.where(once(F.col("hashes"), lambda h: F.size(h) > REPETITIVE * F.size(F.array_distinct(h))))
    counted = repetitive.dropDuplicates(["line"]).select("line", F.explode("hashes").alias("h")).groupBy("line", "h").count()
    numbered = (counted.select("line", "h", F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("n"))
                .select("line", F.xxhash64("h", "n").alias("h")))
    return _min_hash_keys(hashed.select("line", F.explode("hashes").alias("h"))).union(_min_hash_keys(numbered))


def _piece_keys(lines: DataFrame, similarity: float) -> DataFrame:
    """Rows ``(line, block)`` for short lines, such that all similar ones share a block.

    The longer line of a pair is cut into one piece more than edits are allowed.
    Some piece is untouched and has at most as many edits before it as pieces,
    so the other line holds it at most that many places away.
    """
    text = F.col("written")

    def pieces(size: Column) -> Column:
        count = _edits(size, similarity) + 1

        def moved(i: Column) -> Column:
            start, end = (F.floor(n * size / count).cast("int") for n in (i, i + 1))
            # Only pieces that lie within the line: cut-off ones would be equal in unlike lines.
            whole = F.filter(F.sequence(-i, i), lambda by: (start + by >= 0) & (end + by <= F.length(text)))
            return F.transform(whole, lambda by: F.xxhash64(size, i, text.substr(start + by + 1, end - start)))

        return F.flatten(F.transform(F.sequence(F.lit(0), count - 1), moved))

    longest = F.least(F.lit(SHORT), F.floor(F.length(text) / similarity + 1e-9).cast("int"))
    blocks = F.flatten(F.transform(F.sequence(F.length(text), longest), pieces))
    return (lines.where(F.length("written") <= SHORT).select("line", "written")
            .select("line", F.explode(F.array_distinct(blocks)).alias("block")))


@F.arrow_udf(BooleanType())
def _within(a: pa.Array, b: pa.Array, most: pa.Array) -> pa.Array:
    return pa.array(edits.within(a.to_pylist(), b.to_pylist(), most.to_numpy(zero_copy_only=False)))


def _similar(a: Column, b: Column, similarity: float) -> Column:
    """Edit distance over the longer length, at most ``1 - similarity``; lines are compared in whole, however long they are."""
    size = F.greatest(F.length(a), F.length(b))
    most = _edits(size, similarity)
    return (size - F.least(F.length(a), F.length(b)) <= most) & _within(a, b, most)


def similar_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of different lines, by hash, that link all similar ones which share a block.

    ``lines`` has normalised texts, ``written``, and their hashes, ``line``; texts may repeat.
    Every line of a block is compared with the block's first.  Lines that are
    not linked after that are compared with each other, so a large group of
    near copies costs one comparison a line and no link is lost.
    """
    keyed = _pair_keys(lines).union(_piece_keys(lines, similarity))
    # One shuffle brings a block together; most blocks hold one line and end here.
    block = Window.partitionBy("block").orderBy("line")
    members = stored(keyed.select("block", "line", F.first("line").over(block).alias("a"), F.lag("line").over(block).alias("before"))
                     .where("line <> a and line <> before").select("block", "a", F.col("line").alias("b")), "members")
    first = stored(members.select("a", "b").distinct(), "pairs")
    wanted = stored(first.select(F.col("a").alias("line")).union(first.select("b")).distinct(), "wanted")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_LINES else wanted
    texts = stored(lines.select("line", "written").join(wanted, "line", "left_semi").dropDuplicates(["line"]), "texts")

    # A few long lines take most of the time, so pairs are dealt out anew before they are compared.
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    links = stored(first.join(texts.select(F.col("line").alias("a"), F.col("written").alias("text_a")), "a")
                   .join(texts.select(F.col("line").alias("b"), F.col("written").alias("text_b")), "b")
                   .repartition(parts, "a", "b")
                   .where(_similar(F.col("text_a"), F.col("text_b"), similarity)).select("a", "b"), "links")
    roots = connected_components(links, "a", "b").toDF("line", "root")
    # The first line of a block is done with; all others that are still apart meet.
    grouped = (members.select("block", F.col("b").alias("line")).join(roots, "line", "left")
               .select("block", "line", F.coalesce("root", "line").alias("root")))
    mixed = (grouped.groupBy("block").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count(F.lit(1)).alias("size"))
             .where("least <> most").select("block", F.ceil(F.col("size") / MEETING).alias("parts")))
    apart = stored(grouped.join(mixed, "block").join(texts, "line").select("block", "parts", "root", "line", "written"), "apart")
    # Lines travel once a block and are compared where they meet, so no table of pairs arises.
    one = apart.select(F.col("block").alias("block_a"), F.pmod("line", "parts").alias("part_a"),
                       F.col("root").alias("root_a"), F.col("line").alias("a"), F.col("written").alias("text_a"))
    other = apart.select(F.col("block").alias("block_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part_b"),
                         F.col("root").alias("root_b"), F.col("line").alias("b"), F.col("written").alias("text_b"))
    facing = ((F.col("block_a") == F.col("block_b")) & (F.col("part_a") == F.col("part_b")) & (F.col("a") < F.col("b"))
              & (F.col("root_a") != F.col("root_b")) & _similar(F.col("text_a"), F.col("text_b"), similarity))
    met = one.repartition(parts, "block_a", "part_a").join(other.repartition(parts, "block_b", "part_b"), facing)
    return links.union(stored(met.select("a", "b").distinct(), "links"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   similarity: float = 0.8) -> DataFrame:
    """One row per document with lines to drop: ``id``, ``key`` of its text, and ``dropped`` line numbers from 0.

    Every occurrence but the first goes, by document id, then line number.
    Blank lines are never dropped.
    """
    source = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    written = source.select("id", "key", F.posexplode(normalised_lines(F.col("text"))).alias("line_no", "written")).where("written <> ''")
    lines = written.withColumn("line", F.xxhash64("written"))
    # Where lines stand is kept apart from what they say; texts are read again where they are compared.
    placed = stored(lines.select("id", "key", "line_no", "line"), "lines")
    roots = connected_components(similar_lines(lines.select("line", "written"), similarity), "a", "b").toDF("line", "root")
    repeated = placed.groupBy("line").count().where("count > 1").select("line", F.col("line").alias("self"))
    groups = stored(repeated.join(roots, "line", "full").select("line", F.coalesce("root", "self").alias("group")), "groups")
    held = placed.join(groups, "line").select("id", "key", "line_no", "group")
    first = held.groupBy("group").agg(F.min(F.struct("id", "key", "line_no")).alias("first"))
    return (held.join(first, "group").where(~F.struct("id", "key", "line_no").eqNullSafe(F.col("first")))
            .groupBy("id", "key").agg(F.sort_array(F.collect_set("line_no")).alias("dropped")))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = 0.8, count_col: str | None = None) -> DataFrame:
    """All document rows and columns, with the text freed of lines that occur before in the corpus.

    ``count_col`` adds the number of lines dropped.  A document that only
    repeats others keeps its row with an empty text.  Null texts stay null.
    Rows of equal id and text are one document, and lose the same lines.
    """
    dropped = repeated_lines(docs, id_col, text_col, similarity).toDF("_id", "_key", "_dropped")
    joined = docs.join(dropped, docs[id_col].eqNullSafe(F.col("_id")) & (text_key(docs[text_col]) == F.col("_key")), "left")
    kept = F.array_join(F.filter(
        F.split(text_col, "\n"), lambda line, i: ~F.array_contains("_dropped", i)), "\n")
    text = F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(kept)
    columns = [text.alias(text_col) if c == text_col else docs[c] for c in docs.columns]
    return joined.select(*columns, *([F.coalesce(F.size("_dropped"), F.lit(0)).alias(count_col)] if count_col else []))
