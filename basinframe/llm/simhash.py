"""Near-duplicate documents by SimHash: word-shingle fingerprints within a Hamming radius.

Fingerprints are compared bit-sliced: a bucket's fingerprints are stored as
64 vertical bit planes, one machine word holds one bit of 64 fingerprints, and
carry-save counters add up 64 distances at once.  A block of comparisons is
abandoned as soon as every distance in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.llm.components import connected_components
from basinframe.llm.storage import stored

SEED = 42
# Members of one bucket that are compared in one go; larger buckets are split into pairs of chunks.
CHUNK = 4096
# Distinct fingerprints per bucket that random ones may reach before longer keys are used.
FULL_BUCKET = 4000
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of one UTF-8 text, as an unsigned 64-bit integer.

    A-Z are lower-cased and words are runs without ASCII white space.  A bit is
    set if it is set in over half of the shingles' XXH64 hashes.  A text of
    fewer words is one shingle; one without words, or null, has fingerprint 0.
    """
    found = text.lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = (ends - 1).tolist()[min(words, len(found)) - 1:]
    counts, total = np.zeros(64, np.int64), len(last)
    digest = xxhash.xxh64_digest
    for at in range(0, total, 1 << 15):
        hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts[at:], last[at:at + (1 << 15)])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """One row per document: its id and ``fingerprint`` as a signed 64-bit integer."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))],
                                             names=["id", "fingerprint"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(hashed, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def key_masks(distinct: int, radius: int, full: int = FULL_BUCKET) -> list[int]:
    """Bit masks such that two fingerprints within the radius agree under at least one.

    The 64 bits are cut into blocks.  ``radius`` differing bits spoil at most as
    many blocks, so the pair agrees on all others; every choice of that many
    blocks is one mask.  More blocks give longer keys and more masks; the fewest
    are used that keep random buckets below ``full`` for this many fingerprints.
    """
    for spare in range(1, 5):
        blocks = radius + spare
        edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
        parts = [((1 << (e - s)) - 1) << s for s, e in zip(edges, edges[1:])]
        masks = [sum(chosen) for chosen in combinations(parts, spare)]
        if distinct >> min(m.bit_count() for m in masks) <= full:
            break
    return masks


def signed(mask: int) -> int:
    """The signed 64-bit integer with the same bits."""
    return mask - (1 << 64) if mask >> 63 else mask


def _more_than(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the comparisons whose counter exceeds the radius."""
    more, same = over.copy(), ~over
    for place in reversed(range(len(counters))):
        if radius >> place & 1:
            same &= counters[place]
        else:
            more |= same & counters[place]
            same &= ~counters[place]
    return more


def within_radius(marks: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix of the pairs of ``marks`` at most ``radius`` bits apart, packed 64 to a word by row."""
    n = len(marks)
    words = -(-n // 64)
    bits = np.unpackbits(marks.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    planes = np.zeros((64, words * 8), np.uint8)
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    planes[:, :packed.shape[1]] = packed
    planes = planes.view("<u8")
    flips = np.where(bits.astype(bool), _ALL, np.uint64(0))
    lanes = np.zeros(words * 8, np.uint8)
    own = np.packbits(np.ones(n, np.uint8), bitorder="little")
    lanes[:len(own)] = own
    lanes = lanes.view("<u8")
    near = np.zeros((n, words), np.uint64)
    step = max(1, (1 << 16) // words)
    for at in range(0, n, step):
        flip = flips[at:at + step]
        counters = [np.zeros((len(flip), words), np.uint64) for _ in range((radius + 1).bit_length())]
        over = np.zeros((len(flip), words), np.uint64)
        for plane in range(64):
            carry = planes[plane] ^ flip[:, plane, None]
            for counter in counters:
                carried = counter & carry
                counter ^= carry
                carry = carried
            over |= carry
            if plane % 8 == 7:
                alive = ~_more_than(counters, over, radius) & lanes
                if plane < 63 and int(np.bitwise_count(alive).sum()) == 0:
                    break
        near[at:at + step] = alive
    return near


def spanning_links(marks: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (member, root) that join every group of ``marks`` connected within the radius.

    A group of n members gives n - 1 links, however many pairs are near.
    """
    near = within_radius(marks, radius)
    places = np.arange(near.shape[1] * 64)
    open_ = np.ones(len(marks), bool)
    links = []
    for root in np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1):
        if not open_[root]:
            continue
        open_[root] = False
        front = np.array([root])
        while len(front):
            row = np.bitwise_or.reduce(near[front], axis=0)
            seen = places[np.unpackbits(row.view(np.uint8), bitorder="little").astype(bool)]
            front = seen[open_[seen]]
            open_[front] = False
            links.extend((int(m), int(root)) for m in front)
    return links


def _bucket_links(radius: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read rows sorted by bucket; a bucket may run over several batches."""
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(keys: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
            large = ends - starts > 1
            a, b = [], []
            for s, e in zip(starts[large].tolist(), ends[large].tolist()):
                group = marks[s:e]
                for member, root in spanning_links(group.view(np.uint64), radius):
                    a.append(int(group[member]))
                    b.append(int(group[root]))
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate((held_keys, batch.column(0).to_numpy(zero_copy_only=False)))
            marks = np.concatenate((held, batch.column(1).to_numpy(zero_copy_only=False)))
            if not len(keys):
                continue
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield links(keys[:whole], marks[:whole])
            held_keys, held = keys[whole:], marks[whole:]
        if len(held):
            yield links(held_keys, held)

    return linked


def fingerprint_links(distinct: DataFrame, count: int, radius: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within the radius of each other.

    ``distinct`` has one column ``fingerprint`` without repeats.  Buckets hold
    fingerprints that agree under a mask.  A bucket above the chunk size is cut
    into chunks by hash and every pair of chunks is a bucket of its own, so a
    group of any size is spread over tasks.
    """
    masks = key_masks(count, radius)
    keyed = distinct.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(signed(m)))
        for i, m in enumerate(masks)])).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), chunks).cast("int")
    spread = (keyed.join(sizes, "key")
              .select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
              .select(F.when((F.col("own") == 0) & (F.col("other") == 0), F.col("key"))
                      .otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
                      .alias("bucket"), "fingerprint"))
    return (spread.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_bucket_links(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 4, radius: int = 4) -> DataFrame:
    """One row per document row: id, ``fingerprint`` (signed 64-bit) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id that links reach, itself included.
    Equal fingerprints are compared once, however many documents share them.
    Texts that are null, empty or without words have fingerprint 0 and link as
    any other.  Repeated rows stay.  A null id takes the component's smallest
    id, which is null only where no member has one.
    """
    marks = stored(fingerprints(docs, id_col, text_col, words), "fingerprints").withColumnRenamed(id_col, "id")
    classes = stored(marks.groupBy("fingerprint").agg(F.min("id").alias("least")), "classes")
    links = fingerprint_links(classes.select("fingerprint"), classes.count(), radius)
    roots = connected_components(links, "a", "b").toDF("fingerprint", "root")
    linked = classes.join(roots, "fingerprint")
    groups = linked.groupBy("root").agg(F.min("least").alias("component"))
    named = linked.join(groups, "root").select("fingerprint", "component")
    return (marks.join(classes.join(named, "fingerprint", "left")
                       .select("fingerprint", F.coalesce("component", "least").alias("component_id")), "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = 4, radius: int = 4) -> DataFrame:
    """Keep one document of every near-duplicate group, the one with the smallest id.

    All columns stay as they are.  Where several rows repeat that id, or have
    none, only one of them stays.
    """
    found = near_duplicates(docs, id_col, text_col, words, radius)
    kept = stored(found.where(F.col(id_col).eqNullSafe(F.col("component_id")))
                  .groupBy(F.col(id_col).alias("kept_id")).agg(F.count(F.lit(1)).alias("rows")), "kept")
    rows = docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi")
    return rows if kept.where("rows > 1").isEmpty() else rows.dropDuplicates([id_col])
