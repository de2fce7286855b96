"""Interpolated modified Kneser-Ney bigram model, counted in Spark and read by memory map.

Three passes over the texts: count words, count word pairs, score.  Counts lie
in the shared folder as sorted arrays of hashes, cut into shards by hash; tasks
map them into memory, so executors share the pages and none loads a whole model.
"""

from __future__ import annotations

import io
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe.llm.storage import shared_folder, stored
from basinframe.llm.tokens import mix, text_groups, word_hashes

# Hash that stands for the end of a text, and for what precedes its first word.
END = np.uint64(0xE2D0F7E7)  << np.uint64(32)
# Words or pairs that one shard holds at most on average, and words counted before a task hands counts on.
SHARD, FLUSH = 1 << 20, 1 << 22
_SPREAD = 0x9E3779B97F4A7C15
_GATHER = pow(_SPREAD, -1, 1 << 64)


def _with_ends(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with one end after each, and the places of the ends."""
    hashes, owner = word_hashes(texts)
    ends = np.searchsorted(owner, np.arange(len(texts)), side="right")
    return np.insert(hashes, ends, END), ends + np.arange(len(texts))


def _pairs(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each token with the one before it, 32 bits of either's hash, spread over all 64 bits."""
    before = np.concatenate(([END], tokens[:-1]))
    before[ends[:-1] + 1] = END
    return ((before & np.uint64(0xFFFFFFFF00000000)) | (tokens >> np.uint64(32))) * np.uint64(_SPREAD)


def _counted(texts: DataFrame, pairs: bool, shard_bits: int) -> DataFrame:
    """Partial counts ``(shard, key, n)`` of words or pairs, summed over a few million tokens at a time."""
    def counts(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        shards = (keys >> np.uint64(64 - shard_bits)).astype(np.int32) if shard_bits else np.zeros(len(keys), np.int32)
        return pa.RecordBatch.from_arrays([pa.array(shards), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))],
                                          names=["shard", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, group in text_groups(batch.column(0)):
                tokens, ends = _with_ends(group)
                held.append(_pairs(tokens, ends) if pairs else tokens)
                size += len(tokens)
                if size >= FLUSH:
                    yield counts(held)
                    held, size = [], 0
        if held:
            yield counts(held)

    return texts.mapInArrow(count, "shard int, key long, n long")


def _save(folder: str, name: str, array: np.ndarray) -> None:
    system, path = pa.fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    data = io.BytesIO()
    np.save(data, array)
    # A repeated task writes the same bytes, and the move puts them in place at once.
    with tempfile.NamedTemporaryFile() as unique:
        part = f"{path}/_{unique.name.rsplit('/', 1)[-1]}"
    with system.open_output_stream(part) as file:
        file.write(data.getbuffer())
    system.move(part, f"{path}/{name}.npy")


def _mapped(folder: str, name: str) -> np.ndarray | None:
    """A saved array mapped into memory; from a remote store by way of an unnamed local file."""
    system, path = pa.fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}.npy"
    if system.get_file_info(path).type == pa.fs.FileType.NotFound:
        return None
    if isinstance(system, pa.fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with tempfile.NamedTemporaryFile() as local, system.open_input_stream(path) as file:
        while block := file.read(1 << 24):
            local.write(block)
        local.flush()
        return np.load(local.name, mmap_mode="r")


class Shards:
    """Sorted hash arrays of one kind, cut by the leading bits of the hash."""

    def __init__(self, folder: str, kind: str, bits: int, columns: int):
        self.folder, self.kind, self.bits, self.columns = folder, kind, bits, columns
        self.open: dict[int, tuple] = {}

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values of ascending keys, one row each; zeros where a key is absent."""
        out = np.zeros((len(keys), self.columns))
        edges = np.searchsorted(keys >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1)) if self.bits else [0, len(keys)]
        for shard in np.flatnonzero(np.diff(edges)).tolist():
            if shard not in self.open:
                self.open[shard] = _mapped(self.folder, f"{self.kind}-{shard}-keys"), _mapped(self.folder, f"{self.kind}-{shard}-values")
            known, values = self.open[shard]
            if known is None or not len(known):
                continue
            wanted = keys[edges[shard]:edges[shard + 1]]
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = known[at] == wanted
            out[edges[shard]:edges[shard + 1]][hit] = values[at[hit]]
        return out


def _by_shard(rows: DataFrame, shards: int, work, schema: str) -> DataFrame:
    """Hand each shard's rows, as one record batch, to ``work(shard, table)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finish() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            yield from work(held[0].column(0)[0].as_py(), table)

        for batch in batches:
            places = batch.column(0).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
            for start, end in zip(cuts, cuts[1:]):
                if end == start:
                    continue
                if held and held[0].column(0)[0].as_py() != places[start]:
                    yield from finish()
                    held.clear()
                held.append(batch.slice(start, end - start))
        if held:
            yield from finish()

    return rows.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(run, schema)


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, n = keys[order], table["n"].to_numpy()[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(n, starts)


def discounts(n: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts of counts 1, 2 and 3 or more, from the number of counts 1 to 4.

    Tables too small or even for the estimate take 0.5, 1 and 1.5 instead.
    """
    if min(n) == 0:
        return [0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return [d if 0 < d < k else k / 2 for k, d in enumerate(found, 1)]


def _level(n: Column, most: int = 3) -> list[Column]:
    """How many counts are 1, 2, and so on; the last stands for all above."""
    return [F.count(F.when(n == k if k < most else n >= most, 1)) for k in range(1, most + 1)]


class Model:
    """Where the fitted arrays lie and the few numbers that scoring needs beside them."""

    def __init__(self, folder: str, word_bits: int, pair_bits: int, tokens: int, distinct: int,
                 pair_discounts: list[float], floor: float):
        self.folder, self.word_bits, self.pair_bits = folder, word_bits, pair_bits
        self.tokens, self.distinct, self.pair_discounts, self.floor = tokens, distinct, pair_discounts, floor


def fit(texts: DataFrame, text_col: str = "text") -> Model:
    """Count all texts and store the model in the shared folder.

    Nothing is pruned, so the arrays grow with the text.  Pair counts know a word
    by 32 bits of its hash; word counts use all 64.
    """
    source = texts.select(F.col(text_col).alias("text"))
    folder = shared_folder(texts.sparkSession, "language-model")
    partial = stored(_counted(source, False, 8), "words")
    words = stored(partial.groupBy("key").agg(F.sum("n").alias("n")), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    word_bits, pair_bits = ((max(1, size) // SHARD).bit_length() for size in (distinct, tokens))

    def pair_shard(shard: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, n = _summed(table)
        _save(folder, f"pairs-{shard}-keys", keys)
        _save(folder, f"pairs-{shard}-values", n.astype(np.uint32)[:, None])
        plain = keys * np.uint64(_GATHER)
        first, last = plain >> np.uint64(32), plain & np.uint64(0xFFFFFFFF)
        for word, sides in ((first, True), (last, False)):
            order = np.argsort(word, kind="stable")
            starts = np.flatnonzero(np.concatenate(([True], np.diff(word[order]) != 0)))
            sums = [np.add.reduceat(v[order].astype(np.int64), starts) for v in
                    ((n, n == 1, n == 2, n >= 3, n == 3, n == 4) if sides else (np.ones(len(n)),))]
            zero = np.zeros(len(starts), np.int64)
            sums = [*sums, zero] if sides else [*[zero] * 6, *sums]
            yield pa.RecordBatch.from_arrays([pa.array(word[order][starts].astype(np.int64)), *map(pa.array, sums)],
                                             names=["word", "total", "n1", "n2", "n3", "just3", "just4", "before"])

    sides = _by_shard(_counted(source, True, pair_bits), 1 << pair_bits, pair_shard,
                      "word long, total long, n1 long, n2 long, n3 long, just3 long, just4 long, before long")
    # ``before``: how many different words a word follows; the rest describe it as the first of a pair.
    sides = stored(sides.groupBy("word").agg(*[F.sum(c).alias(c) for c in sides.columns[1:]]), "sides")
    n1, n2, n3, n4, *levels = sides.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n1", "n2", "just3", "just4")],
                                        *_level(F.col("before"), 5)[:4], *_level(F.col("before")),
                                        F.coalesce(F.sum("before"), F.lit(0))).first()
    pair_discounts, low = discounts([n1, n2, n3, n4]), discounts(levels[:4])
    followed = max(1, levels[7])
    floor = sum(d * n for d, n in zip(low, levels[4:7])) / followed / (distinct + 1) or 1 / (distinct + 1)
    discount = F.when(F.col("before") == 1, low[0]).when(F.col("before") == 2, low[1]).otherwise(low[2])
    lower = F.when(F.col("before") > 0, (F.col("before") - discount) / followed).otherwise(0.0) + floor
    back = sum(F.col(c) * d for c, d in zip(("n1", "n2", "n3"), pair_discounts))
    left = F.shiftright("key", 32).bitwiseAND(0xFFFFFFFF)
    table = words.select(left.alias("word"), "key", "n").join(
        sides.select("word", lower.alias("lower"), F.col("total").cast("double").alias("total"),
                     F.when(F.col("total") > 0, back / F.col("total")).otherwise(1.0).alias("back")), "word", "left")
    shard = F.shiftrightunsigned("key", 64 - word_bits).cast("int") if word_bits else F.lit(0)

    def word_shard(shard: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        _save(folder, f"words-{shard}-keys", keys[order])
        _save(folder, f"words-{shard}-values", np.stack([table[c].to_numpy() for c in ("n", "lower", "total", "back")], axis=1)[order])
        yield pa.RecordBatch.from_arrays([pa.array([len(keys)], pa.int64())], names=["words"])

    _by_shard(table.select(shard.alias("shard"), "key", F.col("n").cast("double").alias("n"), "lower", "total", "back"),
              1 << word_bits, word_shard, "words long").agg(F.sum("words")).first()
    return Model(folder, word_bits, pair_bits, tokens, distinct, pair_discounts, floor)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    A text's tokens are its words and one end.  ``score`` is the model's log10
    probability of the text, ``base_score`` that of single words with half a
    count added to each.  Null and empty texts are one end.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    at = vars(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = Model(**at)
        words, pairs = Shards(m.folder, "words", m.word_bits, 4), Shards(m.folder, "pairs", m.pair_bits, 1)
        steps = np.array([0.0, *m.pair_discounts])
        for batch in batches:
            for start, texts in text_groups(batch.column(1)):
                tokens, ends = _with_ends(texts)
                distinct, place = np.unique(tokens, return_inverse=True)
                n, lower, total, back = words.get(distinct).T
                known = n > 0
                lower = np.where(known, lower, m.floor)
                before = np.concatenate(([np.searchsorted(distinct, END)], place[:-1]))
                before[ends[:-1] + 1] = place[ends[0]]
                together, slot = np.unique(_pairs(tokens, ends), return_inverse=True)
                count = pairs.get(together)[slot, 0]
                seen = total[before]
                fresh = seen == 0
                high = (count - steps[np.minimum(count, 3).astype(int)]) / np.where(fresh, 1, seen)
                chance = np.where(fresh, lower[place], high + np.where(fresh, 1, back[before]) * lower[place])
                base = np.log10((n + 0.5) / (m.tokens + 0.5 * (m.distinct + 1)))[place]
                starts = np.concatenate(([0], ends[:-1] + 1))
                size = np.diff(np.append(starts, len(tokens)))
                log = np.add.reduceat(np.log10(chance), starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(size), pa.array(np.add.reduceat(known[place].astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(log), pa.array(10 ** np.minimum(-log / size, 300))],
                    names=["id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    return source.mapInArrow(scored, f"id {kind}, n_tokens long, n_known long, base_score double, score double, "
                                     "perplexity double").withColumnRenamed("id", id_col)


def held_out_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 5, fold: int = 1) -> DataFrame:
    """Fit on all documents but one fold and score every document; adds ``held_out`` and ``train_tokens``.

    A document's fold is the CRC-32 of its id as text; without an id it is trained on.
    """
    out = F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))
    model = fit(docs.where(~out), text_col)
    return score(docs, model, id_col, text_col).withColumns({"held_out": out, "train_tokens": F.lit(model.tokens).cast("long")})
