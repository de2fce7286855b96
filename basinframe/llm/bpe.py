"""Encoding and decoding with a published byte-pair vocabulary, as a streaming transducer.

The tokenizer file lists merges in order of priority.  From that list alone
follows how far text to the right can change a token (``sufficient_lookahead``):
a token that far from the end of what was read is final.  Words are therefore
encoded in windows of fixed size and tokens leave as soon as they are stable,
so the longest word needs no more memory than a short one.  Decoding feeds the
tokens' bytes through an incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters read at a time; texts are cut at white space, which no token spans.
BLOCK = 1 << 16
# Runs without white space whose tokens a worker remembers.
REMEMBERED = 300_000
# Longer words are encoded in windows, shorter ones many at a time.
SHORT = 48
# Texts encoded together, in characters.
BATCH_CHARS = 2 << 20
UNMERGED = 1 << 40


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte value."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: list[int]) -> int:
    """Symbols to the right that can decide whether a token is final.

    ``merges`` holds (left, right, merged) token ids by priority.  New text on
    the right can make the last token merge, which can keep a later merge from
    the token before it, and so on; each step needs a merge of lower priority
    than the last.  The longest such chain is the answer.  ``reach[t]`` is its
    length where token t was the last one touched.
    """
    reach: dict[int, int] = {}
    first: dict[int, int] = {}
    for left, right, merged in merges:
        first.setdefault(merged, left)
        far, part = 0, right
        while part is not None:
            far = max(far, reach.get(part, 0))
            part = first.get(part)
        reach[left] = max(reach.get(left, 0), lengths[left] + far)
    return max(reach.values(), default=0)


class Tokenizer:
    """The parts of a tokenizer file that encoding and decoding need.

    Handles files with NFC, white-space and lower-case normalisation, a split
    pattern, byte-level letters and an end-of-word suffix.
    """

    def __init__(self, description: str):
        parts = json.loads(description)
        model = parts["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        steps = [s["type"] for s in parts["normalizer"]["normalizers"]]
        split, level = parts["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or not split["invert"] or level["type"] != "ByteLevel" \
                or parts["decoder"] is not None:
            raise ValueError("unsupported tokenizer file: other normalisation, splitting or decoding steps")
        self.words = regex.compile(split["pattern"]["Regex"])
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special = special
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        size = max([*vocab.values(), *special.values()]) + 1
        self.pieces = [b""] * size
        lengths = [0] * size
        for token, i in (vocab | special).items():
            self.pieces[i] = token.encode()
            lengths[i] = len(token.removesuffix(suffix)) if suffix else len(token)
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + suffix] for c in letters]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.merges = {(a, b): (rank, merged) for rank, (a, b, merged) in reversed([*enumerate(merges)])}
        self.lookahead = sufficient_lookahead(merges, lengths)
        self.window = max(256, 4 * self.lookahead)
        self.lengths = lengths
        order = sorted((a << 32 | b, rank) for (a, b), (rank, _) in self.merges.items())
        self.pair_codes, self.pair_ranks = np.array(order, np.int64).T.copy()
        self.merged_ids = np.array([m for _, _, m in merges])
        self.inner_ids, self.final_ids = np.array(self.inner), np.array(self.final)
        self.known: dict[str, bytes] = {}

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the merges to one run of symbols, lowest rank first and leftmost among equals."""
        merges, size = self.merges, len(tokens)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        queue = [(*merges[pair], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in merges]
        queue = [(rank, i, merged, pair) for rank, merged, i, pair in queue]
        heapify(queue)
        while queue:
            _, i, merged, pair = heappop(queue)
            j = after[i]
            if j >= size or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j] = merged, -1
            after[i] = after[j]
            if after[j] < size:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < size and (new := (tokens[left], tokens[right])) in merges:
                    heappush(queue, (merges[new][0], left, merges[new][1], new))
        return [t for t in tokens if t >= 0]

    def stream(self, word: bytes) -> Iterator[int]:
        """Tokens of one word of any length; each leaves once no further text can change it."""
        at, size = 0, len(word)
        while at < size:
            end = min(size, at + self.window)
            symbols = [self.inner[b] for b in word[at:end]]
            if end == size:
                symbols[-1] = self.final[word[-1]]
            stable = end - self.lookahead if end < size else end
            for token in self.merge(symbols):
                if at + self.lengths[token] > stable:
                    break
                at += self.lengths[token]
                yield token

    def merge_many(self, words: list[bytes]) -> list[bytes]:
        """Token ids of many short words at once: one row of symbols per word, one merge per row and step."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max())
        column = np.arange(width)
        inside = column < lengths[:, None]
        flat = np.frombuffer(b"".join(words), np.uint8)
        tokens = np.full((len(words), width + 1), -1, np.int64)
        tokens[:, :width][inside] = self.inner_ids[flat]
        rows = np.arange(len(words))
        tokens[rows, lengths - 1] = self.final_ids[flat[np.cumsum(lengths) - 1]]
        ranks = self.rank(tokens[:, :-1], tokens[:, 1:])
        out = np.full((len(words), width), -1, np.int64)
        while len(rows):
            at = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            best = ranks[each, at]
            done = best == UNMERGED
            if done.any():
                out[rows[done]] = tokens[done, :width]
                rows, tokens, ranks, at, best = (x[~done] for x in (rows, tokens, ranks, at, best))
                each = np.arange(len(rows))
                if not len(rows):
                    break
            tokens[each, at] = self.merged_ids[best]
            moved = column > at[:, None]
            tokens[:, :width] = np.where(moved, tokens[:, 1:], tokens[:, :width])
            ranks[:, :-1] = np.where(moved[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = UNMERGED
            ranks[each, at] = self.rank(tokens[each, at], tokens[each, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[each, left] = np.where(at > 0, self.rank(tokens[each, left], tokens[each, left + 1]),
                                         ranks[each, left])
        ends = np.cumsum((out >= 0).sum(axis=1)) * 4
        ids = out[out >= 0].astype("<u4").tobytes()
        return [ids[s:e] for s, e in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Priority of merging each pair; ``UNMERGED`` where the list has no such merge."""
        pairs = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_codes, pairs), len(self.pair_codes) - 1)
        return np.where((self.pair_codes[at] == pairs) & (right >= 0), self.pair_ranks[at], UNMERGED)

    def learn(self, chunks: set[str]) -> None:
        """Remember the tokens of runs without white space."""
        parts = [self.words.findall(c) for c in chunks]
        words = {w: w.encode() for found in parts for w in found}
        short = [(w, b) for w, b in words.items() if len(b) <= SHORT]
        ids = {w: np.fromiter(self.stream(b), "<u4").tobytes() for w, b in words.items() if len(b) > SHORT}
        short.sort(key=lambda pair: len(pair[1]))
        for at in range(0, len(short), 1 << 14):
            some = short[at:at + (1 << 14)]
            ids.update(zip((w for w, _ in some), self.merge_many([b for _, b in some])))
        for chunk, found in zip(chunks, parts):
            self.known[chunk] = b"".join([ids[w] for w in found])

    def blocks(self, text: str) -> Iterator[list[str]]:
        """Normalised runs without white space, a block of the text at a time."""
        at = 0
        while at < len(text):
            end = at + BLOCK
            while end < len(text) and not text[end].isspace():
                end += 1
            block = text[at:end]
            at = end
            if not block.isascii():
                # Letters are lowered one at a time, so a capital sigma never becomes a final one.
                block = unicodedata.normalize("NFC", block).replace("Σ", "σ")
            block = block.lower()
            # ``split`` also parts at four control characters that the vocabulary keeps as symbols.
            odd = any(c in block for c in "\x1c\x1d\x1e\x1f")
            yield self.words.findall(block) if odd else block.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; none for null or white space."""
        out: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []

        def flush() -> None:
            known = self.known
            if len(known) > REMEMBERED:
                known.clear()
            new = {w for _, words in held for w in words if w not in known}
            if new:
                self.learn(new)
            for i, words in held:
                out[i].append(b"".join(map(known.__getitem__, words)))
            held.clear()

        waiting = 0
        for i, text in enumerate(texts):
            text = text or ""
            marked = any(s in text for s in self.special)
            for part in self.specials.split(text) if marked else [text]:
                if marked and part in self.special:
                    flush()
                    out[i].append(np.array([self.special[part]], "<u4").tobytes())
                    continue
                for words in self.blocks(part):
                    held.append((i, words))
                    waiting += len(words)
                    if waiting > BLOCK * 4:
                        flush()
                        waiting = 0
        flush()
        return [b"".join(parts) for parts in out]

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the tokens, set apart by blanks as the vocabulary writes them."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids, pieces = list(ids), self.pieces
        out = [machine.decode((b" " if at else b"") + b" ".join(map(pieces.__getitem__, ids[at:at + BLOCK])))
               for at in range(0, len(ids), BLOCK)]
        return "".join(out) + machine.decode(b"", final=True)


def read_tokenizer(path: str) -> str:
    """Contents of a tokenizer file on any file system that the path names."""
    if "://" in path:
        system, path = pa.fs.FileSystem.from_uri(path)
    else:
        system = pa.fs.LocalFileSystem()
    with system.open_input_stream(path) as file:
        return file.read().decode()


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document row: id, ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers,
    ``decoded`` the text that the same ids give back.  A null or empty text has
    no tokens and decodes to an empty text.  The tokenizer file is read once,
    by Spark's driver, and travels with the job; it is a few megabytes.
    """
    described = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = f"id {source.schema['id'].dataType.simpleString()}, n_tokens long, ids binary, decoded string"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _shared_tokenizer(described.value)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // BATCH_CHARS)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                ids = tokenizer.encode(batch.column(1).slice(start, end - start).to_pylist())
                text = [tokenizer.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(text, pa.string())],
                    names=["id", "n_tokens", "ids", "decoded"])

    return source.mapInArrow(encoded, fields).withColumnRenamed("id", id_col)


_TOKENIZERS: dict[str, Tokenizer] = {}


def _shared_tokenizer(description: str) -> Tokenizer:
    """The worker's tokenizer, kept from task to task with the words that it remembers."""
    if description not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[description] = Tokenizer(description)
    return _TOKENIZERS[description]
