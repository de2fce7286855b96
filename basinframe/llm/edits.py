"""Edit distances of many pairs of texts at once, up to a limit for each pair.

The matrix of a pair is kept by its differences, one bit a row, and filled
column by column.  Pairs of like length are filled together: one array
operation serves 64 rows of all of them, and only rows near the diagonal are
filled.  A pair leaves as soon as nothing can bring it back under its limit.
"""

from __future__ import annotations

import numpy as np

# Pairs filled together, and entries that their table of letters may have.
LANES, TABLE = 1024, 1 << 20
# Fewer pairs than this for every 64 rows are faster one by one.
FEW = 16
# Columns between two searches for pairs that are over their limit.
STRIDE = 32
_ONE, _ALL = np.uint64(1), np.uint64(0xFFFFFFFFFFFFFFFF)
_TOP = np.uint64(63)


def _within_one(a: str, b: str, most: int) -> bool:
    """Whether two texts are at most ``most`` edits apart; long integers hold the columns."""
    rows: dict[str, int] = {}
    for i, letter in enumerate(a):
        rows[letter] = rows.get(letter, 0) | 1 << i
    full, last = (1 << len(a)) - 1, len(a) - 1
    up, down, edits, spare = full, 0, len(a), most + len(b)
    for letter in b:
        same = rows.get(letter, 0)
        cross = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(cross | up)), up & cross
        edits += (more >> last & 1) - (less >> last & 1) if a else 1
        spare -= 1
        if edits > spare:
            return False
        more, less, level = more << 1 | 1, less << 1, same | down
        up, down = full & (less | ~(level | more)), full & more & level
    return edits <= most


def _within_many(a: list[np.ndarray], b: list[np.ndarray], most: np.ndarray, letters: int) -> np.ndarray:
    """The same for pairs of letter numbers below ``letters``, the longest ``b`` first."""
    count, blocks = len(a), -(-max(map(len, a)) // 64)
    lanes = np.arange(count)
    # All texts ``a`` end in the last row.  Rows before their start count down, as if both texts began with them.
    rows = np.full((blocks * 64, count), letters, np.intp)
    columns = np.zeros((len(b[0]), count), np.intp)
    down = np.zeros((blocks, count), np.uint64)
    for lane, (x, y) in enumerate(zip(a, b)):
        rows[len(rows) - len(x):, lane] = x
        columns[:len(y), lane] = y
        whole, part = divmod(len(rows) - len(x), 64)
        down[:whole, lane] = _ALL
        if part:
            down[whole, lane] = (1 << part) - 1
    up = ~down
    same = np.zeros((blocks, (letters + 1) * count), np.uint64)
    for i, row in enumerate(rows):
        same[i // 64, row * count + lanes] |= _ONE << np.uint64(i % 64)
    columns = columns * count + lanes
    ends = np.array([len(y) for y in b], np.int64)
    starts = len(rows) - np.array([len(x) for x in a], np.int64)
    # Rows further from the diagonal than the limits take no part; the last one filled holds the count of edits.
    above, below = int(starts.min() - most.max()), int(starts.max() + most.max() + 1)
    last = min(blocks - 1, below // 64)
    edits = np.abs((last + 1) * 64 - starts)
    result = np.zeros(count, bool)
    for j in range(len(columns)):
        if j % STRIDE == 0:
            left = np.where(ends > j, np.abs((last + 1) * 64 - (len(rows) - ends + j)), 0)
            alive = edits - left <= most
            done = alive & (ends <= j)
            result[lanes[done]] = True
            alive &= ~done
            if not alive.any():
                return result
            if alive.sum() < 0.9 * len(alive):
                lanes, edits, ends, most = lanes[alive], edits[alive], ends[alive], most[alive]
                up, down, columns = up[:, alive], down[:, alive], columns[:, alive]
        n = int(np.searchsorted(-ends, -j))
        if not n:
            break
        if last < min(blocks - 1, (j + below) // 64):
            last += 1
            edits[:n] += 64
        at, more_in, less_in = columns[j, :n], _ONE, np.uint64(0)
        for block in range(max(0, (j + above) // 64), last + 1):
            u, d = up[block, :n], down[block, :n]
            eq = same[block].take(at)
            level = eq | d
            eq |= less_in
            cross = eq & u
            cross += u
            cross ^= u
            cross |= eq
            less = u & cross
            cross |= u
            more = ~cross
            more |= d
            more_out, less_out = more >> _TOP, less >> _TOP
            more <<= _ONE
            more |= more_in
            less <<= _ONE
            less |= less_in
            np.bitwise_and(more, level, out=d)
            level |= more
            np.invert(level, out=level)
            np.bitwise_or(less, level, out=u)
            more_in, less_in = more_out, less_out
        edits[:n] += more_in.view(np.int64)
        edits[:n] -= less_in.view(np.int64)
    result[lanes[edits <= most]] = True
    return result


def within(a: list[str], b: list[str], most: np.ndarray) -> np.ndarray:
    """Whether the texts of each pair are at most ``most`` edits apart."""
    result = np.zeros(len(a), bool)
    # Texts whose lengths alone differ by more need no look.
    order = np.array(sorted((i for i in range(len(a)) if abs(len(a[i]) - len(b[i])) <= most[i]), key=lambda i: -len(b[i])), np.intp)
    at = 0
    while at < len(order):
        chosen = order[at:at + LANES]
        blocks = max(1, -(-max(len(a[i]) for i in chosen) // 64))
        few = FEW * blocks
        if len(chosen) >= few:
            texts = [np.frombuffer(text[i].encode("utf-32-le", "surrogatepass"), np.uint32) for text in (a, b) for i in chosen]
            number = np.zeros(0x110000, np.uint32)
            for text in texts:
                number[text] = 1
            used = np.flatnonzero(number)
            number[used] = np.arange(len(used))
            fit = TABLE // (blocks * (len(used) + 1))
            if min(fit, len(chosen)) >= few:
                half = len(chosen)
                chosen = chosen[:fit]
                texts = [number[text] for text in texts[:len(chosen)] + texts[half:half + len(chosen)]]
                result[chosen] = _within_many(texts[:len(chosen)], texts[len(chosen):], most[chosen], len(used))
                at += len(chosen)
                continue
        # The longest go one by one until enough shorter ones are left to be filled together.
        chosen = chosen[:FEW]
        result[chosen] = [_within_one(a[i], b[i], int(most[i])) for i in chosen]
        at += len(chosen)
    return result
