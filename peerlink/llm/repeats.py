"""Stretches of a text that repeat themselves at once: runs of words with a short period."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlink.llm.tokens import slices

# A run has at least this many words, and at least two periods.
LEAST_WORDS = 12

RUN_SCHEMA = "id long, runs array<struct<start: long, length: long, period: long>>, text string"


class Ranks:
    """All blocks of 1, 2, 4, ... words of a sequence, each numbered by its place among the sorted suffixes.

    ``levels[k][i]`` is the first place of the suffixes that begin with the ``2**k``
    words from ``i`` on, so equal blocks have equal numbers; ``sizes[k]`` holds at
    such a place how many suffixes there are.  ``suffixes`` is the suffix array.
    """

    def __init__(self, words):
        import numpy as np

        n = len(words)
        order = np.argsort(words, kind="stable")
        self.levels, self.sizes = [], []
        fresh = np.r_[True, words[order][1:] != words[order][:-1]]
        rank = np.empty(n + 1, np.int64)
        rank[n] = -1
        rank[order] = self._number(fresh, np.arange(n))
        while True:
            self.levels.append(rank.astype(np.int32))
            self.sizes.append(np.bincount(rank[:n], minlength=n))
            open_ = np.flatnonzero(self.sizes[-1][rank[:n]] > 1)
            if not len(open_):
                break
            width = 1 << (len(self.levels) - 1)
            key = rank[open_] * (n + 1) + rank[np.minimum(open_ + width, n)] + 1
            order = np.argsort(key, kind="stable")
            key, first = key[order], rank[open_][order]
            # Suffixes of one block stay at its places, in the order of what follows it.
            starts = np.r_[True, first[1:] != first[:-1]]
            within = np.arange(len(key)) - self._number(starts, np.arange(len(key)))
            rank[open_[order]] = self._number(np.r_[True, key[1:] != key[:-1]], first + within)
        self.suffixes = np.empty(n, np.int64)
        self.suffixes[rank[:n]] = np.arange(n)

    @staticmethod
    def _number(fresh, places):
        """The place of the last fresh entry up to each one."""
        import numpy as np

        return places[np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))]

    def forward(self, a, b):
        """How many words are equal from ``a`` and from ``b`` on, for all pairs of places."""
        import numpy as np

        n, a, b = len(self.suffixes), a.copy(), b.copy()
        begun = a.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            same = self.levels[k][np.minimum(a, n)] == self.levels[k][np.minimum(b, n)]
            same &= (a < n) & (b < n)
            a += same << k
            b += same << k
        return a - begun

    def backward(self, a, b):
        """How many words are equal before ``a`` and before ``b``."""
        import numpy as np

        a, b = a.copy(), b.copy()
        begun = a.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            x, y = a - (1 << k), b - (1 << k)
            same = (x >= 0) & (y >= 0)
            same &= self.levels[k][np.maximum(x, 0)] == self.levels[k][np.maximum(y, 0)]
            a -= same << k
            b -= same << k
        return begun - a


class WaveletTree:
    """The suffix array, split by the bits of its values, to find the next value in a range of it."""

    def __init__(self, values):
        import numpy as np

        self.bits = max(1, int(len(values)).bit_length())
        self.zeros, self.ones_before = [], []
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit) & 1
            self.ones_before.append(np.r_[0, np.cumsum(one)].astype(np.int32))
            self.zeros.append(len(values) - int(self.ones_before[-1][-1]))
            values = np.r_[values[one == 0], values[one == 1]]

    def smaller(self, low, high, value):
        """How many values in the places from ``low`` to before ``high`` are smaller than ``value``."""
        import numpy as np

        low, high, count = low.copy(), high.copy(), np.zeros(len(low), np.int64)
        for level, (zeros, before) in enumerate(zip(self.zeros, self.ones_before)):
            one = (value >> (self.bits - 1 - level)) & 1 == 1
            a, b = before[low], before[high]
            count += np.where(one, high - low - (b - a), 0)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return count

    def nth(self, low, high, n):
        """The value with ``n`` smaller ones in the places from ``low`` to before ``high``."""
        import numpy as np

        low, high, n, value = low.copy(), high.copy(), n.copy(), np.zeros(len(low), np.int64)
        for level, (zeros, before) in enumerate(zip(self.zeros, self.ones_before)):
            a, b = before[low], before[high]
            left = high - low - (b - a)
            one = n >= left
            n -= np.where(one, left, 0)
            value |= one.astype(np.int64) << (self.bits - 1 - level)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return value

    def successor(self, low, high, least):
        """The smallest value of at least ``least`` in each range of places; a huge number if there is none."""
        import numpy as np

        found, count = np.full(len(low), np.iinfo(np.int64).max), self.smaller(low, high, least)
        some = np.flatnonzero(count < high - low)
        found[some] = self.nth(low[some], high[some], count[some])
        return found


def candidates(ranks: Ranks, longest: int) -> Iterator:
    """Pairs of a place and a distance at which the block from there on occurs again, enough to touch every run.

    A run of period q repeats all but its last q words q words on.  That part holds a
    block of b words at a multiple of b for the b with 2b - 1 <= q <= 4b - 2, and periods up to 6 a
    block of 4 at an even place.  Each block's occurrences in that window come
    from the wavelet tree, one after the other; those that overlap by half or more form
    a progression, which is followed to its end at once.
    """
    import numpy as np

    tree, n = WaveletTree(ranks.suffixes), len(ranks.suffixes)
    windows = [(2, 2, 1, 6)] + [(k, 1 << k, (2 << k) - 1, (4 << k) - 2) for k in range(2, max(3, longest.bit_length()))]
    for k, step, nearest, farthest in windows:
        if k >= len(ranks.levels) or nearest > longest // 2:
            break
        block, at = 1 << k, np.arange(0, n, step)
        low = ranks.levels[k][at].astype(np.int64)
        high = low + ranks.sizes[k][low]
        last, least = np.full(len(at), -n), at + nearest
        live = high - low > 1
        while True:
            at, low, high, last, least = (x[live] for x in (at, low, high, last, least))
            if not len(at):
                break
            found = tree.successor(low, high, least)
            live = found <= at + farthest
            at, low, high, last, found = (x[live] for x in (at, low, high, last, found))
            yield at, found - at
            least, gap = found + 1, found - last
            many = np.flatnonzero(gap <= block // 2)
            if len(many):
                here, period, first = at[many], gap[many], last[many]
                end = found[many] + ranks.forward(first, found[many])  # the words from first to here have this period
                members = (end - block - first) // period
                least[many] = first + members * period + 1
                # If the period holds from the block itself on, no longer one is the smallest there.
                apart = here + period + ranks.forward(here, here + period) < first + block
                here, period, first = here[apart], period[apart], first[apart]
                members = np.minimum(members[apart], (here + farthest - first) // period)
                step_of = np.arange(members.sum()) - np.repeat(np.cumsum(members) - members, members) + 1
                yield np.repeat(here, members), np.repeat(first - here, members) + step_of * np.repeat(period, members)
            last, live = found, np.ones(len(at), bool)


def find_runs(words, longest: int):
    """Start, length and period of all runs in a sequence of word numbers, by start and period.

    Texts can follow each other in it if they share no number; ``longest`` is the
    length of the longest one.
    """
    import numpy as np

    ranks, found = Ranks(words), [np.zeros((3, 0), np.int64)]
    for at, period in candidates(ranks, longest):
        begin = at - ranks.backward(at, at + period)
        length = at + period + ranks.forward(at, at + period) - begin
        run = length >= np.maximum(LEAST_WORDS, 2 * period)
        found.append(np.unique(np.stack([begin[run], length[run], period[run]]), axis=1))
    # Of the periods of one stretch, the smallest counts.
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def text_runs(texts):
    """For a pyarrow string array: the runs of all texts, with their text's place, and the texts without repeats."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    lists = pc.ascii_split_whitespace(texts)
    every, at = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    real = pc.not_equal(every, "").to_numpy(zero_copy_only=False)
    words, at = every.filter(pa.array(real)), np.r_[0, np.cumsum(real)][at]
    size = np.diff(at)
    owner = np.repeat(np.arange(len(texts)), size)
    code = words.dictionary_encode().indices.to_numpy().astype(np.int64)

    # Half a run of 12 words or more occurs twice, so texts in which no 6 words do are done.
    number = code * len(texts) + owner
    mixed = np.zeros(max(0, len(code) - 5), np.uint64)
    for i in range(6):
        mixed = (mixed ^ number[i : i + len(mixed)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed)
    again = order[1:][mixed[order[1:]] == mixed[order[:-1]]]
    open_ = np.zeros(len(texts), bool)
    open_[owner[again]] = True
    chosen = np.flatnonzero(open_[owner])
    start, length, period = find_runs(number[chosen], int(size[open_].max(initial=0))) if len(chosen) else np.zeros((3, 0), np.int64)

    places = chosen[start]
    spare = np.zeros(len(code) + 1, np.int64)
    np.add.at(spare, places + period, 1)
    np.add.at(spare, places + length, -1)
    kept = np.cumsum(spare)[:-1] == 0
    left = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(kept)][at], pa.int32()), words.filter(pa.array(kept)))
    return owner[places], places - at[owner[places]], length, period, pc.binary_join(left, " ")


def repeated_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``id``, ``runs`` and ``text``: where a text repeats itself at once, and the text without that.

    A run is a stretch of words with a smallest period q (words q apart are equal)
    that has at least 12 words and two periods, and that no neighbouring word
    extends.  ``runs`` lists ``start`` (number of its first word, from 0),
    ``length`` and ``period`` by start and period.  ``text`` is what is left, joined by single spaces, if
    only the first q words of every run stay.  Words are separated by ASCII white space.

    Null and empty texts have no runs and become empty.  Every row has a result of
    its own, repeated and null ids included.  A task holds about 4 MB of
    texts at a time, or one longer text.
    """

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for part in slices(batch, 4_000_000):
                if not len(part):
                    continue
                owner, *columns, left = text_runs(part[1])
                runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
                at = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part[0], pa.ListArray.from_arrays(pa.array(at), runs), left], ["id", "runs", "text"])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(run, RUN_SCHEMA)
