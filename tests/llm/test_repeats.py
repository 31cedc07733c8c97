"""Runs of words against a search of every period from every place."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from peerlink.llm.repeats import repeated_runs, text_runs

from .conftest import ODD


def every_period(words: list[str]):
    """All runs (start, length, period) and the words left, by comparing the words at every distance."""
    found, dropped = {}, set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    for (start, length), period in found.items():
        dropped |= set(range(start + period, start + length))
    return sorted((s, n, p) for (s, n), p in found.items()), " ".join(w for i, w in enumerate(words) if i not in dropped)


def some_words(pick: random.Random) -> list[str]:
    """Made-up words of few kinds: random ones, Fibonacci words, and periodic ones with a few changes."""
    size, kind = pick.randint(0, 120), pick.random()
    words = [pick.choice("abcd"[: pick.randint(1, 4)]) for _ in range(size)]
    if kind < 0.2:
        short, long = ["a"], ["a", "b"]
        for _ in range(pick.randint(3, 8)):
            short, long = long, long + short
        return long
    if kind < 0.7 and size:
        period = pick.randint(1, max(1, size // 2))
        words = [words[i % period] for i in range(size)] + words[:7]
        for _ in range(pick.choice((0, 0, 1, 3))):
            words[pick.randrange(size)] = "other"
    return words


def test_runs_equal_those_of_every_period():
    pick = random.Random(11)
    for _ in range(40):
        texts = [some_words(pick) for _ in range(30)]
        owner, *runs, left = text_runs(pa.array([" ".join(t) for t in texts]))
        for i, words in enumerate(texts):
            expected, kept = every_period(words)
            assert [tuple(int(c[j]) for c in runs) for j in range(len(owner)) if owner[j] == i] == expected
            assert left[i].as_py() == kept


def test_very_long_texts():
    texts = ["a " * 200_000, " ".join(str(i % 1000) for i in range(200_000)), "x" * 2_000_000]
    owner, start, length, period, left = text_runs(pa.array(texts))
    assert [tuple(map(int, r)) for r in zip(owner, start, length, period)] == [(0, 0, 200_000, 1), (1, 0, 200_000, 1000)]
    assert left.to_pylist() == ["a", " ".join(map(str, range(1000))), texts[2]]


def test_odd_rows_and_white_space(make_docs):
    spaced = "\t one\ntwo\r\none  two\x0bone two\x0cone two " + "one two " * 3
    joined = spaced.replace("one two", "one\xa0two")  # a no-break space does not end a word
    rows = [*ODD, (9, spaced), (10, joined), (9, "la " * 12), (9, "la " * 11)]
    found = {(r["id"], r["text"], tuple(map(tuple, r["runs"]))) for r in repeated_runs(make_docs(rows)).collect()}
    expected = {(i, " ".join((t or "").split()), ()) for i, t in ODD}
    expected |= {(9, "one two", ((0, 14, 2),)), (9, "la", ((0, 12, 1),)), (9, " ".join(["la"] * 11), ())}
    expected |= {(10, " ".join(w for w in re.split("[ \t-\r]+", joined) if w), ())}
    assert found == expected


def test_no_rows(make_docs):
    assert repeated_runs(make_docs([]).limit(0)).collect() == []
