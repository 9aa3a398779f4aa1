"""Resampling, periodic runs and near-duplicate vectors against brute-force versions."""

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction
from zlib import crc32

import numpy as np
import pytest

from fleethealth.llm import embedding_dedup, periodic_runs, resampling

#: Extra columns have names that the operators use themselves.
TEXTS = "doc_id long, text string, score string, rank string, runs int, weight string"


def texts_table(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "s", "r", 1, "w") for i, t in zip(ids, texts)], TEXTS).repartition(4)


@pytest.fixture(scope="module")
def texts():
    """Made-up words in many lengths, with odd texts."""
    rnd = random.Random(11)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 4))) for _ in range(60)]
    prose = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 70))) for _ in range(80)]
    return [*prose, *prose[:9], None, "", " \t\n", "A\0b\0", "İstanbul ÀB Ab aB 9_9", "x" * 9000, " ".join(rnd.choice(words) for _ in range(6000))]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {i: i + 32 for i in range(65, 91)}


def buckets_of(text, buckets):
    words = WORD.findall((text or "").translate(FOLD))
    return len(words), [crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


@pytest.mark.parametrize("piece", [64, 4 << 20])
def test_resampling_equals_brute_force(spark, texts, piece, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", piece)
    target = [t for t in texts[:20]] + [None]
    found = {r.doc_id: tuple(r) for r in resampling.resample(texts_table(spark, texts), texts_table(spark, target), buckets=500).collect()}
    docs = [buckets_of(t, 500) for t in texts]
    source, wanted = (Counter(b for _, found in rows for b in found) for rows in (docs, [buckets_of(t, 500) for t in target]))
    s, t = source.total() + 500, wanted.total() + 500
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(500)]
    rows = {}
    for i, (n_words, found_in) in enumerate(docs):
        weight = sum(gain[b] for b in found_in) // max(1, len(found_in))
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = i, n_words, len(found_in), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((r for r in rows.values() if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: n for n, r in enumerate(able[:25 * len(able) // 100], 1)}
    assert ranks and found == {i: (*r, ranks.get(i)) for i, r in rows.items()}


def test_resampling_odd_tables(spark, texts):
    docs = texts_table(spark, texts)
    assert resampling.resample(docs.limit(0), docs).count() == 0
    drawn = resampling.resample(texts_table(spark, ["a b " * 20] * 40, [None] * 8 + [5] * 32), docs.limit(0)).collect()
    assert sorted(r.rank for r in drawn if r.rank) == list(range(1, 9))
    assert all(r.score is None and r.rank is None for r in drawn if r.doc_id is None)


def runs_by_comparison(words, least_length, least_times):
    """All maximal runs, by comparing the words at every distance."""
    found = []
    for period in range(1, len(words) // least_times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start:start + length]
            if end > start and length >= max(least_length, least_times * period):
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.fixture(scope="module")
def periodic():
    """Made-up texts of few different words, many with a part that repeats."""
    rnd, texts = random.Random(2), []
    for i in range(400):
        words = [rnd.choice("abcdEé"[:rnd.randint(1, 6)]) for _ in range(rnd.randint(1, 40))]
        at, part = rnd.randint(0, len(words)), [rnd.choice("abcd") for _ in range(rnd.randint(1, 6))]
        texts.append(rnd.choice([" ", "\n", " \t"]).join(words[:at] + (part * 8)[:rnd.randint(1, 40)] * (i % 3) + words[at:]))
    return [*texts, None, "", " \n", "a a a a", "la " * 30_000, " ".join(map(str, range(500))) + " " + "tick tock " * 9]


@pytest.mark.parametrize("least", [(6, 4), (4, 2)])
def test_runs_equal_comparison_at_every_distance(spark, periodic, least, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PART_BYTES", 3000)
    rows = periodic_runs.periodic_runs(texts_table(spark, periodic), *least).withColumn("best", periodic_runs.most_repeated()).collect()
    assert len(rows) == len(periodic)
    for r in rows:
        text = periodic[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else runs_by_comparison(words, *least)
        assert [tuple(run) for run in r.runs] == runs and r.n_words == len(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert (tuple(r.best) if r.best else None) == min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)


def test_runs_odd_tables(spark):
    docs = texts_table(spark, ["a a a a a a a", "b"] * 2, [None, 4, 4, None])
    assert sorted((r.doc_id or 0, r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()) == [(0, "a"), (0, "b"), (4, "a"), (4, "b")]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


VECTORS = "vec_id long, embedding array<float>, label int, node string, unit string, bucket int"


def vectors_table(spark, rows):
    return spark.createDataFrame([(*r, "n", "u", 1) for r in rows], VECTORS).repartition(4)


def links_by_comparison(rows, cosine):
    """Links and component of every row from all pairs."""
    sound = lambda v: v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    able = [(i, label, np.array(v, np.float32).astype(float)) for i, v, label in rows if label is not None and sound(v)]
    near = {i: set() for i, *_ in rows}
    for i, x, v in able:
        for j, y, w in able:
            if i != j and x == y and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                near[i].add(j)
    part = {}
    for i in sorted(near):
        reached = [] if i in part else [i]
        while reached:
            j = reached.pop()
            if j not in part:
                part[j] = i
                reached += near[j]
    return {i: (len(near[i]), part[i], part[i] == i) for i in near}


@pytest.mark.parametrize("part", [16, 1024])
def test_vectors_equal_all_pairs(spark, part, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART", part)
    rng, rows = np.random.default_rng(4), []
    for group in range(60):
        centre = rng.standard_normal(24)
        for _ in range(int(rng.integers(1, 9)) if group else 70):
            rows.append((centre + rng.standard_normal(24) * 0.1, int(rng.integers(3))))
    rows += [(rows[3][0] * k, 1) for k in (1, 2, 4)] * 9
    rows = [(i * 7 % 1009, v.tolist(), label) for i, (v, label) in enumerate(rows)]
    rows += [(2001, None, 1), (2002, [], 1), (2003, [0.0] * 24, 1), (2004, [math.nan] * 24, 1), (2005, [math.inf, 1.0], 1), (2006, [None, 1.0], 1),
             (2007, rows[0][1], None), (2008, rows[0][1], None), (2009, [1e-30, 2e-30], 1), (2010, [1e30, 2e30], 1), (2011, [1.0], 1), (2012, [1.0], 1)]
    found = {r.vec_id: tuple(r)[1:] for r in embedding_dedup.near_duplicate_vectors(vectors_table(spark, rows)).collect()}
    want = links_by_comparison(rows, 0.98)
    assert sum(n for n, *_ in want.values()) > 1000
    assert found == want


def test_vectors_odd_tables(spark):
    find = embedding_dedup.near_duplicate_vectors
    docs = vectors_table(spark, [(None, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (3, [1.0, 0.01], 1), (4, None, 1)])
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(key, find(docs).collect())) == [(-1, 2, 3, True), (3, 2, 3, True), (3, 2, 3, True), (4, 0, 4, True)]
    assert find(docs.where("vec_id = 4")).count() == 1 and find(docs.limit(0)).count() == 0
