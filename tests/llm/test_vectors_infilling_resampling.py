"""Vector links, fill-in-the-middle examples and resampling against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedroute.llm import jobs, pivot_index, resampling
from feedroute.llm.infilling import fill_in_middle, restore_text, unit_ends
from feedroute.llm.pivot_index import link_similar_vectors
from feedroute.llm.resampling import resample_to_target

# Made-up texts with what trips up text code.
ODD = [None, "", " \n", "a", "ab\r\nc", "has <P> inside", "éà 日本語 \U0001f469‍\U0001f4bb\n" * 30, "Word word WORD " * 30, "w" * 3000]
VECTORS = "vec_id long, embedding array<float>, label int, n_links string, id int"


def vector_rows() -> list[tuple]:
    """Made-up vectors: strangers, a large group of near copies under one label, exact copies and odd ones."""
    rng = np.random.default_rng(3)
    strangers = rng.normal(size=(150, 16))
    group = strangers[0] + 0.03 * rng.normal(size=(90, 16))
    pair = np.repeat(rng.normal(size=(1, 16)), 4, axis=0) * [[1], [3], [1], [1]]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(strangers)]
    rows += [(1000 + i, v.tolist(), 0) for i, v in enumerate(group)]
    rows += [(2000 + i, v.tolist(), label) for i, (v, label) in enumerate(zip(pair, (1, 1, 2, None)))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows += [(3000 + i, v, 1) for i, v in enumerate(odd)]
    rows += [(1000, group[0].tolist(), 0), (None, strangers[1].tolist(), 1)]
    return [(*row, "x", 7) for row in rows]


def links_by_brute_force(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int]]:
    vectors = {}
    for vec_id, v, label, *_ in rows:
        usable = v and None not in v and np.isfinite(v).all() and any(v) and vec_id is not None and label is not None
        vectors[vec_id] = (label, np.float32(v).astype(float)) if usable else None
    ids = [i for i in vectors if i is not None]
    near = {i: {i} for i in ids}
    for i in ids:
        for j in ids:
            if i != j and vectors[i] and vectors[j] and vectors[i][0] == vectors[j][0]:
                a, b = vectors[i][1], vectors[j][1]
                if len(a) == len(b) and a @ b / math.sqrt((a @ a) * (b @ b)) >= threshold:
                    near[i].add(j)
    root = {i: i for i in ids}
    for _ in ids:
        root = {i: min(root[j] for j in near[i]) for i in ids}
    return {i: (len(near[i]) - 1, root[i]) for i in ids}


@pytest.mark.parametrize("block_rows", [pivot_index.BLOCK_ROWS, 20])
def test_links_equal_brute_force(spark, block_rows):
    rows = vector_rows()
    out = link_similar_vectors(spark.createDataFrame(rows, VECTORS), block_rows=block_rows).collect()
    assert Counter(r.vec_id for r in out) == Counter(r[0] for r in rows)
    want = links_by_brute_force(rows, 0.93)
    assert max(n for n, _ in want.values()) >= 90
    for r in out:
        if r.vec_id is None:
            assert (r.n_links, r.component_id, r.kept) == (0, None, True)
        else:
            assert (r.n_links, r.component_id) == want[r.vec_id]
            assert r.kept == (r.vec_id == r.component_id)


def test_index_finds_nine_in_ten_close_pairs():
    rng = np.random.default_rng(1)

    def unit(v):
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    for n_pivots in (64, pivot_index.MAX_PIVOTS):
        a, pivots = unit(rng.normal(size=(1500, 64))), unit(rng.normal(size=(n_pivots, 64)))
        aside = rng.normal(size=a.shape)
        aside = unit(aside - (aside * a).sum(axis=1, keepdims=True) * a)
        b = 0.93 * a + math.sqrt(1 - 0.93**2) * aside
        near = [pivot_index.nearest_pivots(x, pivots) for x in (a, b)]
        shared = (near[0][:, :, None] == near[1][:, None, :]).sum(axis=(1, 2))
        assert (shared >= pivot_index.SHARED).mean() >= 0.9


def test_links_of_no_vectors(spark):
    assert link_similar_vectors(spark.createDataFrame([], VECTORS)).count() == 0


# -- fill in the middle ------------------------------------------------------------


def infilled(doc_id: int, text: str) -> tuple:
    """One example by plain slicing."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, suffix + prefix + middle
    return len(text), "psm", a, b - a, prefix + suffix + middle


def test_infilling_equals_plain_slicing_and_restores_every_text(spark):
    rows = [(i, ODD[i % len(ODD)], "x") for i in range(300)] + [(5, "repeated id", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    out = fill_in_middle(docs).withColumn("restored", restore_text("output", "form")).collect()
    got = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in out)
    want = Counter((i, *infilled(i, text or "")) for i, text, _ in rows if i is not None)
    want[(None, 5, "plain", None, None, "no id")] += 1
    assert got == want
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert Counter((r.doc_id, r.restored) for r in out) == Counter((i, text or "") for i, text, _ in rows)


def test_infilling_never_cuts_a_unit(spark):
    words = r"\S*\s*"
    assert unit_ends("one  two\nthree", r"\S+\s*") == [5, 9, 14]
    docs = spark.createDataFrame([(i, "alpha beta gamma delta") for i in range(40)], "doc_id long, text string")
    for r in fill_in_middle(docs, unit=r"\w+\s*").filter("form != 'plain'").collect():
        assert r.n == 4 and all(re.fullmatch(words * 4, piece) for piece in re.split("<[PSM]>", r.output))
        assert r.prefix_chars in (0, 6, 11, 17, 22)
    with pytest.raises(ValueError, match="not a series"):
        unit_ends("a-b", r"\w")


# -- resampling --------------------------------------------------------------------


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [crc32(run.encode()) % 10000 for run in runs]


def resampled(docs: list[tuple], target: list[str | None]) -> dict:
    """Weights, scores and ranks in plain Python."""
    found = {i: features(text) for i, text in docs}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in features(text)[1])
    total, wanted = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * wanted))) for b in s}
    rows = {}
    for i, (n, f) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: 5 * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def test_resampling_equals_plain_sums(spark, monkeypatch):
    rng = random.Random(2)
    texts = [*ODD, *(" ".join(rng.choice("alpha Beta gamma, delta-epsilon 42 ζ".split()) for _ in range(rng.randint(1, 60))) for _ in range(250))]
    rows = list(enumerate(texts))
    target = ["alpha beta 42", None, "alpha beta alpha"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, weight string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    out = resample_to_target(docs, wanted).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in out} == resampled(rows, target)
    assert len(out) == len(rows) and sum(r.rank is not None for r in out) > 5


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = " ".join(f"{chr(97 + i % 26)}{i % 7}é" for i in range(500))
    monkeypatch.setattr(resampling, "PIECE", 40)
    n, counts = resampling._count_long(text.encode(), 10000)
    words, buckets = features(text)
    assert n[0] == words and counts[0].tolist() == np.bincount(buckets, minlength=10000).tolist()


def test_resampling_without_documents_or_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample_to_target(none, none).count() == 0
    docs = spark.createDataFrame([(None, "word " * 30), *((1, "word " * 30) for _ in range(40))], "doc_id long, text string")
    ranks = sorted((r.rank or 0, r.doc_id) for r in resample_to_target(docs, none).collect() if r.rank or r.doc_id is None)
    assert ranks == [(0, None), (1, 1), (2, 1)]


# -- the jobs over stored tables -----------------------------------------------------


def test_jobs_over_stored_tables(spark, sf_small):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    target = [r.text for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    out = jobs.resample_to_benchmark(spark, sf_small).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in out} == resampled(list(docs.items()), target)

    for r in jobs.fill_in_middle(spark, sf_small).collect():
        *fields, output = infilled(r.doc_id, docs[r.doc_id] or "")
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == fields
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((docs[r.doc_id] or "").encode()).hexdigest()

    vectors = [tuple(r) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want = links_by_brute_force(vectors, 0.93)
    got = jobs.link_similar_vectors(spark, sf_small)
    assert got.agg(F.count("*")).first()[0] == len(vectors)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == want
