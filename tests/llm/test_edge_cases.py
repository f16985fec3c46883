"""What the training-data operators make of missing labels and of columns whose names clash, on made-up rows."""

from __future__ import annotations

import ipaddress
import time

import pytest

from feedroute.llm import line_dedup, toxicity
from feedroute.llm.language_id import SAMPLE_PER_LANGUAGE, fit_languages, identify
from feedroute.llm.line_dedup import deduplicate_lines, same_lines, word_edits
from feedroute.llm.mixing import mix_sources
from feedroute.llm.quality_model import classify_quality
from feedroute.llm.sampling import labelled_texts
from feedroute.llm.surrogates import Replacer

LABELS = "doc_id long, label int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 0.5, "old") for i, text in enumerate(["good words here", None, "", "other good words", "good words here"])]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, weight double, repeated_lines string")


@pytest.mark.parametrize("labels", [[], [(0, 0), (3, 0)]])
def test_nothing_is_toxic_without_toxic_labels(spark, docs, labels):
    sample = labelled_texts(docs, spark.createDataFrame(labels, LABELS), toxicity.SAMPLE_PER_LABEL)
    scores = [r.score for r in toxicity.find_passages(docs, toxicity.fit_toxicity(sample)).collect()]
    assert len(scores) == 5 and max(scores) < 1e-6


def test_language_is_learned_beside_clashing_columns(spark, docs):
    known = spark.createDataFrame([(0, "en"), (3, "en")], "doc_id long, label string")
    out = identify(docs, fit_languages(labelled_texts(docs, known, SAMPLE_PER_LANGUAGE))).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in out) == [(0, "en"), (1, "und"), (2, "und"), (3, "en"), (4, "en")]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (3, 1)], 0.75), ([(0, 0), (3, None)], 1 / 3)])
def test_quality_is_the_share_of_good_labels_while_a_class_is_missing(spark, docs, labels, score):
    scores = {r.doc_id: r.score for r in classify_quality(docs, spark.createDataFrame(labels, LABELS)).collect()}
    assert scores == {0: pytest.approx(score), 1: 0, 2: 0, 3: pytest.approx(score), 4: pytest.approx(score)}


def test_addresses_stay_in_their_network_and_distinct():
    replacer = Replacer(b"a key made up for this test")
    own = [f"192.168.{i % 7}.{i % 250}" for i in range(1750)] + [f"10.0.{i}.5" for i in range(200)] + ["172.16.0.1", "127.0.0.1"]
    started = time.perf_counter()
    found = {a: replacer.address(a) for a in own}
    assert (time.perf_counter() - started) / len(found) < 0.001
    assert len(set(found.values())) == len(found)
    for a, b in found.items():
        network = next(n for n in ("192.168.0.0/16", "10.0.0.0/8", "172.16.0.0/12", "127.0.0.0/8") if ipaddress.ip_address(a) in ipaddress.ip_network(n))
        assert a != b and ipaddress.ip_address(b) in ipaddress.ip_network(network)
    assert ipaddress.ip_address(replacer.address("8.8.8.8")).is_global
    assert max(map(int, replacer.address("1.2.3.400").split("."))) > 255


def test_null_text_has_size_zero_whatever_the_sql_mode(spark, docs):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        sizes = {r.doc_id: r["size"] for r in mix_sources(docs, source="label").collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert sizes == {0: 3, 1: 0, 2: 0, 3: 3, 4: 3}


def test_column_of_repeated_lines_is_replaced(spark, docs):
    out = deduplicate_lines(docs)
    assert out.columns.count("repeated_lines") == 1
    assert {r.doc_id: (r.text, r.repeated_lines) for r in out.collect()}[4] == ("", [0])


def distance(x, y) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        row, last = [i], row
        for j, b in enumerate(y, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return row[-1]


def test_deduplication_equals_comparing_all_pairs_of_lines(spark, monkeypatch):
    base = "the quick brown fox jumps over the lazy dog near a quiet river bank in june".split()
    lines = []
    for i in range(70):  # variants of one sentence: a large group that only partly belongs together
        words = list(base)
        for k in range(i % 5):
            words[(i * 3 + k * 4) % len(words)] = f"word{i % 7}{k}"
        lines.append(" ".join(words)[i % 3 :])
    lines += ["short line", "short lime", "short line", "日本語の長い行はここにありますのでよろしくお願いします", "日本語の長い行はここにあるますのでよろしくお願いします"]
    monkeypatch.setattr(line_dedup, "BLOCK_ROWS", 16)
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.repeated_lines == [0] for r in deduplicate_lines(docs).collect()}

    def same(a: str, b: str) -> bool:
        if a == b:
            return True
        if min(len(a), len(b)) < line_dedup.SHORTEST:
            return False
        x, y = a.split(), b.split()
        return distance(a, b) <= line_dedup.MAX_EDITS or distance(x, y) <= word_edits(min(len(x), len(y)))

    root = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if same(lines[i], lines[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
            assert same_lines([lines[i]], [lines[j]], line_dedup.MAX_EDITS)[0] == same(lines[i], lines[j]) or len(lines[i]) < line_dedup.SHORTEST
    assert got == {i: root[i] != i for i in range(len(lines))}
    assert 5 < sum(got.values()) < len(lines) - 5
