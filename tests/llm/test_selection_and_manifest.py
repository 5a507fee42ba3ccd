"""Resampling, learned quality rules and the dataset manifest against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from storelens.llm import manifest, quality_rules, resampling

WORDS = ["river", "Stone", "über", "42", "x", "water", "light", "a", "night", "漢字"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + draw.choice([" ", "  ", ", ", "\n"]) for _ in range(n))


TEXTS = [*[prose(i, 5 + 3 * i) for i in range(30)], None, "", " \n\t", "#$ | a", "a b c a b c", "same\nsame\n\nsame ", "w" * 500, prose(99, 20_000), prose(3, 14), prose(3, 14)]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns bear names that the operators use themselves.
    rows = [(i, text, "aa" if i % 3 else None, i, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_words bigint, root bigint").repartition(5)


def test_crc32_of_all_lengths():
    draw = random.Random(1)
    items = [draw.randbytes(n) for n in (0, 1, 1, 7, 7, 7, 30, 199, 200, 201, 5000)]
    assert resampling.crc32_all(items).tolist() == [zlib.crc32(item) for item in items]
    assert len(resampling.crc32_all([])) == 0


def test_resampling_against_brute_force(spark, docs):
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return words, [zlib.crc32(x.encode()) % resampling.BUCKETS for x in words + [" ".join(pair) for pair in zip(words, words[1:])]]

    target = ["river water light", None, prose(5, 30)]
    s, t = Counter(b for text in TEXTS for b in features(text)[1]), Counter(b for text in target for b in features(text)[1])
    ratio = lambda b: (t[b] + 1) * (s.total() + resampling.BUCKETS) / ((s[b] + 1) * (t.total() + resampling.BUCKETS))
    expected, able = {}, []
    for i, text in enumerate(TEXTS):
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        able += [i] if len(words) >= 20 else []
    for place, i in enumerate(sorted(able, key=lambda i: (-expected[i][3], i))[: len(able) * 25 // 100]):
        expected[i][4] = place + 1
    got = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert sorted(map(list, got)) == sorted(expected.values())


def test_statistics_against_brute_force(docs):
    for row in quality_rules.statistics(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_lines, row.n_dup_lines, row.n_repeat_words)
        assert got == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_rules_find_what_makes_documents_bad(spark):
    draw = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda: "".join(draw.choices(letters, k=draw.randint(2, 9)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(draw.randint(30, 90))]
        if i % 6 == 0:
            words = [w + "###" for w in words]
        elif i % 6 == 1:
            words = [w.upper() for w in words]
        rows.append((i, " ".join(words), i % 6 < 2))
    counted = quality_rules.statistics(spark.createDataFrame(rows, "doc_id int, text string, bad boolean"))
    rules = quality_rules.learn(counted.where("doc_id < 400"))
    judged = counted.where("doc_id >= 400").withColumn("reason", quality_rules.reason(rules)).collect()
    assert 2 <= len(rules) <= 3 and all((row.reason is not None) == row.bad for row in judged)
    assert quality_rules.learn(counted.where("bad")) == quality_rules.learn(counted.where("doc_id < 0")) == []


def merkle(leaves: list[str]) -> str:
    while len(leaves) > 1:
        leaves = [hashlib.sha256("".join(leaves[i : i + 8]).encode()).hexdigest() for i in range(0, len(leaves), 8)]
    return leaves[0]


@pytest.mark.parametrize("arity_levels", [1, 4])
def test_manifest_against_brute_force(spark, monkeypatch, arity_levels):
    """With blocks of only eight leaves, trees of many rounds are built from few rows."""
    monkeypatch.setattr(manifest, "LEVELS", arity_levels)
    monkeypatch.setattr(manifest, "BLOCK", manifest.ARITY**arity_levels)
    sizes = {None: 1, "aa": 8, "bb": 9, "cc": 150, "zé": 2}
    rows = [(i, lang, hashlib.sha256(f"{lang}{i}".encode()).hexdigest(), "x") for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "aa", "0" * 64, "x"), (3, "aa", "1" * 64, "x")]
    trees = defaultdict(list)
    for i, lang, leaf, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees[lang].append(leaf)
    subroots = {lang: merkle(trees[lang]) for lang in sorted(trees, key=lambda x: (x is not None, (x or "").encode()))}
    leaves = spark.createDataFrame(rows, "doc_id int, lang string, leaf string, root string").repartition(7)
    found = manifest.build(leaves).withColumn("folded", manifest.fold(F.col("leaf"), F.col("witness")))
    got = found.withColumn("broken", manifest.fold(manifest.sha256(F.col("leaf")), F.col("witness"))).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.root == row.folded == merkle(list(subroots.values())) != row.broken
        assert row.subroot == subroots[row.lang]


def test_leaf_digests_tell_nulls_from_texts(spark):
    row = spark.createDataFrame([(1, None, "ü-")], "a int, b string, c string")
    got = row.select(manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert got == hashlib.sha256("1:1-3:ü-".encode()).hexdigest()


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert resampling.resample(none, none).count() == quality_rules.statistics(none).count() == 0
    assert manifest.build(none.withColumn("leaf", F.lit("0"))).count() == 0
