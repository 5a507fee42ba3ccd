"""The text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm import common, decontamination, fingerprints, language_id, lm_score, ngram_join, packing, toxicity, url_rules, warc
from storelens.llm.line_dedup import drop_shared_lines
from storelens.llm.ordering import with_next

SCHEMA = "doc_id bigint, text string, __id string, n_lines int, score string"
WORDS = ["stone", "river", "Über", "cloud", "lamp", "ñandú", "green", "seven", "walks", "under", "paper", "song"]


def docs(spark, texts):
    """Documents numbered from 0, with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, "x", 7, "y") for i, text in enumerate(texts)], SCHEMA).drop("__id")


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [f"{draw.choice(WORDS)}{draw.randrange(40)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 60)
    near = [*base[:30], "changed", *base[31:]]
    return [
        " ".join(base), " ".join(base), " ".join(near), " ".join(prose(2, 80)), None, "", " \n\t ", "two words", "TWO  words",
        " ".join(prose(3, 4000)), " ".join(prose(3, 4000)[:3500]), "...", "\n".join(["a line that many documents share"] * 3),
    ]


def test_shared_lines_stay_only_in_the_newest_document(spark):
    shared = "This line is in many documents"
    rows = [f"{shared}\nown {i}" for i in range(4)] + [f"  {shared.upper()}\t\nx\n{shared}", None, "", "short\nshort"]
    got = {r.doc_id: r for r in drop_shared_lines(docs(spark, rows), batches=3, fanout=2).collect()}
    assert [got[i].text for i in range(4)] == [f"own {i}" for i in range(4)]
    assert got[4].text == rows[4] and (got[4].n_lines, got[4].n_dropped) == (3, 0)
    assert (got[5].text, got[5].n_lines, got[6].text, got[7].text) == ("", 1, "", "short\nshort")
    assert got[0].score == "y"


def test_near_duplicates_match_all_pairs(spark, texts):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("TWO", "two"))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in texts]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.group_near_duplicates(docs(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_are_linked_through_texts_without_an_id(spark):
    first = prose(1, 60)
    middle, last = [*first[6:], *prose(2, 6)], [*first[12:], *prose(2, 12)]
    rows = [(8, first), (None, middle), (None, middle), (3, last), (None, prose(4, 20))]
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id bigint, text string")
    got = [tuple(r) for r in ngram_join.group_near_duplicates(rows).collect()]
    assert sorted(got, key=str) == sorted([(8, 56, 3), (None, 56, 3), (None, 56, 3), (3, 56, 3), (None, 16, None)], key=str)


def test_passages_whose_hashes_agree_in_part_are_no_candidates(spark):
    """Among so many made-up passages, some agree in either half of their hashes by chance."""
    passages = [f"a b c d {i}" for i in range(300_000)]
    grams = np.concatenate(list(ngram_join.ngram_sets(pa.array(passages))))
    chosen = set()
    for half in (grams >> np.uint64(32), grams & np.uint64(0xFFFFFFFF)):
        order = np.argsort(half)
        twin = np.flatnonzero(half[order][1:] == half[order][:-1])
        assert len(np.unique(grams)) == len(passages) and len(twin)
        chosen |= {*order[twin[:1]].tolist(), *order[twin[:1] + 1].tolist()}
    rows = docs(spark, [passages[i] for i in sorted(chosen)]).coalesce(1)
    assert ngram_join._candidates(rows, np.zeros(0, np.uint32), 1 << 12).count() == 0


def test_words_are_hashed_alike_wherever_they_stand(monkeypatch):
    texts = pa.array([None, "", " \n", "one TWO\x0bthree", "two", "É é\x1c", "long" * 40 + " one", " three  one "])
    whole, start = common.word_hashes(texts)
    assert start.tolist() == [0, 0, 0, 0, 3, 4, 6, 8, 10]
    assert whole[1] == whole[3] and whole[0] == whole[7] == whole[9] and whole[2] == whole[8]
    assert len(np.unique(whole)) == 6
    monkeypatch.setattr(common, "PIECE", 4)
    assert common.word_hashes(texts)[0].tolist() == whole.tolist()


def test_contamination_marks_every_window(spark):
    item, short = prose(7, 14), ["only", "four", "words", "here"]
    rows = [
        " ".join([*prose(8, 20), *item[2:12], *prose(9, 5)]), " ".join([*prose(8, 20), *item[:9], "gap", *item[9:]]),
        "say: Only FOUR words, here!", None, "", " ".join(item * 2),
    ]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (12, " ".join(short)), (5, " ".join(item)), (None, "x"), (8, None)], "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.find_contamination(docs(spark, rows), benchmark).collect()}
    assert got == {
        0: (35, 10, ["5"], True), 1: (35, 0, [], False), 2: (5, 4, ["12"], True), 3: (0, 0, [], False), 4: (0, 0, [], False), 5: (28, 28, ["5"], True),
    }


def test_packing_keeps_every_token_once(spark, texts):
    rows = packing.pack(docs(spark, texts).repartition(3), size=256, windows=2).collect()
    encoder = packing.Encoder(f"{__import__('os').environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [x for r in pieces for x in r.ids] == whole
    for number in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256


def test_language_model_counts_and_prefers_seen_words(spark, texts):
    got = {r.doc_id: r for r in lm_score.score(docs(spark, texts), F.col("doc_id") != 1).collect()}
    assert len(got) == len(texts)
    assert (got[4].n_tokens, got[5].n_tokens, got[7].n_tokens) == (1, 1, 3)
    assert got[1].n_known == got[1].n_tokens == 61
    assert all(r.score < 0 and r.bits_per_byte > 0 for r in got.values())


def test_language_model_base_score_equals_counting_by_hand(spark, texts, monkeypatch):
    monkeypatch.setattr(lm_score, "TOGETHER", 2)  # tables of counts are added up in several rounds
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"] for text in texts]
    seen = Counter(word for i, found in enumerate(words) if i % 3 for word in found)
    total = seen.total()
    for row in lm_score.score(docs(spark, texts), F.col("doc_id") % 3 != 0).collect():
        found = words[row.doc_id]
        expected = sum(math.log10((seen[word] + 0.1) / (total + 0.1 * (len(seen) + 1))) for word in found)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(word in seen for word in found), total)
        assert math.isclose(row.base_score, expected, rel_tol=1e-9) and row.score < 0


def test_language_model_adapts_to_every_bit(monkeypatch):
    monkeypatch.setattr(lm_score, "CELLS", 1 << 16)
    texts = [[*(f"{word}{i}".encode() for word in WORDS), lm_score.END] for i in range(1000)]
    learner = lm_score.Learner()
    learner.learn(texts)
    assert learner.came_true[0].sum() == 8 * sum(len(word) + 1 for text in texts for word in text)


def test_language_model_knows_the_order_of_words(spark):
    order = {a: b for a, b in zip(WORDS, [*WORDS[1:], WORDS[0]])}
    chain = [WORDS[0]]
    while len(chain) < 60:
        chain.append(order[chain[-1]])
    learned = [" ".join(chain[i : i + 40]) for i in range(12)] * 5
    got = {r.doc_id: r for r in lm_score.score(docs(spark, [*learned, " ".join(chain[:24]), " ".join(chain[:24][::-1])]), F.col("doc_id") < 60).collect()}
    kept, turned = got[60], got[61]
    assert abs(kept.base_score - turned.base_score) < 1e-9 and kept.n_known == turned.n_known == 25
    assert kept.score > turned.score + 5 and kept.bits_per_byte < turned.bits_per_byte


def test_languages_are_told_apart_and_strangers_rejected(spark):
    rows = [(i, " ".join(prose(i, 30)), "aa") for i in range(20)] + [(20 + i, " ".join(w[::-1] for w in prose(i, 30)), "bb") for i in range(20)]
    labelled = spark.createDataFrame([*rows, (90, None, "aa"), (91, "x", None)], "doc_id bigint, text string, lang string")
    model = language_id.train(labelled)
    seen = docs(spark, [" ".join(prose(99, 20)), " ".join(w[::-1] for w in prose(98, 20)), None, "12 !", "漢字仮名交じり文"])
    got = [(r.lang_pred, r.rejected) for r in language_id.identify(seen, model).orderBy("doc_id").collect()]
    assert got[:4] == [("aa", False), ("bb", False), ("und", True), ("und", True)] and got[4][1]


def test_a_language_without_labels_is_rejected(spark):
    def speech(seed, syllables, n):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(n))

    # Made-up languages of Latin letters; the third shares a third of its syllables with the others.
    first, second = ["the", "ing", "er", "on", "sh", "at", "nd", "ly"], ["der", "ung", "sch", "ein", "ge", "lich", "au", "zu"]
    third = ["the", "der", "er", "que", "os", "ado", "il", "ci", "mente"]
    rows = [(speech(i, syllables, 5 + 3 * i), lang) for i in range(60) for syllables, lang in ((first, "aa"), (second, "bb"))]
    model = language_id.train(spark.createDataFrame([*rows, ("De.", "aa")], "text string, lang string"))
    known = [model.predict(speech(100 + i, syllables, 20 + 4 * i)) for i in range(30) for syllables in (first, second)]
    strange = [model.predict(speech(200 + i, third, 20 + 4 * i)) for i in range(30)]
    assert [lang for lang, _, _ in known] == ["aa", "bb"] * 30
    assert sum(rejected for _, _, rejected in known) <= 2 and all(rejected for _, _, rejected in strange)


def test_languages_of_few_distinct_texts_are_learned(spark):
    copied = [(" ".join(prose(i, 30)), lang) for i, lang in enumerate(["aa", "bb", "cc", "dd"]) for _ in range(50)]
    model = language_id.train(spark.createDataFrame(copied, "text string, lang string"), per_language=1)
    assert model.languages == ["aa", "bb", "cc", "dd"]


def test_toxicity_tolerates_inserted_letters(spark):
    # Made-up insults among made-up words.
    draw = random.Random(4)
    rows = []
    for i in range(160):
        words = prose(i, 40)
        if i % 4 == 0:
            for insult in draw.sample(["blockhead", "nincompoop", "dunderhead"], 2):
                words.insert(draw.randrange(40), insult)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame([*rows, rows[0], (None, "no id", 1), (500, None, 1), (501, "no label", None)], "doc_id int, text string, toxic int")
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"), landmarks=12)
    plain, hidden = " ".join(prose(900, 40)), " ".join([*prose(901, 20), "blockxhead", "nincom-poop", "n i n c o m p o o p", *prose(902, 20)])
    got = [r.score for r in toxicity.score(docs(spark, [plain, hidden, None, ""]), model).orderBy("doc_id").collect()]
    assert got[1] > 0.5 > got[0] and got[2] == got[3] < 0.5

    # Runs without spaces: the insults stand after the 24th letter.
    calm = [re.sub(r"\d", "", word) for word in prose(903, 30)]
    rude = [*calm[:15], "blockhead", "nincompoop", *calm[15:]]
    runs = [mark.join(words) for mark in ("", ",", "/") for words in (calm, rude)]
    scores = model.evidence(runs)[:, 0]
    assert all(scores[1::2] > scores[::2] + 0.3), scores


def test_one_row_of_each_group_of_near_copies_stays(spark):
    text, other = " ".join(prose(1, 60)), " ".join(prose(2, 60))
    rows = [(5, text), (5, text), (7, f"{text} more"), (None, text), (None, other), (None, other), (9, "alone"), (10, None)]
    kept = corpus_pipeline.one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, text), (None, other), (9, "alone"), (10, None)], key=str)


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(
        [("org", "/", "block"), ("a.org", "/x/", "allow"), ("b.a.org", "/x/", "block"), ("xa.org", "/", "allow")], "host string, path string, verdict string"
    )
    urls = ["http://A.org/x/1?q", "http://c.b.a.org/x/", "http://b.a.org/y", "http://xa.org/", "http://org", "no url", None, "http://net/x/", "x://a.org?/x/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = [(r.rule, r.verdict) for r in url_rules.judge(pages, rules).orderBy("page_id").collect()]
    assert got == [
        ("a.org/x/", "allow"), ("b.a.org/x/", "block"), ("org/", "block"), ("xa.org/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
        (None, "allow"), (None, "allow"),
    ]


def test_fingerprints_follow_texts(spark, texts):
    rows = docs(spark, texts)
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(rows, fingerprints.lexicon(rows, 0.0, 1.0)).collect()}
    assert got[0] == got[1] and got[4] == got[5] and len(set(got.values())) > 6
    pairs = spark.createDataFrame([(got[0], got[2], got[3])], "a string, b string, c string")
    near, far, same = pairs.select(*[fingerprints.likeness(F.col("a"), F.col(x)) for x in ("b", "c", "a")]).first()
    assert same == 1 and near > far


def test_next_row_over_slots(spark):
    rows = docs(spark, [f"t{i}" for i in range(50)]).where("doc_id % 3 <> 1")
    got = {r.doc_id: r.next_text for r in with_next(rows, ["text"], 7).collect()}
    ids = sorted(got)
    assert got == {i: f"t{ids[(n + 1) % len(ids)]}" for n, i in enumerate(ids)}


def test_arc_versions_become_warc(spark, tmp_path):
    def block(number, payload):
        return b"HTTP/1.1 200 OK\r\nX-Record-Number: %d\r\n\r\n" % number + payload

    def record(line, body):
        return line + b" %d\n" % len(body) + body + b"\n"

    first = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    second = b"2 0 test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    same = b"<p>\r\n\r\n\xff same</p>"
    arc = (
        record(b"filedesc://a 0.0.0.0 20010203040506 text/plain", first) + record(b"http://x/ 1.2.3.4 20010203040506 text/html", block(9, same))
        + record(b"filedesc://b 0.0.0.0 20010203040506 text/plain", second)
        + record(b"http://y/ 1.2.3.4 20010203 text/html 200 - - 0 b", block(4, same)) + record(b"dns:y 1.2.3.4 20010203040506 text/dns 200 - - 0 b", b"y A 1")
    )
    target = str(tmp_path / uuid.uuid4().hex)
    warc.convert(spark.createDataFrame([("a.arc", bytearray(arc)), ("empty.arc", bytearray())], "path string, content binary"), target)
    got = {r.uri: r for r in warc.read_warcs(spark, target).collect()}
    assert {u: (r.record_type, bytes(r.payload), r.date) for u, r in got.items()} == {
        "http://x/": ("revisit", b"", "2001-02-03T04:05:06Z"), "http://y/": ("response", same, "2001-02-03T00:00:00Z"),
        "dns:y": ("resource", b"y A 1", "2001-02-03T04:05:06Z"),
    }
    assert got["http://x/"].refers_to == got["http://y/"].record_id
    assert got["http://x/"].payload_digest == warc.payload_digest(same)
    assert len(hashlib.sha1(same).digest()) == 20


@pytest.mark.parametrize("job", [
    drop_shared_lines, ngram_join.group_near_duplicates, packing.pack, lambda d: lm_score.score(d, F.lit(True)),
    lambda d: decontamination.find_contamination(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    lambda d: fingerprints.fingerprint(d, fingerprints.lexicon(d)), lambda d: with_next(d, ["text"], 4),
    lambda d: language_id.identify(d, language_id.train(d.withColumn("lang", F.lit("aa")))),
    lambda d: toxicity.score(d, toxicity.train(d, d.withColumn("toxic", F.lit(1)))),
])
def test_empty_table(spark, job):
    assert job(docs(spark, ["x"]).where("doc_id < 0")).count() == 0
