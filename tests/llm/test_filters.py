"""Quality, toxicity and URL filters on small made-up rows."""

import os
import re
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tiercast.llm import word_model
from tiercast.llm.fertility import COUNTS, apply_rules
from tiercast.llm.perplexity import judge_quality
from tiercast.llm.subword_classifier import BUCKETS, SubwordClassifier
from tiercast.llm.toxicity import learn_toxicity, with_toxicity
from tiercast.llm.url_lists import judge_captures, validity_intervals

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence(pick, words=80):
    # Made-up prose from a few common words.
    return " ".join(pick.choice("the of and river small house green walks under light before morning".split(), words))


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts_and_bands(spark):
    pick = np.random.default_rng(0)
    texts = [sentence(pick) for _ in range(40)] + [None, "", " \n", "a b c a b c\na b c\n a\x0bé|\n\n", "#$% @@ ~~ ^^ || qx zv " * 3 + " ".join(f"z#q{i}$%" for i in range(90)), "la " * 200]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept string")
    found = {r.doc_id: r for r in apply_rules(docs, PIECES).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i][c] for c in COUNTS) == slow_counts(text)
    assert all(found[i].kept for i in range(40)) and not any(found[i].kept for i in range(40, len(texts)))
    assert found[45].base_failed and not found[44].base_failed
    assert apply_rules(docs.limit(0), PIECES).count() == 0


def test_unusual_text_has_high_perplexity(spark):
    pick = np.random.default_rng(0)
    texts = [sentence(pick) for _ in range(90)] + ["XQ## ZZ%% " * 40, None, ""]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(90)], "doc_id long, quality int")
    found = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert not found[90].good_quality and found[90].perplexity > 5 * found[0].perplexity
    assert sum(found[i].good_quality for i in range(90)) >= 88
    assert found[91].good_quality and found[92].perplexity == 1
    assert all(r.good_quality for r in judge_quality(docs, labels.limit(0)).collect())
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_words_count_in_every_script(spark, monkeypatch):
    pick = np.random.default_rng(4)
    known = "дом река свет утро зелёный маленький идёт перед".split()
    texts = [" ".join(pick.choice(known, 60)) for _ in range(90)]
    # Made-up junk: the same letters in words of the same lengths.
    letters = np.array(list(texts[0].replace(" ", "")))
    texts.append(" ".join("".join(pick.choice(letters, len(w))) for w in texts[0].split()))
    docs = spark.createDataFrame([(i, t, "ru") for i, t in enumerate([*texts, texts[1]])], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(90)], "doc_id long, quality int")
    found = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert not found[90].good_quality and sum(found[i].good_quality for i in range(90)) >= 88
    assert found[91].perplexity == found[1].perplexity
    monkeypatch.setattr(word_model, "SHARD_WORDS", 1000)
    joined = {r.doc_id: r.perplexity for r in judge_quality(docs, labels).collect()}
    assert joined == pytest.approx({i: r.perplexity for i, r in found.items()})


def test_rare_languages_keep_their_clean_texts(spark):
    pick = np.random.default_rng(2)
    rows = [(i, sentence(pick), "en") for i in range(300)] + [(300 + i, sentence(pick), "fr") for i in range(60)]
    # Made-up texts in a language that no trusted text is in, and junk.
    rows += [(400, "zzyx qovj wuxk " * 9, "xx"), (401, "XQ## ZZ%% " * 40, "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    # Few texts in French are trusted, and two held-out ones say little about the others.
    fresh = [i for i in range(300, 360) if crc32(str(i).encode()) % 3 == 1][:2]
    labels = spark.createDataFrame([(i, 1) for i in [*range(300), *fresh]], "doc_id long, quality int")
    found = {r.doc_id: r.good_quality for r in judge_quality(docs, labels).collect()}
    assert sum(found[i] for i in range(300, 360)) >= 57
    assert found[400] and not found[401]


def test_learning_quality_takes_little_memory_on_the_driver(spark):
    pick = np.random.default_rng(3)
    docs = spark.createDataFrame([(i, sentence(pick), "en") for i in range(60)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    tracemalloc.start()
    judged = judge_quality(docs, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20
    assert judged.where("good_quality").count() >= 58


def test_misspelt_insults_are_found(spark):
    pick = np.random.default_rng(0)
    # Made-up insults; the last spelling is in no training text.
    texts = [sentence(pick) + (f" you {pick.choice(['blockhead', 'blockheads', 'blockheadd'])}" * 2 if i % 4 == 0 else "") for i in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (200, sentence(pick) + " you blokhead, blockhaed blockheaad"), (201, None), (202, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    found = {r.doc_id: r.toxicity for r in with_toxicity(docs, model).collect()}
    assert found[200] > 0.7 and found[201] == found[202] < 0.7
    assert np.mean([(found[i] > 0.7) == (i % 4 == 0) for i in range(200)]) > 0.97
    even = with_toxicity(docs, learn_toxicity(docs, labels.limit(0))).first()
    assert even.toxicity == pytest.approx(0.5)


def test_scoring_toxicity_takes_little_memory():
    weights = np.random.default_rng(0).normal(0, 1, BUCKETS)
    model = SubwordClassifier(weights, 0.5)
    texts = pa.array([" ".join(map(str, range(i * 300, i * 300 + 300))) for i in range(2000)])
    tracemalloc.start()
    found = model(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * texts.nbytes
    assert found[::400] == pytest.approx([model(texts.slice(i, 1))[0] for i in range(0, 2000, 400)])
    assert len(model(texts.slice(0, 0))) == 0


def test_lists_apply_as_they_stood(spark):
    changes = [("Bad.example", 1, True), ("bad.example/", 5, False), ("ok.example/ads", 3, True), ("ok.example/ads", 3, False), (None, 1, True), ("x", None, True)]
    changes = spark.createDataFrame(changes, "entry string, at int, listed boolean").selectExpr("entry", "timestamp_seconds(at) changed_at", "listed")
    assert validity_intervals(changes).count() == 2
    rows = [
        ("http://www.bad.example/x", 0, 0), ("http://www.bad.example/x", 1, 1), ("http://www.bad.example/x", 1, 1), ("http://BAD.example", 4, 1), ("http://bad.example", 5, 0),
        ("http://notbad.example", 2, 0), ("https://ok.example/ads/1?q=2", 9, 1), ("https://ok.example/adsense", 9, 0), ("https://sub.ok.example/ads", 9, 0), (None, 2, 0), ("bad", None, 0),
    ]
    captures = spark.createDataFrame(rows, "url string, at int, want int").selectExpr("url", "timestamp_seconds(at) fetched_at", "want", "'x' blocked")
    found = judge_captures(captures, changes).collect()
    assert len(found) == len(rows)
    assert all(r.n_entries == r.want and r.blocked == (r.want > 0) for r in found)
    assert not any(r.blocked for r in judge_captures(captures, changes.limit(0)).collect())
