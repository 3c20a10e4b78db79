"""Benchmark search against a plain search for every window of every item."""

import random
import re

import pytest

from tiercast.llm import decontamination
from tiercast.llm.decontamination import find_test_text


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_hand(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, test in items:
        test = words(test)
        size = min(window, len(test))
        wanted = {tuple(test[i : i + size]) for i in range(len(test) - size + 1)} if size and item is not None else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


# Made up for the test: words from a small set, so that passages almost match.
PICK = random.Random(3)
PLAIN = [f"{a}{b}" for a in ("ta", "Re", "mo", "é", "9") for b in ("", "l", "ken", "ß")]


def prose(n):
    return "".join(PICK.choice(PLAIN) + PICK.choice([" ", ", ", "\n\n", " - "]) for _ in range(n))


ITEMS = [(i, prose(PICK.choice([14, 25, 60]))) for i in range(12)]
ITEMS += [(12, "One"), (13, "two\tthree"), (14, "ein ganz kurzer Satz"), (15, " .,; "), (16, ""), (17, None), (None, "tal tal"), (3, prose(11)), (18, ITEMS[0][1]), (100, "x"), ITEMS[2]]
TEXTS = [None, "", "  ..", "one", "ONE two. three", "two", "x", prose(4000), "tal tal", "ein ganz\x00kurzer satz!", "ein ganz kurzer Satzbau", "eins"]
TEXTS += [prose(20) + test[a : a + 150].upper() + prose(5) for _, test in ITEMS[:12] for a in (0, 30)]
TEXTS += [ITEMS[0][1], ITEMS[0][1] * 40, " ".join(words(ITEMS[1][1])[:5]), " ".join(words(ITEMS[1][1])[5:14]), TEXTS[7]]


@pytest.mark.parametrize("pass_bytes", [8 << 20, 400])
def test_every_window_is_found(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, ITEMS string")
    found = find_test_text(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert found.columns == ["doc_id", "text", "n_words", "n_hit", "items"]
    for row in found.collect():
        assert (row.n_words, row.n_hit, row["items"]) == by_hand(TEXTS[row.doc_id], ITEMS), row.doc_id


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert find_test_text(docs.limit(0), items).count() == 0
    assert find_test_text(docs, items.limit(0)).first()[2:] == (2, 0, [])
