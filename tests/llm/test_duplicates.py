"""Near duplicates, boilerplate lines and nearest vectors against brute force."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tiercast.llm import metric_tree, simhash
from tiercast.llm.components import connected_components
from tiercast.llm.site_lines import drop_site_lines


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum((2 * sum(h >> bit & 1 for h in runs) > len(runs)) << bit for bit in range(64))


@pytest.fixture(scope="module")
def texts():
    pick = np.random.default_rng(3)
    found = [None, "", " ", "one", "One two"]
    for _ in range(12):
        words = pick.integers(0, 500, 400).astype(str)
        for _ in range(8):
            words = words.copy()
            words[pick.integers(0, 400)] = "x"
            found.append(" ".join(words))
    return found + found[-3:]


def test_fingerprints_take_little_memory():
    texts = pa.array([" ".join(map(str, range(i, i + 500))) for i in range(400)])
    tracemalloc.start()
    found = simhash.fingerprint_texts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * texts.nbytes
    assert found[:3].tolist() == [slow_fingerprint(t.as_py()) for t in texts[:3]]


def test_fingerprint_of_a_long_text(monkeypatch):
    monkeypatch.setattr(simhash, "VOTES", 7)
    text = " ".join(map(str, range(50)))
    assert simhash.fingerprint_texts(pa.array([text])).tolist() == [slow_fingerprint(text)]


@pytest.mark.parametrize("part", [2048, 3])
def test_groups_match_brute_force(spark, texts, part, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_PART", part)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert len(set(group)) < len(set(prints))


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "A b c d"), (None, "other words here"), (None, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stay = simhash.drop_near_duplicates(docs).collect()
    assert sorted(r.text or "" for r in stay) == ["", "a b c d", "other words here"]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_lines_of_one_site_only(spark):
    rows = [(i, f"Menu \nown {i}\n\nshared", "a") for i in range(20)]
    rows += [(20 + i, f"Menu\nown {i}", None if i % 2 else "b") for i in range(8)]
    rows += [(40, "menu", "a"), (41, None, "a"), (42, "Menu\nshared", "a")] + [(50 + i, "copied page\nwith lines", "a") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.n_lines_dropped) for r in drop_site_lines(docs, ratio=0.5).collect()}
    assert found[42] == ("", 2)
    found = {r.doc_id: (r.text, r.n_lines_dropped) for r in drop_site_lines(docs.selectExpr("*", "1 AS N_LINES_DROPPED"), ratio=0.5, keep_bare_pages=True).collect()}
    assert len(found) == len(rows)
    assert found[3] == ("own 3\n", 2)
    assert found[21] == ("Menu\nown 1", 0)
    assert found[41] == (None, 0)
    assert found[42] == ("Menu\nshared", 0)
    assert found[55] == ("copied page\nwith lines", 0)
    assert drop_site_lines(docs.limit(0)).count() == 0


def test_lines_of_small_sites(spark):
    rows = [(i, f"Menu\nown {i}" + "\nmore" * (i < 2), "small") for i in range(5)] + [(10 + i, f"Menu\nother {i}", "two pages") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in drop_site_lines(docs).collect()}
    assert found == {0: "own 0\nmore", 1: "own 1\nmore", 2: "own 2", 3: "own 3", 4: "own 4", 10: "Menu\nother 0", 11: "Menu\nother 1"}


@pytest.mark.parametrize("page", [128, 16])
def test_search_matches_brute_force(spark, page, monkeypatch):
    monkeypatch.setattr(metric_tree, "TREE_ROWS", 300)
    monkeypatch.setattr(metric_tree, "PAGE", page)
    pick = np.random.default_rng(1)
    points = pick.normal(0, 1, (900, 6)).round(1)
    points[200:500] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(-1, None), (-2, [1.0, None]), (-3, [float("nan")] * 6), (-4, [float("inf")] * 6)]
    vectors = metric_tree.whole_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 256)
    found = metric_tree.search(metric_tree.build_index(vectors), vectors.where("vec_id % 30 = 0"), 5).collect()
    whole = np.floor(points * 256)
    want = []
    for q in range(0, 900, 30):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    none = vectors.limit(0)
    assert metric_tree.search(metric_tree.build_index(none), none, 5).count() == 0


def test_repeated_rows_of_a_query_hide_no_match(spark):
    rows = [(0, [1.0, 2.0])] * 8 + [(i, [1.0, 2.0]) for i in range(1, 6)]
    vectors = metric_tree.whole_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 256)
    found = metric_tree.search(metric_tree.build_index(vectors), vectors.where("vec_id = 0"), 3).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 1), (2, 2), (3, 3)]


def test_vectors_beyond_the_range_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (None, [1.0, 1.0]), (2, [1e30, 0.0]), (3, [0.5, -1.0]), (4, None), (5, [float("inf"), 0.0])]
    vectors = metric_tree.whole_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 256)
    found = metric_tree.search(metric_tree.build_index(vectors), vectors, 5).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 3, -98304), (3, 1, 0, -98304)]
