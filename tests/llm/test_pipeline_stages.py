"""Each stage of the corpus pipeline on documents made for it."""

import numpy as np
import pytest

import corpus_pipeline

PLAIN = "the river runs past old houses and green fields where people walk in the morning light".split()


def sentence(pick, n=40):
    return " ".join(pick.choice(PLAIN, n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: 300 clean ones, insults, junk, copies and a menu line,
    with columns named like those that the stages compute."""
    pick = np.random.default_rng(1)
    texts = [f"Menu of the site\n{sentence(pick)}" for _ in range(300)]
    texts += [sentence(pick) + " you blockhead, blockheads" for _ in range(60)]
    texts += ["XQ## ZZ%% " * 40, texts[0], texts[0] + " indeed", None, ""]
    rows = [(i, t, "en", f"s{i % 2}", i, -1.0, "own", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_read int, toxicity double, perplexity string, N_LINES_DROPPED int")
    labels = spark.createDataFrame([(i, 1, int(i >= 300)) for i in range(350)], "doc_id long, quality int, toxic int").where("toxic = 1 or doc_id < 280")
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels.selectExpr("doc_id", "if(toxic = 1, null, quality) quality", "toxic").write.parquet(f"{folder}/labels.parquet")
    return docs, folder


def kept(spark, corpus, stage):
    docs, folder = corpus
    out = stage(spark, docs, folder)
    assert out.schema.names == docs.schema.names
    found = {r.doc_id: r for r in out.collect()}
    assert all((r.n_read, r.toxicity, r.perplexity, r.N_LINES_DROPPED) == (i, -1.0, "own", 5) for i, r in found.items())
    return found


def test_toxic_documents_go(spark, corpus):
    found = kept(spark, corpus, corpus_pipeline.drop_toxic)
    assert sum(i in found for i in range(300)) >= 297 and not any(i in found for i in range(300, 360)) and 364 in found


def test_junk_goes(spark, corpus):
    found = kept(spark, corpus, corpus_pipeline.drop_low_quality)
    assert sum(i in found for i in range(300)) >= 294 and 360 not in found and {363, 364} <= set(found)


def test_site_lines_go(spark, corpus):
    found = kept(spark, corpus, corpus_pipeline.drop_repeated_lines)
    assert len(found) == 365
    assert not any("Menu" in (r.text or "") for r in found.values()) and found[363].text is None


def test_one_of_each_group_of_copies_stays(spark, corpus):
    found = kept(spark, corpus, corpus_pipeline.drop_copies)
    assert len({0, 361} & set(found)) == 1


def test_all_documents_are_packed(spark, corpus):
    docs, folder = corpus
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(range(365))
