"""Token operators against the tokenizers library on odd texts."""

import os
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from tiercast.llm import mixture_packing
from tiercast.llm.chunk_encoding import encode_and_decode
from tiercast.llm.encoding import load_tokenizer, word_encoder
from tiercast.llm.mixture_packing import pack, window_sizes
from tiercast.llm.token_counts import count_tokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the tests: white space of all kinds, special strings, scripts.
TEXTS = [
    None,
    "",
    "  \n ",
    "a  b   c",
    "it's 'tis\n's x  y 　z",
    "a<|endoftext|> b<|endoftext|>",
    "日本 語\n\nテスト 😀 é à",
    "\x1c \x1d 12 345",
    "word " * 3000,
    "x" * 5000,
    "word " * 3000,
]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, f"s{i % 2}" if i else None, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int")


def ids(path, text):
    return load_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_words_encode_as_the_library_does():
    library = load_tokenizer(WORDS)
    known = [t.removesuffix("</w>") for t in library.get_vocab()]
    words = [*known, *[f"\n {w}ing" for w in known], *TEXTS[1:], "Ünïcödé", "STRASSE ß", "a" * 64, "ab" * 40, "it's", "a1b", "µ", "e\u0301"]
    ids, lengths = word_encoder(WORDS)(words)
    want = [e.ids for e in library.encode_batch(words, add_special_tokens=False)]
    assert lengths.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]
    assert [len(x) for x in word_encoder(WORDS)([])] == [0, 0]


def test_counts_are_those_of_the_library(docs):
    found = {r.doc_id: r for r in count_tokens(docs, BYTES).collect()}
    for i, text in enumerate(TEXTS):
        n = len(ids(BYTES, text))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 512)


def test_encoding_decodes_to_the_text(docs):
    found = {r.doc_id: r for r in encode_and_decode(docs, BYTES).collect()}
    for i, text in enumerate(TEXTS):
        own = ids(BYTES, text)
        assert found[i].token_ids == own
        assert found[i].ids_sha256 == sha256(",".join(map(str, own)).encode()).hexdigest()
        assert found[i].decoded_sha256 == sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("shares", [None, {"s0": 3, "s1": 1}, {"other": 1}])
def test_every_token_is_packed_once(docs, shares):
    pieces = pack(docs, WORDS, 2, shares=shares).collect()
    own, windows = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        assert len(p.token_ids) == p.length
        assert p.ids_crc32 == crc32(np.array(p.token_ids, "<u4").tobytes())
        own[p.doc_id][p.start] = p.token_ids
        windows[p.sequence_id][p.offset] = p.length
    for i, text in enumerate(TEXTS):
        assert [t for _, part in sorted(own[i].items()) for t in part] == ids(WORDS, text) + [2]
    for window in windows.values():
        end = 0
        for offset, length in sorted(window.items()):
            assert offset == end
            end += length
        assert end == 4096 or end & (end - 1) == 0


def test_windows_follow_the_shares(spark):
    rows = [(i, "some words " * 400, "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack(docs, WORDS, 2, shares={"a": 3, "b": 1}, with_ids=False).collect()
    first = min(p.sequence_id for p in pieces)
    assert sum(p.length for p in pieces if p.sequence_id == first and p.doc_id % 2 == 0) == 3072


def test_window_sizes():
    assert window_sizes(8192 + 5, 4096) == [4096, 4096, 4, 1]
    assert window_sizes(0, 4096) == []


def test_empty_tables(docs):
    none = docs.limit(0)
    assert count_tokens(none, BYTES).count() == 0
    assert encode_and_decode(none, BYTES).count() == 0
    assert pack(none, WORDS, 2).count() == 0


def test_deficits_carry_over_all_packers(spark, monkeypatch):
    rows = [(i, "word " * (i % 7 + 1) * 30, "ab"[i % 3 > 0]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    monkeypatch.setattr(mixture_packing, "PACKER_BYTES", 4000)
    found = []
    for run in (1000, 1, 3):
        monkeypatch.setattr(mixture_packing, "CARRY_RUN", run)
        found.append(sorted(map(tuple, pack(docs, WORDS, 2, shares={"a": 1, "b": 3}, window=64, with_ids=False).collect())))
    assert len({r[5] >> 32 for r in found[0]}) > 20
    assert found[0] == found[1] == found[2]
