"""Token counts, spelling variants and infilling against plain versions.  All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskspark.llm import infilling, queries, spelling, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["the", " ", "  ", "   ", "\n", "\n\n", "▁", "▁▁", " of", "tion", "é", "漢字", "😀", "\t", "\0", "<s>", "</s>", "<unk>", "a,", "12", "Er", "​", "Ａ", "b́", " <0x0A>"]
SCHEMA = "doc_id long, text string, n_tokens string, output int, form double, word int, n string, id string"


def odd_texts(seed, n=300):
    """Random texts, with a null, empty and repeated ones, mere spaces, marks, and one long word."""
    rng = random.Random(seed)
    own = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(n)]
    return [*own, own[0], own[0], None, "", " ", "  ", "\n", "x <P> y", "a<S", "M><", "ab" * 40_000, " " * 5000, "word " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in columns beside others whose names the operators use for their own."""
    return spark.createDataFrame([(i, t, "a", 1, 2.0, 3, "b", "c") for i, t in enumerate(odd_texts(1))], SCHEMA).repartition(5)


def test_token_counts_are_those_of_the_library(docs):
    model = SentencePieceProcessor(model_file=MODEL)
    found = token_counts.count_tokens(docs, MODEL)
    assert found.columns == ["doc_id", "text", "output", "form", "word", "n", "id", "n_tokens"]
    for r in found.collect():
        assert r["n_tokens"] == len(model.encode(r["text"] or "")), r["text"]
        assert (r["output"], r["word"], r["id"]) == (1, 3, "c")
    assert token_counts.count_tokens(docs.where("false"), MODEL).count() == 0


def test_forgotten_pre_tokens_are_encoded_again(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 2)
    with open(MODEL, "rb") as f:
        lengths = token_counts.PreTokenLengths(f.read(), {"the": 1})
    text = "the house and the mouse and the louse and a house"
    assert lengths.count(text) == lengths.count(text) == len(SentencePieceProcessor(model_file=MODEL).encode(text))


def test_infilling_cuts_between_units_and_can_be_undone(docs):
    made = infilling.fill_in_middle(docs, seed=1).withColumn("restored", infilling.restored(F.col("output"), F.col("form")))
    assert made.columns == [c for c in docs.columns if c not in ("output", "form")] + ["n_units", "form", "prefix_chars", "middle_chars", "output", "restored"]
    forms = Counter()
    for r in made.collect():
        text = r["text"] or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        assert r["n_units"] == len(units) and r["restored"] == text and r["n_tokens"] == "a"
        h = infilling._draws(1, str(r["doc_id"]))
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90
        forms[r["form"]] += 1
        if plain:
            assert (r["form"], r["output"], r["prefix_chars"], r["middle_chars"]) == ("plain", text, None, None)
            continue
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        assert (r["prefix_chars"], r["middle_chars"]) == (len(prefix), len(middle))
        assert r["output"] == (f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert min(forms[x] for x in ("plain", "psm", "spm")) > 10
    assert infilling.fill_in_middle(docs.where("false")).count() == 0


def test_class_ranks_count_every_class():
    classes = np.random.default_rng(5).integers(0, 4, 1000).astype(np.uint8)
    ranks, at = infilling.ClassRanks(classes), np.arange(1001)
    for kind in range(4):
        assert (ranks.rank(kind, at) == np.concatenate([[0], np.cumsum(classes == kind)])).all()


def plain_variants(texts, letters=6, least=5, ratio=5):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: k for w, k in n.items() if len(w) >= letters and k >= least}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))

    around = {w: sorted((v for v in n if near(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: vs[0] if vs and n[vs[0]] >= ratio * n[w] else None for w, vs in around.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n[w], len(around[w]), form[w], n.get(form[w]), root(w)) for w in n}


def test_spelling_variants_are_all_near_words(spark):
    rng = random.Random(7)
    words = {"".join(rng.choice("aabbcéÿ") for _ in range(rng.randint(5, 7))): rng.choice([4, 5, 6, 30, 200]) for _ in range(400)}
    words |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaaaaaaaa": 700, "Éclair" * 900: 5, "Éclair" * 899 + "éclair": 30}
    texts = [f"{w if rng.random() < 0.5 else w.replace('a', 'A')}{rng.choice(' .1漢-')}" * n for w, n in words.items()] + [None, "", "...", "twice seen"]
    docs = spark.createDataFrame([(t, 1, "x", "y", "z") for t in texts], "text string, n int, word string, id string, form string").repartition(4)
    found = spelling.group_variants(docs)
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    want = plain_variants(texts)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert any(w[3] and w[3] != w[5] for w in want)  # forms of forms
    assert spelling.group_variants(docs.where("false")).count() == 0


def test_queries_return_a_row_for_each_document(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    counted = {r["doc_id"]: r for r in queries.token_lengths(spark, base).collect()}
    model = SentencePieceProcessor(model_file=MODEL)
    assert {i: (len(t.encode()), len(model.encode(t))) for i, t in docs.items()} == {i: (r["n_bytes"], r["n_tokens"]) for i, r in counted.items()}
    made = queries.infilling_texts(spark, base).collect()
    assert {r["doc_id"]: r["restored_sha256"] for r in made} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in docs.items()}
