"""Operators on whole documents, against plain versions of what they compute.  All texts are made up."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskspark.llm import decontamination, packing, quality_model, quality_rules, repeats, sharding, simhash, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = ["the", "of", "é", "and ", "tion", "Er", "\n", "漢字", "in", "a,", "12", "\t", "#*"]


def words(rng, n):
    return "".join(rng.choice(WORDS) + " " for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents that share passages, with repeated rows and ids, a null id, null and empty texts, and a long one."""
    rng = random.Random(3)
    passages = [words(rng, n) for n in (8, 12, 14, 15, 20, 40, 100)] + ["x" * 120, "ab" * 60, "same line again\n"]
    own = [(i, "".join(rng.choice(passages + [words(rng, rng.randint(0, 30))]) for _ in range(rng.randint(0, 5)))) for i in rng.sample(range(1000), 80)]
    return own + [own[3], own[3], (own[4][0], own[5][1]), (None, own[6][1]), (2000, None), (2001, ""), (2002, " \n "), (5, "x" * 60), (2003, words(rng, 20_000))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows, with columns whose names the operators use for their own."""
    names = "doc_id long, text string, kept int, score string, fingerprint string, n_words string, shard string, host string, removed string, _row double"
    return spark.createDataFrame([(*r, 1, "a", "b", "c", "d", "e", "f", 2.0) for r in rows], names).repartition(5)


def keeps_columns(df, docs):
    """Whether all columns but the text are the caller's, with the caller's values."""
    return df.dtypes == docs.dtypes and {tuple(r)[2:] for r in df.collect()} == {(1, "a", "b", "c", "d", "e", "f", 2.0)}


def test_neighbours_with_smaller_ids():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 2, 2, 3, 3, 3, *rng.integers(4, 40, 200).tolist()):
        ids = rng.integers(0, max(1, n // 2) + 1, n).tolist()
        before, after = repeats.earlier_neighbours(ids)
        assert before == [max((j for j in range(k) if ids[j] < ids[k]), default=-1) for k in range(n)]
        assert after == [min((j for j in range(k + 1, n) if ids[j] < ids[k]), default=n) for k in range(n)]


def test_repeated_passages_are_those_of_smaller_ids(docs, rows):
    rank = lambda i: repeats.LAST_ID if i is None else i
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first[data[p : p + 50]] = min(first.get(data[p : p + 50], rank(i)), rank(i))
    want = []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < rank(i):
                gone[p : p + 50] = True
        want.append((rank(i), bytes(np.frombuffer(data, np.uint8)[~gone])))
    found = repeats.remove_repeats(docs, block_bytes=5000).collect()
    assert sorted((rank(r["doc_id"]), bytes(r["kept"])) for r in found) == sorted(want)
    for r in found:
        assert len((r["text"] or "").encode()) == len(r["kept"]) + sum(s["end"] - s["start"] for s in r["removed"])
    texts = repeats.cut_repeats(docs)
    assert texts.count() == len(rows) and keeps_columns(texts, docs)


def test_intervals_cover_suffixes_that_begin_alike():
    suffixes = sorted("banana$ananas$nab$"[i:] for i in range(18))
    common = [0] + [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    found = {(suffixes[a][:n], b - a) for a, b, n, _ in repeats.interval_tree(common, 1)}
    starts = Counter(s[:n] for s in suffixes for n in range(1, len(s) + 1))
    longest = {(s, k) for s, k in starts.items() if k > 1 and all(starts[s + c] < k for c in "bans$")}
    assert found == longest


def test_near_duplicates_are_groups_of_close_fingerprints(spark, docs, rows):
    def fingerprint(text):
        own = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(own[k : k + 4]), 42) for k in range(max(1, len(own) - 3))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    ids = defaultdict(list)
    for (i, _), g in zip(rows, group):
        ids[g].append(i)
    least = {g: min((i for i in own if i is not None), default=None) for g, own in ids.items()}
    want = Counter((i, p, least[g]) for (i, _), p, g in zip(rows, prints, group))
    found = simhash.group_near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.count() == len(ids) and keeps_columns(kept, docs)


def test_index_finds_every_close_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 25, dtype=np.uint64)
    prints = np.unique([int(b) ^ sum({1 << int(k) for k in rng.integers(0, 63, 4)}) for b in base for _ in range(30)]).astype(np.uint64)
    index = simhash.GrayIndex(prints)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    assert sum(len(a) for a, _ in index.links(4)) == (near.sum() - len(prints)) // 2


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_passages(spark, docs, rows, block_bytes):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: pattern.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    long_text = max((text or "" for _, text in rows[:80]), key=len)
    items = [(1, long_text[: len(long_text) // 2]), (10, "tion 漢字, IN"), (2, "unseen words only"), (3, None), (4, "--"), (10, "tion 漢字, IN"), (5, rows[8][1])]
    windows = defaultdict(set)
    for i, text in items:
        own = split(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k : k + 13])].add(str(i))
    want = []
    for i, text in rows:
        own, hit, seen = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    seen |= windows[tuple(own[k : k + n])]
        want.append((str(i), len(own), len(hit), sorted(seen), len(hit) > 0 and 20 * len(hit) >= len(own)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.with_contamination(decontamination.find_passages(docs, benchmark, block_bytes=block_bytes)).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["hit_items"], r["contaminated"]) for r in found) == sorted(want)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.count() == sum(not w[-1] for w in want) and keeps_columns(clean, docs)
    assert decontamination.find_passages(docs, benchmark.limit(0)).where("size(hit_spans) > 0").count() == 0


def test_benchmark_passages_are_cut_out_of_long_documents(spark):
    item = " ".join(f"é{k}" for k in range(20))
    long_text = " ".join(f"w{k}" for k in range(1000))
    rows = [(1, f"{long_text}, {item}. {long_text}", "a"), (2, f"x {item}", "b"), (3, "short item", "c"), (4, f"{long_text} short item", "d"), (5, None, "e"), (6, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame([(1, item), (2, "Short item")], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, benchmark).where("doc_id = 1").count() == 1
    found = decontamination.cut_passages(docs, benchmark)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, f"{long_text}, . {long_text}", "a"), (2, "x ", "b"), (3, "", "c"), rows[3], rows[4], rows[5]]


def test_packed_pieces_are_the_documents(docs, rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = Counter((str(i), tuple([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])) for i, text in rows)
    pieces = packing.pack_documents(docs, TOKENIZER).collect()
    places, once = defaultdict(list), Counter()
    for p in pieces:
        places[p["sequence_id"]].append((p["offset"], p["length"]))
        assert p["length"] == len(p["ids"]) and (p["piece"] == 0 or p["length"] == 1024)
        if p["piece"] == 0 and len(p["ids"]) < 1024:
            once[str(p["doc_id"]), tuple(p["ids"])] += 1
    for own in places.values():
        assert [a for a, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 1024
    assert sum(p["length"] for p in pieces) == sum(len(ids) * k for (_, ids), k in want.items())
    assert all(once[key] == k for key, k in want.items() if len(key[1]) < 1024)


def test_very_long_white_space_is_encoded():
    text = "a" + " " * 1_100_000 + "b \n" + "\n" * 1_100_000
    ids = np.frombuffer(tokens.CorpusTokenizer(TOKENIZER).encode(text), "<u4")
    assert ids.tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


def test_packing_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(5)
    counts = Counter(rng.choice([rng.randint(1, 1024), rng.randint(1, 200)]) for _ in range(5000))
    plan = packing.plan_sequences(counts)
    assert sum((Counter({n: k * lengths.count(n) for n in set(lengths)}) for lengths, k in plan), Counter()) == counts
    assert all(sum(lengths) <= 1024 for lengths, _ in plan)
    assert sum(k for _, k in plan) <= 1.01 * sum(n * k for n, k in counts.items()) / 1024 + 1
    assert packing.plan_sequences({600: 4}) == [((600,), 4)] and packing.plan_sequences({}) == []


@pytest.mark.parametrize("shards", [1, 3, 7, 24])
def test_shards_keep_equal_texts_and_the_smallest_capacity(docs, rows, shards):
    found = sharding.shard_documents(docs, shards).collect()
    size = lambda text: len((text or "").encode()) + 8
    assert Counter(r["size"] for r in found) == Counter(size(text) for _, text in rows)
    shard_of, slots, load = {}, defaultdict(list), Counter()
    for r in found:
        assert shard_of.setdefault(r["text_crc32"], r["shard"]) == r["shard"]
        slots[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and max(slots) < shards
    # the same order of groups, cut greedily at every capacity from below
    groups = [g["s"] for g in docs.groupBy(F.xxhash64(F.coalesce("text", F.lit(""))).alias("h")).agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8).alias("s")).orderBy("h").collect()]

    def parts(capacity):
        used = count = 0
        for g in groups:
            count, used = (count + 1, g) if used + g > capacity or not count else (count, used + g)
        return count

    smallest = max(load.values())
    assert parts(smallest) <= shards and (smallest == max(groups) or parts(smallest - 1) > shards)


def test_few_ranges_of_groups_reach_the_driver(spark, monkeypatch):
    """One text holds a twentieth of all bytes, beside very many others."""
    groups = spark.range(60_000).selectExpr("xxhash64(id) AS hash", "if(id = 7, 300000L, 100L) AS size").cache()
    seen, plain = [], sharding._ranges
    monkeypatch.setattr(sharding, "_ranges", lambda *a: seen.append(plain(*a)) or seen[-1])
    cuts = sharding.find_cuts(groups, 20)
    loads = [r["s"] for r in groups.groupBy(sharding._shard_of(F.col("hash"), cuts)).agg(F.sum("size").alias("s")).collect()]
    in_order = [r["size"] for r in groups.orderBy("hash").collect()]

    def parts(capacity):
        used = count = 0
        for size in in_order:
            count, used = (count + 1, size) if used + size > capacity or not count else (count, used + size)
        return count

    assert parts(max(loads)) <= 20 < parts(max(loads) - 1) and sum(map(len, seen)) < 20_000


def test_dense_groups_are_linked_quickly():
    near = np.array([sum(1 << int(k) for k in pair) for pair in combinations(range(64), 2)] + [0], np.uint64)
    (edges,) = simhash._forest(near, np.array([0, len(near)]), 4)
    assert edges.num_rows == len(near) - 1


def test_repetition_figures(docs, rows):
    def figures(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen, again = set(), 0
        for line in (text or "").split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        grams = Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        cover = {j for k in range(len(own) - 4) if grams[tuple(own[k : k + 5])] > 1 for j in range(k, k + 5)}
        failed = len(own) < 10 or 100 * len(cover) > 20 * len(own)
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(cover), failed

    found = quality_rules.apply_quality_rules(docs).collect()
    assert Counter(tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for r in found) == Counter(figures(t) for _, t in rows)
    assert not any(r["kept"] and r["base_failed"] for r in found)


def test_lines_built_to_collide_are_different(spark):
    # each step appends the complement, for which polynomial hashes modulo 2**64 agree
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a
    found = quality_rules.apply_quality_rules(spark.createDataFrame([(1, f"{a}\n{b}"), (2, f"{a}\n{a}")], "doc_id long, text string"))
    assert {r["doc_id"]: r["n_dup_lines"] for r in found.collect()} == {1: 0, 2: 1}


def test_long_clean_text_is_kept(spark):
    rng = random.Random(4)
    clean = " ".join(f"w{rng.randrange(65)}" for _ in range(50_000))
    stutter = " ".join(f"w{k} " * 5 for k in range(8))
    found = quality_rules.apply_quality_rules(spark.createDataFrame([(1, clean), (2, stutter)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert all(r["dup_gram_chars"][0] > 0.3 * r["word_chars"] and not r["base_failed"] for r in found)
    assert [r["kept"] for r in found] == [True, False]


def test_quality_model_finds_one_bad_passage(spark):
    rng = random.Random(9)
    good = lambda n: " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 9))) for _ in range(n))
    made = [(i, good(200) + (" " + good(60).upper() + "!! " if i % 3 == 0 else " ") + good(100), int(i % 3 != 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in made] + [(9001, None), (9002, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in made if i < 400] + [(1, None), (7777, 1)], "doc_id long, quality int")
    model = quality_model.train_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_quality(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == q for i, _, q in made if i >= 400]) > 0.95
    assert len(scores) == 602 and scores[9001] == scores[9002] and all(0 <= s <= 1 for s in scores.values())
    untrained = quality_model.train_quality(docs, labels.limit(0))
    assert {r["score"] for r in quality_model.score_quality(docs, untrained).collect()} == {0.5}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(none).count() == 0
    assert simhash.group_near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0
    assert packing.pack_documents(none, TOKENIZER).count() == 0
    assert sharding.shard_documents(none, 4).count() == 0
    assert quality_rules.apply_quality_rules(none).count() == 0
    assert decontamination.find_passages(none, none, item_id="doc_id").count() == 0
