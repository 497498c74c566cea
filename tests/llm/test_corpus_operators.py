"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telesure.llm import copies, embeddings, jaccard, licenses, mixing, packing, passages, quality, sharding, suffixes
from telesure.llm.common import write_stage

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, node string, text_hash int, score double, bucket int"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n)]


def _rows() -> list[tuple]:
    """Null, empty, long, shared and repeated texts, with column names that operators use themselves."""
    base, shared = _words(1, 300), " ".join(_words(2, 90))
    near = [*base[:150], "other", *base[151:]]
    texts = [None, "", " \n ", "one", "one", " ".join(base), " ".join(near), " ".join(base)]
    texts += [f"{' '.join(_words(i, 40))}  {shared}\n{' '.join(_words(i + 50, 40))}" for i in range(3, 8)]
    texts += ["ab " * 400, " ".join(_words(99, 20_000))]
    rows = [(i, t, "big" if i % 3 else None, "x", 1, 0.5, 2) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, "no id", "small", "x", 1, 0.5, 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _repeated(sequences: list, window: int) -> list[np.ndarray]:
    seen = Counter(s[i : i + window] for s in sequences for i in range(len(s) - window + 1))
    out = []
    for s in sequences:
        m = np.zeros(len(s), bool)
        for i in range(len(s) - window + 1):
            if seen[s[i : i + window]] > 1:
                m[i : i + window] = True
        out.append(m)
    return out


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(docs, none, keep):
    got = copies.exact_copies(docs, keep=keep, fan_in=2).collect()
    groups = defaultdict(list)
    for doc, text, *_ in _rows():
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc)
    assert len(got) == len(_rows())
    assert Counter(r["text_sha256"] for r in got if r["kept"]) == dict.fromkeys(groups, 1)
    pick = min if keep == "smallest" else max
    for r in got:
        ids = groups[r["text_sha256"]]
        assert r["group_size"] == len(ids) and r["keep_id"] == pick((i for i in ids if i is not None), default=None)
    assert copies.exact_copies(none).count() == 0
    left = copies.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_passages_of_repeated_words(docs, none):
    texts = [(r[0], (r[1] or "").encode().split()) for r in _rows()]
    masks = _repeated([tuple(w) for _, w in texts], 35)
    want = Counter((d, len(w), int(m.sum()), b" ".join(x for x, gone in zip(w, m) if not gone).decode()) for (d, w), m in zip(texts, masks))
    got = passages.remove_passages(docs).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in got) == want
    assert passages.remove_passages(none).count() == 0


@pytest.mark.parametrize("max_rivals", [0, 10_000])
def test_repeated_bytes(docs, none, max_rivals):
    texts = [(r[0], (r[1] or "").encode()) for r in _rows()]
    masks = _repeated([t for _, t in texts], 60)
    want = Counter((d, len(t), np.frombuffer(t, np.uint8)[~m].tobytes()) for (d, t), m in zip(texts, masks))
    got = suffixes.remove_repeats(docs, 60, keep="none", anchor=8, max_rivals=max_rivals).collect()
    assert Counter((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got) == want
    assert suffixes.remove_repeats(none).count() == 0


@pytest.mark.parametrize("max_rivals", [0, 10_000])
def test_first_copy_of_repeated_bytes_stays(spark, max_rivals):
    shared = " ".join(_words(5, 60))
    texts = [" ".join(_words(i, 30)) + shared + " ".join(_words(i + 9, 30)) for i in (10, 11, 12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: bytes(r["kept"]).decode() for r in suffixes.remove_repeats(docs, 80, anchor=8, max_rivals=max_rivals).collect()}
    assert got[0] == texts[0] and all(shared[20:-20] not in got[i] and len(got[i]) < len(texts[i]) for i in (1, 2))


def test_suffix_ranks_sort_by_the_first_bytes():
    data = np.frombuffer(b"abracadabra abracadabra", np.uint8)
    rank, text = suffixes.suffix_ranks(data, 5), data.tobytes()
    heads = [text[i : i + 5] for i in range(len(text))]
    assert [sorted(set(heads)).index(h) for h in heads] == [sorted(set(rank)).index(r) for r in rank]


def test_suffix_ranks_of_chosen_places_at_several_lengths():
    text = b"abracadabra abracadabrb abra"
    place, lengths = np.array([0, 12, 24, 7, 19, 3]), np.arange(16)
    rank = suffixes.suffix_ranks(np.frombuffer(text, np.uint8), lengths, place)
    for k in lengths:
        heads = [text[i : i + k].ljust(k, b"\0") for i in place]
        assert [sorted(set(heads)).index(h) + 1 for h in heads] == rank[:, k].tolist()


@pytest.mark.parametrize("keep", ["none", "first"])
def test_repeated_bytes_of_near_copies(spark, keep):
    """Copies with single changed bytes, periodic stretches and zero bytes, all made up for the test."""
    rng, texts = random.Random(4), []
    base = "".join(rng.choices("ab\0é", k=300)) + "abc" * 50 + "".join(rng.choices("ab\0é", k=300))
    for _ in range(40):
        at = sorted(rng.sample(range(len(base)), 6))
        texts.append("".join("x" if i in at else c for i, c in enumerate(base))[rng.randrange(50) :])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r for r in suffixes.remove_repeats(rows, 60, keep=keep, anchor=8).collect()}
    data = [t.encode() for t in texts]
    count, seen = Counter(d[i : i + 60] for d in data for i in range(len(d) - 59)), set()
    for doc, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 59):
            if d[i : i + 60] in seen if keep == "first" else count[d[i : i + 60]] > 1:
                gone[i : i + 60] = True
            seen.add(d[i : i + 60])
        spans = int(np.sum(np.diff(gone.astype(int), prepend=0) == 1))
        assert (got[doc]["n_removed"], got[doc]["n_spans"]) == (int(gone.sum()), spans)
        assert bytes(got[doc]["kept"]) == np.frombuffer(d, np.uint8)[~gone].tobytes()


def test_similar_texts(docs, none):
    got = {(r["doc_id"], r["class_id"], r["n_links"]) for r in jaccard.similar_texts(docs).collect()}
    assert {(5, 5, 3), (6, 5, 3), (7, 5, 3), (3, 3, 1), (4, 3, 1), (0, 0, 0), (1, 1, 0), (8, 8, 0), (None, None, 0)} <= got
    assert jaccard.similar_texts(none).count() == 0
    left = jaccard.drop_similar(docs)
    assert left.columns == docs.columns and left.count() == len(_rows()) - 4


def test_forest_finds_pairs_near_the_threshold(spark):
    rng, texts = random.Random(8), []
    for i in range(400):
        words = _words(1000 + i, 120)
        texts.append(" ".join(words))
        for at in rng.sample(range(120), 2 + i % 2):  # two or three changed words: similarities around 0.8
            words[at] = "new"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    linked = {i for i in range(0, 800, 2) if len(sets[i] & sets[i + 1]) >= 0.8 * len(sets[i] | sets[i + 1])}
    assert 100 < len(linked) < 350
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["n_links"] for r in jaccard.similar_texts(rows).collect()}
    found = {i for i in range(0, 800, 2) if got[i]}
    assert found <= linked and len(found) >= 0.98 * len(linked)


def test_prefixes_are_shortened_where_it_is_cheap():
    meetings = np.ones((16, 8)) * 4.0 ** np.arange(8, 0, -1)
    meetings[:4] *= 1000  # four crowded trees
    lengths = jaccard.shorten_prefixes(meetings, 0.8, 0.995)
    assert 1 - np.prod(1 - 0.8**lengths) >= 0.995 and lengths[:4].min() > lengths[4:].max()
    even = jaccard.shorten_prefixes(np.ones((16, 8)) * 4.0 ** np.arange(8, 0, -1), 0.8, 0.995)
    assert even.max() - even.min() <= 1


def test_meetings_on_the_branches_of_sorted_trees(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 3, (60, 2, 3))
    prefix = [[[hash((t, *map(int, v[t, : d + 1]))) for d in range(3)] for t in range(2)] for v in values]
    nodes = spark.createDataFrame([(sum(p, []),) for p in prefix], "keys array<long>")
    want = [[sum(a[t][d] == b[t][d] for i, a in enumerate(prefix) for b in prefix[:i]) for d in range(3)] for t in range(2)]
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert jaccard.count_meetings(nodes, 2, 3).tolist() == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)


def test_large_bucket_is_compared_in_blocks(spark):
    base = _words(3, 200)
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(40)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    blocks = jaccard.links_in_buckets
    jaccard.links_in_buckets = lambda rows, compare: blocks(rows, compare, block_rows=7)
    try:
        got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard.similar_texts(rows).collect()}
    finally:
        jaccard.links_in_buckets = blocks
    assert got == {i: (0, n) for i, n in enumerate(links)}


def test_similar_vectors(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 16))
    x[200:] = x[:100] + rng.normal(size=(100, 16)) * 0.1
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300 + i, v) for i, v in enumerate(odd)] + [(400, (3 * x[0]).tolist())]
    got = {r["vec_id"]: r for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    y = np.concatenate([x, 3 * x[:1]])
    y /= np.linalg.norm(y, axis=1)[:, None]
    links = (y @ y.T >= 0.95).sum(1) - 1
    found = sum(got[i]["n_links"] for i in [*range(300), 400])
    assert 0.9 * links.sum() <= found <= links.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(300, 306))
    assert embeddings.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_near_vectors_of_low_rank_meet_in_many_cells():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(384, 24)))[0].T
    x, noise = rng.normal(size=(2, 6000, 24))
    x /= np.linalg.norm(x, axis=1)[:, None]
    noise -= (noise * x).sum(1)[:, None] * x
    noise /= np.linalg.norm(noise, axis=1)[:, None]
    grid = embeddings.fit_grid(x[:4000] @ basis, 256, 0.95, 0.999)
    mine, other = (embeddings.nearest_cells(y @ basis, grid, grid.visits) for y in (x[4000:], (0.95 * x + (1 - 0.95**2) ** 0.5 * noise)[4000:]))
    assert (mine[:, :, None] == other[:, None, :]).any((1, 2)).mean() >= 0.995


def test_vectors_are_linked_within_their_length(spark):
    rng = np.random.default_rng(1)
    x = [rng.normal(size=n) for n in (8,) * 150 + (9, 1)]
    rows = [(i, (v * k).tolist()) for k in (1, 2) for i, v in enumerate(x, 1000 * k)] + [(5000, [1.0] * 10)]
    got = {r["vec_id"]: r for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows) and got[5000]["n_links"] == 0
    assert all(got[i + 1000]["n_links"] >= 1 and got[i + 1000]["component_id"] <= i < 2000 and not got[i + 1000]["kept"] for i in range(1000, 1152))


def test_mix_stays_within_a_block_of_each_share(spark, docs, none):
    weights = {"a": 5.0, "b": 3.0, "c": 2.0}
    plan = mixing.plan_mix({s: int(w) * 10 for s, w in weights.items()}, weights)
    for s, w in weights.items():
        done = np.searchsorted(plan.slot(s, np.arange(int(w) * 10)), np.arange(101))
        assert (np.abs(done - np.arange(101) * w / 10) < 1).all()
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 600, "a").when(F.col("id") < 900, "b").alias("source"))
    got = mixing.mix_sources(rows, {"a": 1, "b": 2}, block_docs=4).toPandas()
    assert sorted(got.doc_id) == list(range(1000))
    assert got.groupby("mix_slot").source.nunique(dropna=False).max() == 1 and got.mix_slot.nunique() == got.mix_slot.max() + 1 == 250
    assert not got.duplicated(["mix_slot", "mix_offset"]).any()
    assert mixing.mix_sources(docs).count() == len(_rows()) and mixing.mix_sources(none).count() == 0
    assert mixing.in_mixed_order(docs).columns == docs.columns


def test_uneven_weights_hold_over_a_long_mix(spark):
    weights = {"a": 9.0, "b": 1.0, "c": 0.001, None: 1 / 3}
    source = F.when(F.col("id") % 40 < 33, "a").when(F.col("id") % 40 < 38, "b").when(F.col("id") % 40 < 39, "c")
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), source.alias("source"))
    got = mixing.mix_sources(rows, weights, block_docs=1).toPandas().sort_values("mix_slot")
    assert (got.mix_slot.to_numpy() == np.arange(40_000)).all()
    names = [None if s != s else s for s in got.source]
    last = {s: i for i, s in enumerate(names)}
    end = min(last.values()) + 1  # until the first source ends
    assert end > 20_000
    for s, w in weights.items():
        done = np.cumsum([name == s for name in names[:end]])
        assert (np.abs(done - np.arange(1, end + 1) * w / sum(weights.values())) < 1).all()


@pytest.mark.parametrize("weights, drift", [({"a": 5.0, "b": 3.0, "c": 1.5, None: 0.5}, 0), ({"a": 5.0, "b": 2.0, "c": 0.7, None: 0.01}, 1)])
def test_mix_repeats_after_a_period(weights, drift):
    blocks = {"a": 90_000, "b": 80_000, "c": 40_000, None: 9_000}
    plan = mixing.plan_mix(blocks, weights, period=1000)
    assert sum(len(x) for x in plan.slots.values()) == 1000
    slots = {s: plan.slot(s, np.arange(n)) for s, n in blocks.items()}
    assert (np.sort(np.concatenate(list(slots.values()))) == np.arange(sum(blocks.values()))).all()
    end = min(x[-1] for x in slots.values())
    at = np.arange(end)
    assert end > 100_000
    shares = {s: max(w / sum(weights.values()), 0.002) for s, w in weights.items()}
    for s, share in shares.items():
        assert (np.diff(slots[s]) > 0).all()
        off = np.abs(np.searchsorted(slots[s], at) - at * share / sum(shares.values()))
        assert (off < 1 + drift * (at // 1000)).all()


def test_packing_is_a_round_trip(docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2])) for r in _rows())
    one_copy = docs.dropDuplicates(["doc_id", "text"])
    got = packing.pack_documents(one_copy, TOKENIZER, 2, capacity=64, window_tokens=500).toPandas()
    texts = {(None if d != d else d, tuple(i for ids in g.sort_values("start").ids for i in ids)) for d, g in got.groupby("doc_id", dropna=False)}
    assert texts == set(want)
    for _, g in got.sort_values("offset").groupby("sequence_id"):
        size = g.length.sum()
        assert size <= 64 and size & (size - 1) == 0 and (g.offset == g.length.cumsum() - g.length).all()
    assert packing.pack_documents(none, TOKENIZER, 2).count() == 0


def test_documents_are_cut_only_when_no_sequence_has_room():
    rng = random.Random(6)
    for _ in range(30):
        # Many cheap sequences fill up with middling pieces while costlier ones keep room.
        lengths = [rng.choice([40, 45, 60, 70, 75]) for _ in range(60)] + [rng.randint(1, 30) for _ in range(90)]
        lengths.append(100 - sum(lengths) % 100)
        pieces = packing.assign(lengths, 100)
        room, costs, whole = [100] * (sum(lengths) // 100), [0.0] * (sum(lengths) // 100), 0
        for n in sorted((n for n in lengths if n < 100), reverse=True):
            fits = [s for s in range(len(room)) if room[s] >= n]
            if fits:
                s = min(fits, key=lambda s: (costs[s], s))
                room[s], costs[s], whole = room[s] - n, costs[s] + n + n * n / 100, whole + 1
        assert sum(0 < n == lengths[d] < 100 for d, _, n, _, _ in pieces) >= whole
        assert sorted((d, i) for d, start, n, _, _ in pieces for i in range(start, start + n)) == [(d, i) for d, n in enumerate(lengths) for i in range(n)]
        assert sorted((s, i) for _, _, n, s, at in pieces for i in range(at, at + n)) == [(s, i) for s in range(len(room)) for i in range(100)]


def test_packing_is_the_same_with_little_memory(docs):
    little, enough = [packing.pack_documents(docs, TOKENIZER, 2, capacity=64, remember=n).drop("ids").toPandas() for n in (1, 1000)]
    assert little.equals(enough)


def test_packing_asks_the_tokenizer_once_for_a_word_in_steady_use():
    asked = []

    class Encoder(packing._Encoder):
        def _word(self, word):
            asked.append(word)
            return super()._word(word)

    encode = Encoder(TOKENIZER, remember=20)
    fresh = ["".join(chr(97 + int(d)) for d in str(n)) for n in range(1000, 1200)]
    for word in fresh:
        encode(f"steady {word}, Steady")
    assert asked.count("steady") == 1


def test_packing_encodes_text_by_words_as_the_tokenizer_does():
    encode = packing._Encoder(TOKENIZER, remember=100)
    texts = ["we'll 'tis qu'rest ''s?!", "a1b22_c__ x\u00d7y\u00f7 \u00c9t\u00c9,\u0178", "(('re-do)) 'v've\n\t'LL 3.14", "", " ", "\u4e2d\u6587 <|endoftext|>"]
    assert [encode(t) for t in texts] == [encode._whole(t) for t in texts]


def test_packing_follows_the_mix_over_files_of_unequal_size(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "tokenizer_path", lambda: TOKENIZER)
    source = F.when(F.col("id") < 1200, "a").when(F.col("id") < 1500, "b").otherwise("c")
    text = F.repeat(F.sha2(F.col("id").cast("string"), 256), (F.col("id") / 100).cast("int"))
    rows = spark.range(1600).select(F.col("id").alias("doc_id"), text.alias("text"), source.alias("source"))
    slots = {r["doc_id"]: r["mix_slot"] for r in mixing.mix_sources(rows).collect()}
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.files.openCostInBytes": "1",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        mixed = write_stage(corpus_pipeline.mixed_sources(spark, rows, ""), "mixed")
        got = corpus_pipeline.packed(spark, mixed, "").select("doc_id", "sequence_id").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    tasks = defaultdict(list)
    for r in got:
        tasks[r["sequence_id"] >> 33].append(slots[r["doc_id"]])
    parts = [tasks[t] for t in sorted(tasks)]
    assert len(parts) > 1 and {r["doc_id"] for r in got} == set(range(1600))
    assert all(max(a) <= min(b) for a, b in zip(parts, parts[1:]))


def test_shards_of_equal_bytes(spark, docs, none):
    text = F.concat(F.col("id").cast("string"), F.repeat(F.lit("é"), (F.col("id") % 97).cast("int")))
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"))
    got = sharding.balanced_shards(rows, 7).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(size) == 7 and size.max() - size.min() < 600 and len(got) == 3000
    for table in (got, sharding.balanced_shards(docs, 4).toPandas()):
        assert all(sorted(s) == list(range(len(s))) for _, s in table.groupby("shard").slot)
    assert sharding.balanced_shards(none, 4).count() == 0


def test_equal_texts_share_a_shard(spark):
    # Groups of up to 60 copies, and one that outweighs a shard.
    texts = [f"text {i % 40} {'x' * (i % 40)}" if i % 40 else "y" * 30 for i in range(2400)] + ["z" * 100] * 400
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    got = sharding.balanced_shards(rows, 8).toPandas()
    spread = got.groupby("text")["shard"].nunique()
    assert spread.pop("z" * 100) > 1 and (spread == 1).all()
    size, group = got.groupby("shard")["size"].sum(), got[got["text"].str[0] != "z"].groupby("text")["size"].sum().max()
    assert len(size) == 8 and size.max() - size.min() <= 2 * group
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)


def test_removed_copies_leave_the_other_columns_as_they_are(spark):
    schema = "doc_id long, text string, key string, row int, __kept int, __key string"
    rows = [(i, f"{i // 2} b c d e f g", f"k{i}", i, -i, "x") for i in range(6)]
    docs = spark.createDataFrame(rows, schema)
    for left in (copies.drop_copies(docs), jaccard.drop_similar(docs)):
        assert left.columns == docs.columns
        found = [tuple(r) for r in left.collect()]
        assert set(found) <= set(rows) and sorted(r[1] for r in found) == sorted({r[1] for r in rows})


def test_license_phrases_and_notices(spark, none):
    texts = {
        1: "CC-BY, cc by; ALL rights\nreserved",
        2: "xx Licensed under the Apache Licence, Version 2",
        3: "écc by",
        4: None,
        5: "this is licensed " + "far " * 20 + "under the apache license version",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert tuple(got[1])[1:7] == (7, 3, 0, 4, "cc-by,reserved", "cc-by,reserved") and got[1]["score"] == 1
    assert (got[2]["base_labels"], got[2]["labels"], got[2]["first_word"]) == ("", "apache", None) and 0.8 <= got[2]["score"] < 1
    assert got[3]["n_base"] == 0 and got[4]["n_words"] == 0 and got[4]["labels"] == ""
    assert got[5]["labels"] == "apache"
    assert licenses.scan_licenses(none).count() == 0


def test_license_notices_with_words_of_their_own(spark):
    notices = ["Licensed under the terms of the Apache License, Version 2.0", "Released under the terms of the MIT License"]
    rng = random.Random(4)
    texts = [" ".join(rng.choices([*t.lower().split(), "far", "off"], k=40)) for t in licenses.TEMPLATES for _ in range(20)]
    want = {}
    for i, text in enumerate(notices + texts):
        words, found = text.lower().replace(",", "").replace(".", " ").split(), {}
        for t, label in licenses.TEMPLATES.items():
            wanted, marks, n = set(t.lower().split()), {w.lower() for w in t.split() if w.isupper()}, len(t.split()) + 6
            blocks = [set(words[k : k + n]) for k in range(len(words))]
            best = max((len(wanted & b) for b in blocks if marks <= b), default=0) / len(wanted)
            if best >= 0.8:
                found[label] = max(best, found.get(label, 0))
        want[i] = ",".join(sorted(found)), max(found.values(), default=0)
    docs = spark.createDataFrame(list(enumerate(notices + texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.scan_licenses(docs, phrases={"no such phrase": "none"}).collect()}
    assert "apache" in got[0][0] and "mit" in got[1][0]
    assert got == want


def test_license_notices_are_told_apart(spark):
    notices = {
        "Licensed under the GNU General Public License version 2": "gpl",
        "Licensed under the Mozilla Public License version 2.0": "mpl",
        "Released under the BSD license": "bsd",
        "Released under the MIT License.": "mit",
        "Licensed under the Apache License, Version 2.0": "apache",
        "All contributions are licensed under the same license and version policy": "",
        "The work is released under the same license": "",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(notices))] == list(notices.values())


def test_license_phrases_equal_plain_search(spark):
    rng = random.Random(6)
    parts = ["cc", "CC", "by", "general", "Public", "license", "all", "rights", "Reserved", "é", "x1"]
    texts = ["".join(w + rng.choice([" ", "-", "\n", "é", ", "]) for w in rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licenses.scan_licenses(docs).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_quality_of_held_out_texts(spark, docs, none):
    good = [" ".join(_words(i, 80)) for i in range(120)]
    bad = [" ".join(w.upper() + "!!" for w in _words(i, 80)) for i in range(200, 320)]
    texts = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.range(240).select(F.col("id").alias("doc_id"), (F.col("id") < 120).cast("int").alias("quality"))
    model = quality.fit_quality(texts, labels.where("doc_id % 3 <> 1"))
    got = {r["doc_id"]: r["predicted"] for r in quality.score_quality(texts, model).collect()}
    assert np.mean([got[i] == (i < 120) for i in range(1, 240, 3)]) > 0.95
    assert {r["score"] for r in quality.score_quality(docs.where("text is null or text = ''"), model).collect()} == {0.5}
    assert quality.fit_quality(none, labels) is None and quality.score_quality(docs, None).count() == len(_rows())
