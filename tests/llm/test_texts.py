"""Operators on texts against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import lines, mixing, packing, simhash, token_files
from ledgerline.llm.components import lowest_hashes
from ledgerline.llm.tokens import encoder, tokenizer_definition

SCHEMA = "doc_id bigint, text string, source string, fingerprint int, block int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _made_up_texts() -> list[str | None]:
    """Invented words in texts of many lengths, with copies, near copies and odd rows."""
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdeéßñ北", k=rnd.randint(1, 9))) for _ in range(400)]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    shared = text(30)
    texts: list[str | None] = [text(rnd.choice([3, 12, 60, 300])) for _ in range(60)]
    texts += [f"{text(5)}\n{shared}\n{text(20)}" for _ in range(10)]
    near = text(150)
    texts += [near, near, near.replace(" a", " xx", 1), near + " tail", near[5:]]
    texts += [None, "", " \n\t", "one", "a" * 3000, text(6000), "x\x00y " * 40, "Same Line\n" * 30, "\x1c \x85 \xa0"]
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(_made_up_texts(), start=5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "", "a", "b"][i % 4], 1, 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers_library(name, texts):
    definition = tokenizer_definition(name=name)
    plain, encode = Tokenizer.from_str(definition), encoder(definition)
    rnd = random.Random(5)
    parts = ["a", "é", "\u0301", " ", "  ", "\n", "\x1c", "\x85", "'s", "1", "٣", "$", "Σ", "İ", "<|endoftext|>", "北京", "ab.", "The"]
    odd = ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(3000)]
    for text in [*odd, *(t or "" for t in texts.values())]:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_holds_every_id_once_without_padding(docs, texts, empty):
    tokenizer = tokenizer_definition(name="byte_bpe_50k.json")
    pieces = packing.pack(docs, tokenizer, window=256, shard_docs=20).collect()
    encode = encoder(tokenizer)
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, np.uint32).tolist()))
        of_sequence[p.sequence_id].append((p.offset, len(p.ids) // 4))
    for doc_id, text in texts.items():
        found = sorted(of_doc[doc_id])
        assert [i for _, ids in found for i in ids] == [*encode(text).tolist(), 1]
        assert [s for s, _ in found] == np.cumsum([0, *(len(ids) for _, ids in found)])[:-1].tolist()
    for parts in of_sequence.values():
        length = 0
        for offset, size in sorted(parts):
            assert offset == length
            length += size
        assert length == 256 or length & (length - 1) == 0
    assert packing.pack(empty, tokenizer).count() == 0


def test_neighbours_share_words_with_the_seed():
    docs = [np.array(d, np.uint32) for d in ([1, 2, 3], [7, 8, 9], [5, 6, 4], [2, 3, 11], [12, 13, 14])]
    assert packing.InvertedIndex(docs).ranked(0)[:2].tolist() == [0, 3]


def test_related_documents_meet_from_anywhere_in_the_input(spark):
    rnd = random.Random(8)
    common = ["the", "and", "of", "to", "in", "is"]
    topics = ["volcano", "penguin", "guitar", "tractor", "cathedral", "mushroom", "satellite", "dentist"]
    rows = [(i, " ".join([*rnd.choices(common, k=20), *[f" {topics[i % 8]}"] * 4])) for i in range(128)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1),
                          tokenizer_definition(name="byte_bpe_50k.json"), window=128, shard_docs=4).collect()
    found = defaultdict(set)
    for p in pieces:
        found[p.sequence_id].add(p.doc_id % 8)
    assert sum(map(len, found.values())) < 2 * len(found)


def test_how_many_nearest_documents_share_a_shard(spark, data_root):
    """Recall of shards against BM25 over the whole corpus.

    Two documents meet about as often as their rare ids overlap: in four of
    five cases for the made-up ones.  In the large table most nearest neighbours
    are hardly nearer than others: shards of a twentieth of it hold a third.
    """
    rng = np.random.default_rng(3)
    # Made-up ids: groups of four share 100 of their 120 rare ids, all share common ones.
    groups = rng.integers(100, 20_000, (500, 100))
    related = [np.concatenate((rng.integers(0, 100, 200), groups[i % 500], rng.integers(100, 20_000, 20))).astype(np.uint32)
               for i in range(2000)]
    assert _shard_recall(related, shard_docs=100) > 0.75
    encode = encoder(tokenizer_definition(name="byte_bpe_50k.json"))
    rows = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").orderBy("doc_id").select("text").collect()
    assert _shard_recall([np.append(encode(r.text), 1).astype(np.uint32) for r in rows], shard_docs=512) > 0.3


def _shard_recall(docs, shard_docs):
    """The share of documents whose nearest neighbour among all is in their shard, for every 20th."""
    corpus = packing.Corpus.of(docs)
    index, places = packing.InvertedIndex(docs, corpus), packing.draws(corpus)
    order = sorted(range(len(docs)), key=lambda d: (packing.order_key(docs[d], places), d))
    shard = {d: at // shard_docs for at, d in enumerate(order)}
    nearest = {d: next(int(n) for n in index.ranked(d)[:2] if n != d) for d in range(0, len(docs), 20)}
    return np.mean([shard[d] == shard[n] for d, n in nearest.items()])


def test_samples_hold_the_lowest_hashes_and_sort_few_rows(spark):
    rows = spark.range(100_000).select(F.col("id").alias("doc_id")).repartition(50)
    lowest = [r.doc_id for r in rows.orderBy(F.xxhash64("doc_id")).limit(200).collect()]
    found = lowest_hashes(rows, "doc_id", 200, of=100_000)
    assert [r.doc_id for r in found.collect()] == lowest
    assert lowest_hashes(rows.limit(0), "doc_id", 200, of=0).count() == 0
    assert lowest_hashes(rows.limit(50), "doc_id", 200, of=50).count() == 50


def test_token_files_round_trip(spark, docs, texts, empty, scratch):
    tokenizer = tokenizer_definition(name="word_bpe_49k.json")
    token_files.write_token_files(docs, tokenizer, f"{scratch}/ids", block_bytes=5000)
    encode, start = encoder(tokenizer), 0
    stored = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    for doc_id in sorted(texts):
        ids = [*encode(texts[doc_id]).tolist(), 1]
        row = stored.pop(doc_id)
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, np.uint32).tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert not stored
    some = token_files.read_token_files(spark, f"{scratch}/ids", 9, 11).collect()
    assert sorted(r.doc_id for r in some) == [9, 10, 11]
    token_files.write_token_files(empty, tokenizer, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def _plain_simhash(text: str, n: int) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_comparing_all_pairs(docs, texts, empty):
    values = {i: _plain_simhash(t or "", 4) for i, t in texts.items()}
    group = {i: i for i in values}
    for _ in values:
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in found} == \
        {i: (values[i], group[i]) for i in values}
    assert len(set(group.values())) < len(group) - 4
    assert simhash.near_duplicates(empty).count() == 0


def test_near_duplicates_need_no_broadcasts(docs, no_broadcasts):
    assert len(simhash.near_duplicates(docs).collect()) == docs.count()


def test_anchors_find_every_pair_within_four_bits(spark):
    rnd = random.Random(7)
    centre = [rnd.getrandbits(64) for _ in range(40)]
    pairs = [(c, c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 4)))) for c in centre]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = sorted({(signed(v),) for pair in pairs for v in pair})
    links = {frozenset(r) for r in simhash.near_links(spark.createDataFrame(rows, "fingerprint bigint")).collect()}
    assert links == {frozenset(map(signed, pair)) for pair in pairs}


def test_halves_up_to_two_bits_apart_share_an_anchor(spark):
    halves = [0, *(1 << i for i in range(31))]  # one for each syndrome of the code
    apart = sorted({1 << i | 1 << j for i in range(32) for j in range(32)})
    pairs = spark.createDataFrame([(h, h ^ d) for h in halves for d in apart], "a bigint, b bigint")
    met = F.arrays_overlap(simhash._anchors(F.col("a")), simhash._anchors(F.col("b")))
    assert len(apart) == 32 + 496 and pairs.where(~met).count() == 0


def test_quality_counts_equal_plain_counts(docs, texts, empty):
    found = {r.doc_id: r for r in lines.quality_rules(docs).collect()}
    for doc_id, text in texts.items():
        words, r = WORD.findall(text or ""), found[doc_id]
        rows = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == \
            (len(words), sum(map(len, words)), len(rows) - len(set(rows)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 5 * len(repeated) > len(words))
        assert r.kept == (not r.base_failed)
    assert lines.quality_rules(empty).count() == 0


def test_boilerplate_is_taken_out_but_copies_are_not(spark):
    rnd = random.Random(1)
    own = lambda: " ".join(str(rnd.random()) for _ in range(12))
    menu = "Home About Contact Terms Privacy Help Jobs Press Blog Shop Cart"  # made up for the test
    page = "\n".join(own() for _ in range(6))
    rows = [(i, f"{menu}\n{own()}", "host") for i in range(30)]
    rows += [(100 + i, "\n".join([menu] * 5 + [f"only this {i}"]), "host") for i in range(5)]
    rows += [(200 + i, page, "host") for i in range(40)]
    found = {r.doc_id: r for r in lines.quality_rules(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string"), max_repeat_pct=100).collect()}
    assert all(found[i].kept and found[i].boilerplate_words == 11 for i in range(30))
    assert not any(found[100 + i].kept for i in range(5))
    assert all(found[200 + i].kept and found[200 + i].boilerplate_words == 0 for i in range(40))


def test_several_boilerplate_lines_on_a_page_are_all_taken_out(spark):
    rnd = random.Random(4)
    own = lambda n: " ".join(str(rnd.random()) for _ in range(n))
    shared = [own(8) for _ in range(4)]
    rows = [(i, "\n".join([*shared, own(20)]), "host") for i in range(60)]
    rows += [(100 + i, "\n".join([*shared, own(2)]), "host") for i in range(30)]
    rows += [(200, "\n".join(shared), "host")]
    near = [own(8) for _ in range(6)]
    rows += [(300 + i, "\n".join([*near, own(1)]), "host") for i in range(40)]
    found = {r.doc_id: r for r in lines.quality_rules(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string").coalesce(1)).collect()}
    assert all(found[i].boilerplate_words == 32 and found[i].kept == (i < 100) for i, *_ in rows if i < 300)
    assert [i for i in range(300, 340) if found[i].kept] == [300]


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    rnd = random.Random(6)
    own = lambda n: " ".join(str(rnd.random()) for _ in range(n))
    shared = own(9)
    rows = [(1000 * size + i, f"{shared}\n{own(20)}" if i < 25 else own(20), str(size))
            for size in (50, 600) for i in range(size)]
    found = lines.quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert found.where("boilerplate_words = 9").count() == 50


def test_mix_meets_targets_and_repeats(docs, texts, empty):
    documents, spans = mixing.mix(docs, block_words=16)
    taken = {r.doc_id: r.n for r in spans.groupBy("doc_id").agg({"n_words": "sum"}).toDF("doc_id", "n").collect()}
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    by_target = defaultdict(int)
    for r in documents.collect():
        assert r.size == sizes[r.doc_id] and taken.get(r.doc_id, 0) <= 3 * r.size
        by_target[r.target, r.source_size] += taken.get(r.doc_id, 0)
    assert all(abs(n - target) <= 32 + 0.02 * target for (target, _), n in by_target.items())
    assert abs(sum(t for t, _ in by_target) - sum(sizes.values())) < 1e-6
    again = mixing.mix(docs, block_words=16)[1]
    assert sorted(spans.collect()) == sorted(again.collect())
    mixed = mixing.mixed_texts(docs, spans, "doc_id").collect()
    counts = defaultdict(int)
    for r in mixed:
        counts[r.doc_id] += len(WORD.findall(r.text))
    assert dict(counts) == taken
    documents, spans = mixing.mix(empty)
    assert documents.count() == spans.count() == 0


def test_small_sources_meet_their_targets(spark):
    sizes = {"a": 10, "b": 65, "c": 100, "d": 64, "e": 1, "f": 20_000, None: 30}
    rows = [(10 * i + part, " ".join(["w"] * n), source) for i, (source, size) in enumerate(sizes.items())
            for part, n in enumerate([size // 3, size - size // 3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    documents, spans = mixing.mix(docs, shard_slots=50)
    taken = spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    found = documents.join(taken, "doc_id", "left").fillna(0).groupBy("source_size", "target").agg(F.sum("taken")).collect()
    assert len(found) == len(sizes) and all(abs(t - n) <= 0.5 for _, t, n in found)
    assert documents.join(taken, "doc_id").where("taken > 3 * size").count() == 0
    counts = [r["count"] for r in spans.select("shard", "slot", F.floor(F.col("doc_id") / 10)).distinct().groupBy("shard").count().collect()]
    assert len(counts) > 3 and sorted(counts)[1:] == [50] * (len(counts) - 1)
    plan = spans._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan


def test_shards_use_up_the_quotas():
    quotas = np.array([5, 0, 1000, 333], np.int64)
    ends = np.zeros_like(quotas)
    for shard in range(14):
        before, counts = mixing.shard_draw(quotas, 100, shard, seed=3)
        assert (before == ends).all() and counts.sum() == (100 if shard < 13 else 38)
        ends = ends + counts
    assert (ends == quotas).all()


def test_targets_stop_at_three_times_the_source():
    assert mixing.source_targets([10, 10, 10], [1, 2, 3], 3) == [5, 10, 15]
    assert mixing.source_targets([100, 1, 19], [1, 2, 3], 3) == [60, 3, 57]


def test_permutation_is_one():
    for n in (1, 2, 7, 100, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, np.full(n, 9))) == list(range(n))
