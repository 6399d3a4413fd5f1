"""Text operators against brute-force versions, round trips and held-out rows.

All texts and ids here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionworks.llm import decontaminate, language_id, mixing, sharding, simhash, token_counts, toxicity

DOC = "doc_id long, text string, shard string, fingerprint string, score int"


def docs_of(spark, texts):
    """Documents with further columns whose names operators use for their own."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], DOC)


def groups_by_links(items, linked):
    """Each item's smallest reachable item, by trying all pairs."""
    root = list(range(len(items)))
    for _ in items:
        for i in range(len(items)):
            for j in range(len(items)):
                if root[j] < root[i] and linked(items[i], items[j]):
                    root[i] = root[j]
    return root


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    return ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(400)]


@pytest.fixture(scope="module")
def odd_texts(words):
    """Plain texts, near copies, repeats, NULLs, empty ones and a very long one."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(30)]
    for text in texts[:10]:
        part = text.split()
        part[len(part) // 2] = "changed"
        texts += [" ".join(part), text.upper(), text]
    texts += [None, None, "", " \t\n", "one", "ONE", " ".join(rng.choices(words, k=70_000))]
    return list(enumerate(texts)) + [(3, texts[3]), (None, "no id")]


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    found = simhash.near_duplicates(docs_of(spark, odd_texts)).collect()
    codes = sorted({simhash.text_fingerprint(t) for _, t in odd_texts})
    root = groups_by_links(codes, lambda a, b: (a ^ b).bit_count() <= 4)
    group = dict(zip(codes, root, strict=True))
    first = {}
    for i, t in odd_texts:
        g = group[simhash.text_fingerprint(t)]
        first[g] = i if first.get(g) is None else min(first[g], i if i is not None else first[g])
    expected = Counter((i, simhash.text_fingerprint(t), first[group[simhash.text_fingerprint(t)]]) for i, t in odd_texts)
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == expected
    kept = simhash.without_near_duplicates(docs_of(spark, odd_texts))
    assert kept.columns == ["doc_id", "text", "shard", "fingerprint", "score"]
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted(-1 if x is None else x for x in first.values())


def test_groups_with_the_same_or_no_ids_each_keep_a_row(spark, words):
    a, b, c, d = (" ".join(words[i : i + 60]) for i in (0, 60, 120, 180))
    rows = [(1, a), (2, a.upper()), (1, b), (3, b.upper()), (None, c), (None, c), (None, d), (None, a)]
    kept = simhash.without_near_duplicates(docs_of(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (1, b), (None, c), (None, d)])


def test_trie_join_links_dense_groups():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**63, dtype=np.uint64)
    codes = np.unique(np.append(centre ^ rng.integers(0, 2**12, 500, dtype=np.uint64), rng.integers(0, 2**63, 50, dtype=np.uint64)))
    a, b = simhash.trie_self_join(codes, np.array([0]), 4)
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 4
    assert near[a, b].all()
    links = np.zeros_like(near)
    links[a, b] = links[b, a] = True
    reach = [np.linalg.matrix_power((m | np.eye(len(codes), dtype=bool)).astype(float), 16) > 0 for m in (near, links)]
    assert (reach[0] == reach[1]).all()


def test_no_documents(spark):
    empty = docs_of(spark, [])
    assert simhash.near_duplicates(empty).count() == 0
    assert sharding.assign_shards(empty, 4).count() == 0
    assert decontaminate.contaminated(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert language_id.learn_languages(spark.createDataFrame([], "text string, lang string")).predict("a b") == ("und", 0.0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, domain string")
    assert toxicity.learn_lexicon(empty, labels).score("anything") == 0.0
    assert mixing.mixing_rates(empty, labels, {"a": 1.0, "b": 1.0}).count() == 0


def test_token_counts_equal_a_tokenizer(words, odd_texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    rng = random.Random(1)
    pieces = {"▁": -3.0} | {c: -4.0 for c in "abcdefghiklmno"}
    pieces |= {w[:n]: -float(rng.randint(2, 6)) for w in words for n in (2, 3, 4)} | {f"▁{w[:2]}": -2.0 for w in words}
    for fallback in (True, False):
        special = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", 0.0) for i in range(256)] * fallback
        tokenizer = Tokenizer(models.Unigram([*special, *pieces.items()], 0, byte_fallback=fallback))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
        counter = token_counts.UnigramCounter(pieces, fallback)
        texts = [t for _, t in odd_texts if t] + ["  a  b ", "日本 xyz é"]
        assert [counter.count(t) for t in texts] == [len(tokenizer.encode(t).tokens) for t in texts]
    assert token_counts.UnigramCounter(pieces).count(None) == 0


@pytest.mark.parametrize("rule", ["nmt_nfkc", "identity"])
def test_token_counts_equal_a_model_file_with_its_normaliser(spark, data_root, tmp_path, rule):
    """The pieces of a public vocabulary, scored as a unigram model and stored with rules for normalising texts."""
    from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    model.normalizer_spec.ParseFromString(SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
    for i, piece in enumerate(model.pieces):
        if piece.type == 1:
            piece.score = -1 - i % 37 / 8  # sums are exact, so there are many ties
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect() if r.text]
    texts += ["a  b   c ", "ﬁne Ⅷ", " x", "\t\n", "日本語 ½ é", "▁a▁"]
    counter, tokenizer = token_counts.load_unigram(path), SentencePieceProcessor(model_file=str(path))
    assert [counter.count(t) for t in texts] == [len(tokenizer.encode(t)) for t in texts]


def test_token_count_column(spark, odd_texts):
    counter = token_counts.load_unigram(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = docs_of(spark, odd_texts)
    found = docs.select("text", token_counts.token_count(docs["text"], counter).alias("n")).collect()
    assert len(found) == len(odd_texts) and all((r.n == 0) == (not r.text) for r in found)


def test_phrases_are_longest_matches(words):
    automaton = language_id.SuffixAutomaton(words[:80])
    known = {w[i:j] for w in words[:80] for i in range(len(w)) for j in range(i + 1, len(w) + 1)}

    def phrases(word):
        count = at = 0
        while at < len(word):
            end = at
            while end < len(word) and word[at : end + 1] in known:
                end += 1
            at, count = max(end, at + 1), count + 1
        return count

    for word in [*words[80:], "", "zzz", "abz"]:
        assert automaton.phrases(word) == phrases(word)


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.learn_languages(docs.where(~held_out))
    found = docs.where(held_out).select("lang", language_id.predicted_language(docs["text"], model).alias("p"))
    right = [r.lang == r.p.lang_pred for r in found.collect()]
    assert sum(right) >= 0.97 * len(right)
    assert model.predict(None) == model.predict("12 34!") == model.predict("½ ² Ⅷ") == ("und", 0.0)


def test_languages_learn_from_whole_texts_and_marks_belong_to_letters(spark):
    rows = [("x" * 50 + " 1" * 9000 + " alpha beta", "greek"), ("यह हिन्दी है", "hindi"), ("यह भी हिन्दी", "hindi")]
    model = language_id.learn_languages(spark.createDataFrame([*rows, (None, "hindi"), ("a", None)], "text string, lang string"))
    assert model.words["hindi"] == [" यह ", " हिन्दी "]
    assert model.predict("alpha beta")[0] == "greek" and model.predict("हिन्दी")[0] == "hindi"


def test_folding_and_exception_phrases():
    assert toxicity.folded("Ïd1ОT, x!") == " idiot x "
    assert toxicity.folded("ﬁlthy Ǆ") == " filthy dz "
    assert toxicity.Lexicon({" ass ": 3.0}).weight("ass ASS class") == 6.0
    lexicon = toxicity.Lexicon({" clown": 4.0}, [" clown fish ", " clownery "])
    assert lexicon.weight("a clown fish") == lexicon.weight("clownery") == 0
    assert lexicon.weight("a CL0WN fish and clowns") == 4.0
    assert lexicon.score(None) == lexicon.score("") == 0


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lexicon = toxicity.learn_lexicon(docs, labels.where(~held_out))
    score = toxicity.toxicity_score(docs["text"], lexicon).alias("score")
    found = docs.select("doc_id", score).join(labels.where(held_out), "doc_id").collect()
    right = {k: [(r.score >= 0.5) == bool(k) for r in found if r.toxic == k] for k in (0, 1)}
    assert sum(right[0]) >= 0.98 * len(right[0])
    assert sum(right[1]) >= 0.9 * len(right[1])  # some of the labels are wrong


ITEM = "A train leaves Paris at 9 and travels 120 km before it meets the second train that left Rome at 9 sharp"


def test_benchmark_items_with_other_values(spark):
    filler = "some quite ordinary words that stand around the passage without meaning anything at all in particular"
    texts = {
        1: f"{filler} {ITEM} {filler}",
        2: ITEM.upper(),
        3: ITEM.replace("Paris", "Madrid").replace("Rome", "Berlin").replace("9", "7").replace("120 km", "80 miles"),
        4: ITEM.replace("at 9 and", "at 7 and").replace("Paris", "Madrid").replace("Rome", "Madrid").replace("120", "9"),
        5: filler,
        6: None,
        7: "",
    }
    docs = docs_of(spark, [*texts.items(), (1, filler), (1, texts[1])])
    items = spark.createDataFrame([(10, ITEM), (11, None), (12, ""), (10, ITEM)], "item_id long, text string")
    found = decontaminate.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found) == [(1, 10, False), (2, 10, False), (3, 10, True)]
    kept = decontaminate.without_items(docs, items)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7]


def leaks(spark, pairs):
    """Documents that hold the item of the same number, by number: whether only with other values."""
    docs = docs_of(spark, [(i, doc) for i, (_, doc) in enumerate(pairs)])
    items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(pairs)], "item_id long, text string")
    return {r.doc_id: r.reworded for r in decontaminate.contaminated(docs, items).collect() if r.doc_id == r.item_id}


def test_articles_are_no_units_and_crowded_windows_do_not_count(spark):
    bags = "Anna buys a 5 kg bag and a 3 kg bag for 12 euros", "Peter buys a 7 kg bag and a 4 kg bag for 15 euros"
    amps = "the old fuse in this house breaks at 16 A or above", "the old fuse in this house breaks at 20 V or above"
    start = "please add up all of the numbers in this row"
    rows = f"{start} {' '.join(map(str, range(10, 50)))}", f"{start} {' '.join(map(str, range(60, 100)))}"
    other = rows[0], "these were the days " + " ".join(map(str, range(60, 100)))
    assert leaks(spark, [bags, amps, rows, other]) == {0: True, 1: True, 2: False}


def test_two_numbers_may_become_the_same(spark):
    item = "Anna has 3 red apples and 5 green ones while Peter has none of them"
    numbers = item.replace("3", "4").replace("5", "4").replace("Anna", "Maria").replace("Peter", "Paul")
    names = item.replace("3", "4").replace("Anna", "Maria").replace("Peter", "Maria")
    assert leaks(spark, [(item, numbers), (item, names)]) == {0: True}


def test_a_name_may_become_two_words(spark):
    item = "the tall man Tom walked to the old market where his friend Paul sold green apples all day"
    longer = item.replace("Tom", "Anna Maria").replace("Paul", "New York")
    assert leaks(spark, [(item, longer), (longer, item)]) == {0: True, 1: True}


def test_benchmark_search_matches_plain_python(spark, data_root):
    """Items found word for word, by comparing all runs of words as texts."""
    d = f"{data_root}/sf0.01"
    docs, items = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("documents", "benchmark"))

    def runs(text):
        words = decontaminate.WORDS.findall((text or "").lower())
        return {" ".join(words[i : i + 8]) for i in range(len(words) - 7)}

    known = {r.item_id: runs(r.text) for r in items.collect()}
    want = set()
    for row in docs.select("doc_id", "text").collect():
        held = runs(row.text)
        want |= {(row.doc_id, i) for i, parts in known.items() if len(parts & held) >= 0.3 * len(parts)}
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect() if not r.reworded}
    assert found == want


def test_short_items_are_found_inside_documents(spark):
    around = "some words before it {} and some more words after it"
    river, root = "Which river flows through Paris", "what is the square root of 49"
    pairs = [(river, around.format(river)), (root, around.format(root.replace("49", "81"))), (river, river), (river, around.format("which river"))]
    assert leaks(spark, pairs) == {0: False, 1: True, 2: False}


def test_shards_are_even_and_slots_gapless(spark, odd_texts):
    rows = sharding.assign_shards(docs_of(spark, odd_texts * 3 + [(7, "same")] * 500), 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 3 * len(odd_texts) + 500
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    data = {(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in [*odd_texts, (7, "same")]}
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == data


def test_one_more_shard_moves_few_cells():
    counts = {cell: 10 for cell in range(sharding.CELLS)}

    def owners(shards):
        return {(c, r): s for c, a, b, s, _ in sharding.fill_ring(counts, shards) for r in range(a, b + 1)}

    before, after = owners(20), owners(21)
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.25  # a fresh hash modulo the number of shards would move 95 %


def test_rates_reach_the_target_shares(spark, words):
    rng = random.Random(2)
    kinds = {"plain": words[:200], "loud": [w.upper() + "!" for w in words[200:]]}
    rows = [(i, " ".join(rng.choices(kinds["loud" if i % 5 == 0 else "plain"], k=rng.randint(5, 60)))) for i in range(300)]
    docs = docs_of(spark, [*rows, (None, None), (500, ""), rows[0]])
    labels = spark.createDataFrame([(i, "loud" if i % 5 == 0 else "plain") for i in range(150)], "doc_id long, domain string")
    weights = {"plain": 0.5, "loud": 0.5}
    rates = mixing.mixing_rates(docs, labels, weights).collect()
    assert len(rates) == 303 and all(r.rate >= 0 for r in rates)
    used = [sum(r.tokens * r.rate * r.probabilities[k] for r in rates) for k in (0, 1)]
    assert abs(used[0] / sum(used) - 0.5) < 0.01
    assert all(0 < p < 1 for r in rates for p in r.probabilities)  # rare domains are not rounded away
    down = mixing.mixing_rates(docs, labels, weights, max_rate=1.0).collect()
    used = [sum(r.tokens * r.rate * r.probabilities[k] for r in down) for k in (0, 1)]
    assert abs(used[0] / sum(used) - 0.5) < 0.01 and max(r.rate for r in down) <= 1
    with pytest.warns(UserWarning, match="off its targets"):
        mixing.mixing_rates(docs, labels, {"plain": 0.001, "loud": 0.999}, min_rate=0.9, max_rate=1.1)
    up = mixing.mixing_rates(docs, labels, weights, min_rate=1.0)
    assert up.agg(F.min("rate")).first()[0] >= 1
    result = mixing.mixed(docs, up)
    assert result.columns == docs.columns and result.select("doc_id").distinct().count() == 302
