"""Near copies, components and the fitted operators, on small made-up corpora."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix_domains
from ledgerlens.llm import ngram_join as join_module
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.decision_list import judge_quality, learn_rules
from ledgerlens.llm.language import identify_languages
from ledgerlens.llm.mixing import mix_to_targets, take_mixture, wanted_tokens
from ledgerlens.llm.ngram_join import choose_bands, compare, keep_one_of_each_class, ngram_hashes, ngram_join, word_hashes
from ledgerlens.llm.quality_model import Machine, score_quality

_VOWELS, _CONSONANTS = "aeiou", "bdfgklmnprstvz"


def _prose(rng: random.Random, words: int, ending: str = "") -> str:
    return " ".join(rng.choice(_CONSONANTS) + rng.choice(_VOWELS) + rng.choice(_CONSONANTS) + rng.choice(_VOWELS) + ending
                    for _ in range(words))


def _edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def _brute_force(texts: dict[int, str], similarity: float = 0.8) -> dict[int, set[int]]:
    sets = {k: set(ngram_hashes(word_hashes(t or ""), 5).tolist()) for k, t in texts.items()}
    linked = {k: set() for k in texts}
    for a in sets:
        for b in sets:
            if a != b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                linked[a].add(b)
    return linked


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(3, 3), (2, 1), (1, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in range(7, 40)}, 1: 1, 2: 1}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.995 and bands * rows <= 256


@pytest.mark.parametrize("block", [1_000, 7])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(join_module, "BLOCK_ROWS", block)  # small blocks: a group is verified in several units
    rng = random.Random(4)
    texts = {}
    for _ in range(40):
        base = _prose(rng, rng.randint(30, 200))
        texts[len(texts)] = base
        for _ in range(rng.choice([0, 0, 1, 3])):
            texts[len(texts)] = _edited(rng, base, rng.randint(0, 6))
    hot = _prose(rng, 150)
    for _ in range(40):
        texts[len(texts)] = _edited(rng, hot, rng.randint(0, 5))
    texts |= {900: "Three short words", 901: "three, short WORDS!", 902: None, 903: "", 904: " ", 905: hot, 906: hot}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_join(docs).collect()}
    linked = _brute_force(texts)
    assert {k: r.n_links for k, r in got.items()} == {k: len(v) for k, v in linked.items()}
    for k in texts:
        group, edge = {k}, {k}
        while edge:
            edge = set().union(*(linked[e] for e in edge)) - group
            group |= edge
        assert got[k].class_id == min(group)
    kept = {r.doc_id for r in keep_one_of_each_class(docs).collect()}
    assert kept == {r.class_id for r in got.values()}


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join(odd_docs).collect()}
    assert got[4] == (4, 1) and got[1] == (1, 0) and len(got) == 9
    kept = keep_one_of_each_class(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 9
    assert ngram_join(no_docs).count() == 0


def test_compare_counts_copies_between_sides():
    sets = [np.arange(10, dtype=np.uint64), np.arange(9, dtype=np.uint64), np.arange(50, 60, dtype=np.uint64)]
    links, least = compare(sets, np.array([1.0, 5.0, 1.0]), np.array([0, 1, 1]), 0.8)
    assert links.tolist() == [5, 1, 0] and least.tolist() == [0, 0, 2]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents of two languages, some junk, some with insults, and their labels."""
    rng, rows = random.Random(8), []
    for i in range(900):
        text = _prose(rng, rng.randint(30, 80), ending="ung" if i % 2 else "ción")
        junk, toxic = i % 5 == 0, i % 7 == 0
        if junk:
            text = " ".join(w.upper() + "!!" for w in text.split())
        if toxic:
            text += " you awful fool and liar"
        rows.append((i, text, "de" if i % 2 else "es", len(text), 0 if junk else 1, int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, quality int, toxic int").cache()


def test_language_of_held_out_texts(corpus, odd_docs, no_docs):
    found = identify_languages(corpus, learn=F.col("doc_id") % 3 != 1).join(corpus, "doc_id").where("doc_id % 3 = 1")
    assert found.where("lang_pred = lang and not rejected").count() >= 0.97 * found.count()
    odd = {r.doc_id: r for r in identify_languages(odd_docs).collect()}
    assert all((odd[k].lang_pred, odd[k].score, odd[k].rejected) == ("und", 0.0, True) for k in (1, 2, 3, 7))
    assert identify_languages(no_docs).count() == 0
    unknown = identify_languages(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}


def test_long_texts_of_an_unlearned_language_are_rejected(spark):
    # Made-up languages that share some syllables; the unlearned one is much like the first.
    rng, rows = random.Random(6), []
    syllables = {"a": "ba do gu ki", "b": "le mi no pu", "c": "ba do gu ra"}
    for i in range(900):
        language = "abc"[i % 3]
        own = f"{syllables[language]} zan fel".split()
        words = rng.randint(3, 6) if i % 10 == 0 else rng.randint(80, 120)
        rows.append((i, " ".join("".join(rng.choices(own, k=3)) for _ in range(words)), language, words))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, words int")
    found = identify_languages(docs, learn=(F.col("lang") != "c") & (F.col("doc_id") % 4 != 0)).join(docs, "doc_id")
    unlearned, held_out = found.where("lang = 'c' and words >= 80"), found.where("lang != 'c' and doc_id % 4 = 0")
    assert unlearned.where("rejected").count() >= 0.97 * unlearned.count()
    for size in ("words < 80", "words >= 80"):
        known = held_out.where(size)
        assert known.where("not rejected and lang_pred = lang").count() >= 0.9 * known.count()


def test_quality_of_held_out_texts(corpus, odd_docs, no_docs):
    labels = corpus.select("doc_id", "quality")
    scored = score_quality(corpus.drop("quality"), labels, learn=F.col("doc_id") % 4 != 0).join(labels, "doc_id").where("doc_id % 4 = 0")
    assert scored.where("predicted = quality").count() >= 0.97 * scored.count()
    assert {r.score for r in score_quality(odd_docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(odd_docs, labels).where("score between 0 and 1").count() == 10
    assert score_quality(no_docs, labels).count() == 0


def test_pair_sum_in_linear_time_equals_all_pairs():
    rng = np.random.default_rng(0)
    machine = Machine(0.1, rng.normal(size=9), rng.normal(size=(9, 3)))
    numbers, values = np.array([1, 4, 7, 8]), np.array([0.5, 1.0, -0.3, 2.0])
    pairs = sum(machine.factors[i] @ machine.factors[j] * x * y for a, (i, x) in enumerate(zip(numbers, values))
                for j, y in list(zip(numbers, values))[a + 1:])
    expected = 1 / (1 + np.exp(-(0.1 + machine.weights[numbers] @ values + pairs)))
    assert machine.score(numbers, values) == pytest.approx(expected)


def test_rules_cover_bad_documents_only(corpus, odd_docs, no_docs):
    labels = corpus.select("doc_id", "quality")
    judged = judge_quality(corpus, labels).join(labels, "doc_id")
    assert judged.where("kept = (quality = 1)").count() >= 0.98 * judged.count()
    assert {r.doc_id for r in judge_quality(odd_docs, labels.limit(0)).where("kept").collect()} == set()
    assert judge_quality(no_docs, labels).count() == 0


def test_rules_do_not_depend_on_partitions(corpus):
    labels = corpus.select("doc_id", "quality")
    one, many = (judge_quality(corpus.repartition(n), labels).select("doc_id", "rule", "kept") for n in (1, 7))
    plans = [frame._jdf.queryExecution().optimizedPlan().toString() for frame in (one, many)]
    thresholds = [re.findall(r"(?:<=|>) (\d+\.\d+)", plan) for plan in plans]
    assert thresholds[0] and thresholds[0] == thresholds[1]


def test_rules_are_not_learned_from_noise():
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"a": rng.random(600), "b": rng.random(600)})
    assert learn_rules(rows, rng.random(600) < 0.2, ["a", "b"]) == []
    rules = learn_rules(rows, ((rows["a"] > 0.7) & (rows["b"] <= 0.5)).to_numpy(), ["a", "b"])
    assert {c.measure for c in rules[0]} == {"a", "b"}


def test_mixture_meets_its_targets(corpus, odd_docs, no_docs):
    labelled = corpus.select("doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise("civil").alias("domain"))
    mixed = mix_to_targets(corpus, labelled, {"civil": 0.98, "toxic": 0.02}).cache()
    civil, toxic = mixed.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.col("posteriors")[i]) for i in (0, 1))).first()
    assert toxic / (civil + toxic) == pytest.approx(0.02, abs=0.002)
    assert mixed.agg(F.min("rate")).first()[0] >= 0
    taken = take_mixture(corpus, mixed)
    kept = Counter(r.toxic for r in taken.collect())
    assert taken.columns == corpus.columns and kept[0] >= 0.97 * 771 and kept[1] < 40
    assert mix_to_targets(odd_docs, labelled, {"civil": 0.9, "toxic": 0.1}).count() == 10
    assert mix_to_targets(no_docs, labelled, {"civil": 0.9, "toxic": 0.1}).count() == 0


@pytest.mark.parametrize("labels", ["few toxic", "none toxic", "none"])
def test_clean_documents_stay_where_toxic_ones_are_scarce(spark, tmp_path, labels):
    rng = random.Random(12)
    # Made-up documents; one in a hundred has insults.
    rows = [(i, _prose(rng, 40) + (" you awful fool and liar" if i % 100 == 0 and labels != "none toxic" else ""))
            for i in range(2_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").cache()
    known = docs.select("doc_id", F.col("text").contains("awful").cast("int").alias("toxic"))
    (known.limit(0) if labels == "none" else known).write.parquet(f"{tmp_path}/labels.parquet")
    kept = [r.doc_id for r in mix_domains(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept) == list(range(2_000))


def test_mixture_takes_any_white_space_between_words(spark, corpus):
    labelled = corpus.select("doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise("civil").alias("domain"))
    words = f"{_prose(random.Random(3), 27, ending='ung')} you awful fool and liar".split()
    texts = [space.join(words) for space in (" ", "\n", "\t", "  ", " \r\n", "\u00a0")] + [f"\n {' '.join(words)} \n"]
    added = spark.createDataFrame([(1_000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    mixed = mix_to_targets(corpus.select("doc_id", "text").union(added), labelled, {"civil": 0.98, "toxic": 0.02})
    found = {(r.tokens, *r.posteriors) for r in mixed.where("doc_id >= 1000").collect()}
    assert len(found) == 1
    tokens, civil, toxic = found.pop()
    assert tokens == 32 and toxic > civil


def test_scarce_bounded_domains_shrink_no_other():
    share, bounded = np.array([0.95, 0.04, 0.01]), np.array([False, True, True])
    for totals in ([950, 400, 100], [950, 1, 100], [950, 400, 0], [950, 1, 2], [0, 5, 5]):
        goal = wanted_tokens(np.array(totals, dtype=float), share, bounded)
        assert goal[0] == pytest.approx(totals[0])
        for has, wanted, most in zip(totals[1:], goal[1:], share[1:], strict=True):
            assert wanted == pytest.approx(min(has, most * goal.sum()))
