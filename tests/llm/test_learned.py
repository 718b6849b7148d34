"""Learned operators: accuracy on held-out rows of the test tables, and defined results for odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetmart.llm import decontamination, language, learning, privacy, quality, toxicity
from fleetmart.llm.text import Words
from tests.conftest import data_dir

ODD = [(1, None), (2, ""), (3, " \n"), (4, "ok"), (4, "ok"), (None, "no id"), (5, "long " * 20000), (6, "123 !?")]


def odd(spark):
    return spark.createDataFrame([(*row, 0, 0.5) for row in ODD], "doc_id long, text string, label int, score double")


@pytest.mark.parametrize("job, label, least", [(toxicity.document_toxicity, "toxic", 0.95), (quality.document_quality, "quality", 0.98)])
def test_held_out_accuracy(spark, job, label, least):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet").select("doc_id", label)
    found = job(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] >= least


def test_held_out_languages(spark):
    known = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, data_dir("sf0.1")).where("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] >= 0.98


def test_texts_without_a_letter_have_no_language(spark):
    """Also when the texts learned from use the same dashes and quotes."""
    docs = spark.createDataFrame([(i, "“——” the “12”——“7” words", "en") for i in range(20)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "“——” 12 “——”"), (2, "“——” é"), (3, "…"), (4, None)], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"] > 0) for r in language.identify(asked, language.fit(docs)).collect()}
    assert found == {1: ("und", False), 2: ("en", True), 3: ("und", False), 4: ("und", False)}


def test_odd_rows_get_a_score(spark):
    folder = data_dir("sf0.01")
    docs, labels = spark.read.parquet(folder + "/documents.parquet"), spark.read.parquet(folder + "/labels.parquet")
    for module in (toxicity, quality):
        for known in (labels, labels.where("false")):
            found = module.score(odd(spark), module.fit(docs, known)).collect()
            assert len(found) == len(ODD) and all(0 <= r["score"] <= 1 for r in found)
    names = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd(spark), language.fit(docs)).collect()}
    assert [names[i] for i in (1, 2, 3, 6)] == ["und"] * 4 and names[4] != "und"
    assert {r["lang_pred"] for r in language.identify(odd(spark), language.fit(docs.where("false"))).collect()} == {"und"}
    spans = privacy.find_private(odd(spark), privacy.fit(docs.where("false"))).collect()
    assert all(r["spans"] == [] for r in spans)


def test_numbers_beside_an_address(spark):
    """Made-up phone numbers right before an IP address."""
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    texts = ["Des +1 (826) 555-4081 190.137.223.204 du anviou", "un. +1 (843) 555-7672 170.106.47.218 Et, éan"]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]]
             for r in privacy.find_private(asked, privacy.fit(docs)).collect()}
    assert found == {0: [("ip", "190.137.223.204"), ("phone", "+1 (826) 555-4081")],
                     1: [("ip", "170.106.47.218"), ("phone", "+1 (843) 555-7672")]}


def test_addresses_with_at_spelled_out(spark):
    """Made-up e-mail addresses without "@" anywhere in the text."""
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    texts = ["write to jane [at] example.com now", "or to jane.doe7 at mail.example.org, please", "jane(at)example.com", "look at example.com first"]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]]
             for r in privacy.find_private(asked, privacy.fit(docs)).collect()}
    assert found == {0: ["jane [at] example.com"], 1: ["jane.doe7 at mail.example.org"], 2: ["jane(at)example.com"], 3: []}


def test_words_that_matter_together():
    """Two words that are toxic only side by side (made up): a sum of word weights cannot tell."""
    draw = random.Random(1)
    texts = [{1 + draw.randrange(2), 3 + draw.randrange(2)} for _ in range(2000)]
    labels = np.array([float(t in ({1, 3}, {2, 4})) for t in texts])
    first = np.arange(0, 2 * len(texts) + 1, 2)
    ids = np.array([i for t in texts for i in sorted(t)])
    machine = toxicity.fit_machine((first, ids), labels)
    assert ((machine.predict((first, ids)) > 0.5) == (labels > 0)).mean() > 0.95


def test_words_that_matter_together_in_prose():
    """Two words are toxic side by side and harmless alone, in made-up texts of many other words; judged on new texts."""
    draw = np.random.default_rng(3)
    texts, labels = [], []
    for _ in range(6000):
        one, two = draw.random(2) < 0.3
        texts.append(np.unique(np.concatenate([draw.zipf(1.3, 80) % 5000 + 100, [1] * int(one), [2] * int(two)])).astype(np.int64))
        labels.append(float(one and two))
    first, ids, labels = np.concatenate([[0], np.cumsum(list(map(len, texts)))]), np.concatenate(texts), np.array(labels)
    machine = toxicity.fit_machine((first[:4001], ids[:first[4000]]), labels[:4000])
    found = machine.predict((first[4000:] - first[4000], ids[first[4000]:])) >= toxicity.THRESHOLD
    assert (found == (labels[4000:] > 0)).mean() > 0.99


def test_training_without_any_known_word():
    """Also a batch, or all texts, without a word that the machine knows give a model."""
    for texts in ([[], [], [], []], [[i] for i in range(200)]):
        first, ids = np.concatenate([[0], np.cumsum(list(map(len, texts)))]), np.array(sum(texts, []), np.int64)
        labels = np.arange(len(texts)) % 2.0
        assert np.allclose(toxicity.fit_machine((first, ids), labels).predict((first, ids)), 0.5, atol=0.1)


def test_leaks_with_changed_words(spark):
    draw = random.Random(4)
    words = [f"w{draw.randrange(300)}" for _ in range(30)]
    changed = list(words)
    changed[6] = changed[20] = "other"
    filler = " ".join(f"x{draw.randrange(300)}" for _ in range(100))
    docs = spark.createDataFrame([
        (1, filler + " " + " ".join(words).upper() + "! " + filler, 0), (2, filler + " " + ", ".join(changed), 0), (3, filler, 0),
        (4, " ".join(words[:9]) + " " + filler, 0), (5, None, 0), (6, "", 0)], "doc_id long, text string, hash long")
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "short item"), (7, " ".join(words))], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).select("doc_id", "item_id").collect()
    assert {(r[0], r[1]) for r in found} == {(1, 7), (2, 7)}
    assert decontamination.find_leaks(docs, items.where("false")).collect() == []


def test_runs_are_found_and_compared_in_different_tasks(spark):
    texts = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = decontamination.runs(texts.withColumnRenamed("doc_id", "item_id"), "item_id", 1)
    plan = decontamination.find_passages(texts, F.broadcast(items))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(doc_id" in plan.split("MapInArrow")[1]


def test_any_two_changed_words_leave_a_mask_whole():
    words = [f"w{i}" for i in range(13)]
    _, known = decontamination.masked_runs(Words(pa.array([" ".join(words)])))
    pairs = list(itertools.combinations(range(13), 2))
    changed = [" ".join("other" if i in pair else word for i, word in enumerate(words)) for pair in pairs]
    starts, hashes = decontamination.masked_runs(Words(pa.array(changed)))
    assert set(starts[np.isin(hashes, known)] // 13) == set(range(len(pairs)))


def test_leaks_of_short_items(spark):
    """Items too short for a mask, and one in a script without spaces, count where all their words stand in a row."""
    docs = spark.createDataFrame([
        (1, "He asked: “What is the capital of Peru?” and left. What is the capital of Peru?"), (2, "what is the capital of Chile"),
        (3, "问题是：法国的首都是哪里？请回答。"), (4, "法国的首都很大"), (5, "the capital of Peru"), (6, None),
        (7, "他说今天的天气非常好所以我们一起去公园里散步吧然后回家")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is the capital of Peru?"), (2, "法国的首都是哪里？"), (3, "?"), (4, None),
                                   (5, "今天的天气非常好所以我们一起去公园里跑步吧")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(1, 1, 2), (3, 2, 3), (7, 5, 2)]


def test_everyday_phrases_are_no_leaks(spark):
    """Items of a word or two stand in many documents; they are listed instead. Items that share a long start are told apart."""
    draw = random.Random(7)
    start = " ".join(f"w{draw.randrange(300)}" for _ in range(40))
    items = spark.createDataFrame([(1, "The"), (2, "Yes, it is."), (3, None), *((i, f"{start} now name {i} {i + 1} {i + 2}") for i in range(10, 40))],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "Yes, it is. The end of the story."), (2, "so: " + start), (3, "The")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(2, i) for i in range(10, 40)}
    assert {tuple(r) for r in decontamination.unsearched_items(items).collect()} == {(1, 1), (2, 3), (3, 0)}


def test_folds_leave_null_ids_in_training(spark):
    found = odd(spark).select(learning.in_fold("doc_id", 4, 2).alias("held")).collect()
    assert all(r["held"] in (True, False) for r in found)
