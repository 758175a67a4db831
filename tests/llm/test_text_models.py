"""Toxicity, language and quality rules on invented rows, and held-out accuracy on the test tables."""

from __future__ import annotations

import os
import re
from collections import Counter

from quire.llm import host_rules, language, toxicity


def test_held_out_toxicity(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    judged = toxicity.score_toxicity(docs, labels).where("held_out").join(labels, "doc_id")
    found = {(r.toxic, r.predicted): r["count"] for r in judged.groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] / (found[1, 1] + found.get((1, 0), 0)) > 0.8
    assert found.get((0, 1), 0) / found[0, 0] < 0.02


def test_bounded_sample_keeps_the_toxic_share(spark, documents):
    # Texts invented for the test: none says anything about its label, and one in ten is labelled toxic.
    docs = documents(*(f"text number {i}" for i in range(1000)))
    labels = spark.range(1000).selectExpr("id as doc_id", "int(id % 10 = 0) as toxic")
    for max_rows in (60, 1000):
        scores = toxicity.train(docs, labels, max_rows=max_rows).add_score(docs).toPandas()["score"]
        assert scores.between(0.05, 0.2).all()


def test_all_labelled_texts_are_counted(spark, documents):
    # Texts invented for the test: one in ten is toxic and holds one of five words that give it away.
    toxic = [i % 10 == 0 for i in range(2000)]
    docs = documents(*(f"text {i} is {f'rude{i // 10 % 5}' if t else 'calm'}" for i, t in enumerate(toxic)), None, "")
    labels = spark.range(2000).selectExpr("id as doc_id", "int(id % 10 = 0) as toxic")
    model = toxicity.train(docs, labels, max_rows=40)
    found = {r.doc_id: r.score >= 0.5 for r in model.add_score(docs).collect()}
    assert [found[i] for i in range(2000)] == toxic
    copied = docs.union(docs.limit(30))
    shared, joined = (toxicity.with_ratio(copied, model.ratios, n).orderBy("doc_id").toPandas() for n in (1 << 18, 0))
    assert (shared["doc_id"] == joined["doc_id"]).all() and (shared["_ratio"] - joined["_ratio"]).abs().max() < 1e-9


def test_toxicity_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(3, 1), (6, 0), (9, 1), (None, 0), (2, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(odd, labels).collect()
    assert len(rows) == 7 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert toxicity.score_toxicity(odd.limit(0), labels.limit(0)).count() == 0
    assert toxicity.without_toxic(odd, labels).columns == odd.columns


def test_held_out_languages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    judged = language.identify_languages(docs).where("held_out").join(docs, "doc_id")
    assert judged.where("lang_pred = lang").count() / judged.count() > 0.98


def test_languages_learn_from_thousands_of_texts(documents):
    # Words invented for the test.
    docs = documents(*("".join(chr(97 + i * k % 26) for k in (1, 3, 7, 11)) + chr(97 + i // 26 % 26) for i in range(1500)))
    assert abs(language.train(docs)["en"] - language.train(docs, max_rows=10_000)["en"]).max() < 1e-9


def test_language_of_odd_rows(odd):
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd).collect()}
    assert got[1] == got[2] == got[5] == ("und", 0.0) and got[6][0] == "en" and 0 < got[6][1] <= 1
    assert language.identify_languages(odd.limit(0)).count() == 0


def test_measures_equal_brute_force(documents, odd):
    texts = ["a b c d e f a b c d e g\nx\nx\n\n \nx", "# $1 <tag> y", "one", "\n\n", None, "r s t u v " * 6]
    for row in host_rules.judge(documents(*texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert host_rules.judge(odd).count() == 7 and host_rules.judge(odd.limit(0)).count() == 0


def test_bad_hosts_take_their_documents_along(spark):
    rows = [("bad", True)] * 90 + [("bad", False)] * 10 + [("good", False)] * 300 + [("small", True), ("small", False)]
    failures = spark.createDataFrame(rows, "host string, failed boolean")
    assert {r.host: r.host_kept for r in host_rules.host_verdicts(failures).collect()} == {"bad": False, "good": True, "small": True}
