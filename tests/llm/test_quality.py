"""Quality rules against plain Python counts, and the classifier's held-out accuracy."""

import random
import re

import pytest
from pyspark.sql import functions as F

from carescore.llm.quality_classifier import fit_classifier, held_out, score_texts
from carescore.llm.quality_rules import base_failed, fit_rules, judged, keep_good_texts, measured

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def texts():
    pick = random.Random(3)
    odd = ["", None, " \n\t", "a", "a b", "a a a", "a a a a", "x y z", "a\n\na\n \na ", "é | é\r\né | é", "🙂 🙂 🙂 🙂 b", "ab c ab c ab c"]
    return odd + [" ".join(pick.choice("abcd") for _ in range(n)) for n in (3, 4, 5, 17, 64, 65, 300)] + ["same " * 60] * 2


def test_measures_match_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts())], "doc_id long, text string, measures string")
    rows = measured(docs, "text", ["doc_id", "measures"]).withColumn("failed", base_failed()).collect()
    assert len(rows) == len(texts())
    for r in rows:
        expected = plain_measures(texts()[r.row.doc_id])
        assert {k: r.measures[k] for k in expected} == expected, texts()[r.row.doc_id]
        assert r.failed == (expected["n_words"] < 50 or 2 * expected["n_repeat_words"] > expected["n_words"])


def corpus(spark, n):
    """Made-up texts: three kinds of junk among ordinary lines."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice("aeiou" if i % 2 else "bcdfglmnprst") for i in range(pick.randrange(2, 9))) for _ in range(500)]
    rows = []
    for i in range(n):
        words = [pick.choice(vocabulary) for _ in range(80)]
        kind = i % 10 if i % 10 < 3 else -1
        if kind == 0:
            words = [w.upper() + "!!" for w in words]
        elif kind == 1:
            words = [w + "***" for w in words]
        elif kind == 2:
            words = [w for w in words[:8] for _ in range(10)]
        text = " ".join(words).capitalize() if kind else " ".join(words)
        rows.append((i, text, int(kind < 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)


def test_votes_find_junk_and_keep_the_rest(spark):
    docs = corpus(spark, 400)
    found = measured(docs, "text", ["quality"])
    verdicts = judged(found, fit_rules(found)).groupBy("row.quality", "kept").count().collect()
    assert {(r.quality, r.kept) for r in verdicts} == {(1, True), (0, False)}
    kept = keep_good_texts(docs)
    assert kept.columns == docs.columns and kept.count() == 280
    assert keep_good_texts(docs.limit(0)).count() == 0


def test_rules_leave_a_clean_corpus_alone(spark):
    docs = corpus(spark, 300).where("quality = 1")
    assert keep_good_texts(docs).count() == docs.count()


def test_classifier_on_held_out_texts(spark):
    docs = corpus(spark, 1000)
    model = fit_classifier(docs.where(~held_out(F.col("doc_id"))), "text", "quality")
    scores = score_texts(docs, model).join(docs, "doc_id").where(held_out(F.col("doc_id"))).collect()
    assert len(scores) > 100
    assert sum((r.score >= 0.3) == bool(r.quality) for r in scores) / len(scores) > 0.95


@pytest.mark.parametrize("condition", ["quality = 1", "quality = 2"])
def test_classifier_with_few_or_no_labels(spark, condition):
    docs = spark.createDataFrame([(1, "a b c", 1), (2, None, 1), (2, "", None), (None, "word " * 9, 0)], "doc_id long, text string, quality int")
    scores = [r.score for r in score_texts(docs, fit_classifier(docs.where(condition), "text", "quality")).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
