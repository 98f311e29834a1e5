"""Removal of repeated passages against a brute-force version, on texts that are made up here."""

import random
import re
from collections import Counter

import pytest

from clickscore.llm import repeated_passages

DOCS = "doc_id long, text string, n_words string, row string, ranges int"


def brute(rows, window=35):
    """doc_id, kept text, words, removed words of every row."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    found = []
    for (doc_id, text, *_), w in zip(rows, words):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        found.append((doc_id, None if text is None else kept, len(w), len(gone)))
    return sorted(found, key=str)


def result(docs, window=35):
    left = repeated_passages.without_repeated_passages(docs, window)
    return sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in left.collect()), key=str)


def made_up(seed=5):
    """Passages around the length of a window at any place, with one changed word, overlapping, and within one text."""
    draw = random.Random(seed)
    fresh = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(draw.choice([33, 34, 35, 36, 47, 48, 60, 200])) for _ in range(25)]
    texts = []
    for _ in range(150):
        words = fresh(draw.randrange(40))
        for _ in range(draw.randrange(4)):
            passage = list(draw.choice(passages))
            if draw.random() < 0.3:
                passage[draw.randrange(len(passage))] = "changed"
            begin = draw.randrange(5)
            words += passage[begin:len(passage) - draw.randrange(5)] + fresh(draw.randrange(30))
        texts.append(draw.choice([" ", "\n", "\t "]).join(words))
    return [(i, text, "x", "y", 1) for i, text in enumerate(texts)]


@pytest.mark.parametrize("window", [35, 13, 20])
def test_equals_brute_force(spark, window):
    rows = made_up()
    assert result(spark.createDataFrame(rows, DOCS).repartition(6), window) == brute(rows, window)


def test_odd_rows(spark):
    long = " ".join(f"v{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (6, long + " end"), (7, "Aa " * 40), (8, "aa " * 34),
            (9, " ".join(f"r{i}" for i in range(50))), (9, " ".join(f"r{i}" for i in range(50))),
            (None, " ".join(f"n{i}" for i in range(40))), (None, "own " + " ".join(f"n{i}" for i in range(40))),
            (10, "é ü " + " ".join(f"u{i}" for i in range(36))), (11, " ".join(f"u{i}" for i in range(36)) + " ")]
    rows = [(*row, "x", "y", 1) for row in rows]
    docs = spark.createDataFrame(rows, DOCS)
    assert result(docs) == brute(rows)
    left = repeated_passages.without_repeated_passages(docs)
    assert left.columns == ["doc_id", "text", "row", "ranges", "n_words", "n_removed"]
    assert {(r["row"], r["ranges"]) for r in left.collect()} == {("y", 1)}


def test_no_documents(spark):
    assert repeated_passages.without_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_a_task_needs_one_python_process(spark, capsys):
    """Each process keeps its own copy of what it reads, so two at a time would take twice the memory.
    Texts that may lose words and all others are read by different tasks."""
    repeated_passages.without_repeated_passages(spark.createDataFrame(made_up(), DOCS)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 2
