"""Quality rules against a plain version, and what they must not take for page furniture."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from forecourt.llm.exact_dedup import drop_exact_duplicates
from forecourt.llm.jaccard_join import drop_near_duplicates
from forecourt.llm.line_rules import clean_documents, judge_documents

SCHEMA = "doc_id bigint, text string, source string"


def sentence(random, words):
    """Words made up for the test."""
    return " ".join("".join(random.choice(list("abcdefghijklmnop"), 6)) for _ in range(words))


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if counts[r] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words)


def test_statistics_match_a_plain_version(spark):
    random = np.random.default_rng(5)
    parts = ["a", "b", "ccc", "#", "|", "é", "😀", "\x1c", "x\x0by", "A"]
    gaps = [" ", "\n", "\t", "  ", "\r\n", "\x0c"]
    texts = ["".join(str(random.choice(parts)) + str(random.choice(gaps)) for _ in range(n)) for n in random.integers(0, 120, 150)]
    texts += [None, "", " ", "word " * 3000, "\n".join(["same line of words"] * 9)]
    rows = [(i, t, "host") for i, t in enumerate(texts)]
    found = judge_documents(spark.createDataFrame([*rows, (None, "no id", "host")], SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found} == {i: plain(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("columns", [10, 30, 60])
def test_tables_of_figures_stay(spark, columns):
    random = np.random.default_rng(columns)
    rows = []
    for i in range(40):
        table = "\n".join(" ".join(map(str, random.integers(100, 999, columns))) for _ in range(8))
        rows.append((i, f"{table}\n{sentence(random, 3)}", "host"))
    found = clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in found} == {i: t for i, t, _ in rows}


@pytest.mark.parametrize("copies", [8, 60])
def test_one_of_several_near_copies_is_left(spark, copies):
    random = np.random.default_rng(copies)
    lines = [sentence(random, 12) for _ in range(30)]
    rows = [(i, "\n".join(sentence(random, 12) for _ in range(15)), "host") for i in range(90)]
    for i in range(copies):
        own = list(lines)
        own[random.integers(30)] = sentence(random, 12)
        rows.append((90 + i, "\n".join(own), "host"))
    docs = clean_documents(spark.createDataFrame(rows, SCHEMA))
    left = drop_near_duplicates(drop_exact_duplicates(docs)).collect()
    assert sorted(r.doc_id for r in left) == list(range(91))
    assert {r.text for r in left} <= {t for _, t, _ in rows}


def test_columns_may_have_any_name(spark):
    frame = spark.createDataFrame([(1, "some words " * 2 + sentence(np.random.default_rng(0), 20), "host")], SCHEMA)
    for name in ("_kept_id", "_shared_lines", "id", "doc", "shared", "near", "host"):
        frame = frame.selectExpr("*", f"'own' as {name}")
    assert clean_documents(frame).collect() == frame.collect()
    assert clean_documents(frame.limit(0)).collect() == []
