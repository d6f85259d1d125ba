"""Runs of repeated word groups against a search over all lags."""

import re

import pytest

from ledgerline.llm.periodic_runs import RunRule, collapse_runs, run_digests
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text, min_length=6, exponent=4):
    words = WORD.findall(text or "")
    runs = {}
    for q in range(1, len(words) // exponent + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j - i + q >= max(min_length, exponent * q):
                runs.setdefault((i - q, j - i + q), q)  # the smallest period comes first
            i = max(j, i + 1)
    runs = sorted((s, n, q) for (s, n), q in runs.items())
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def binary(seed, n):
    """Made-up text of two different words, which has runs at every turn."""
    state, picked = seed * 7919 + 17, []
    for _ in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        picked.append("ab"[state >> 20 & 1])
    return " ".join(picked)


TEXTS = [binary(i, 20 + 7 * i) for i in range(40)]
TEXTS += [" ".join([prose(i, p)] * r + [prose(i, p // 2)]) for i, (p, r) in enumerate([(1, 9), (5, 4), (6, 4), (9, 5), (10, 4), (11, 4), (40, 4), (41, 7), (90, 3)])]
TEXTS += [None, "", " \n\t ", "one", "a " * 5, "a " * 6, "a\tb\n" * 300, ("a b a c " * 9 + "x ") * 5, "é é é é é é é é é é é é", prose(4, 3000)]


@pytest.mark.parametrize("rule", [RunRule(), RunRule(1, 3), RunRule(12, 5)])
def test_runs_equal_those_of_all_lags(spark, rule):
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(TEXTS)], "doc_id long, text string, runs string")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs, rule).collect()}
    assert found == {i: brute_force(t, rule.min_length, rule.exponent) for i, t in enumerate(TEXTS)}


def test_one_word_repeated_for_very_long_is_one_run(spark):
    docs = spark.createDataFrame([("x", "again " * 300_000)], "id string, body string")
    (row,) = collapse_runs(docs, key="id", text="body").collect()
    assert ([tuple(r) for r in row.runs], row.collapsed) == ([(0, 300_000, 1)], "again")


def test_most_repeated_run_is_chosen_exactly(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "x " + "c d e " * 5 + "y " + "f g h " * 5), (2, "no runs"), (2, "no runs")], "doc_id long, text string")
    rows = sorted(run_digests(docs).select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect())
    assert [tuple(r) for r in rows] == [(1, 3, 9, 15, 3, 5000), (2, 0, None, None, None, None), (2, 0, None, None, None, None)]
    assert run_digests(docs.where("doc_id < 0")).count() == 0
