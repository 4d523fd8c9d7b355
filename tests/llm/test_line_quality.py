"""Line frequency and quality counts against plain Python. Documents are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from duesight.llm import line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, counts string, frequent string, salt string"


def plain_counts(text):
    text = text or ""
    found = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def line_key(line):
    return re.sub("[0-9]+", "0", re.sub(r"[^\w\n]|_", " ", line.lower())).split()


def plain_verdicts(rows, share=0.02, least=10):
    """The verdict of each row from all lines held in memory."""
    texts, held = defaultdict(set), Counter()
    for _, text, host, *_ in rows:
        if text is not None and text not in texts[host]:
            texts[host].add(text)
            held.update({(host, " ".join(line_key(x))) for x in text.split("\n") if line_key(x)})
    frequent = {key for key, n in held.items() if n > least and n > share * len(texts[key[0]])}
    result = []
    for doc_id, text, host, *_ in rows:
        clean = None if text is None else "\n".join(x for x in text.split("\n") if (host, " ".join(line_key(x))) not in frequent)
        n, *_, repeats = plain_counts(text)
        left = len(WORD.findall(clean or ""))
        failed = n < 10 or 100 * repeats > 20 * n
        result.append((doc_id, *plain_counts(text), failed, clean, left, not failed and left >= 10 and left * 2 >= n))
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    sentence = lambda n: " ".join("".join(rng.choice(list("abcdeé"), 6)) for _ in range(n))
    rows = []
    for i in range(60):
        menu = f"Home | About #{i}\n" if i % 2 else "HOME about 7\n"
        rows.append((i, menu + sentence(30) + "\n" + sentence(12), "a" if i % 3 else None, "x", "y", "z"))
    rows += [(100 + i, sentence(11) + "\nHome, about 9!\n" + "Subscribe to our very long newsletter today and every other day of the week", "a", "x", "y", "z") for i in range(20)]
    copy = "a page that was stored often " + sentence(20)
    rows += [(200 + i, copy, "a", None, None, None) for i in range(30)]
    again = "one two three four five six seven"
    odd = [None, "", "\n\n", " \t\n x", again, f"{again}\n{again}\n{again}", "x" * 5000, "a\nb\na\n\n a\na", "ü # $ <b>&amp;</b>\r\nü # $", "z " * 3000]
    return rows + [(300 + i, text, "b", "x", "y", "z") for i, text in enumerate(odd)] + [(300, "twice", None, "x", "y", "z")] * 2


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_equals_plain_version(spark, rows, monkeypatch, most):
    monkeypatch.setattr(line_quality, "MAX_BROADCAST_LINES", most)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = line_quality.judge_documents(df).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "n_left", "kept")
    found = sorted((tuple(r) for r in found.collect()), key=str)
    assert found == plain_verdicts(rows)
    kept = {r[0]: r[-1] for r in found}
    assert all(kept[i] for i in range(60)) and not any(kept[100 + i] for i in range(20))  # the latter are mostly boilerplate
    assert all(kept[200 + i] for i in range(30))


def test_empty_table(spark):
    assert line_quality.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
