"""Measures and line verdicts against a plain recount."""

import random
import re
from collections import Counter, defaultdict

from jobflow.llm.line_quality import quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def normal(line):
    return " ".join(re.sub("[0-9]", "0", "".join(c.lower() if c.isascii() else c for c in w)) for w in WORD.findall(line))


def test_measures_and_verdicts(spark):
    random.seed(8)
    vocabulary = [f"w{i}" for i in range(40)] + ["#tag", "ü*", "\x85", "a|b", "É"]
    common = {host: [" ".join(random.choices(vocabulary, k=20)) for _ in range(3)] for host in ("hot", "b", None)}
    rows = []
    for i in range(300):
        host = random.choice(["hot", "hot", "b", None])
        lines = [" ".join(random.choices(vocabulary, k=random.randint(0, 12))) for _ in range(random.randint(0, 12))]
        lines += random.choices(common[host], k=random.randint(0, 6))
        random.shuffle(lines)
        rows.append((i if i % 50 else None, "\n".join(lines).upper() if i % 7 == 0 else "\n".join(lines), host, i))
    rows += [rows[3]] * 3 + [(900, None, "b", 0), (901, "", "b", 0), (902, "x y z " * 50_000, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words int")
    carried = defaultdict(set)
    for _, text, host, _ in rows:
        for line in (text or "").split("\n"):
            if WORD.search(line):
                carried[host, normal(line)].add(text)
    expected = []
    for doc, text, host, _ in rows:
        found = measures(text)
        removed = sum(len(WORD.findall(line)) for line in (text or "").split("\n") if len(carried.get((host, normal(line)), ())) > 10)
        failed = found[0] < 50 or 100 * found[4] > 50 * found[0]
        expected.append((doc, *found, removed, failed, not failed and found[0] - removed >= 0.3 * found[0]))
    result = quality_verdicts(docs, max_documents=10)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_words", "base_failed", "kept"]
    assert sorted(map(str, (tuple(r) for r in result.select(columns).collect()))) == sorted(map(str, expected))
    assert any(e[6] for e in expected) and any(e[8] for e in expected) and any(not e[7] and not e[8] for e in expected)


def test_limit_follows_the_size_of_the_host(spark):
    """A menu on all 10 pages of a host is removed; on 10 of 1,500 it is not."""
    letters = str.maketrans("0123456789", "abcdefghij")
    menu, other = (" ".join(f"{word}{i}" for i in range(60)) for word in ("menu", "text"))
    rows = [(i, f"{menu}\nown {i}".translate(letters), "small") for i in range(10)]
    rows += [(i, f"{menu if i < 110 else f'{other} {i}'}\nown {i}".translate(letters), "large") for i in range(100, 1600)]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r["doc_id"]: (r["removed_words"], r["kept"]) for r in found} == {i: (60, False) if i < 10 else (0, True) for i, *_ in rows}


def test_no_documents(spark):
    assert quality_verdicts(spark.createDataFrame([], "doc_id bigint, text string, source string")).collect() == []
