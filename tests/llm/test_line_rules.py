"""Line rules against a plain-Python version."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from stayflow.llm.line_rules import judge_documents, remove_frequent_lines

SCHEMA = "doc_id long, text string, source string, n_chars long, words string"


def by_hand(rows, min_words=50, min_docs=2):
    carriers = defaultdict(set)

    def key(line):
        return " ".join(re.findall(r"[^\x20\x09-\x0D]+", line.lower()))

    for doc_id, text, source in rows:
        for line in (text or "").split("\n"):
            if key(line):
                carriers[source, key(line)].add(text)
    out = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if key(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        left = sum(len(x.split()) for x in lines if len(carriers[source, key(x)]) <= min_docs)
        failed = len(words) < min_words or 100 * len(covered) > 50 * len(words)
        out.append((doc_id, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                    len(lines) - len(set(lines)), len(covered), failed, not failed and left >= min_words))
    return out


def rows_of(df):
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return [tuple(r[c] for c in columns) for r in df.collect()]


def sort_key(row):
    return tuple((x is not None, x) for x in row)


def small_rows():
    long = " ".join(f"w{i}" for i in range(60))
    menu = " ".join(f"m{i}" for i in range(55))
    rows = [(i, f"{menu.upper()}\n{menu}\nx{i}", "a") for i in range(5)]
    rows += [(10 + i, f"{long}\n own{i} line *** \n own{i} line *** ", "a") for i in range(3)]
    rows += [(20, None, None), (21, "", "a"), (22, " \n\t\n ", "b"), (23, "é ß x <|y|> " * 40, None),
             (24, f"{menu} {long}", None), (24, f"{menu} {long}", None), (None, long, "b"), (25, "a a a a a", "b"),
             (26, "one two", "a"), (27, "p q r " * 20000, "b")]
    return rows


def test_counts_and_verdicts_match_plain_python(spark):
    rows = small_rows()
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    got = sorted(rows_of(judge_documents(df, min_docs=3)), key=sort_key)
    assert got == sorted(by_hand(rows, min_docs=3), key=sort_key)
    assert not any(r[-1] for r in got if r[0] in range(5))
    assert all(r[-1] for r in got if r[0] in (10, 11, 12))


def test_counts_on_stored_documents(spark, odd):
    df = spark.read.parquet(f"{odd}/documents.parquet")
    rows = [(r.doc_id, r.text, r.source) for r in df.select("doc_id", "text", "source").collect()]
    assert sorted(rows_of(judge_documents(df)), key=sort_key) == sorted(by_hand(rows), key=sort_key)


def test_frequent_lines_leave_the_text(spark):
    df = spark.createDataFrame([(*r, 1, "clash") for r in small_rows()], SCHEMA)
    cleaned = {r.doc_id: r.text for r in remove_frequent_lines(df, min_docs=3).collect()}
    assert cleaned[3] == "x3" and cleaned[10].startswith("w0 w1") and cleaned[20] is None


def test_small_and_large_hosts_lose_what_their_documents_share(spark):
    notice = " ".join(f"n{i}" for i in range(45))
    rows = [(i, f"{notice}\nown words of number {i}", "small") for i in range(4)]
    rows += [(100 + i, f"{notice if i < 4 else 'other'}\nown words of number {i}", "large") for i in range(5000)]
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    carriers = [*range(4), *range(100, 104)]
    assert {r.doc_id: r.kept for r in judge_documents(df).where(df.doc_id < 104).collect()} == dict.fromkeys(carriers, False)
    cleaned = {r.doc_id: r.text for r in remove_frequent_lines(df).where("doc_id < 104").collect()}
    assert cleaned == {i: f"own words of number {i % 100}" for i in carriers}


def test_copies_of_a_text_do_not_reject_each_other(spark):
    good = "\n".join(f"w{i} x{i} y{i}" for i in range(30))
    rows = [(i, good, "a", 1, "clash") for i in range(5)]
    assert judge_documents(spark.createDataFrame(rows, SCHEMA)).where("kept").count() == 5


def test_columns_named_like_those_of_the_join(spark):
    df = spark.createDataFrame([(i, f"shared line\nown {i}", "a", i, i) for i in range(4)],
                               "doc_id long, text string, source string, hit_id long, hit_lines long")
    cleaned = remove_frequent_lines(df)
    assert cleaned.columns == df.columns
    assert sorted(map(tuple, cleaned.collect())) == [(i, f"own {i}", "a", i, i) for i in range(4)]


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
