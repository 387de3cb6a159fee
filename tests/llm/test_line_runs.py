import random
from collections import defaultdict

import pytest

from termsight.llm.line_runs import LineRuns, drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain_result(rows, min_chars=20, min_documents=3):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key_of(line)) >= min_chars:
                holders[key_of(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc is None or len(holders[key_of(line)]) < min_documents or doc == max(holders[key_of(line)])]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def as_set(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("batches", [1, 7])
def test_equals_counting_all_lines(spark, batches):
    rng = random.Random(5)
    lines = [f"A shared line number {i} of the collection" for i in range(12)] + ["short", "", "É" * 20, "é" * 20, "x" * 19, "X" * 20]
    rows = [(doc, "\n".join(rng.choice(lines) + rng.choice(["", " ", "\r", "\t "]) for _ in range(rng.randrange(9)))) for doc in range(60)]
    rows += [(61, None), (62, ""), (63, "\n\n"), (None, lines[0]), (64, "y" * 100_000), (64, lines[1]), (64, lines[1])]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n_lines int")
    found = [tuple(r) for r in drop_repeated_lines(docs, batches=batches).collect()]
    assert as_set(found) == as_set(plain_result(rows))


def test_upper_case_beyond_ascii_keeps_lines_apart(spark):
    rows = [(1, "É" * 20), (2, "é" * 20), (3, "É" * 20)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.n_dropped == 0 for r in found)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_levels_are_compacted(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), fan_in=2)
    for doc in range(5):
        runs.add(spark.createDataFrame([(doc, b"always"), (doc, bytes([doc]))], "doc_id long, line_hash binary"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [(bytes(r.line_hash), r.last_doc) for r in runs.repeated(5).collect()] == [(b"always", 4)]


def test_reopened_runs_tell_known_lines_from_new_ones(spark, tmp_path):
    batch = lambda doc, *lines: spark.createDataFrame([(doc, line) for line in lines], "doc_id long, line_hash binary")
    for doc, lines in enumerate([(b"a", b"b"), (b"b", b"c"), (b"b",), (b"d", b"a")]):
        LineRuns(spark, str(tmp_path), fan_in=3).add(batch(doc, *lines))
    runs = LineRuns(spark, str(tmp_path), fan_in=3)
    stored = [sorted(bytes(r.line_hash) for run in level for r in run.collect()) for level in runs.levels]
    assert sorted(sum(stored, [])) == [b"a", b"b", b"c", b"d"]
    assert sorted(bytes(r.line_hash) for run in runs.known for r in run.collect()) == [b"a", b"b", b"b"]
    assert {(bytes(r.line_hash), r.last_doc) for r in runs.repeated(2).collect()} == {(b"a", 3), (b"b", 2)}
