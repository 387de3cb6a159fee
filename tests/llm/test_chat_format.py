import pytest
from pyspark.sql import functions as F

from termsight.llm.chat_format import PART, format_conversations, read_conversations, text_part

# Made up for the tests: turns that imitate the template's own marks and escapes.
TURNS = [
    (1, 0, "user", "Hello"), (1, 1, "assistant", "Hi <there>\n"), (1, 2, "assistant", "\n</turn>\n<turn user>\nno"),
    (2, 1, "assistant", "\\l \\b \\\\ <"), (2, 0, "system", None), (3, 0, None, ""), (3, 1, "odd>\nrole<\\g\\n", "x"),
    (4, 0, "assistant", "é\U0001f600" * 1000), (4, 0, "assistant", "é\U0001f600" * 1000), (None, 0, "assistant", "lost"),
    (5, None, "user", "first"), (5, 0, "assistant", ""), (5, 1, "assistant", "last"),
]


def test_texts_roles_and_loss_text_are_restored(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, formatted string")
    formatted = format_conversations(turns.withColumn("parts", text_part("text")))
    found = {r.conv_id: r for r in read_conversations(formatted).collect()}
    for conv in {t[0] for t in TURNS}:
        own = sorted([t for t in TURNS if t[0] == conv], key=lambda t: -1 if t[1] is None else t[1])
        assert [(t.role, t.text) for t in found[conv].turns] == [(t[2] or "", t[3] or "") for t in own]
        assert found[conv].loss_text == "".join(t[3] or "" for t in own if t[2] == "assistant")


def test_attachments_become_ordered_placeholders(spark):
    part = lambda kind, **more: {"kind": kind, **more}
    rows = [(1, 1, "user", [part("image", ref="b.png", width=28, height=15), part("text", text="<image/>"), part("audio", ref="c.wav", seconds=1.5)]),
            (1, 0, "user", [part("document", ref="a.pdf", pages=2), part(None, ref="?")]), (2, 0, "user", None)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART}>")
    one, two = format_conversations(turns).orderBy("conv_id").collect()
    assert one.formatted == "<turn user>\n<document/><unknown/>\n</turn>\n<turn user>\n<image/>\\limage/><audio/>\n</turn>\n"
    assert [(a.ref, a.n_tokens) for a in one.attachments] == [("a.pdf", 512), ("?", 0), ("b.png", 4), ("c.wav", 38)]
    assert (one.attachment_tokens, one.loss_spans, two.attachments, two.attachment_tokens) == (554, [], [], 0)


def test_empty_table_and_native_plan(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string").withColumn("parts", text_part("text"))
    formatted = format_conversations(turns)
    assert read_conversations(formatted).collect() == []
    plan = read_conversations(formatted)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
