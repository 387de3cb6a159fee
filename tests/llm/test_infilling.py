import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from termsight.llm import infilling

LINES = re.compile(r"[^\n]*\n|[^\n]+")


def plain_version(key, text, seed=7):
    """The same result from slices of the text: (output, form, lines, prefix and middle characters)."""
    units = LINES.findall(text)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return text, "plain", len(units), None, None
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def test_matches_slices_of_the_text_and_restores_it(spark):
    texts = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc", "é\n漢字\n\U0001f9ff", "has <P> inside\nx", "\r\n \t\n", "same\ntext\n",
             "same\ntext\n", "long line " * 50_000, "x\n" * 100_000, "<P\n>", "\0\nnull\0"]
    rows = [(i % 11, t, "clash", 1) for i, t in enumerate(texts * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n_lines int")
    found = infilling.from_infilling(infilling.to_infilling(docs)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = r.text or ""
        assert (r.output, r.form, r.n_lines, r.prefix_chars, r.middle_chars) == plain_version(r.doc_id, text)
        assert r.restored == text
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling.from_infilling(infilling.to_infilling(docs.limit(0))).collect() == []


def test_null_keys_outputs_and_forms(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb")], "doc_id long, text string")
    found = infilling.from_infilling(infilling.to_infilling(docs)).collect()
    assert found[0] == found[1] and found[0].restored == "a\nb"
    odd = spark.createDataFrame([(None, "psm"), ("text", None)], "output string, form string")
    assert [r.restored for r in infilling.from_infilling(odd).collect()] == ["", "text"]


def test_share_of_rearranged_texts(spark):
    docs = spark.range(2_000).selectExpr("id AS doc_id", "'a\nb\nc' AS text")
    forms = [r.form for r in infilling.to_infilling(docs, percent=30, suffix_first_percent=0).collect()]
    assert set(forms) == {"plain", "psm"} and 500 < forms.count("psm") < 700


@given(st.text(alphabet="ab\né<"), st.data())
def test_rotation_restores_every_cut(text, data):
    content = text.encode()
    ends = [0, *infilling.line_ends(content).tolist()]
    first, second = sorted(data.draw(st.lists(st.sampled_from(ends), min_size=2, max_size=2)))
    for form in ("psm", "spm"):
        assert infilling.restore(infilling.rearrange(content, first, second, form), form) == content


@pytest.mark.parametrize("cut", range(6))
def test_rotate_swaps_neighbouring_segments(cut):
    data = bytearray(b"[hello]")
    infilling.rotate(data, 1, 1 + cut, 6)
    assert data == b"[" + b"hello"[cut:] + b"hello"[:cut] + b"]"
