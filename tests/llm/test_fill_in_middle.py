"""Cuts against a plain regular-expression version, on made-up texts."""

import hashlib
import re

import pytest

from feastline.llm.fill_in_middle import Units, rearranged_texts, restored

TEXTS = [
    None, "", " ", "a", "one two  three", "Ünïcode — naïve café, 漢字かな 😀😀x", "a<P>b", "ends with <", "x <S", "<M",
    "don't stop\n\tNOW", "é" * 3000 + "word " * 3000 + "😀" * 2000, "z" * 20000, "word1 " * 5000, "\u0000a\u0000",
]


def plain_version(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_equals_plain_version_and_restores_every_text(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 12)] + [(5, "a b c", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = rearranged_texts(docs)
    got = made.withColumn("back", restored(made["output"], made["form"])).collect()
    want = sorted((i if i is not None else -1, *map(str, plain_version("" if i is None else i, t)), t or "") for i, t, _ in rows)
    assert sorted((r[0] if r[0] is not None else -1, *map(str, r[1:6]), r.back) for r in got) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64])
def test_every_unit_is_found_for_every_block_size(size):
    text = "ab, cé 漢x1yz  Q"
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    found = Units(text.encode(), size)
    for i in range(len(units) + 1):
        before = "".join(units[:i])
        assert found.place(i) == (len(before.encode()), len(before))


def test_empty_table(spark):
    assert rearranged_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
