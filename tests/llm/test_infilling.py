"""Rearranged documents against a plain version of the same rules."""

import hashlib
import re

from pyspark.sql import functions as F

from haulage.llm import infilling

# made up for the tests: nulls, blanks, letters outside ASCII and texts that hold a sentinel
TEXTS = [None, "", "a", "Ab cd", "é1ü  x\n\ny", "<P", "one <M> two", "日本 text, <S", "x" * 3000, "word. " * 700, "a b", "a b"]


def plainly(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[k:k + 8], 16) for k in (0, 8, 16, 24))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_rearranged_and_restored(docs):
    texts = TEXTS * 12  # so that every form occurs
    done = infilling.fill_in_middle(docs(texts))
    found, back = done.collect(), {r.doc_id: r.text for r in infilling.restore(done).collect()}
    assert len(found) == len(texts) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly(r.doc_id, texts[r.doc_id])
        assert (back[r.doc_id], r.output_sha256) == (texts[r.doc_id] or "", hashlib.sha256(r.output.encode()).hexdigest())


def test_odd_tables(docs):
    assert infilling.fill_in_middle(docs(TEXTS).limit(0)).count() == 0
    odd = docs(["some words here"] * 3).withColumn("doc_id", F.expr("if(doc_id = 0, null, 1152921504606846977)")).withColumn("n", F.lit("mine"))
    found = infilling.fill_in_middle(odd).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1152921504606846977", "1152921504606846977", "None"]


def test_cuts_do_not_depend_on_blocks(monkeypatch):
    text = ("Words é, and 日本 more-words " * 9).encode()
    whole = [infilling.rearrange(n, text)[0].content() for n in range(40)]
    monkeypatch.setattr(infilling, "BLOCK", 7)
    assert [infilling.rearrange(n, text)[0].content() for n in range(40)] == whole
