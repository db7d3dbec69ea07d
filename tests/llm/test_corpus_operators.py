"""Each operator against a plain version of itself, odd rows included."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from haulage.llm import (
    chat, fingerprints, html_text, language, lexicon, minhash, near_dedup, packing, set_groups, shingles, token_files, toxicity,
)
from haulage.llm.exact_dedup import exact_duplicates, text_digest
from haulage.llm.tokens import TextEncoder

# made up for the tests: nulls, blanks, marks, special tokens and letters outside ASCII
ODD = [None, "", " ", "a", "A", "a", "É a", "é a", "a  b\n\nc", "<|endoftext|> x", "don't, 12 ½ Σας İ", "x\x00y \x1c z"]


def words(seed, n):
    pick = random.Random(seed)
    return [pick.choice("abcdefgh") + pick.choice("aeiou") * pick.randint(1, 3) + pick.choice("lmnrst") for _ in range(n)]


def test_exact_duplicates(docs):
    texts = [*ODD, "B" * 5000, "b" * 5000]
    fold = lambda t: (t or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    want = {n: (max(m for m, u in enumerate(texts) if fold(u) == fold(t)), sum(fold(u) == fold(t) for u in texts),
                hashlib.sha256(fold(t).encode()).hexdigest()) for n, t in enumerate(texts)}
    found = exact_duplicates(docs(texts).withColumn("digest", text_digest(F.col("text")))).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.digest) for r in found} == want
    assert all(r.kept == (r.keep_id == r.doc_id) for r in found)
    assert exact_duplicates(docs(texts).limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_text_encoder_equals_the_library(vocabulary, name):
    library, pick = Tokenizer.from_file(vocabulary(name)), random.Random(5)
    texts = [t or "" for t in ODD] + ["".join(pick.choice(" \n\t.,'aBé́Σ1½日|") for _ in range(pick.randint(0, 30))) for _ in range(500)]
    for text, ids in zip(texts, TextEncoder(vocabulary(name)).encode(texts)):
        assert np.frombuffer(ids, np.uint16).tolist() == library.encode(text, add_special_tokens=False).ids


def test_lexicon_equals_the_library(docs, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    library, table = Tokenizer.from_file(path), docs([*ODD, " ".join(words(1, 300))])
    name = lexicon.build_lexicon(table, path, limit=40)  # so most words are merged
    for row, text in zip(lexicon.encode_texts(table, path, name).orderBy("doc_id").collect(), [*ODD, " ".join(words(1, 300))]):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (want, library.decode(want, skip_special_tokens=False))


def test_long_words_are_merged_in_time(vocabulary):
    path, pick = vocabulary("word_bpe_49k.json"), random.Random(7)
    merge, library = lexicon.Vocabulary(path).merge, Tokenizer.from_file(path)
    for word in ("".join(pick.choices("acgt", k=1_000_000)), "a" * 100_001, "ß" * 999, *("".join(pick.choices("ehinrst", k=9)) for _ in range(999))):
        assert merge(word) == library.encode(word, add_special_tokens=False).ids


def test_large_ids_beside_a_missing_one(spark, docs, vocabulary):
    path, big = vocabulary("word_bpe_49k.json"), 1 << 60
    table = docs(["some words", "more words", "none"]).withColumn("doc_id", F.when(F.col("doc_id") < 2, big + 1 + F.col("doc_id"))).coalesce(1)
    turns = table.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), "text").coalesce(1)
    for found in (lexicon.encode_texts(table, path, lexicon.build_lexicon(table, path)), packing.pack(table, path), chat.format_conversations(turns)):
        assert {row[0] for row in found.collect()} == {big + 1, big + 2, None}


def test_exact_duplicates_of_odd_rows(docs):
    table = docs(["a", "A", "a", "b", "b"]).withColumn("doc_id", F.expr("if(doc_id in (2, 4), null, if(doc_id = 3, null, doc_id))"))
    found = exact_duplicates(table.withColumn("_slot", F.lit("mine"))).orderBy("text", "doc_id").collect()
    assert [(r.text, r.doc_id, r._slot, r.group_size) for r in found] == [
        ("A", 1, "mine", 3), ("a", None, "mine", 3), ("a", 0, "mine", 3), ("b", None, "mine", 2), ("b", None, "mine", 2)]
    assert [r["kept"] for r in found] == [True, False, False, True, True]


@pytest.mark.parametrize("operator, width", [(near_dedup.near_duplicates, 5), (minhash.minhash_groups, 4)])
def test_near_duplicates_equal_all_pairs(docs, operator, width):
    base, texts = [words(n, 6 + 9 * n) for n in range(8)], list(ODD)
    pick = random.Random(2)
    for text in base * 6:
        copy = list(text)
        for _ in range(pick.randint(0, 3)):
            copy[pick.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        said = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(said[k:k + width]) for k in range(max(1, len(said) - width + 1))} if said else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = operator(docs(texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), g) for s, g in zip(sets, group)]
    assert operator(docs(texts).limit(0)).count() == 0


def test_groups_of_large_and_missing_ids(docs):
    same = " ".join(words(1, 30))
    table = docs([same, same, same + " more", same]).withColumn("doc_id", F.expr("if(doc_id = 3, null, 1152921504606846977 + doc_id)"))
    found = minhash.minhash_groups(table).orderBy("doc_id").collect()
    first = 1152921504606846977
    assert [(r.doc_id, r.component_id, r["kept"]) for r in found] == [
        (None, first, True), (first, first, True), (first + 1, first, False), (first + 2, first, False)]


def test_shingles_do_not_depend_on_parts(monkeypatch):
    texts = [(t or "").encode() for t in [*ODD, " ".join(words(1, 200)), "x" * 300 + " y"]]
    whole = shingles.shingle_sets(texts, 3)
    monkeypatch.setattr(shingles, "PART", 50)
    assert all((a == b).all() for a, b in zip(whole, shingles.shingle_sets(texts, 3), strict=True))


def test_parity_bits_never_overstate_the_difference():
    pick = np.random.default_rng(1)
    sets = [np.unique(pick.integers(0, 5000, n).astype(np.uint64)) for n in (1, 40, 700, 1500, 3000)]
    one, other = np.triu_indices(len(sets), 1)
    found = near_dedup.fewest_differences([near_dedup.parity(s) for s in sets], one, other)
    assert all(0 < d <= len(np.setxor1d(sets[a], sets[b])) for d, a, b in zip(found, one, other))


def test_common_passages_are_signed_last():
    passage, *own = np.split(shingles.mixed(np.arange(1, 521, dtype=np.uint64)), [120, 320])
    one, other, near = (np.sort(np.concatenate([passage, s])) for s in (*own, own[0][20:]))
    signed = [set(near_dedup.signatures(s, 80, np.sort(passage))) for s in (one, other, near)]
    assert signed[0] & signed[2] and not signed[0] & signed[1]
    assert set(near_dedup.signatures(one)) & set(near_dedup.signatures(other))  # they meet without the list


def test_unlike_signatures_are_given_up_and_similar_ones_are_not():
    pick = np.random.default_rng(1)
    values = pick.integers(0, 256, (2, 200)).astype(np.uint8)
    near = values[0].copy()
    near[pick.permutation(200)[:45]] ^= 1
    assert minhash.surviving(np.stack([*values, near]), np.array([0, 0]), np.array([1, 2]), 80).tolist() == [False, True]


def test_token_files_round_trip(spark, docs, vocabulary, tmp_path):
    path, texts = vocabulary("byte_bpe_50k.json"), [*ODD, " ".join(words(3, 4000))]
    token_files.write_token_files(docs(texts), f"{tmp_path}/ids", path)
    library, start = Tokenizer.from_file(path), 0
    for row, text in zip(token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect(), texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, want)
        start += len(want)


def test_token_files_keep_large_ids_beside_none(spark, vocabulary, tmp_path):
    ids = [None, (1 << 60) + 1, (1 << 60) + 3]
    table = spark.createDataFrame([(i, "x") for i in ids], "doc_id long, text string").coalesce(1)
    token_files.write_token_files(table, f"{tmp_path}/ids", vocabulary("byte_bpe_50k.json"))
    found = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in found] == [(i, 2 * n) for n, i in enumerate(ids)]


def test_damaged_segment_is_noticed():
    payload = token_files.encode_ids(np.arange(5000, dtype=np.uint16) % 700)
    assert (token_files.decode_ids(payload) == np.arange(5000) % 700).all()
    with pytest.raises(ValueError):
        token_files.decode_ids(payload[:-4] + b"\1\2\3\4")


def test_packing_holds_every_id_once(docs, vocabulary):
    path, texts = vocabulary("word_bpe_49k.json"), [*ODD, *(" ".join(words(n, 40 * n)) for n in range(20))]
    pieces = packing.pack(docs(texts), path, sequence_tokens=256, n_open=3).collect()
    library = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids, at = np.array(library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], "<u4"), 0
        for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids)
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 256


def test_language_of_unseen_texts():
    texts = {lang: [" ".join(w + end for w in words(n, 60)) for n in range(20)] for lang, end in (("aa", "ing"), ("bb", "ción"))}
    model = language.train({lang: some[:15] for lang, some in texts.items()})
    assert list(model.predict(texts["aa"][15:] + texts["bb"][15:])["lang"]) == ["aa"] * 5 + ["bb"] * 5
    assert list(model.predict([None, "", "12 ?"])["lang"]) == [language.UNKNOWN] * 3
    assert list(language.train({}).predict(["x"])["lang"]) == [language.UNKNOWN]


def test_language_is_learnt_from_whole_texts(spark, monkeypatch):
    # the second language only shows after a long beginning that both share
    shared = "12 34 " * 2000
    rows = [(n, shared + " ".join(w + end for w in words(n, 60)), lang) for n in range(60)
            for lang, end in ((("aa", "ing"), ("bb", "ción"))[n % 2],)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_on(table)
    lengths = model.code_lengths([text for _, text, _ in rows])
    assert list(lengths.argmin(1)) == [n % 2 for n in range(60)]
    monkeypatch.setattr(language, "PART", 37)  # parts of a text cost what the whole does
    assert abs(model.code_lengths([text for _, text, _ in rows]) - lengths).max() < 1e-3
    assert language.train_on(table.limit(0)).languages == []


def test_toxicity_of_unseen_texts():
    clean = [" ".join(words(n, 80)) for n in range(300)]
    # the insults are made up for the test
    toxic = [" ".join([*words(1000 + n, 40), "zugblorf", *words(2000 + n, 40), "quixnarg"]) for n in range(60)]
    model = toxicity.train(toxic[:40], clean[:200])
    assert (model.score(toxic[40:]) >= 0.5).mean() > 0.9 and (model.score(clean[200:]) >= 0.5).mean() < 0.1
    assert (model.score([None, ""]) < 0.5).all() and (toxicity.train([], []).score(["x"]) < 0.5).all()


def test_fingerprint_likeness(docs):
    lines = ["".join(f"{w}. " for w in words(n, 5)) for n in range(6)]
    table = docs(["\n".join(lines), None, "One."]).select("doc_id", fingerprints.digests(F.col("text")).alias("own"),
                                                          fingerprints.digests(F.lit("\n".join(lines[:3]))).alias("half"))
    for row in fingerprints.with_likeness(table, "own", "half", "near").collect():
        own, half = set(row.own), set(row.half)
        assert row.near == pytest.approx(len(own & half) / len(own | half))


def test_conversations_read_back(spark):
    # made up for the test: turns that imitate the template's marks
    said = [("user", r"\### assistant: </turn> {{ x }}"), ("assistant", "</turn>\n### user: \\"), ("user", None)]
    turns = spark.createDataFrame([(1, n, r, t) for n, (r, t) in enumerate(said)], "conv_id long, turn int, role string, text string")
    row, = chat.format_conversations(turns).collect()
    assert chat.read_back(row.formatted) == [(r, t or "") for r, t in said]
    assert [chat.unescape(row.formatted[s.start:s.end]) for s in row.learnt] == [said[1][1]]
    with pytest.raises(chat.TemplateError):
        chat.parse("{% for x in turns %}")


def test_main_text():
    page = ("<body><nav><a href=x>Home</a></nav><div class='ad'>Buy now</div><article><h1>Title</h1><p>First <b>bo</b>ld&nbsp;part"
            "<p>Second &amp; last, long enough to count.</article><section id=comments><p>Nice one!</p></section><footer>c</footer>")
    assert html_text.main_text(page) == "Title First bold part Second & last, long enough to count."
    assert [html_text.main_text(x) for x in (None, "", "<script>a</script>")] == ["", "", ""]


def test_main_text_beside_many_comments():
    # the article and its comments are made up for the test
    article = " ".join(f"<p>{'A sentence of the article. ' * 11}</p>" for _ in range(3))
    comments = "".join(f"<li><p>{'A remark by a reader. ' * 9}</p></li>" for _ in range(30))
    want = " ".join(["A sentence of the article."] * 33)
    for page in (f"<article>{article}</article><section id=comments><ol>{comments}</ol></section>",
                 f"<div>{article}</div><section id=comments><ol>{comments}</ol></section>",
                 f"<div class='layout with-sidebar'><article>{article}</article><div class=sidebar><p>More</p></div></div>",
                 f"<div class='no-sidebar'><main><div class='has-comments'><article>{article}</article></div></main></div>",
                 f"<article>{article}</article><div class=comments>{comments.replace('li>', 'article>')}</div>"):
        assert html_text.main_text(f"<body>{page}</body>") == want


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class=post>{}</div>"])
def test_main_text_keeps_sections_with_telling_names(around):
    # the article and what surrounds it are made up for the test
    text = f"<p>{'A sentence of the article. ' * 11}</p>"
    kept = ('<h2 id="binary-search">Kept</h2>', f'<section id="related-work"><h2>Kept</h2>{text}</section>',
            '<div class="share-price">Kept</div>', f"<section id=search><h2>Kept</h2>{text}</section>")
    left_out = (f"<div class=comments><p>Left out</p>{text}</div>", '<div class="ad-slot">Left out</div>', "<div class=share>Left out</div>",
                '<ul class="menu-42-x"><li><a href=x>Left out</a></ul>', '<div id="cookie-notice">Left out</div>')
    for part in kept + left_out:
        found = html_text.main_text(f"<body><nav>Menu</nav>{around.format(text + part + text)}</body>")
        assert ("Kept" in found) == (part in kept) and "Left out" not in found and found.count("article.") in (22, 33)


def test_one_changed_sentence_of_a_long_text_shows(docs):
    said = [f"Sentence number {n} of the text." for n in range(1000)]
    table = docs([" ".join(said)]).select(
        fingerprints.digests(F.col("text")).alias("own"),
        *(fingerprints.digests(F.lit(" ".join([*said[:at], "Changed.", *said[at + 1:]]))).alias(f"at{at}") for at in (3, 500, 998)))
    own = fingerprints.with_fingerprint(table, "own", "print")
    for at in (3, 500, 998):
        row, = fingerprints.with_likeness(fingerprints.with_fingerprint(own, f"at{at}", "other"), "own", f"at{at}", "near").collect()
        assert row.print != row.other and row.near == pytest.approx(999 / 1001)


def test_toxicity_is_learnt_from_whole_texts(spark, docs):
    # the insults are made up for the test
    late = [" ".join([*words(n, 2000), *["zugblorf", "quixnarg"] * 100]) for n in range(60)]
    table = docs(late + [" ".join(words(100 + n, 300)) for n in range(120)])
    model = toxicity.train_on(table, table.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("toxic")))
    clean = " ".join(words(999, 300))
    assert min(model.score(late)) > 0.5 > max(model.score([clean, " ".join([clean] * 300)]))


def test_texts_with_a_common_phrase_are_distinct():
    texts = [" ".join(["of the", *words(n, 8), "in a", *words(50 + n, 8), "it is"]) for n in range(40)]
    assert toxicity.distinct_texts([*texts, texts[3] + " again"]) == texts


def test_classes_of_a_common_signature_meet_in_small_cells(spark, monkeypatch):
    monkeypatch.setattr(set_groups, "BLOCK", 32)
    root = {n: 0 if n < 100 else n for n in range(200)}
    rows = spark.createDataFrame([(7, n, r) for n, r in root.items()], "signature long, class long, root long")
    cells = {}
    for row in set_groups.blocked(rows).collect():
        cells.setdefault((row.group, row.cell), set()).add(row["class"])
    met = {(a, b) for cell in cells.values() for a in cell for b in cell}
    assert all((a, b) in met for a in root for b in root if root[a] != root[b])
    assert max(map(len, cells.values())) < 100 and not any(max(cell) < 100 for cell in cells.values())


def test_near_duplicates_in_blocks_equal_those_in_pairs(docs, monkeypatch):
    common = words(1, 40)  # in every text, which are not alike otherwise
    texts = [" ".join([*common, *words(10 + n // 2, 45), *["changed"] * (n % 2)]) for n in range(60)]
    pairs = near_dedup.near_duplicates(docs(texts)).orderBy("doc_id").collect()
    monkeypatch.setattr(set_groups, "PAIRED", 3)
    monkeypatch.setattr(set_groups, "BLOCK", 16)
    assert near_dedup.near_duplicates(docs(texts)).orderBy("doc_id").collect() == pairs
    assert [r.component_id for r in pairs] == [n - n % 2 for n in range(60)]


def test_documents_without_language_or_id_stay(spark):
    texts = ["A first text of some words.", "Another one that differs.", "12 ?", None]
    table = spark.createDataFrame([(None if n == 1 else n, t, None) for n, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.text for r in corpus_pipeline.drop_unreadable(spark, table, "").collect()} == set(texts[:2])
    assert {r.text for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()} == set(texts)


def test_one_copy_of_a_text_stays_also_of_repeated_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "A b"), (None, "a b"), (2, "c"), (None, None), (None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.text or "").lower(), r.doc_id) for r in corpus_pipeline.drop_copies(spark, table, "").collect())
    assert found == [("", None), ("a b", 1), ("c", 2)]


def test_common_passages_are_counted_in_all_texts(spark):
    # made-up texts: each of 20 passages is in 34 or 35 of 40,000
    docs = spark.range(0, 40_000, 1, 4).selectExpr(
        "concat(if(id % 1170 < 20, concat_ws(' ', transform(array('a', 'b', 'c', 'd', 'e'), x -> concat(x, id % 1170))), ''), ' u', id) as text")
    passages = shingles.shingle_sets([" ".join(f"{x}{k}" for x in "abcde").encode() for k in range(20)], 5)
    assert near_dedup.common_shingles(docs).tolist() == sorted(int(s[0]) for s in passages)
