"""Corpus operators against brute-force versions, on small rows with nulls, empty and odd texts."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest

from polymask.llm import contamination, exact_dedup, language, near_dedup, ngram, packing, page_text, personal_data, repeats, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id string, sha256 string, family int"


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abdeinorst", k=rng.randint(2, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    base, shared = prose(120), prose(25)
    out = [None, "", " \t\n", "One", "ONE", "one", "Été", "été", "a b c", "a  b\x0bc", "x" * 50_000, base, base.upper(), shared, shared]
    for k in range(40):  # copies with ever more changes
        near = base.split()
        for _ in range(k // 4):
            near[rng.randrange(len(near))] = prose(1)
        out.append(" ".join(near))
    out += [prose(30) + " " + shared + " " + prose(10) for _ in range(6)] + [prose(rng.randint(1, 300)) for _ in range(60)]
    return dict(enumerate(out, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y", 1) for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, nothing, texts):
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[fold(t)].append(i)
    for r in exact_dedup.exact_duplicates(docs).collect():
        same = groups[fold(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(fold(texts[r.doc_id]).encode()).hexdigest()
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_directory_splits_only_full_buckets(docs):
    index = exact_dedup.build_index(docs, bucket_rows=10)
    buckets = index.groupBy("depth", "bucket").count().collect()
    assert max(b["count"] for b in buckets) <= 10 and len(buckets) > 4
    assert exact_dedup.build_index(docs).select("bucket").distinct().count() == 1


def test_packed_pieces_give_back_every_token(docs, nothing, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    pieces = packing.pack(docs, path, end_id=2, window=256).toPandas()
    for i, t in texts.items():
        ids = [*encode(t or "", add_special_tokens=False).ids, 2]
        at = 0
        for p in pieces[pieces.doc_id == i].sort_values("start").itertuples():
            raw = b"".join(x.to_bytes(4, "little") for x in ids[at:at + p.length])
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(raw))
            at += p.length
        assert at == len(ids)
    sizes = pieces.groupby("sequence_id").length.sum()
    assert sizes.max() <= 256 and (256 - sizes).sum() < 256
    for _, p in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(p.offset) == [0, *p.length.cumsum()[:-1]]
    mixture = pieces.groupby(["queue", "sequence_id"]).length.sum().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 1
    assert packing.pack(nothing, path, end_id=2).count() == 0


def test_personal_data(spark):
    # All names and numbers are made up for the test.
    samples = ["a@b.c@d.e x@y a.b+c@mail.example.org.", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 01.2.3.04", "card 4111 1111 1111 1111, 4111-1111-1111-1112, 1--2",
               "+1 (269) 555-3296 +1 2 +12345678901234567", "IBAN GB82 WEST 1234 5698 7654 32", "phone 030 123 4567 and 030 123 4567" + " x" * 40 + " 030 123 4567", "1" * 100_000, None, ""]
    found = {r.doc_id: r.spans for r in personal_data.personal_data(spark.createDataFrame(list(enumerate(samples)), "doc_id long, text string")).collect()}
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, text):
        digits = re.sub(r"\D", "", text)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
                "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    for i, t in enumerate(samples):
        if t is None or len(t) < 1000:
            wanted = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, t or "") if holds(k, m[0])]
            assert [(s.kind, s.start, s.end) for s in found[i] if s.kind in patterns] == wanted
    assert [s.kind for s in found[4]] == ["iban"] and [s.kind for s in found[5]] == ["national_phone"] * 2 and not found[6]


def test_repeated_passages(docs, nothing, texts):
    seen, wanted = set(), {}
    for i, t in sorted(texts.items()):
        words = WORD.findall(t or "")
        gone = set()
        for k in range(len(words) - 19):
            gone |= set(range(k, k + 20)) if tuple(words[k:k + 20]) in seen else set()
            seen.add(tuple(words[k:k + 20]))
        wanted[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(docs).collect()} == wanted
    assert repeats.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("longest", [near_dedup.LONG_POSTING, 4])
def test_near_duplicates(docs, nothing, texts, longest, monkeypatch):
    monkeypatch.setattr(near_dedup, "LONG_POSTING", longest)  # 4: most postings take the way of long ones
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(fold(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group.values()):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    if longest == 4:
        assert near_dedup.near_duplicates(nothing).count() == 0


def test_bigram_model(docs, nothing, texts):
    tokens = {i: [*WORD.findall(fold(t)), None] for i, t in texts.items()}
    train = {i: t for i, t in tokens.items() if i % 3}
    words = collections.Counter(w for t in train.values() for w in t)
    pairs = collections.Counter(p for t in train.values() for p in zip([None, *t], t))
    model = ngram.train(docs.filter("doc_id % 3 != 0"))
    follows = collections.Counter(w for _, w in pairs)
    cuts = [ngram._discounts([list(c.values()).count(k) for k in range(1, 5)]) for c in (pairs, follows)]
    less = lambda n, d: n - d[min(n, 3) - 1] if n else 0
    left = sum(cuts[1][min(n, 3) - 1] for n in follows.values()) / len(pairs)
    total, rest = collections.Counter(), collections.Counter()
    for (v, _), n in pairs.items():
        total[v] += n
        rest[v] += cuts[0][min(n, 3) - 1]

    def chance(v, w):
        alone = less(follows[w], cuts[1]) / len(pairs) + left / (len(words) + 1)
        return (less(pairs[v, w], cuts[0]) + rest[v] * alone) / total[v] if total[v] else alone

    assert sum(chance(None, w) for w in [*words, "never seen"]) == pytest.approx(1)
    n, v = sum(words.values()), len(words)
    for r in ngram.score(docs, model).collect():
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(t), sum(w in words for w in t))
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (n + v + 1)) for w in t))
        assert r.score == pytest.approx(sum(math.log10(chance(p, w)) for p, w in zip([None, *t], t)))
    assert ngram.score(nothing, model).count() == 0 and ngram.score(docs, ngram.train(nothing)).count() == len(texts)


def test_leaks_also_when_reworded(spark, docs, nothing, texts):
    passage = texts[14].split()
    changed = [w if k % 9 else "other" for k, w in enumerate(passage)]
    items = spark.createDataFrame([(1, " ".join(changed)), (2, None), (3, "too short"), (4, "quite another passage of words that stands in no text at all")], "item_id long, text string")
    holders = {i for i, t in texts.items() if " ".join(passage) in (t or "")}
    assert {(r.doc_id, r.item_id) for r in contamination.find_leaks(docs, items).collect()} == {(i, 1) for i in holders}
    assert contamination.find_leaks(nothing, items).count() == contamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_of_any_length_in_documents_of_any_length(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abdeinorst", k=rng.randint(3, 9))) for _ in range(5000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = {n: prose(n) for n in (1, 3, 7, 8, 11, 15, 16, 24, 60, 200, 1500)}
    items = spark.createDataFrame([*passages.items(), *((10_000 + k, prose(30)) for k in range(200))], "item_id long, text string")
    rows = [(n, f"{prose(rng.randint(30, 90))} {p} {prose(50)}") for n, p in passages.items()] + [(-n, p) for n, p in passages.items()]
    found = contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), items).filter("item_id > 7")
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, abs(i)) for i, _ in rows if abs(i) > 7}
    short = contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).filter("item_id <= 7")
    assert {(r.doc_id, r.item_id) for r in short.collect()} == {(i, n) for i, t in rows for n in (1, 3, 7) if f" {passages[n]} " in f" {t} "}


def test_languages_and_toxicity(spark, nothing):
    rng = random.Random(5)
    words = {"aa": ["mano", "tori", "sela", "punta", "rivo"], "bb": ["strek", "gruft", "wacht", "holz", "knebt"]}
    # "blargh" is a made-up insult; its forms vary.
    rows = [(i, " ".join(rng.choices(words[lang], k=30)) + (" blargh" + rng.choice(["", "en", "s!"]) if i % 4 == 0 else ""), lang, int(i % 4 == 0)) for i in range(80) for lang in [rng.choice(["aa", "bb"])]]
    table = spark.createDataFrame([*rows, (100, None, None, None), (101, "12 + 3", None, None), (102, "", "aa", 0)], "doc_id long, text string, lang string, toxic int")
    found = {r.doc_id: r for r in language.predict(table, language.learn(table.filter("doc_id % 2 = 0"))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows)
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    field = toxicity.train(table.filter("doc_id % 8 < 5").select("text", "toxic"))
    scored = {r.doc_id: r for r in toxicity.score(table, field).collect()}
    for i, text, _, toxic in rows:
        assert scored[i].predicted == toxic
        assert [text[s.start:s.end][:6] for s in scored[i].spans] == ["blargh"] * toxic
    assert scored[100].score == scored[102].score == 0
    assert toxicity.score(nothing, field).count() == language.predict(nothing, {}).count() == 0


def test_field_passes_match_all_labellings():
    import itertools

    import numpy as np

    steps, bias, marks = np.log([[0.9, 0.1], [0.4, 0.6]]), -2.0, {1: 1.5, 4: 3.0}
    field = toxicity.Field(np.zeros(0, np.uint64), np.zeros(0), bias, steps)
    weight = {}
    for labels in itertools.product((0, 1), repeat=6):
        weight[labels] = math.exp(sum(steps[a, b] + b * (bias + marks.get(k, 0)) for k, (a, b) in enumerate(zip((0, *labels), labels))))
    total = sum(weight.values())
    some, each = field.passes(np.array([1.5, 3.0]), np.array([1, 4]), 6)
    assert some == pytest.approx(1 - weight[0, 0, 0, 0, 0, 0] / total)
    assert each == pytest.approx([sum(w for x, w in weight.items() if x[k]) / total for k in (1, 4)])


def test_page_text():
    html = """<head><title>no</title></head><script>var a="</p>"</script><h1>Top</h1><p>One  <b>two</b>
      three<p>Next<br>line<div style="display:none">no</div><ul><li>a<li>b<ol><li>c</ol></ul>
      <table><tr><th>Name<th>n<tr><td>Long name<td>1</table><pre>x
  y</pre>"""
    assert page_text.visible_text(html) == "Top\n\nOne two three\n\nNext\nline\n\n- a\n- b\n  1. c\n\nName       n\nLong name  1\n\nx\n  y"
    assert page_text.visible_text(None) == page_text.visible_text("") == ""
    assert page_text.visible_text("<div>" * 5000 + "deep &amp; wide") == "deep & wide"


@pytest.mark.parametrize("html, text", [
    ("<head><title>T</title><p>Text", "Text"),
    ("<head>\n<meta charset=utf-8>\nText <b>too</b>", "Text too"),
    ("<div style='backface-visibility: hidden'>seen</div><div style='color:red;Visibility:hidden'>no</div>", "seen"),
    ("<p>If <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math> then", "If x=1 then"),
    ("<svg><defs/><title>no</title><path d='M0'/><text>North</text><text>South</text></svg>", "North\nSouth"),
    ("<table><tr>loose <b>words</b><td>a<td>b</table>", "loose words\na  b"),
])
def test_page_text_keeps_what_browsers_show(html, text):
    assert page_text.visible_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<div>" * 5000 + "a<script>no()</script><p hidden>no</p>b", "ab"),
    ("<b>" * 5000 + "<table><tr><td>a<td>b<tr><td>long<td>c</table>", "a     b\nlong  c"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>", "a  b  c\n   d  e\nf  g  h"),
    ("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d<tbody><tr><td>e<td>f</table>", "a  b\n   c\n   d\ne  f"),
    ("<table><tr><td rowspan=2 colspan=2>a<td>b<tr><td>c</table>", "a    b\n     c"),
    ("<table><tr><td colspan=150>a<td>b<tr>" + "<td>" * 150 + "<td>c</table>", "a" + " " * 300 + "b\n" + " " * 301 + "c"),
    ("<ol start=3><li>a<li>b<li value=9>c<li>d</ol>", "3. a\n4. b\n9. c\n10. d"),
    ("<ol reversed><li>a<li>b</ol><ol start=x><li>c</ol>", "2. a\n1. b\n\n1. c"),
    ("<div style='visibility:hidden'>a<b style='visibility: visible'>b</b>c</div>d", "b\nd"),
    ("<ul style='visibility:hidden'><li>a<li style='visibility:visible'>b</ul>", "- b"),
])
def test_page_text_of_deep_pages_spans_numbers_and_visibility(html, text):
    assert page_text.visible_text(html) == text


def test_page_text_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "<p>a", None), (1, "<p>a", "z")], "page_id long, html string, text string")
    assert sorted(map(tuple, page_text.extract(rows).collect()), key=str) == [(1, ""), (1, ""), (1, "a"), (None, "a")]
    assert page_text.extract(rows.limit(0)).count() == 0


def test_pipeline_drops_texts_that_share_four_fifths(spark):
    import corpus_pipeline

    words = [f"w{k}" for k in range(104)]
    near = [w if k not in (30, 60) else "other" for k, w in enumerate(words)]  # 90 of 110 shingles are shared
    docs = spark.createDataFrame([(8, " ".join(words)), (7, " ".join(near))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [7]


def test_pipeline_keeps_one_row_of_each_group_and_rows_without_id(spark):
    import corpus_pipeline

    rows = [(None, "first text without id"), (None, "second text without id"), (5, "same"), (5, "same"), (4, "SAME"), (None, "same")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        left = stage(spark, docs, "").collect()
        assert sorted((r.doc_id or 0, r.text[:6].lower()) for r in left) == [(0, "first "), (0, "second"), (5 if stage is corpus_pipeline.drop_copies else 4, "same")]


def test_rare_toxic_words_beside_frequent_ones(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abdeinorst", k=6)) for _ in range(300)]
    # "blargh" and "snorp" are made-up insults.
    insults = [["blargh"]] * 60 + [["blargh", "snorp"]] * 7 + [["snorp"]] * 4 + [[]] * 300
    rows = [(i, " ".join(rng.sample(words, 30) + bad + rng.sample(words, 9)), int(bool(bad))) for i, bad in enumerate(insults)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    field = toxicity.train(table.select("text", "toxic"))
    assert [r.predicted for r in toxicity.score(table, field).orderBy("doc_id").collect()] == [r[2] for r in rows]


def test_toxicity_without_labels(spark, docs):
    none = spark.createDataFrame([], "text string, toxic int")
    scores = toxicity.score(docs, toxicity.train(none)).collect()
    assert len(scores) == docs.count() and max(r.score for r in scores) < 1e-9


def test_language_of_texts_without_letters(spark):
    table = spark.createDataFrame([(n, t) for n, t in enumerate(["½ ²", "①", "12 _ !", "a½"])], "doc_id long, text string")
    found = language.predict(table, {"en": b"the and of", "es": b"que los"}).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, True, False]


def test_tokens_equal_the_tokenizer_on_any_letters():
    tokens = packing.Tokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng, letters = random.Random(9), "aZéİıßẞΣσςǅŉǰΐﬁ日あ한์ًा0½²_-'́̇‍"
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 5))) + rng.choice(["", ".", ",", "..", "!"]) for _ in range(30)) for _ in range(300)] + ["GELDİ. GELDİ, Σ. ΑΣ."]
    ids, bounds = tokens.encode(texts, end_id=2)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == [*tokens.tokenizer.encode(text, add_special_tokens=False).ids, 2], text


def test_new_words_are_encoded_many_at_a_time():
    tokens = packing.Tokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer, asked = tokens.tokenizer, []

    class Listening:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokens.tokenizer = Listening()
    text = " ".join(a + b + c for a in "abcdefghijklm" for b in "NOPQRSTUVWXYZ" for c in "aeiouyáéíóú")
    ids, _ = tokens.encode([text], end_id=2)
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert len(asked) < 10


def test_pipeline_on_odd_tables(spark):
    import corpus_pipeline
    from polymask.session import fresh_dir

    fields = "doc_id long, text string, source string, row_key long"
    rows = [(n, f"{n} plain words that nobody else has written about number {n * n}", "a", 7) for n in range(30)]
    rows += [(None, None, None, None), (40, "", "b", 7), (41, "Same text", "b", 7), (41, "Same text", "b", 7), (42, "same text", None, None)]
    for name, docs in (("some", rows), ("none", [])):
        folder = fresh_dir(spark, name)
        spark.createDataFrame(docs, fields).write.parquet(folder + "/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
        spark.createDataFrame([(1, None), (2, "a passage that none of the documents holds at all")][:len(docs)], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")
        found = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
        assert found == ({*range(30), 40, 42} if docs else set())
