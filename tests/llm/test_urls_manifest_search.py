"""URL rules, the Merkle manifest and ranked search against brute-force versions. All rows are made up
for the tests."""

import collections
import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from polymask.llm import lexical, manifest, url_rules

RULES = "host string, path string, verdict string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


# ---------------------------------------------------------------------------- URL rules

def judged(url, rules):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (fold(found[1]), found[2]) if found else ("", "")
    fitting = [(len(h + p), len(h), verdict, h + p) for h, p, verdict in rules
               if h and (host == h or host.endswith("." + h)) and path.startswith(p) and (not p or p[0] == "/")]
    _, _, verdict, rule = max(fitting, default=(0, 0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("keys_per_cascade", [1_000_000, 60])
def test_rules_equal_a_comparison_with_every_rule(spark, keys_per_cascade):
    rng, labels = random.Random(5), ["a", "b", "c", "dd", "org"]
    rules = list({(".".join(rng.choices(labels, k=rng.randint(1, 3))), rng.choice(["", "/", "/x", "/xy/", "/é"]), rng.choice(["allow", "block"]))
                  for _ in range(150)}) + [("", "/", "block"), ("org", "x", "block")]
    urls = [None, "", "no address", "://", "HTTP://A.ORG/x?y", "http://a.org", "http://xorg/x", "http://a.org./x", "a://b://c/x", "http://a.org\n/x", "http://" + "a." * 3000 + "org/x"]
    urls += ["http://" + ".".join(rng.choices([*labels, "zz"], k=rng.randint(1, 5))) + rng.choice(["", "/", "/x/a", "/xy/b", "/q?x", "/é#y"]) for _ in range(1500)]
    urls += ["http://www.org/x"] * 800  # one address fills a third of the rows
    pages = spark.createDataFrame([(n, u, "h", "v") for n, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    rows = url_rules.judge_urls(pages, spark.createDataFrame(rules, RULES), keys_per_cascade=keys_per_cascade).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert tuple(r)[1:] == judged(urls[r.page_id], rules), urls[r.page_id]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(None, None), (1, "http://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], RULES)
    assert {tuple(r) for r in url_rules.judge_urls(pages, none, otherwise="block").collect()} == {(None, "", "", None, "block"), (1, "a.org", "/", None, "block")}
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame([("org", "/", "allow")], RULES)).count() == 0


# ---------------------------------------------------------------------------- manifest

def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(level):
    levels = [level]
    while len(level) > 1:
        level = [sha(*level[i:i + 16]) for i in range(0, len(level), 16)]
        levels.append(level)
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        start = at // 16 * 16
        yield from level[start:at] + level[at + 1:start + 16]
        at //= 16


def test_manifest_proves_every_row(spark):
    rows = [(n, "hot", f"Text {n}") for n in range(700)] + [(n, f"s{n % 19}", None if n % 5 else "É") for n in range(700, 790)]
    rows += [(900, None, ""), (901, "", None), (902, "=", "x" * 100_000), (None, "hot", "a"), (None, "hot", "b"), (5, "hot", "Text 5"), (5, "hot", "Text 5")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, tree string, rank int").repartition(7)
    altered = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    proofs = manifest.prove(manifest.write_manifest(docs, ["doc_id", "source", "text"], received={"text": altered}))
    found = collections.Counter(map(tuple, proofs.select("id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")),
                                                         manifest.fold(F.col("leaf"), F.col("path")), manifest.fold(F.col("received"), F.col("path")) == F.col("root")).collect()))
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[1]].append((r[0] is not None, r[0] or 0, leaf(r), r))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([x[2] for x in sorted(groups[g], key=lambda x: x[:3])]) for g in order}
    top = tree([trees[g][-1][0] for g in order])
    expected = collections.Counter()
    for number, g in enumerate(order):
        for place, (_, _, digest, r) in enumerate(sorted(groups[g], key=lambda x: x[:3])):
            same = not (r[0] is not None and r[0] % 3 == 0 and r[2] and r[2] != r[2].lower())
            proof = sha(*siblings(trees[g], place), *siblings(top, number))
            expected[(r[0], digest, trees[g][-1][0], top[-1][0], proof, top[-1][0], same)] += 1
    assert found == expected


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, None, "a")], "doc_id long, source string, text string")
    only, = manifest.prove(manifest.write_manifest(docs, ["doc_id", "text"])).collect()
    assert only.leaf == only.subroot == only.root == leaf((1, "a")) and only.path == []
    assert manifest.prove(manifest.write_manifest(docs.limit(0), ["text"])).count() == 0


# ---------------------------------------------------------------------------- ranked search

def ranking(docs, items, top):
    """Scores every document for every item, by the formula."""
    counts = [(i, collections.Counter(TERM.findall(fold(t)))) for i, t in docs]
    documents, terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = collections.Counter(t for _, c in counts for t in c)
    for item, text in set(items):
        scored = []
        for i, c in counts:
            damping = 25 + 75 * sum(c.values()) * documents // max(1, terms)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping))
                        for t in TERM.findall(fold(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0))
        for rank, (score, unnamed, i) in enumerate(sorted(scored)[:top], 1):
            yield item, rank, None if unnamed else i, -score


@pytest.mark.parametrize("slice_rows, bundle_items, top", [(4_000_000, 250, 10), (300, 4, 3)])
def test_search_equals_scoring_every_document(spark, slice_rows, bundle_items, top):
    rng = random.Random(8)
    words = [f"w{n}" for n in range(300)] + ["É", "é", "日本"]
    weights = [1 / (n + 1) for n in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [None, "", "...", "W1-w1_W1\x7fw2", "w0 " * 30_000] + ["w3 w4 w250"] * 40  # ties
    docs = [(None if n in (7, 410) else n, t) for n, t in enumerate(texts)]
    items = [(n, " ".join(rng.choices(words, k=12))) for n in range(12)] + [(20, "w250 W250"), (21, None), (22, "unknown"), (23, "w0"), (23, "w0"), (None, "é w4")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, item long, term string").repartition(5)
    found = lexical.search(table, spark.createDataFrame(items, "item_id long, text string"), top, slice_rows=slice_rows, bundle_items=bundle_items)
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(ranking(docs, items, top))


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0
