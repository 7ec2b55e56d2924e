"""Allow and block rules for URLs, looked up in a cascade of Bloom filters instead of a join.

A rule names a host and the beginning of a path; it fits that host and its subdomains. The rules of
a URL are therefore found by a few *keys*: the last labels of its host with the first characters of
its path, for every combination of lengths that some rule has.

The cascade answers exactly which of those keys are listed. Its first filter holds the listed keys.
The keys of all URLs are the complete universe of questions, so the false positives of the first
filter are known, and the second filter holds them; the third holds the listed keys that the second
one wrongly contains, and so on until no false answer is left. A key is listed when it passes an odd
number of filters before one rejects it. Each filter hashes with a seed of its own.

Everything runs as DataFrame and SQL expressions. A cascade is sent to all tasks, so it holds at
most ``KEYS_PER_CASCADE`` rules; a longer list is looked up in several passes over the URLs.
"""

from __future__ import annotations

import functools
import math
import operator
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polymask.llm.exact_dedup import lower_ascii
from polymask.session import checkpoint_dir

#: Rules in one cascade; its first filter then takes some 10 MB, whatever the number of URLs.
KEYS_PER_CASCADE = 2_000_000
#: Chance that a filter after the first contains a key that it should not.
LATER_SHARE = 0.5


class Level(NamedTuple):
    """One filter: ``name`` is the SQL variable that holds its bits, 64 in each of ``size`` numbers."""

    number: int
    name: str
    size: int
    hashes: int

    def bit(self, key: Column, turn: Column | int) -> Column:
        """The position that hash number ``turn`` gives to ``key``."""
        h = F.xxhash64(F.lit(self.number), key)
        return (F.shiftrightunsigned(h, 33) + h.bitwiseAND(F.lit(0x7FFFFFFF)) * turn) % (64 * self.size)

    def passes(self, key: Column) -> Column:
        def is_set(turn: int) -> Column:
            bit = self.bit(key, turn)
            return F.getbit(F.get(F.expr(self.name), F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int")) == 1

        return functools.reduce(operator.and_, map(is_set, range(self.hashes)))


def add_level(number: int, keys: DataFrame, count: int, share: float) -> Level:
    """A filter of the ``count`` rows of ``keys`` that wrongly contains ``share`` of all others."""
    hashes = max(1, math.ceil(-math.log2(share)))
    level = Level(number, f"url_keys_{uuid.uuid4().hex}", max(1, math.ceil(count * hashes / math.log(2) / 64)), hashes)
    turns = F.explode(F.sequence(F.lit(0), F.lit(hashes - 1))).alias("turn")
    bits = keys.select("key", turns).select(level.bit(F.col("key"), F.col("turn")).alias("bit"))
    bits = bits.selectExpr("shiftright(bit, 6) AS place", "shiftleft(1L, CAST(bit & 63 AS INT)) AS bits")
    places = keys.sparkSession.range(level.size).selectExpr("id AS place", "0L AS bits")
    words = bits.unionAll(places).groupBy("place").agg(F.bit_or("bits").alias("bits"))
    keys.sparkSession.sql(f"DECLARE VARIABLE {level.name} ARRAY<BIGINT>")
    keys.sparkSession.sql(f"SET VARIABLE {level.name} = (SELECT array_sort(collect_list(struct(place, bits))).bits FROM {{words}})", words=words)
    return level


def is_listed(cascade: list[Level], key: Column) -> Column:
    """Whether ``key``, of the universe that ``cascade`` was built over, is listed."""
    first, *later = cascade
    return first.passes(key) & ~is_listed(later, key) if later else first.passes(key)


def build_cascade(listed: DataFrame, asked: DataFrame, questions: int) -> list[Level]:
    """Filters that tell the distinct keys in ``listed`` from all others in ``asked``, a column
    ``key`` with repeats and about ``questions`` rows."""
    inside, count = listed, listed.count()
    share = min(LATER_SHARE, math.sqrt(0.5) * count / max(1, questions))
    cascade = [add_level(1, inside, count, share)]
    # A key that passes is either listed or a false positive: one aggregate tells, without a join.
    passed = asked.filter(cascade[0].passes(F.col("key"))).select("key", F.lit(False).alias("listed"))
    outside = passed.unionByName(listed.select("key", F.lit(True).alias("listed"))).groupBy("key").agg(F.max("listed").alias("listed"))
    outside = outside.filter("NOT listed").select("key").checkpoint()
    while count := outside.count():  # the keys that the last filter answers wrongly become the next one
        cascade.append(add_level(len(cascade) + 1, outside, count, LATER_SHARE))
        inside, outside = outside, inside.filter(cascade[-1].passes(F.col("key"))).checkpoint()
    return cascade


#: What decides between the rules that fit a URL, in this order.
BEST = "struct<length:int,host:int,verdict:string,rule:string,key:string>"


def _key(host: Column, path: Column, verdict: Column) -> Column:
    return F.concat(verdict, F.lit(" "), host, path)


def _candidate(labels: int, chars: int, verdict: str) -> Column:
    """The only rule of these lengths and this verdict that could fit the URL of a row."""
    host, path = F.substring_index("host", ".", -labels), F.substring("path", 1, chars)
    return F.struct(F.char_length(F.concat(host, path)).alias("length"), F.char_length(host).alias("host"), F.lit(verdict).alias("verdict"),
                    F.concat(host, path).alias("rule"), _key(host, path, F.lit(verdict)).alias("key"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL: what stands after the first ``://`` up to ``/``,
    ``?``, ``#`` or the end, and from there up to ``?``, ``#`` or the end. Both are empty for null
    and for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)), F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def clean_rules(rules: DataFrame) -> DataFrame:
    """The distinct rules that can fit a URL, as ``host, path, verdict``: with a host, and with a
    path that is empty or begins with ``/``. Null paths are empty."""
    path = F.coalesce("path", F.lit(""))
    return (rules.select(lower_ascii(F.col("host")).alias("host"), path.alias("path"), "verdict").distinct()
                 .filter((F.col("host") != "") & ((F.col("path") == "") | F.col("path").startswith("/")) & F.col("verdict").isNotNull()))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow",
               keys_per_cascade: int = KEYS_PER_CASCADE) -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has the string columns ``host``, ``path`` and ``verdict``. The longest rule that fits
    a URL decides, of equally long ones that with the longer host, of equal ones the last verdict in
    alphabetical order. ``rule`` is its host and path. A URL that no rule fits, which the cascade
    proves, has a null ``rule`` and the verdict ``otherwise``. Rules without a host and paths that do
    not begin with ``/`` fit nothing. Null urls, urls without ``://`` and repeated rows are judged
    like any other; no other column of ``pages`` is looked at."""
    spark = pages.sparkSession
    checkpoint_dir(spark)
    host, path = split_url(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.lit(None).cast(BEST).alias("best"))
    rules = clean_rules(rules).select("host", "path", "verdict", _key(F.col("host"), F.col("path"), F.col("verdict")).alias("key")).checkpoint()
    # One row per combination of lengths, however many rules there are.
    lengths = rules.select(F.size(F.split("host", "\\.")).alias("labels"), F.char_length("path").alias("chars"), "verdict").distinct().collect()
    passes = -(-rules.count() // keys_per_cascade)
    if passes:
        candidates = F.array(*[_candidate(*row) for row in lengths])
        asked = judged.select(F.explode(candidates.key).alias("key"))
        questions = judged.count() * len(lengths)
    for turn in range(passes):
        listed = rules.filter(F.pmod(F.xxhash64("key"), F.lit(passes)) == turn).select("key")
        if listed.isEmpty():
            continue
        cascade = build_cascade(listed, asked, questions)
        found = F.array_max(F.filter(candidates, lambda c: is_listed(cascade, c.key)))
        judged = judged.withColumn("best", F.greatest("best", found))
        if passes > 1:  # so that one cascade at a time is in memory
            judged = judged.checkpoint()
        for level in cascade:  # the plan holds the values
            spark.sql(f"DROP TEMPORARY VARIABLE {level.name}")
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
