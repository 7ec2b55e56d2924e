"""Language of texts by compression.

Each language has a raw-content Zstandard dictionary made of sample texts. A text is compressed once
with every dictionary: the one that knows its words leaves the fewest bytes. When the runner-up is
close, the decision is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The lower-cased words alone: marks and digits say nothing about the language."""
    return _OTHER.sub(" ", text.lower()).strip().encode()


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", order: Column | None = None,
          texts_per_language: int = 200, bytes_per_text: int = 1000) -> dict[str, bytes]:
    """Dictionary content per language, from a bounded sample of labelled rows.

    Takes the beginnings of at most ``texts_per_language`` texts, the first by ``order`` (default: a
    hash of the text). Rows without text or language teach nothing."""
    rows = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows.select(F.col(lang_col).alias("lang"), F.substring(text_col, 1, bytes_per_text).alias("text"),
                       (F.xxhash64(text_col) if order is None else order).alias("place"))
    first = Window.partitionBy("lang").orderBy("place", "text")
    sample = rows.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= texts_per_language)
    found: dict[str, list[str]] = {}
    for r in sample.orderBy("lang", "n").collect():
        found.setdefault(r["lang"], []).append(r["text"])
    return {lang: letters("\n".join(texts)) for lang, texts in found.items()}


class Classifier:
    def __init__(self, dictionaries: dict[str, bytes], level: int, least_margin: float):
        self.languages = sorted(dictionaries)
        self.least_margin = least_margin
        self.coders = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.coders.append(zstandard.ZstdCompressor(level=level, dict_data=content, write_checksum=False, write_content_size=False, write_dict_id=False))

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the margin was wide enough."""
        raw = letters(text or "")
        if not raw or not self.languages or not any(map(str.isalpha, text)):  # fractions and the like are no letters
            return UNKNOWN, 0.0, False
        sizes = np.array([len(c.compress(raw)) for c in self.coders], float)
        best = int(sizes.argmin())
        rest = np.delete(sizes, best)
        margin = float((rest.min() - sizes[best]) / rest.min()) if len(rest) else 1.0
        return self.languages[best], float(1 / np.exp2(sizes[best] - sizes).sum()), margin >= self.least_margin


def predict(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
            level: int = 3, least_margin: float = 0.02) -> DataFrame:
    """``id_col, lang_pred, score, accepted`` for every row, from its whole text.

    ``score`` is the weight of the chosen language when each byte saved doubles it; ``accepted`` is
    false where the runner-up needs hardly more bytes. Equal sizes go to the first language by
    name. Texts that are null or hold no letter are ``und`` with score 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(dictionaries, level, least_margin)
        for batch in batches:
            found = [classify(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.bool_())],
                ["id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)
