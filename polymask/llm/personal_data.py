"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts a score.

Four kinds are certain by their form alone and always reported: e-mail and IP addresses, payment
cards (Luhn) and international telephone numbers. Account numbers (IBAN) need their mod-97 check.
National telephone and identity numbers look like many other numbers: words near them
decide. Offsets count characters, with the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_phone", "identity")

# The look-behinds and possessive repeats only skip starts that cannot match or that an earlier
# match would cover, so that long runs of digits take linear time.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NATIONAL = re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?[ /.-][0-9]{3,4}[ .-]?[0-9]{3,5}(?![\w-])")
_IDENTITY = re.compile(r"(?<![\w.-])[0-9]{3}[ .-][0-9]{2,3}[ .-][0-9]{3,4}(?:-[0-9]{2})?(?![\w-])")
#: Words that make a doubtful number likelier, by kind.
CONTEXT = {
    "national_phone": re.compile(r"\b(?:phone|tel|telephone|mobile|call|fax|telefon|teléfono|téléphone|appelez|llame)\b", re.I),
    "identity": re.compile(r"\b(?:ssn|social security|tax id|passport|cpf|dni|steuernummer|identity number)\b", re.I),
}
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    odd = digits[-1::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number without blanks passes the ISO 7064 mod-97 check."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their @ outwards: the part before it reaches back to the last
    character that cannot belong to it or to the address before."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def find(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of all spans, by kind as in ``KINDS``, then by start."""
    out = [("email", a, b, 1.0) for a, b in emails(text)]
    if not _DIGIT.search(text):
        return out
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append(("ip", m.start(), m.end(), 1.0))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            out.append(("card", m.start(), m.end(), 1.0))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            out.append(("phone", m.start(), m.end(), 1.0))
    taken = [(a, b) for _, a, b, _ in out]
    for m in _IBAN.finditer(text):
        if 15 <= len(number := m[0].replace(" ", "")) <= 34 and mod97(number):
            out.append(("iban", m.start(), m.end(), 1.0))
            taken.append(m.span())
    for kind, pattern in (("national_phone", _NATIONAL), ("identity", _IDENTITY)):
        for m in pattern.finditer(text):
            near = text[max(0, m.start() - CONTEXT_CHARS):m.end() + CONTEXT_CHARS]
            score = 0.4 + 0.5 * bool(CONTEXT[kind].search(near))
            if score >= 0.5 and not any(a < m.end() and m.start() < b for a, b in taken):
                out.append((kind, m.start(), m.end(), score))
                taken.append(m.span())
    return out


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans``, an array of ``(kind, start, end, score)``, for every row.

    A null or empty text has no span. Other columns are not looked at."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return found.withColumnRenamed("id", id_col)


def summarize(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of the four certain kinds, a digest of their spans and the list of all spans."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select(id_col, *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
