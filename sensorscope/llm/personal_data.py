"""Find and mask personal data: patterns propose spans, checksums confirm them, context settles the rest.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone numbers need no
context.  Account numbers must pass their mod-97 check.  Phone numbers without a country code
look like many other numbers, so words near them decide.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.llm.texts import documents, map_texts
from sensorscope.sources.tables import read_table

PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PLAIN_KINDS, "iban", "local_phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Digits runs are tried from their first digit only, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
IBAN_SHORTEST = 15
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}.items() for country in countries.split()}
WORD_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+().-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9]|[.-][0-9])")

SPEAKS_FOR = re.compile(r"\b(?:phone|tel|telephone|mobile|cell|call|fax|whatsapp|telefon|handy|anruf|téléphone|appel|teléfono|móvil|llame)\b", re.I)
SPEAKS_AGAINST = re.compile(r"\b(?:order|invoice|isbn|issn|version|serial|part|page|ref|rechnung|facture|factura|pedido)\b", re.I)
CONTEXT_CHARS = 40
CERTAIN, UNSURE, CONTEXT_WEIGHT, ACCEPTED = 0.9, 0.4, 0.3, 0.6


def luhn(digits: str) -> bool:
    """The check of payment card numbers."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """The check of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(LOCAL_PART)))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass their check.

    Words in capitals and numbers may follow, and look like more of the account number; so every word end is
    tried, first the one that gives the country's length, then from the last one back.  The search goes on
    right after the number.
    """
    at = 0
    while m := IBAN.search(text, at):
        start, at = m.start(), m.start() + 1
        tried = [(w.start(), text[start:w.start()].replace(" ", "")) for w in WORD_END.finditer(text, start, m.end())]
        for end, account in sorted(tried, key=lambda x: (len(x[1]) != IBAN_LENGTHS.get(x[1][:2]), -x[0])):
            if len(account) >= IBAN_SHORTEST and mod97(account):
                yield start, end
                at = end
                break


def _local_phones(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in LOCAL_PHONE.finditer(text) if 7 <= len(_digits(m[0])) <= 12)


def _context(text: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT_CHARS): start] + " " + text[end: end + CONTEXT_CHARS]
    return CONTEXT_WEIGHT * (bool(SPEAKS_FOR.search(near)) - bool(SPEAKS_AGAINST.search(near)))


def _apart(taken: list[tuple[int, int]], found: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans of ``found`` that overlap none of those taken."""
    starts, ends = [], []
    for start, end in sorted(taken):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    # the last one that begins before the end is the only one that can overlap
    return [(s, e) for s, e in found if not (k := bisect_left(starts, e)) or ends[k - 1] <= s]


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (code points, end exclusive) and score of all personal data, by start and kind."""
    found = [("email", s, e, CERTAIN) for s, e in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span(), CERTAIN))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span(), CERTAIN))
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span(), CERTAIN))
    taken = [(s, e) for _, s, e, _ in found]
    for kind, prior, spans in (("iban", CERTAIN, _accounts(text)), ("local_phone", UNSURE, _local_phones(text))):
        for start, end in _apart(taken, spans):
            score = min(1.0, prior + _context(text, start, end))
            if score >= ACCEPTED:
                found.append((kind, start, end, score))
                taken.append((start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def mask(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with every span replaced by its kind; spans that overlap are masked as one."""
    parts, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_data(docs: DataFrame, masked: bool = False) -> DataFrame:
    """Add ``spans`` (kind, start, end, score); with ``masked``, also the text without them.

    Null and empty texts have no spans.  Every row is judged by itself, so repeated rows get
    equal results, and an empty table stays empty.
    """

    def compute(texts: list) -> list:
        spans = [find_spans(t or "") for t in texts]
        rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in x] for x in spans]
        return [rows, [None if t is None else mask(t, s) for t, s in zip(texts, spans)]] if masked else [rows]

    fields = "spans array<struct<kind:string,start:bigint,end:bigint,score:double>>"
    return map_texts(docs, compute, fields + (", masked_text string" if masked else ""), keep_text=masked)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data(documents(read_table(spark, source_dir, "documents")))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in PLAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*PLAIN_KINDS)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
