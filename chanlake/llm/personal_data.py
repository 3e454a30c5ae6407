"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns find the certain spans, which always stay. Looser patterns propose
more: addresses written with "at" and "dot", spaced-out numbers, phone numbers
without a plus. Four labelers vote on every proposal or abstain: the strict format
with its checksum, a gazetteer (domain endings, address ranges, card issuers, area
codes), the words before it, and what it touches. Nobody labelled any data:
expectation-maximisation estimates from their agreement how reliable each labeler is
for each kind, and the resulting probabilities train a logistic classifier of spans
on the votes. It decides which proposals are added.

Only the counts of vote patterns, 648 at most, leave the tasks for the estimate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake import session
from chanlake.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
LABELERS = 4
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile("[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}(?: ?[\[({]at[\])}] ?| at |@)[\w-]{1,63}(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[\w-]{1,63}){1,5}", re.I | re.A),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:(?:\.|\[\.\]| \. )[0-9]{1,3}){3}(?![0-9.])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ ./-]?[0-9]){12,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(?:00 ?|\+)?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
}
OBFUSCATED = re.compile(r"[\[({]at[\])}]| dot |[\[({]dot[\])}]", re.I)
ENDINGS = {"com", "net", "org", "edu", "gov", "info", "io", "de", "fr", "es", "it", "uk", "et", "eu", "ch", "at", "nl", "ru", "cn", "jp", "in", "br"}
WORDS_BEFORE = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|reach|correo|courriel|kontakt)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|login|from)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|tarjeta|carte|karte)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|whatsapp|tel[eé]fono|t[eé]l[eé]phone|telefon)\b", re.I),
}
NUMBER_OF_THING = re.compile(r"\b(?:order|invoice|isbn|issn|version|serial|ticket|part|item|ref|id|no)\b\W*$", re.I)


def passes_luhn(digits: str) -> bool:
    """Whether the digits end in the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the certain spans: leftmost and non-overlapping for each kind."""
    out, floor, at = [], 0, text.find("@")
    while at >= 0:
        if at >= floor:
            start = at - len(text[floor:at]) + len(text[floor:at].rstrip(LOCAL))
            domain = DOMAIN.match(text, at + 1) if start < at else None
            # An address can't reach back over an earlier @ or address.
            floor = domain.end() if domain else at + 1
            if domain:
                out.append((0, start, floor))
        at = text.find("@", at + 1)
    if DIGITS.search(text):
        out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                out.append((2, *m.span()))
        out += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.findall(m[0])) <= 15]
    return out


def votes(kind: int, text: str, start: int, end: int, strict: bool) -> list[int]:
    """1, -1 or 0 (abstains) of each labeler."""
    name, span, before = KINDS[kind], text[start:end], text[max(0, start - 40):start]
    digits = "".join(DIGITS.findall(span))
    if name == "email":
        known = 1 if re.split(r"\W+", span.lower())[-1] in ENDINGS else -1
        right = 1 if strict else 0
    elif name == "ip":
        parts = [int(p) for p in re.findall("[0-9]+", span)]
        known = 0 if parts[0] in (0, 10, 127, 255) else 1
        right = 1 if strict else -1 if max(parts) > 255 else 0
    elif name == "card":
        known = 1 if re.match("4|5[1-5]|2[2-7]|3[47]|6", digits) else -1
        right = 1 if len(digits) >= 16 else 0
    else:
        known = 1 if span.startswith(("+", "00")) else 1 if re.match(r"\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}$", span) else -1
        right = 1 if strict else 0
    said = -1 if NUMBER_OF_THING.search(before) else 1 if WORDS_BEFORE[name].search(before) else 0
    around = text[start - 1:start] + text[end:end + 1]
    touches = -1 if any(c.isalnum() or c in "_=/\"'" for c in around) else 1
    return [right, known, said, touches]


def proposals(text: str) -> list[tuple[int, int, int, bool, int]]:
    """(kind, start, end, strict, vote pattern) of all spans; loose ones touch no strict or earlier one."""
    found = [(*s, True) for s in strict_spans(text)]
    taken = bytearray(len(text))  # 1 for each character of a span
    for _, a, b, _ in found:
        taken[a:b] = b"\1" * (b - a)
    numbers = bool(DIGITS.search(text))
    for kind, name in enumerate(KINDS):
        if OBFUSCATED.search(text) if name == "email" else numbers:
            for m in LOOSE[name].finditer(text):
                a, b = m.span()
                if name == "card" and not passes_luhn("".join(DIGITS.findall(m[0]))):
                    continue
                if taken.find(1, a, b) < 0:
                    taken[a:b] = b"\1" * (b - a)
                    found.append((kind, a, b, False))
    return [(kind, a, b, strict, sum((v + 1) * 3 ** i for i, v in enumerate(votes(kind, text, a, b, strict))))
            for kind, a, b, strict in sorted(found)]


def estimate(patterns: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a span is real, for each vote pattern of one kind, by expectation-maximisation."""
    cast = patterns[:, None] // 3 ** np.arange(LABELERS) % 3  # 0: no, 1: abstains, 2: yes
    real = 1 / (1 + np.exp(-2.0 * (cast - 1).sum(axis=1)))  # at first every labeler counts the same
    for _ in range(rounds):
        share = np.clip((n @ real + 1) / (n.sum() + 2), 1e-6, 1 - 1e-6)
        odds = np.full(len(n), np.log(share / (1 - share)))
        for j in range(LABELERS):
            rate = [np.array([(n * w) @ (cast[:, j] == v) + 1 for v in range(3)]) for w in (real, 1 - real)]
            odds += np.log(rate[0] / rate[0].sum() / (rate[1] / rate[1].sum()))[cast[:, j]]
        real = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return real


def train_classifier(patterns: np.ndarray, n: np.ndarray, real: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Probability of each possible vote pattern under a logistic model of single votes, fitted to ``real``."""
    inputs = lambda p: np.eye(3)[p[:, None] // 3 ** np.arange(LABELERS) % 3].reshape(len(p), -1)
    x, weights, part = inputs(patterns), np.zeros(3 * LABELERS), n / n.sum()
    for _ in range(steps):
        weights -= 2.0 * (x.T @ (part * (1 / (1 + np.exp(-x @ weights)) - real)) + 1e-5 * weights)
    return 1 / (1 + np.exp(-inputs(np.arange(3 ** LABELERS)) @ weights))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    ``spans``: array of kind, start, end (in characters, end exclusive) and strict (found by a strict
    pattern), ordered as in KINDS, then by start. A null or empty text has none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("votes", pa.int32())]))
        names = ("kind", "start", "end", "strict", "votes")
        for batch in slices(batches):
            rows = [[dict(zip(names, p, strict=True)) for p in proposals(t)] if t else [] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    found = session.materialize_once(docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind: int, start: int, end: int, strict: boolean, votes: int>>"), "spans")
    counts = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count().collect()  # 324 rows at most
    accepted = []
    for kind in range(len(KINDS)):
        own = sorted((r.votes, r["count"]) for r in counts if r.kind == kind)
        if own:
            patterns, n = (np.array(x) for x in zip(*own, strict=True))
            real = train_classifier(patterns, n, estimate(patterns, n))
            accepted += [kind * 3 ** LABELERS + int(p) for p in np.flatnonzero(real >= 0.5)]
    pattern = lambda s: s["kind"] * 3 ** LABELERS + s["votes"]
    keep = lambda s: s["strict"] | (pattern(s).isin(accepted) if accepted else F.lit(False))
    return found.select("doc_id", F.transform(F.filter("spans", keep), lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["strict"].alias("strict"))).alias("spans"))


def written_out(spans: Column) -> Column:
    """Spans as text, kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
