"""Personal data in texts: patterns propose, checksums confirm, context decides.

A pattern proposes a span of characters. Where the kind has a checksum (Luhn
for payment cards, mod-97 for bank accounts) or limits on its digits, a
proposal that fails them is dropped. What is left starts with its kind's own
score, and words close by that name the kind raise it. Kinds that stand for
themselves (e-mail and IP addresses, international phone numbers, cards) are
always reported; the others need a score of ``threshold``.

Every scan is linear in the length of the text, however it is built.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.session import ship_package
from sieve.sources.tables import read_table

SPAN = "struct<kind: string, start: int, end: int, score: double>"

#: Least score of a reported span, of the kinds that need one.
THRESHOLD = 0.5

#: Characters before a span in which its context words count.
CONTEXT = 40

#: What a context word adds to a span's score.
CONTEXT_WORTH = 0.4

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number in IBAN form leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """``local@domain.domain``, found from the @ outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        # Names hold no @, so the stretches searched backwards never overlap.
        before = text[free:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield at - name, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers up to 255 joined by dots."""
    for run in _DOTTED.finditer(text):
        if run.group().count(".") < 3:
            continue
        start, parts = run.start(), []
        for part in run.group().split("."):
            parts = [*parts, (start, part)] if part else []
            start += len(part) + 1
            if len(parts) == 4:
                if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for _, p in parts):
                    yield parts[0][0], start - 1
                parts = []


def _matches(pattern: str, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Matches of ``pattern`` whose letters and digits are ``valid``."""
    found = re.compile(pattern)
    bare = re.compile(r"[^0-9A-Za-z]+")

    def propose(text: str) -> Iterator[tuple[int, int]]:
        return (m.span() for m in found.finditer(text) if valid(bare.sub("", m.group())))

    return propose


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``certain`` kinds are reported whatever their score."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    context: str
    certain: bool = False


#: In the order in which spans are listed. Context words are English, German, French and Spanish.
KINDS = (
    Kind("email", _emails, 0.9, r"mail|correo|courriel|contact", certain=True),
    Kind("ip", _addresses, 0.6, r"\bip\b|address|adresse|server|host", certain=True),
    Kind(
        "card",
        _matches(r"[0-9](?:[ -]?[0-9])+", lambda d: 16 <= len(d) <= 19 and luhn(d)),
        0.6,
        r"card|karte|carte|tarjeta|visa|credit",
        certain=True,
    ),
    Kind(
        "phone",
        _matches(r"\+[0-9][ ().0-9-]+[0-9]", lambda d: 8 <= len(d) <= 15),
        0.6,
        r"phone|\btel|call|mobil|fax|anruf|appel|llam",
        certain=True,
    ),
    Kind(
        "iban",
        _matches(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b", mod97),
        0.9,
        r"iban|account|konto|compte|cuenta|bank|banco|banque",
    ),
    Kind(
        "short_card",
        _matches(r"\b3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5}\b", luhn),
        0.3,
        r"card|karte|carte|tarjeta|amex|diners|credit",
    ),
    Kind(
        "social_security",
        _matches(r"\b[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}\b", lambda d: d[:3] not in ("000", "666") and d[3:5] != "00"),
        0.3,
        r"\bssn\b|social security|tax|steuer|sozialversicherung|seguridad social",
    ),
    Kind(
        "local_phone",
        _matches(r"(?:\(|\b)[0-9]{2,5}\)?[ ./-]?[0-9]{3,4}[ -]?[0-9]{3,4}\b", lambda d: 7 <= len(d) <= 12),
        0.2,
        r"phone|\btel|call|mobil|fax|anruf|appel|llam",
    ),
    Kind(
        "credential",
        _matches(r"\b(?=[A-Za-z_-]{0,40}[0-9])[A-Za-z0-9_-]{20,128}\b", lambda w: not w.isdigit() and not w.isalpha()),
        0.2,
        r"token|secret|passw|api.?key|contraseña|mot de passe|kennwort",
    ),
)

#: The kinds that are reported whatever their score.
CERTAIN = tuple(kind.name for kind in KINDS if kind.certain)


def find_spans(text: str | None, threshold: float = THRESHOLD) -> list[dict]:
    """The personal data of a text by kind, then start; ends are exclusive.

    A span of an uncertain kind that overlaps one of a kind listed before it
    is left out.
    """
    found: list[dict] = []
    for kind in KINDS if text else ():
        taken = [] if kind.certain else [(s["start"], s["end"]) for s in found]
        for start, end in kind.propose(text):
            near = re.search(kind.context, text[max(0, start - CONTEXT) : start].lower())
            score = min(1.0, kind.score + CONTEXT_WORTH * bool(near))
            clear = kind.certain or (score >= threshold and not any(s < end and start < e for s, e in taken))
            if clear:
                found.append({"kind": kind.name, "start": start, "end": end, "score": score})
    return found


def masked_text(text: str | None, threshold: float = THRESHOLD) -> str | None:
    """The text with each stretch of personal data replaced by its kind in brackets."""
    parts, at = [], 0
    for span in sorted(find_spans(text, threshold), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return text if not parts else "".join(parts) + text[at:]


def personal_data(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> Column:
    """The spans of column ``text`` as an array of SPAN; empty for a null or empty text."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(f"array<{SPAN}>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([find_spans(t, threshold) for t in texts], dtype="object")

    return spans(F.col(text))


def without_personal_data(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the personal data of column ``text`` masked; null texts stay null."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([masked_text(t, threshold) for t in texts], dtype="object")

    return docs.withColumn(text, mask(F.col(text)))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(docs).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    certain = F.filter("found", lambda s: s["kind"].isin(*CERTAIN))
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in CERTAIN],
        F.sha2(_listed(certain), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        F.array_min(F.transform("found", lambda s: s["score"])).alias("least_score"),
    )
