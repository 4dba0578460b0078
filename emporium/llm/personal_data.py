"""Find personal data in texts: patterns propose spans, checks confirm them, words nearby adjust their scores.

E-mail and IP addresses, card numbers and international phone numbers have a
form that settles the matter: whatever passes its check is reported, and words
nearby only move its score. Bank accounts, local phone numbers, national
insurance numbers and secrets look like much else, so they are reported only if
check and words together reach ``LEAST_SCORE``.

Every pattern runs in time proportional to the text, also on a million equal
characters: runs are taken whole (``++``) and are tried at their first character
alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spans of the kinds that need support are reported from this score on.
LEAST_SCORE = 0.5
#: Characters before and after a span in which words are looked for.
CONTEXT_CHARS = 48
#: What a supporting word nearby adds to a score, and what a contradicting one takes away.
CONTEXT_WEIGHT = 0.3

SPANS = "array<struct<kind:string,start:long,end:long,score:double,value:string>>"


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    """13 to 19 digits whose weighted sum is a multiple of ten, as on bank cards."""
    digits = _digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod97(value: str) -> bool:
    """15 to 34 letters and digits that leave 1 when divided by 97, as bank account numbers do."""
    code = value.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _is_address(value: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in value.split(".")]
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def _has_letters_and_digits(value: str) -> bool:
    return bool(re.search("[0-9]", value) and re.search("[A-Za-z]", value))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``score`` is that of a confirmed span before words nearby are considered."""

    name: str
    pattern: re.Pattern
    confirm: Callable[[str], bool]
    score: float
    support: re.Pattern
    certain: bool = False


def _words(*words: str) -> re.Pattern:
    return re.compile(rf"(?<!\w)(?:{'|'.join(words)})(?!\w)", re.IGNORECASE)


_PHONE_WORDS = ("phone", "tel", "telephone", "call", "mobile", "cell", "fax", "telefon", "handy", "téléphone", "teléfono", "móvil")

#: In the order in which spans are listed. E-mail addresses are found from their sign on, see ``_emails``.
KINDS = (
    Kind(
        "email",
        re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
        lambda value: True,
        0.9,
        _words("e-?mail", "mail", "contact", "kontakt", "correo", "courriel"),
        certain=True,
    ),
    Kind(
        "ip",
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_address,
        0.6,
        _words("ip", "host", "server", "address", "login", "adresse", "servidor", "serveur"),
        certain=True,
    ),
    Kind(
        "card",
        re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++"),
        passes_luhn,
        0.7,
        _words("card", "credit", "visa", "mastercard", "karte", "kreditkarte", "carte", "tarjeta"),
        certain=True,
    ),
    Kind(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_digits(value)) <= 15,
        0.7,
        _words(*_PHONE_WORDS),
        certain=True,
    ),
    Kind(
        "account",
        re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])"),
        passes_mod97,
        0.7,
        _words("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Kind(
        "local_phone",
        re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-])[0-9]{3,4}(?:[ -]?[0-9]{2,4}){1,2}(?![\w-])"),
        lambda value: 8 <= len(_digits(value)) <= 12,
        0.3,
        _words(*_PHONE_WORDS),
    ),
    Kind(
        "insurance_number",
        re.compile(r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])"),
        lambda value: True,
        0.3,
        _words("ssn", "social security", "insurance"),
    ),
    Kind(
        "secret",
        re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"),
        _has_letters_and_digits,
        0.3,
        _words("token", "secret", "password", "passwd", "api[_ -]?key", "access[_ -]?key", "passwort", "contraseña"),
    ),
)
CERTAIN_KINDS = tuple(kind.name for kind in KINDS if kind.certain)
#: Words that speak against personal data: such numbers count or name something else.
CONTRADICTION = _words("version", "release", "isbn", "issn", "doi", "example", "order", "invoice", "sha-?1", "md5", "commit")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    """Addresses by their sign: a search from the left would try every letter of a long word."""
    free = 0
    for match in pattern.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < match.start():
            free = match.end()
            yield start, free


def _score(kind: Kind, text: str, start: int, end: int) -> float:
    before, after = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
    near = f"{before}\n{after}"
    score = kind.score + CONTEXT_WEIGHT * (bool(kind.support.search(near)) - bool(CONTRADICTION.search(near)))
    return round(min(1.0, max(LEAST_SCORE if kind.certain else 0.0, score)), 2)


def find_spans(text: str) -> list[tuple[str, int, int, float, str]]:
    """Kind, start, end (exclusive, in characters), score and value of all personal data in one text.

    Spans of one kind never overlap. A span of a kind that needs support is left
    out where it overlaps a span found before.
    """
    found: list[tuple[str, int, int, float, str]] = []
    for kind in KINDS:
        ranges = _emails(text, kind.pattern) if kind.name == "email" else (m.span() for m in kind.pattern.finditer(text))
        taken = [] if kind.certain else sorted((s, e) for _, s, e, *_ in found)
        place = 0
        for start, end in ranges:
            value = text[start:end]
            if not kind.confirm(value):
                continue
            while place < len(taken) and taken[place][1] <= start:
                place += 1
            if place < len(taken) and taken[place][0] < end:
                continue
            score = _score(kind, text, start, end)
            if score >= LEAST_SCORE:
                found.append((kind.name, start, end, score, value))
    return found


def mask(text: str, spans: list[tuple[str, int, int, float, str]]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, the first one names them all."""
    parts, done = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1:3]):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data(docs: DataFrame, masked: bool = False) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``, and its ``masked_text`` if ``masked`` is set.

    Null and empty texts have no spans; a null text stays null. Repeated rows
    stay repeated, and other columns are ignored. Whole texts are searched.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, spans {SPANS}" + (", masked_text string" if masked else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "score", "value")
        types = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.string())))))
        for batch in batches:
            texts = batch.column("text")
            found = [find_spans(text.as_py() or "") for text in texts]
            columns = {
                "doc_id": batch.column("doc_id"),
                "spans": pa.array([[dict(zip(names, span)) for span in spans] for spans in found], types),
            }
            if masked:
                new = (mask(t.as_py(), spans) if t.is_valid else None for t, spans in zip(texts, found))
                columns["masked_text"] = pa.array(new, pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many addresses, cards and phone numbers it holds, a digest of these, and all spans as text."""
    found = personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *[F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in CERTAIN_KINDS],
        F.sha2(_listed(_of_kinds(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
