"""Personal data in texts. All names, numbers and secrets here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from emporium.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _plain(text):
    """The four certain kinds, by the plainest search there is."""
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", match[0])
            right = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and _luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if right:
                spans.append((kind, *match.span()))
    return spans


def _certain(text):
    return [span[:3] for span in personal_data.find_spans(text) if span[0] in personal_data.CERTAIN_KINDS]


def test_random_texts_match_a_plain_search():
    random.seed(11)
    pieces = ["4111 1111 1111 1111", "+1 (555) 010-9999", "10.0.0.1", "256.1.1.1", "a.b@c.d", "@", ".", "-", " ", "+", "(", "7", "09", "x", "ä", "\n", "é@b.co", "1.2.3.4.5.6.7.8"]
    found = 0
    for _ in range(20_000):
        text = "".join(random.choices(pieces, k=random.randint(1, 12)))
        expected = _plain(text)
        found += len(expected)
        assert _certain(text) == expected, text
    assert found > 20_000


@pytest.mark.parametrize("unit", ["a", "1", " ", "@", "+", "+1 ", "1.", "a@", "a.", "A1", "-", "AB12 ", "(", "1 "])
def test_a_million_equal_characters_take_seconds(unit):
    begun = time.monotonic()
    personal_data.find_spans(unit * (1_000_000 // len(unit)))
    assert time.monotonic() - begun < 20


def test_kinds_that_need_support_are_found_by_check_and_words():
    def found(text):
        return [(span[0], span[4]) for span in personal_data.find_spans(text)]

    assert found("Pay to DE89 3704 0044 0532 0130 00 today") == [("account", "DE89 3704 0044 0532 0130 00")]
    assert found("Pay to DE88 3704 0044 0532 0130 00 today") == []
    assert found("my phone is (030) 555 0199.") == [("local_phone", "(030) 555 0199")]
    assert found("the figure is (030) 555 0199.") == []
    assert found("SSN: 123-45-6789") == [("insurance_number", "123-45-6789")]
    assert found('token = "0a1b2c3d4e5f60718293"') == [("secret", "0a1b2c3d4e5f60718293")]
    assert found('colour = "0a1b2c3d4e5f60718293"') == []


def test_words_nearby_move_scores_but_keep_certain_kinds():
    scores = [personal_data.find_spans(text)[0][3] for text in ("server 10.0.0.1", "at 10.0.0.1", "version 10.0.0.1")]
    assert scores == sorted(scores, reverse=True) and len(set(scores)) == 3 and scores[-1] >= personal_data.LEAST_SCORE


def test_odd_rows_and_masks(spark):
    rows = [(1, "Ünal: u@x.org, +49 30 5550199", "a"), (1, "Ünal: u@x.org, +49 30 5550199", "a"), (None, "", None), (2, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted(personal_data.personal_data(docs, masked=True).collect(), key=lambda r: (r.doc_id or 0, r.masked_text or ""))
    assert [r.doc_id for r in found] == [None, 1, 1, 2]
    assert [r.masked_text for r in found] == ["", "Ünal: [email], [phone]", "Ünal: [email], [phone]", None]
    assert [(s.kind, s.start, s.end) for s in found[1].spans] == [("email", 6, 13), ("phone", 15, 29)]
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_documents_query_lists_counts_and_digest(spark, tmp_path):
    texts = {1: "u@x.org and 10.0.0.1", 2: None, 3: "iban DE89 3704 0044 0532 0130 00, 4111 1111 1111 1111"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in personal_data.documents_personal_data(spark, str(tmp_path)).collect()}
    assert set(found) == set(texts)
    for key, text in texts.items():
        listed = ",".join(":".join(map(str, span)) for span in _plain(text or ""))
        assert found[key].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 0, 0)
    assert found[2].spans == "" and found[3].n_card == 1 and found[3].spans.endswith("account:5:32")
