"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from emporium.llm import decontamination, language, mixing, near_duplicates, perplexity, quality, repeats, rules
from emporium.llm import token_counts, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string, key long, size long"


def _rows():
    random.seed(3)
    stock = ["".join(random.choices("abcdefgh", k=5)) for _ in range(400)]

    def prose(n):
        return " ".join(random.choices(stock, k=n)) + "."

    shared, base = prose(60), random.choices(stock, k=300)
    near = [" ".join(base[:i] + ["other"] + base[i + 1 :]) for i in (20, 150, 280)]
    texts = [prose(40) for _ in range(12)] + near + [" ".join(base)] * 2
    texts += [prose(30) + "\n" + shared, shared + "\n" + prose(30), "ab " * 500, "x" * 900, prose(20_000)]
    texts += [None, "", " \n\t", "One two", "one TWO", "Ünï cödé 漢字 " * 30, "same line\nsame line\n\nother"]
    rows = [(i, t, ("en", "de", None)[i % 3], (None, "a", "b")[i % 3], "r", 1, 2) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, prose(25), "en", "a", None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return WORD.findall(text)


def test_repeats_match_every_window_compared(docs, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[p : p + 200] for _, t in texts for p in range(len(t) - 199))
    expected = Counter()
    for key, text in texts:
        gone = bytearray(len(text) + 1)
        for p in range(len(text) - 199):
            if seen[text[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[key, len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    # With one stretch per gram at most, all rims go through the common suffix array.
    for gram_stretches in (repeats.GRAM_STRETCHES, 1):
        found = repeats.remove_repeats(docs, gram_stretches).select(*columns).collect()
        assert Counter(map(tuple, found)) == expected


@pytest.mark.parametrize("length", [4, 5])
def test_near_duplicates_match_all_pairs_compared(docs, rows, length):
    sets = {}
    for key, text, *_ in rows:
        words = _words(text, lower=True)
        runs = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} or ({tuple(words)} if words else set())
        if key is not None:
            sets[key] = runs
    least = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = near_duplicates.near_duplicates(docs, length).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), least[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def test_pipeline_keeps_texts_with_many_scattered_changes(spark):
    words = [f"w{i}" for i in range(1000)]

    def changed(step):
        return " ".join("other" if i % step == 20 else word for i, word in enumerate(words))

    # 25 changes leave 82% of the 4-word shingles in common, but 78% of those of 5 words; 10 leave more than 90%.
    docs = spark.createDataFrame([(1, " ".join(words)), (2, changed(40)), (3, changed(100))], "doc_id long, text string")
    assert {r.doc_id for r in near_duplicates.near_duplicates(docs).where("kept").collect()} == {1}
    assert {r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == {1, 2}


def test_rules_count_as_plain_python_does(docs, rows):
    def measured(text):
        words = _words(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)

    found = rules.judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, found.collect())) == Counter((r[0], *measured(r[1])) for r in rows)


def test_base_scores_follow_smoothed_counts(docs, rows):
    tokens = [(r[0], [*_words(r[1], lower=True), None]) for r in rows]
    count = Counter(t for _, words in tokens for t in words)
    everything = sum(count.values()) + len(count) + 1
    expected = sorted((-1 if k is None else k, sum(math.log10((count[t] + 1) / everything) for t in w)) for k, w in tokens)
    found = perplexity.score_texts(docs, docs).collect()
    scores = sorted((-1 if r.doc_id is None else r.doc_id, r.base_score) for r in found)
    assert [key for key, _ in scores] == [key for key, _ in expected]
    assert [score for _, score in scores] == pytest.approx([score for _, score in expected])
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in found)


def test_mix_meets_targets(docs):
    found = mixing.mix_sources(docs).collect()
    total = sum(r["size"] for r in found)
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(total)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
        assert all(r.taken <= 3 * r["size"] for r in own)
    assert sorted(map(str, mixing.mix_sources(docs).collect())) == sorted(map(str, found))


def test_no_slice_of_keys_is_crowded_whatever_the_quality(spark, monkeypatch):
    # Nine symbols in a hundred characters make a quality weight of 0.1.
    docs = spark.range(50_000).selectExpr("id AS doc_id", "repeat('#', 9) || repeat('a', 91) AS text", "'a' AS source")
    tables = {}

    def kept(df, name):
        tables[name] = df.cache()
        return tables[name]

    monkeypatch.setattr(mixing, "stored", kept)
    mixing.mix_sources(docs)
    assert tables["mix-slices"].selectExpr("max(slice_size)").first()[0] < 50


def test_language_and_quality_of_held_out_texts(spark):
    random.seed(5)
    stock = {"en": "the and with thing other".split(), "de": "der und schön nicht auch".split()}
    texts = [(i, " ".join(random.choices(stock[lang], k=30)), lang) for i in range(200) for lang in ("en", "de")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 100"))
    found = language.identify_language(docs.where("doc_id >= 100"), model).collect()
    assert all(r.lang == r.lang_pred and r.score > 0.9 for r in found)
    odd = spark.createDataFrame([(1, None), (2, "123 ..")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify_language(odd, model).collect()} == {"und"}

    noisy = docs.selectExpr("doc_id * 2 + int(lang = 'de') AS doc_id", "if(lang = 'de', replace(text, ' ', '### '), text) AS text")
    labels = noisy.selectExpr("doc_id", "int(doc_id % 2 = 0) AS quality")
    scores = quality.score_quality(noisy, quality.fit_quality_model(noisy, labels.where("doc_id < 200"))).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scores if r.doc_id >= 200)


def test_leaks_are_found_and_clean_texts_are_not(docs, rows, spark):
    item = " ".join(rows[2][1].split()[5:35])
    words = item.split()
    words[10] = "changed"
    texts = spark.createDataFrame([(900, f"{rows[3][1]} {' '.join(words)} {rows[4][1]}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.find_leaks(docs.select("doc_id", "text").union(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 7), (900, 7)}


def test_reworded_items_are_found_wherever_they_begin(spark):
    random.seed(7)
    stock = ["".join(random.choices("abcdefgh", k=6)) for _ in range(5000)]
    items = [random.choices(stock, k=size) for size in (6, 15, 32, 59, 64, 65, 150, 400)]
    texts, expected = [], set()
    for before in range(0, 34, 3):
        for key, item in enumerate(items):
            # More than a third of the words change; the last four, the answer, stay.
            words = item.copy()
            for place in random.sample(range(len(item) - 4), int(0.38 * len(item))):
                words[place] = "changed"
            expected.add((len(texts), key))
            texts.append((len(texts), " ".join(random.choices(stock, k=before) + words + random.choices(stock, k=40))))
            # With fewer than 60% left, nothing is found.
            few = ["changed" if place % 2 else word for place, word in enumerate(item)]
            texts.append((len(texts), " ".join(random.choices(stock, k=before) + few)))
    for key, item in enumerate(items):
        expected.add((len(texts), key))
        texts.append((len(texts), " ".join(item)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == expected


def test_archives_return_what_was_written(spark, tmp_path):
    long = "<p>ä</p>" * 300
    pages = [(1, "u\n1", long), (2, None, long), (3, "u3", "short"), (4, "u4", "short"), (5, "u5", None), (None, "u6", long)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/a")
    found = {r.page_id: r for r in warc.read_archives(index).collect()}
    for key, _, html in pages:
        row, payload = found[None if key is None else str(key)], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == long and key != 2
        assert (row.record_type, row.refers_to) == (("revisit", "2") if revisit else ("response", None))


def test_tokens_are_counted_across_blocks(spark, tmp_path):
    import numpy as np

    end = token_counts.END_OF_DOCUMENT
    path = tmp_path / "flat.tokens"
    path.write_bytes(np.array([1, 2, end, end, *[5] * 20, end, 3], dtype="<u2").tobytes())
    files = spark.createDataFrame([(f"file://{path}",)], "file string")
    for block in (1, 4, 1000):
        found = token_counts.count_tokens(files, block_tokens=block).orderBy("place").collect()
        assert [(r.place, r.start, r.n_tokens) for r in found] == [(0, 0, 2), (1, 3, 0), (2, 4, 20), (3, 25, 1)]


def test_empty_tables_give_empty_results(nothing):
    model = language.fit_language_model(nothing)
    for result in (
        repeats.remove_repeats(nothing),
        near_duplicates.near_duplicates(nothing),
        rules.judge_quality(nothing),
        mixing.mix_sources(nothing),
        language.identify_language(nothing, model),
        perplexity.score_texts(nothing, nothing),
        quality.score_quality(nothing, quality.fit_quality_model(nothing, nothing.selectExpr("doc_id", "1 AS quality"))),
        decontamination.find_leaks(nothing, nothing.selectExpr("doc_id AS item_id", "text")),
    ):
        assert result.count() == 0


def test_token_files_hold_whole_texts(spark, tmp_path):
    # A made-up tokenizer of single bytes: each byte is a token.
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    rows = [(1, "two words"), (2, None), (3, ""), (4, "é" * 5000), (4, "again"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    written = token_counts.write_token_files(docs, str(tmp_path / "files"), str(ranks))
    counts = token_counts.count_tokens(written.select("file").distinct(), block_tokens=999)
    found = written.join(counts, ["file", "place"]).select("doc_id", "n_tokens").collect()
    assert sorted((r[0] or 0, r[1]) for r in found) == [(0, 1), (1, 9), (2, 0), (3, 0), (4, 5), (4, 10000)]
