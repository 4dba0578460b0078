"""Quality rules as weak supervision.

Each rule looks at one measurement of a text and votes good, votes bad or
abstains. How far each rule can be trusted is not set by hand: expectation-
maximisation estimates, from how the rules agree over all documents, how often
each one votes either way on good and on bad texts. A document is kept if the
posterior probability that it is good is high enough, so one failed rule alone
need not remove it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.tables import stored
from emporium.llm.words import Texts, blocks, hash_prefixes, hash_ranges, mix, repeated, word_runs, words_of

#: Words in the windows whose repeats are counted.
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
#: A document is kept from this posterior probability of being good.
KEEP_FROM = 0.5


@dataclass(frozen=True)
class Rule:
    """Votes bad (-1) from ``bad_from`` on, good (1) up to ``good_to``, else abstains (0)."""

    name: str
    measure: str
    good_to: float
    bad_from: float


RULES = (
    Rule("symbols", "n_symbols / greatest(n_words, 1)", 0.02, 0.1),
    Rule("exclamations", "n_exclamations / greatest(n_words, 1)", 0.02, 0.1),
    Rule("capitals", "n_capitals / greatest(word_chars, 1)", 0.15, 0.3),
    Rule("digits", "n_digits / greatest(word_chars, 1)", 0.05, 0.2),
    Rule("repeated words", "n_repeat_words / greatest(n_words, 1)", 0.05, 0.2),
    Rule("repeated lines", "n_dup_lines / greatest(n_lines, 1)", 0.05, 0.2),
    Rule("other characters", "1 - (n_letters + n_digits) / greatest(word_chars, 1)", 0.06, 0.1),
    Rule("stutter", "n_stutters / greatest(n_words, 1)", 0.05, 0.2),
)

_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_exclamations",
    "n_capitals",
    "n_digits",
    "n_letters",
    "n_stutters",
)


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOL = _flags(SYMBOLS)
_EXCLAMATION = _flags(b"!")
_CAPITAL = _flags(bytes(range(ord("A"), ord("Z") + 1)))
_DIGIT = _flags(b"0123456789")
#: First bytes of letters; characters beyond ASCII count as letters.
_LETTER = _flags(bytes(b for b in range(256) if chr(b).isalpha() and b < 0x80 or b >= 0xC0))
_CHARACTER = _flags(bytes(b for b in range(256) if b & 0xC0 != 0x80))
_WORD_CHARACTER = _CHARACTER & ~_flags(b" \t\n\v\f\r")


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive offsets."""
    places = np.flatnonzero(flags)
    return np.diff(np.searchsorted(places, offsets))


def _in_row(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one row."""
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    return mix(hashes + rows * np.uint64(0x9E3779B97F4A7C15))


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The measurements of each row of a block."""
    words = words_of(texts)
    n_words = np.diff(words.row_offsets)

    runs, run_offsets = word_runs(words, WINDOW_WORDS)
    again = np.flatnonzero(repeated(_in_row(runs, run_offsets)))
    rows = np.searchsorted(run_offsets, again, side="right") - 1
    first_words = again - run_offsets[rows] + words.row_offsets[rows]
    cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(cover, first_words, 1)
    np.add.at(cover, first_words + WINDOW_WORDS, -1)
    covered = np.cumsum(cover)[:-1] > 0

    same = np.zeros(len(words.hashes), dtype=bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.row_offsets[:-1][n_words > 0]] = False

    # A line ends at a line feed or where its row ends.
    breaks = np.flatnonzero(texts.data == 0x0A)
    line_starts = np.unique(np.concatenate((texts.offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(texts.data)]
    line_rows = np.searchsorted(texts.offsets, line_starts, side="right") - 1
    line_ends = np.append(line_starts[1:], len(texts.data))
    fed = np.zeros(len(texts.data) + 1, dtype=bool)
    fed[breaks + 1] = True
    line_ends = line_ends - fed[line_ends]
    has_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_rows, line_starts, line_ends = line_rows[has_word], line_starts[has_word], line_ends[has_word]
    lines = hash_ranges(hash_prefixes(texts.data, lower=False), line_starts, line_ends)
    lines = mix(lines + line_rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_rows, minlength=texts.rows)

    return {
        "n_words": n_words,
        "word_chars": _per_row(_WORD_CHARACTER[texts.data], texts.offsets),
        "n_symbols": _per_row(_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": n_lines - np.bincount(line_rows[first], minlength=texts.rows),
        "n_repeat_words": _per_row(covered, words.row_offsets),
        "n_lines": n_lines,
        "n_exclamations": _per_row(_EXCLAMATION[texts.data], texts.offsets),
        "n_capitals": _per_row(_CAPITAL[texts.data], texts.offsets),
        "n_digits": _per_row(_DIGIT[texts.data], texts.offsets),
        "n_letters": _per_row(_LETTER[texts.data], texts.offsets),
        "n_stutters": _per_row(same, words.row_offsets),
    }


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of every whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            found = measure(texts)
            columns = [rows.column("doc_id"), *(pa.array(found[name], pa.int64()) for name in _MEASURES)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *_MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in _MEASURES))


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of being good for each pattern of votes.

    ``patterns`` has a row per distinct pattern (-1, 0 or 1 by rule) and
    ``counts`` its documents. Given the quality of a text, the rules vote
    independently. Fitting starts from the votes cast, each weighing as much as
    it is rare, so "good" keeps its meaning and a rare objection counts for
    more than the usual consent.
    """
    votes = np.stack([patterns == vote for vote in (-1, 0, 1)]).astype(float)
    surprise = -np.log((votes * counts[:, None]).sum(axis=1) / counts.sum() + 1e-9)
    good = 1 / (1 + np.exp(votes[0] @ surprise[0] - votes[2] @ surprise[2] - 1))
    for _ in range(rounds):
        sides = []
        for share in (good, 1 - good):
            weight = share * counts
            chance = (votes * weight[:, None]).sum(axis=1) + 0.5
            chance /= chance.sum(axis=0)
            sides.append(np.log(weight.sum() + 1) + np.einsum("vpr,vr->p", votes, np.log(chance)))
        good = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -500, 500)))
    return good


def judge_quality(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Measurements, votes' posterior and verdict of every document.

    ``base_failed`` marks texts of fewer than 20 words or with over 30% of words
    in repeated 8-word windows; those are never kept. Null and empty texts have
    no words and so fail. Every row gives one row, also repeated ones.
    """
    votes = [
        F.expr(f"CASE WHEN {r.measure} >= {r.bad_from}D THEN -1 WHEN {r.measure} <= {r.good_to}D THEN 1 ELSE 0 END")
        for r in RULES
    ]
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    table = stored(
        measured(docs).withColumn("votes", F.array(*votes)).withColumn("base_failed", failed), "quality-measures"
    )
    # At most three to the number of rules, whatever the number of documents.
    seen = table.groupBy("votes").count().toPandas()
    if seen.empty:
        return table.withColumn("posterior", F.lit(0.0)).withColumn("kept", F.lit(False))
    posterior = fit_accuracies(np.array(seen["votes"].tolist()), seen["count"].to_numpy(float))
    scores = docs.sparkSession.createDataFrame(
        [(list(map(int, v)), float(p)) for v, p in zip(seen["votes"], posterior)], "votes array<int>, posterior double"
    )
    judged = table.join(F.broadcast(scores), "votes")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= keep_from))


def documents_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' verdict on every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior"
    )
