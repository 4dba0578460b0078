"""The language model is a probability, and context helps it on texts it has not seen. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from emporium.llm import perplexity
from emporium.llm.words import texts_of

STEMS = ["".join(random.Random(seed).choices("bcdfghklmnrst", k=4)) for seed in range(3000)]


def _texts(count: int, seed: int) -> list[str]:
    """Texts in two invented languages that share no ending, and mostly rare words."""
    draw = random.Random(seed)
    return [" ".join(s + ending for s in draw.choices(STEMS, k=60)) for _ in range(count) for ending in ("ion", "eit")]


@pytest.fixture(scope="module")
def training(spark):
    texts = [*_texts(1500, 1), None, "", "Same same SAME", "Same same SAME"]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).cache()


def test_chances_of_all_tokens_after_a_context_sum_to_one(training):
    counts = perplexity.token_counts(training).cache()
    vocabulary = perplexity.fit_vocabulary(counts)
    model = perplexity.fit_language_model(training, vocabulary)
    every = counts.toPandas()
    known = vocabulary.find(every["token"].to_numpy())
    assert (known >= 0).all()
    target, member = vocabulary.targets(known, every["ending"].to_numpy(np.int64))
    first, frequent = perplexity.CLASSES, target < perplexity.CLASSES
    assert frequent.sum() == perplexity.CLASSES * perplexity.CLASS_TOKENS and (~frequent).sum() > 1000
    for context in (f"{STEMS[0]}ion {STEMS[1]}ion", "never seen", ""):
        # Every token in turn is taken for the one that follows the context.
        tokens, offsets, endings = perplexity.tokens_of(texts_of(_column([context] * len(every))))
        last = offsets[1:] - 1
        targets, members = np.zeros((2, len(tokens)), dtype=np.int64)
        targets[last], members[last] = target, member
        chance = np.exp(model.log_chance(tokens, offsets, endings, targets, members)[last])
        groups = every["ending"].to_numpy(np.int64)
        share = np.where(frequent, 1, (every["n"] + 1) / vocabulary.rest[groups])
        unseen = sum(chance[target == first + g][0] / vocabulary.rest[g] for g in set(groups[~frequent]))
        # Groups of endings without any token keep the chance of an unseen one.
        assert 0.99 < (chance * share).sum() + unseen <= 1.0001


def _column(texts):
    import pyarrow as pa

    return pa.array(texts, pa.string())


def test_context_helps_on_unseen_texts_of_a_small_corpus(spark, training):
    texts = spark.createDataFrame(list(enumerate(_texts(20, 2))), "doc_id long, text string")
    rows = perplexity.score_texts(texts, training).collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    # Knowing the language halves the choice of words: log10(2) is 0.3.
    assert gain > 0.15


def test_endings_depend_on_a_word_alone():
    tokens, offsets, endings = perplexity.tokens_of(texts_of(_column(["a NATION, é", None, "nation, A", "xnation,"])))
    assert list(offsets) == [0, 4, 5, 8, 9 + 1]
    assert endings[1] == endings[5] == endings[8] and endings[0] == endings[6]
    assert tokens[1] == tokens[5] and tokens[0] == tokens[6]
