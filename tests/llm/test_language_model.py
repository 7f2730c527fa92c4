"""The suffix tree's scores against a plain tree of dictionaries."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from candlekit.llm import language_model


def _symbols(text):
    return b"".join(b" " + w.encode() for w in (text or "").lower().split()) + b"\0"


def _plain_scores(texts):
    depth = language_model.DEPTH
    counts = defaultdict(Counter)
    for i, text in texts.items():
        if zlib.crc32(str(i).encode()) % 10:
            stream = bytes(depth) + _symbols(text)
            for at in range(depth, len(stream)):
                for k in range(depth + 1):
                    counts[stream[at - k:at]][stream[at]] += 1
    total = max(2, sum(counts[b""].values()))

    def probability(context, symbol):
        parent = probability(context[1:], symbol) if context else 1 / 256
        own = counts.get(context)
        if not own:
            return parent
        smooth = lambda s, p: (own[s] + len(own) * p) / (sum(own.values()) + len(own))
        if context:
            gain = 0.0
            for s, n in own.items():
                before = cached(context[1:], s)
                gain += n * math.log(smooth(s, before) / before)
            if sum(own.values()) < language_model.LEAST_COUNT or gain <= 0.5 * len(own) * math.log(total):
                return parent
        return smooth(symbol, parent)

    known = {}

    def cached(context, symbol):
        if (context, symbol) not in known:
            known[context, symbol] = probability(context, symbol)
        return known[context, symbol]

    out = {}
    for i, text in texts.items():
        stream = bytes(depth) + _symbols(text)
        out[i] = sum(math.log10(cached(stream[at - depth:at], stream[at])) for at in range(depth, len(stream)))
    return out


@pytest.mark.parametrize("sent", [0, 100, 1 << 21])
def test_scores_equal_a_plain_suffix_tree(spark, monkeypatch, sent):
    monkeypatch.setattr(language_model, "SENT_RUNS", sent)
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(40)]
    texts = {i: " ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for i in range(60)}
    texts |= {60: None, 61: "", 62: "Zebra QUIZ 漢字", 63: texts[1]}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in language_model.score_texts(table).collect()}
    assert found == pytest.approx(_plain_scores(texts), abs=1e-3)


def test_more_text_gives_more_contexts(spark):
    """Contexts that occur often enough are kept however small their share is."""
    rare = "qxj " * 40
    table = [(1, rare), (2, "the same words again " * 20_000)]
    scores = {r.doc_id: r.score for r in language_model.score_texts(
        spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert scores[1] / len(_symbols(rare)) > -0.2
