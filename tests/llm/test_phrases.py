"""Phrase mining against plain counting on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from candlekit.llm import phrases

FIELDS = "doc_id long, text string, lang string, n long, phrase string"


def _texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcé", k=rng.randint(1, 4))) for _ in range(40)]
    rows = []
    for i in range(150):
        parts = []
        for _ in range(rng.randint(0, 12)):
            some = rng.choices(vocabulary, weights=range(40, 0, -1), k=rng.randint(0, 9))
            if rng.random() < 0.4:
                some += ["New", "york\t city", "Hall"]
            parts.append(" ".join(some) + rng.choice([".", ", ", "\n", "; ", "!?", "\r\n", " "]))
        rows.append((i, "".join(parts), rng.choice(["en", "en", "en", "de", None]), 1, "clash"))
    return rows + [(None, None, "en", 1, None), (900, "", "fr", 1, None), rows[3], rows[3],
                   (901, "burst of words. " * 300, "en", 1, None)]


def _plain(rows, least, top, share=100):
    counts, totals, out = Counter(), Counter(), []
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(own)
            counts.update((lang, tuple(own[i:i + k])) for k in range(1, 6) for i in range(len(own) - k + 1))
    often = {k: n for k, n in counts.items() if n >= least}
    for lang in {lang for lang, _ in often}:
        found = []
        for (own, p), a in often.items():
            if own != lang or len(p) < 2:
                continue
            if any(o == lang and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) and 100 * b >= share * a
                   for (o, q), b in often.items()):
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k,
                                  counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -s))
    return sorted(out)


@pytest.mark.parametrize("least, top, every", [(20, 50, 10), (5, 2000, 3), (12, 2000, 1000)])
def test_collocations_equal_plain_counting(spark, monkeypatch, least, top, every):
    """A sample of one piece in 1,000 proposes next to nothing, so further passes must find the phrases."""
    monkeypatch.setattr(phrases, "SAMPLE_EVERY", every)
    rows = _texts()
    got = phrases.collocations(spark.createDataFrame(rows, FIELDS).repartition(3), least, top)
    assert sorted(map(tuple, got.collect())) == _plain(rows, least, top)


def test_no_rows_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], FIELDS)).count() == 0
