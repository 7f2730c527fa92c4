"""Near duplicates among many texts that share most of a template."""

from __future__ import annotations

import random

from candlekit.llm import near_duplicates


def test_every_link_is_found_among_texts_on_one_template(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijkl", k=7))
    template = " ".join(word() for _ in range(140))
    rows = []
    for i in range(0, 1000, 2):
        own = [word() for _ in range(60)]
        rows += [(i, f"{template} {' '.join(own)}"), (i + 1, f"{template} {' '.join(own[:-4])} {word()} {word()}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table).collect()}
    assert got == {i: i - i % 2 for i in range(1000)}


def test_texts_of_little_more_than_a_template_are_linked(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijkl", k=7))
    template = " ".join(word() for _ in range(104))
    # 100 shared shingles; n own words make n shingles more: linked if n + m <= 33
    sizes = [10 if i % 10 == 0 else 30 for i in range(400)]
    rows = [(i, " ".join([template, *(word() for _ in range(n))])) for i, n in enumerate(sizes)]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 0 if n == 10 else i for i, n in enumerate(sizes)}


def test_texts_made_of_frequent_passages_all_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 50)
    monkeypatch.setattr(near_duplicates, "RARE_TEXTS", 5)
    rng = random.Random(7)
    rows, sets = [], []
    for i in range(600):
        picked = rng.sample(range(40), 9) if i % 2 == 0 else [*rng.sample(sorted(picked), 8), rng.randrange(40)]
        text = [f"p{p}w{k}" for p in sorted(set(picked)) for k in range(12)]
        rows.append((i, " ".join(text), i))
        sets.append({tuple(text[k:k + 5]) for k in range(len(text) - 4)})
    links = {(j, i) for i, a in enumerate(sets) for j in range(i)
             if 100 * len(a & sets[j]) >= 75 * len(a | sets[j])}
    texts = spark.createDataFrame(rows, "id long, text string, component long")
    shingles = near_duplicates.first_shingles(texts, 75)
    rare = {(r.a, r.b) for r in near_duplicates.rare_partners(shingles, texts.select("id", "component"), 75).collect()}
    alone = texts.select(texts.id.alias("node"), "component")
    frequent = {(r.a, r.b) for r in near_duplicates.frequent_partners(shingles, alone, 75).collect()}
    assert links <= rare | frequent
    assert links - rare  # rare shingles alone don't find them all
