"""Random keys among ordinary names; all of them are made up for this test."""

from __future__ import annotations

import random
import string

from candlekit.llm import secret_scan

WORDS = ("account address amount archive balance branch buffer button cache channel client column config content counter "
         "customer database default delete display document element error event export field filter folder format header "
         "history image import index input invoice label language layout length limit manager market member message method "
         "module number object option order output package parser payment picture player position price process product "
         "profile project query reader record region report request result return review sample schedule screen search "
         "section select server service session setting source status storage stream string student summary support "
         "symbol system table target template ticket title total update upload user value vector version window writer").split()


def _name(rng: random.Random) -> str:
    own = ""
    while len(own) < 20:
        own += rng.choice(WORDS).capitalize()
    return own[0].lower() + own[1:] + str(rng.randint(1, 99))


def test_keys_are_found_and_names_left(spark):
    rng = random.Random(3)
    names = [_name(rng) for _ in range(2800)]
    names += ["/".join(rng.choices(WORDS, k=4)) for _ in range(300)] + ["_".join(rng.choices(WORDS, k=4)) + "_2" for _ in range(300)]
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.choice([20, 24, 32, 40]))) for _ in range(300)]
    letters_only = ["".join(rng.choices(string.ascii_letters, k=24)) for _ in range(40)]
    rows = list(enumerate(names + keys + letters_only))
    found = {r.doc_id for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where(
        "size(spans) > 0").collect()}
    false = sum(i < len(names) for i in found)
    assert false <= 0.05 * len(found)
    assert sum(len(names) <= i < len(names) + 300 for i in found) >= 270
    assert sum(i >= len(names) + 300 for i in found) >= 30
