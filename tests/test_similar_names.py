"""Pairs of similar names against a comparison of all names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from adtrail.operators.similar_names import name_words, similar_names


@pytest.mark.parametrize("least", [0.3, 0.5, 0.75, 0.8, 1.0])
def test_no_similar_pair_is_missed(spark, least):
    draw = random.Random(7)
    made_up = lambda: [(draw.choice(["x", "y", None]), " ".join(draw.choices("Red red blue shoe Shoe hat xl s m new old big".split(), k=draw.randint(0, 7))) + " " * draw.randint(0, 2))
                       for _ in range(150)] + [("x", None), ("x", "  "), ("y", "Red  RED hat")]
    sides = [made_up(), made_up()]
    frames = [spark.createDataFrame(rows, "brand string, name string").select("brand", name_words(F.col("name")).alias("words")) for rows in sides]
    words = lambda rows: {(brand, tuple(sorted(set(name.lower().split())))) for brand, name in rows if brand and name and name.split()}
    expected = {(brand, a, b, len({*a} & {*b}) / len({*a} | {*b})) for brand, a in words(sides[0]) for other, b in words(sides[1])
                if brand == other and len({*a} & {*b}) / len({*a} | {*b}) >= least}
    found = [(r["brand"], tuple(r["left_words"]), tuple(r["right_words"]), r["similarity"]) for r in similar_names(*frames, "brand", least).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
