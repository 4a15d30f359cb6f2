"""Property tests of the per-row parsers against plain Python."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.sensors import parse_value

GRAMMAR = re.compile(r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)")
PIECES = ["0", "1", "7", "42", ".", "e", "E", "+", "-", "NaN", "Infinity", " ", "\t", "\r", "x", "5e", "00", "9"]


def expected_value(text: str):
    trimmed = text.strip("".join(chr(c) for c in range(0x21)))
    if not GRAMMAR.fullmatch(trimmed):
        return None
    return float(trimmed.replace("Infinity", "inf"))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), min_size=1, max_size=6).map("".join), min_size=300, max_size=300))
def test_value_parser_matches_grammar(spark, texts):
    texts += ["1.", ".5", "+.5e-3", "1e400", "-1e400", " 60.7651 ", "1.0E7", "+NaN", "-Infinity", "", "n/a", "1e",
              "1.2.3", "0x10", "1_000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_value(F.col("t")).alias("v")).collect()]
    for text, value in zip(texts, got):
        want = expected_value(text)
        if want is None or value is None:
            assert want is None and value is None, text
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, text
