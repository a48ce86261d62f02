"""Generated strings: the phone mask and the search tokens agree with plain-Python versions."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.text import mask_phone, tokens

# Letters, digits, spaces, punctuation, a few Han characters and the ideographic space.
ALPHABET = st.sampled_from(list("abcXYZ019 -_.,!?/\t") + ["红", "色", "鞋", "　", "é", "Ä"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=100)
PY_TOKEN = regex.compile(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", regex.V1)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_mask_matches_slicing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(mask_phone("t")).collect()]
    assert got == [t[:3] + "****" + t[7:] for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [list(r[0]) for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [PY_TOKEN.findall(t.lower()) for t in texts]
