"""Random cells: Spark's cleaning equals a plain-Python statement of the rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from classbook.functions.text import (
    EMAIL_FOLD_FROM,
    EMAIL_FOLD_TO,
    NA_TOKENS,
    WHITESPACE,
    normalize_email,
    null_read,
)

# Letters seen in Spanish names and emails, separators, and the white space
# that surrounds pasted cells (tab, no-break space, em space).
ALPHABET = "abcnñxyzABCNÑXYZáéíóúüÁÉÍÓÚÜ0129@._- \t  "
CELLS = st.lists(
    st.one_of(st.text(alphabet=ALPHABET, max_size=24), st.sampled_from(NA_TOKENS), st.none()),
    min_size=1,
    max_size=200,
)
FOLD = str.maketrans(EMAIL_FOLD_FROM, EMAIL_FOLD_TO)


def python_email(cell):
    if cell is None or cell in NA_TOKENS:
        return None
    return cell.lower().strip(WHITESPACE).translate(FOLD)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=CELLS)
def test_email_cleaning_matches_python(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = df.select("i", normalize_email(null_read("c")).alias("e")).orderBy("i").collect()
    assert [r["e"] for r in got] == [python_email(c) for c in cells]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=CELLS)
def test_cleaning_twice_equals_once_unless_it_creates_a_na_spelling(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    once = df.select("i", normalize_email(null_read("c")).alias("e"))
    twice = once.select("i", "e", normalize_email(null_read("e")).alias("e2")).collect()
    for r in twice:
        if r["e"] not in NA_TOKENS:
            assert r["e2"] == r["e"]
