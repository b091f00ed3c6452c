"""Property tests: expressions and joins against plain Python / plain Spark on random rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contactflow.functions.text import first_usable, stage
from contactflow.operators.joins import full_outer_join_spread

SLOT = st.one_of(st.none(), st.sampled_from(["", " ", "0", "a", "Null", "\t", "x y"]))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(SLOT, SLOT, SLOT), min_size=1, max_size=30))
def test_first_usable_is_a_python_or_chain(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(first_usable(["a", "b", "c"])).collect()]
    assert got == [a or b or c or "Null" for a, b, c in rows]


@SETTINGS
@given(st.lists(SLOT, min_size=1, max_size=30))
def test_stage_trims_control_characters_and_empties(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(stage("v")).collect()]
    expected = []
    for v in values:
        t = None if v is None else v.strip("".join(chr(i) for i in range(33)))
        expected.append(t or None)
    assert got == expected


KEY = st.one_of(st.none(), st.sampled_from(["h", "k1", "k2", "k3", "Null"]))


@SETTINGS
@given(
    st.lists(KEY, min_size=0, max_size=40),
    st.lists(KEY, min_size=0, max_size=40),
)
def test_spread_join_equals_plain_full_outer_join(spark, left_keys, right_keys):
    left = spark.createDataFrame([(k, i) for i, k in enumerate(left_keys)], "lk string, lv int")
    right = spark.createDataFrame([(k, i) for i, k in enumerate(right_keys)], "rk string, rv int")
    plain = left.join(right, left.lk == right.rk, "full_outer")
    spread = full_outer_join_spread(left, right, F.col("lk"), F.col("rk"))
    assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))


TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789+-() .@aAbÉé\t\n\x00")), max_size=16),
)


def py_digits(v):
    if v is None:
        return None
    d = "".join(ch for ch in v if "0" <= ch <= "9")
    if len(d) == 11 and d.startswith("1"):
        d = d[1:]
    return d if len(d) >= 7 else None


CONTROL = "".join(chr(i) for i in range(33))


def py_domain(v):
    if v is None or "@" not in v:
        return None
    d = v.rsplit("@", 1)[1].strip(CONTROL).lower()
    return d or None


def py_email_key(v):
    if v is None:
        return None
    return v.strip(CONTROL).lower() or None


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_keys_match_python(spark, values):
    from contactflow.functions.keys import email_domain, email_key, phone_digits

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(phone_digits("v"), email_domain("v"), email_key("v")).collect()]
    assert got == [(py_digits(v), py_domain(v), py_email_key(v)) for v in values]
