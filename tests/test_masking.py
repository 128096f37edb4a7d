from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapmart.functions import (
    apply_string_function,
    local_part,
    mask_email,
    mask_inner,
    replace_local_part,
)

# Addresses below are made up for the test.
EMAIL_CASES = [
    ("maria@x.io", "m***a@x.io"),
    ("sales@sales.io", "s***s@sales.io"),
    ("ab@x.io", "**@x.io"),
    ("a@bar.io", "*@bar.io"),
    ("joão@x.io", "j**o@x.io"),
    ("abc@d@x.io", "a*c@d@x.io"),
    (" abc@x", " **c@x"),
    ("mabcdi@example.com", "m****i@example.com"),
    ("plain", None),
    ("@x.io", None),
    ("", None),
    (None, None),
]


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_mask_email_cases(spark):
    got = _one(spark, [c[0] for c in EMAIL_CASES], mask_email)
    assert got == [c[1] for c in EMAIL_CASES]


def test_local_part(spark):
    values = [" abc@x", "a@b@c", "@x", "plain", None, "UPPER@x"]
    assert _one(spark, values, local_part) == [" abc", "a", None, None, None, "UPPER"]


def test_replace_local_part_replaces_in_domain(spark):
    values = ["sales@sales.example.org", "ab@abab.io", "x@y", None, "@y"]
    assert _one(spark, values, replace_local_part) == ["*@*.example.org", "*@**.io", "*@y", None, None]


def test_mask_inner_counts_code_points(spark):
    values = ["Ngô", "Li", "X", "", None, "O'Neil", "de la Cruz"]
    assert _one(spark, values, mask_inner) == ["N*ô", "**", "*", "", None, "O****l", "d********z"]


def test_apply_string_function_upper(spark):
    values = ["zoë@x.io", None, "Émile@x"]
    assert _one(spark, values, lambda c: apply_string_function(str.upper, c)) == [
        "ZOË@X.IO",
        None,
        "ÉMILE@X",
    ]


def test_mask_runs_without_python_worker(spark):
    df = spark.createDataFrame([("a@b",)], "e string").select(mask_email("e"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


@settings(max_examples=20, deadline=None)
@given(
    st.text(alphabet=st.characters(blacklist_characters="@", blacklist_categories=("Cs",)), min_size=1, max_size=12),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
)
def test_mask_keeps_length_and_domain(spark, local, domain):
    email = f"{local}@{domain}"
    [masked] = _one(spark, [email], mask_email)
    assert len(masked) == len(email)
    assert masked[len(local):] == email[len(local):]
    assert set(masked[1:len(local) - 1]) <= {"*"}


def _expected(email):
    """The masking rules, stated in plain Python."""
    if email is None or "@" not in email or email.startswith("@"):
        return None, None, None
    local = email.split("@", 1)[0]
    n = len(local)
    masked = (local[0] + "*" * (n - 2) + local[-1] if n >= 3 else "*" * n) + email[n:]
    return local, masked, email.replace(local, "*")


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.text(alphabet=st.sampled_from(list("ab@ .é-")), max_size=10),
        ),
        max_size=12,
    )
)
def test_masking_matches_the_plain_rules(spark, emails):
    df = spark.createDataFrame([(i, e) for i, e in enumerate(emails)], "i int, e string")
    got = df.orderBy("i").select(local_part("e"), mask_email("e"), replace_local_part("e")).collect()
    assert [tuple(r) for r in got] == [_expected(e) for e in emails]
