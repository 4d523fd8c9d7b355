"""first_by returns the same row as sorting all rows, under every direction and null placement."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from duesight.functions.ordering import asc, desc, first_by

rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 2),
        st.one_of(st.none(), st.integers(-3, 3)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "B", ""])),
        st.integers(-(2**40), 2**40),
    ),
    min_size=1,
    max_size=25,
)


def _python_first(rows, a_desc, a_nulls_last, b_nulls_last):
    def key(r):
        _, a, b, uid = r
        a_null = a is None
        ka = (a_null if a_nulls_last else not a_null, 0 if a is None else (-a if a_desc else a))
        kb = (b is None if b_nulls_last else b is not None, "" if b is None else b)
        return (ka, kb, -uid)

    return sorted(rows, key=key)[0]


@settings(max_examples=20, deadline=None)
@given(rows=rows_strategy, a_desc=st.booleans(), a_nulls_last=st.booleans(), b_nulls_last=st.booleans())
def test_first_by_matches_a_full_sort(spark, rows, a_desc, a_nulls_last, b_nulls_last):
    # Make the last key unique so the expected row is well defined.
    rows = [(g, a, b, uid * 1000 + i) for i, (g, a, b, uid) in enumerate(rows)]
    df = spark.createDataFrame(rows, "g int, a int, b string, uid long")
    key_a = desc("a", IntegerType(), nulls_last=a_nulls_last) if a_desc else asc("a", IntegerType(), nulls_last=a_nulls_last)
    order = [key_a, asc("b", StringType(), nulls_last=b_nulls_last), desc("uid", LongType())]
    got = {r.g: r.w.uid for r in df.groupBy("g").agg(first_by(order, uid=F.col("uid")).alias("w")).collect()}
    for g in {r[0] for r in rows}:
        want = _python_first([r for r in rows if r[0] == g], a_desc, a_nulls_last, b_nulls_last)
        assert got[g] == want[3]
