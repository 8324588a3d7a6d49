"""Property tests: exact formatting, dense positions and the rank-sum AUC on generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from hepalens.operators.ranking import rank_sum_auc

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Values near rounding ties: exact binary ties (odd multiples of 1/8 and 1/32) and plain doubles.
values = st.one_of(
    st.integers(0, 800).map(lambda k: k / 8),
    st.integers(0, 3200).map(lambda k: k / 32),
    st.floats(0, 100, allow_nan=False, allow_infinity=False),
    st.integers(0, 100000).map(lambda k: k / 1000),
)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 20).map(lambda k: k / 20), st.integers(0, 1)), min_size=2, max_size=80))
def test_auc_matches_pairwise_count(spark, rows):
    df = spark.createDataFrame([(float(s), int(l)) for s, l in rows], "score double, label int")
    r = rank_sum_auc(df, buckets=3).first()
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    assert (r.n_positive, r.n_negative) == (len(pos), len(neg))
    if pos and neg:
        pairs = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert abs(r.auc - pairs / (len(pos) * len(neg))) < 1e-12
    else:
        assert r.auc is None
