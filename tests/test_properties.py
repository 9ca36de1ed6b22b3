"""Results do not depend on row order or on how the inputs are partitioned."""

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimrisk.operators import clean as C
from claimrisk.operators import features as FT
from claimrisk.sources import tables as T


def _inputs(spark, source, parts=None, seed=None):
    def raw(name):
        df = T.conform(T.read_raw(spark, source, name), T.EXPECTED_COLUMNS[name])
        if parts:
            df = df.repartition(parts).orderBy(F.rand(seed))
        return df
    return (C.clean_inpatient(raw("inpatient_claims")), C.clean_outpatient(raw("outpatient_claims")),
            C.clean_beneficiaries(raw("beneficiaries")))


@pytest.mark.parametrize("parts,seed", [(3, 1), (11, 7)])
def test_provider_features_ignore_order_and_partitioning(spark, odd, parts, seed):
    base = FT.provider_features(*_inputs(spark, odd)).collect()
    moved = FT.provider_features(*_inputs(spark, odd, parts, seed)).collect()
    def key(r):
        return r["Provider"]
    assert sorted(base, key=key) == sorted(moved, key=key)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matrix_laws_hold_on_real_tables(spark, request, scale):
    from claimrisk.plans import preparation as P
    r = P.feature_matrix_checks(spark, request.getfixturevalue(scale)).head()
    assert r.matrix_rows == r.master_rows
    assert r.null_feature_cells == 0
    assert r.benf_violations == 0


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 5), st.integers(0, 10_000), min_size=1, max_size=6),
       st.sampled_from([0.1, 0.2, 0.25, 0.5]))
def test_split_quotas_are_exact_and_proportional(counts, fraction):
    from claimrisk.operators.split import split_quotas
    n = sum(counts.values())
    quotas = split_quotas(counts, fraction)
    total = math.ceil(Fraction(str(fraction)) * n)
    assert sum(quotas.values()) == total
    for c, k in counts.items():
        share = Fraction(total * k, n) if n else Fraction(0)
        assert math.floor(share) <= quotas[c] <= math.ceil(share)
        assert quotas[c] <= k
