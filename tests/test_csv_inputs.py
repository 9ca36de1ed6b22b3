"""Raw inputs read from headed CSV (columns reordered) give the same matrix as Parquet."""

import os
import tempfile

from claimrisk.plans import preparation as P
from claimrisk.schema import INPUT_TABLES
from claimrisk.sources import tables as T
from claimrisk.streaming import claims as S


def test_csv_inputs_give_the_same_matrix(spark, odd):
    csv_dir = tempfile.mkdtemp(prefix="csv-inputs-")
    for name in INPUT_TABLES:
        df = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        # Columns written in reverse order: binding must go by header name.
        T.write_csv(df.select(*reversed(df.columns)), os.path.join(csv_dir, f"{name}.csv"))
    expected = P.build_training_matrix(spark, odd)
    clean_expected = P.clean_inpatient_claims(spark, odd).collect()
    spark.conf.set("claimrisk.input.format", "csv")
    try:
        got = P.build_training_matrix(spark, csv_dir)
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0
        streamed = S.stream_clean_inpatient_claims(spark, csv_dir)
        rows = streamed.collect()
        assert sorted(map(repr, rows)) == sorted(map(repr, clean_expected))
    finally:
        spark.conf.unset("claimrisk.input.format")
