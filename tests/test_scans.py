"""Snapshot and collection scans against DuckDB, and the CSV round trip against the Parquet rows."""

import tempfile

from churnlab.plans import scans as S
from helpers import assert_same, tied_keys


def test_snapshot_scan_matches_reference_sql(spark, sf001):
    assert_same(S.snapshot_scan(spark, sf001), sf001, S.SNAPSHOT_SCAN_SQL, skip_keys=tied_keys(sf001))


def test_enriched_scan_adds_card_columns(spark, sf001):
    original = S.snapshot_scan(spark, sf001)
    enriched = S.snapshot_scan(spark, sf001, variant="enriched", period="score")
    assert enriched.columns[:len(original.columns)] == original.columns
    assert len(enriched.columns) == len(original.columns) + 43
    assert enriched.where("foto_mes <> 202011").count() == 0


def test_collection_scan_matches_reference_sql(spark, sf001):
    assert_same(S.collection_scan(spark, sf001), sf001, S.COLLECTION_SCAN_SQL)


def test_csv_round_trip_is_exact(spark, data_root):
    for data_dir in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        written = S.snapshot_scan(spark, data_dir).cache()
        back = S.csv_round_trip(spark, data_dir, output=tempfile.mkdtemp(prefix="csv-"))
        assert back.schema == written.schema
        assert back.count() == written.count()
        assert back.exceptAll(written).count() == 0
        assert written.exceptAll(back).count() == 0
        written.unpersist()
