"""The written feature table reads back to the same training rows."""

import math

from candlewick.plans import hourly


def test_training_scan_round_trip(spark, sf001):
    direct = {(r.crypto_id, r.candle_time): (r.features, r.target) for r in hourly.complete_rows(spark, sf001).collect()}
    scanned = {(r.crypto_id, r.candle_time): (r.features, r.target) for r in hourly.training_scan(spark, sf001).collect()}
    assert direct.keys() == scanned.keys() and direct
    for k, (f, t) in direct.items():
        g, u = scanned[k]
        assert t == u and all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15) for a, b in zip(f, g))


def test_missing_tables_fail(spark, sf001, tmp_path):
    import pytest

    with pytest.raises(FileNotFoundError):
        hourly.training_scan(spark, sf001, hourly_path=str(tmp_path / "none"), sparse_path=str(tmp_path / "none2"))
