"""The coverage of an alignment comes from the tables that the alignment wrote."""

import os

from gridalign.plans import alignment


def test_ground_readings_are_averaged_once(spark, data_root, monkeypatch):
    calls, means = [], alignment.ground_means
    monkeypatch.setattr(alignment, "ground_means", lambda *given: calls.append(given) or means(*given))
    found = alignment.alignment_coverage(spark, os.path.join(data_root, "sf0.001")).filter("region_id IS NOT NULL").collect()
    assert len(calls) == 1
    assert found and all(r.n_matched <= r.n_rows for r in found) and sum(r.n_ground_station_months for r in found) > 0
