"""Job-level behaviour: refit quality, rerunnable backfill, source options, hourly counts."""

from __future__ import annotations

import collections

import brute
from streamwright.plans import flow_jobs


def test_backfill_rerun_replaces_report(spark, small_tables, tmp_path):
    out = str(tmp_path / "backfill")
    first = sorted(map(repr, flow_jobs.flow_backfill_forecast(spark, small_tables, out_dir=out).collect()))
    second = sorted(map(repr, flow_jobs.flow_backfill_forecast(spark, small_tables, out_dir=out).collect()))
    assert first == second and len(first) > 0
    assert spark.read.parquet(f"{out}/commits").select("partition").distinct().count() >= 1


def test_active_detectors_exact_when_small(spark, odd_tables):
    got = {r.hour_start: r.detectors for r in flow_jobs.active_detectors_approx(spark, odd_tables).collect()}
    rows = brute.records(f"{odd_tables}/flow_records.parquet")
    keys = collections.defaultdict(set)
    for r in rows:
        if r["key"] is not None:
            keys[r["partition"], r["offset"]] = r["key"]
    exact = collections.defaultdict(set)
    for r in rows:
        if r["key"] is not None:
            exact[r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)].add(r["key"])
    assert set(got) == set(exact)
    for h, ks in exact.items():
        assert got[h] == len(ks) if len(ks) <= 100 else abs(got[h] - len(ks)) <= 0.15 * len(ks)


def test_position_filter_paths_agree(spark, odd_tables, monkeypatch):
    from streamwright.operators import records
    from streamwright.sources.tables import read_table
    r, o = read_table(spark, odd_tables, "flow_records"), read_table(spark, odd_tables, "consumer_offsets")
    by_predicate = sorted(records.records_from_positions(r, o, "flow-forecast-backfill")
                          .select("partition", "offset").collect())
    monkeypatch.setattr(records, "MAX_PREDICATE_PARTITIONS", 0)
    by_join = sorted(records.records_from_positions(r, o, "flow-forecast-backfill")
                     .select("partition", "offset").collect())
    assert by_predicate == by_join and len(by_join) > 0
