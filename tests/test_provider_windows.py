"""Provider windows do not depend on how events arrive, and a batch leaves windows far from its events alone."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from tidewater.sources.schemas import RAW_TABLES
from tidewater.streaming import provider_windows

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    """Claim events of (claim, provider, hours after START)."""
    at = lambda hours: None if hours is None else (START + dt.timedelta(hours=hours)).replace(tzinfo=None).isoformat()
    schema = RAW_TABLES["claim_events"]
    values = [{"claim_id": claim, "medical_provider": provider, "ingestion_timestamp": at(hours)} for claim, provider, hours in rows]
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)


def _counted(rows, length, slide):
    """(start, end, provider) -> different claims, window by window; hours throughout."""
    found = {}
    offset = int(START.timestamp()) // 3600
    for claim, provider, hours in rows:
        if claim is None or not provider or hours is None:
            continue
        at = offset + hours
        for number in range(int((at - length) // slide), int(at // slide) + 1):
            if number * slide <= at < number * slide + length:
                found.setdefault((number * slide, number * slide + length, provider), set()).add(claim)
    return {key: len(claims) for key, claims in found.items()}


def test_windows_of_events_in_any_order_and_any_batches(spark):
    chance = random.Random(4)
    rows = [(chance.choice("abc"), chance.choice(["north", "south", ""]), chance.choice([None, *(h / 4 for h in range(400))])) for _ in range(160)]
    rows += [(None, "north", 3), ("d", None, 3), *rows[:20]]
    root = tempfile.mkdtemp(prefix="provider-")
    folder, out = os.path.join(root, "claim_events.parquet"), os.path.join(root, "out")
    for calls in range(2):
        for part in range(3):
            _events(spark, rows[calls * 3 + part :: 6]).coalesce(1).write.mode("append").parquet(folder)
        for length, slide in ((12, 5), (24, 24)) if calls else ((12, 5),):
            got = provider_windows.stream_provider_claims(spark, root, f"{length} hours", f"{slide} hours", out, max_files_per_trigger=1 if slide == 5 else None).collect()
            hours = lambda t: t.replace(tzinfo=dt.timezone.utc).timestamp() / 3600
            arrived = [row for part in range(3 * calls + 3) for row in rows[part::6]]
            assert len(got) == len({(r.window_start, r.medical_provider) for r in got})
            assert {(hours(r.window_start), hours(r.window_end), r.medical_provider): r.claims for r in got} == _counted(arrived, length, slide)


def test_a_batch_counts_only_windows_near_its_events_and_a_replay_none(spark):
    day, out = 86_400_000_000, tempfile.mkdtemp(prefix="provider-batches-")
    runs, counts = provider_windows.window_tables(spark, out)
    write = provider_windows.window_writer(runs, counts, 7 * day, day)
    write(_events(spark, [(f"c{i}", "north", 24 * i) for i in range(300)]), 0)
    second = _events(spark, [("c299", "north", 24 * 299 + 1), ("late", "north", 24 * 10), ("c9", "north", 24 * 10)])
    write(second, 1)
    assert {r.batch_id: r.claims for r in counts.rows().groupBy("batch_id").agg(F.count("*").alias("claims")).collect()} == {0: 306 - 7, 1: 7}
    before = sorted(map(tuple, counts.rows().collect()))
    for table in (runs, counts):
        table.merge()
    write(second, 1)
    assert sorted(map(tuple, counts.rows().collect())) == before
