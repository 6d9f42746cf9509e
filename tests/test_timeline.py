"""Shifts at their limits and as a stream, and level shifts in made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np

from forecourt.operators.level_shifts import find_shifts, sales_level_shifts
from forecourt.operators.timeline import cashier_shifts
from forecourt.plans import jobs
from forecourt.schema import TXN_DOCS
from forecourt.streaming.shifts import start_cashier_shifts


def test_shift_ends_after_more_than_two_hours(spark):
    times = ["08:00:00+00:00", "12:00:00+02:00", "07:00:00.001-05:00", "14:00:00.001Z", "16:00:00.002Z"]
    rows = [(str(i), "site", {"trHeader": {"date": f"2026-03-01T{t}", "cashier": {"value": n}}}) for i, (t, n) in enumerate(zip(times, ["Ann", " ann", "ANN ", "ann", "ann"]))]
    found = cashier_shifts(spark.createDataFrame(rows, TXN_DOCS)).orderBy("shift_start").collect()
    assert [(r.cashier, r.shift_start.hour, r.tickets) for r in found] == [("ANN", 8, 2), ("ANN", 12, 2), ("ANN", 16, 1)]


def test_shifts_of_a_stream_are_the_same(spark, sf_small, scratch_dir):
    txns = jobs.txn_docs(spark, sf_small)
    # The newest documents arrive first.
    txns.where("_id >= '69e'").write.parquet(f"{scratch_dir}/in/a")
    stream = spark.readStream.schema(TXN_DOCS).parquet(f"{scratch_dir}/in/*")
    assert start_cashier_shifts(stream, f"{scratch_dir}/out", f"{scratch_dir}/state").awaitTermination(120)
    txns.where("_id < '69e'").write.parquet(f"{scratch_dir}/in/b")
    assert start_cashier_shifts(stream, f"{scratch_dir}/out", f"{scratch_dir}/state").awaitTermination(120)
    assert sorted(spark.read.parquet(f"{scratch_dir}/out").collect()) == sorted(cashier_shifts(txns).collect())


def test_planted_level_shifts_are_found(spark):
    random = np.random.default_rng(0)
    levels = [40] * 60 + [20] * 50 + [30] * 70
    first = dt.date(2026, 1, 1)
    rows = [("moved", str(first + dt.timedelta(i)), int(n + random.integers(-2, 3))) for i, n in enumerate(levels)]
    rows += [("steady", str(first + dt.timedelta(i)), 7) for i in range(90)]
    rows += [("closed", "2026-01-01", 9), ("closed", "2026-01-02", 9), ("closed", "2026-02-10", 9), ("odd", None, 5), ("odd", "2026-02-30", 5), ("one", "2026-01-01", 1)]
    found = sales_level_shifts(spark.createDataFrame(rows, "site_id string, Date string, TxnCount bigint")).orderBy("shift_day").collect()
    moved = [r for r in found if r.site_id == "moved"]
    assert [r.shift_day for r in moved] == [first + dt.timedelta(60), first + dt.timedelta(110)]
    assert [round(r.mean_before / 10) for r in moved] == [4, 2]
    assert moved[0].mean_after == moved[1].mean_before
    assert {r.site_id for r in found} <= {"moved", "closed"}


def test_first_of_equal_deviations_counts():
    assert [at for at, _ in find_shifts(np.array([0] * 9 + [1] * 2 + [0] * 9), 0.6)][0] == 9
    assert find_shifts(np.array([3])) == find_shifts(np.array([], int)) == []
