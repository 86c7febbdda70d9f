"""Run-log analytics over a small made-up run log with the awkward cases."""

from __future__ import annotations

import pytest

from linkrank.operators import runs as R
from linkrank.operators.ordered import inversions_per_file
from linkrank.sources.tables import SCHEMAS

ROOT = "/out/links/"


@pytest.fixture(scope="module")
def log(spark):
    # A made-up run log for the test: names, sizes and times are invented.
    manifest = spark.createDataFrame(
        [
            (1, 1.3, "df", 2, "m", "ranks-a/", "time-a.csv"),
            (2, 1.3, "rdd", 4, "m", "ranks-b", "time-b.csv"),
            (3, 1.3, "df", 2, "m", "ranks-a/", "time-a.csv"),
            (4, None, "DF", 2, "m", "ranks-c/", "time-c.csv"),
            (5, 0.5, "DF", 2, "m", "ranks-d/", "time-d.csv"),
        ],
        SCHEMAS["run_manifest"],
    )
    files = [
        "ranks-a/part-0.csv", "ranks-a/_SUCCESS", "time-a.csv", "ranks-b/part-0.csv", "ranks-b/part-1.csv",
        "time-b.csv/part-0.csv", "time-b.csv/_SUCCESS", "ranks-c/_SUCCESS", "ranks-d/part-0.csv", "time-d.csv",
        "stray.txt", "ranks-z/part-0.csv",
    ]
    import datetime

    t = datetime.datetime(2026, 1, 1)
    listing = spark.createDataFrame([(ROOT + f, 10 if "SUCCESS" not in f else 0, t) for f in files], SCHEMAS["output_listing"])
    timing = spark.createDataFrame(
        [(ROOT + "time-a.csv", 2, 20.0, 10), (ROOT + "time-b.csv/part-0.csv", 2, 1900.0, 10), (ROOT + "time-b.csv/part-0.csv", 3, 1800.0, 10)],
        SCHEMAS["timing_rows"],
    )
    ranks = spark.createDataFrame(
        [
            (ROOT + "ranks-a/part-0.csv", 2, "x", 5.0),
            (ROOT + "ranks-a/part-0.csv", 3, "a,b", 7.0),
            (ROOT + "ranks-a/part-0.csv", 4, "", 7.0),
            (ROOT + "ranks-b/part-0.csv", 2, "p", 3.0),
            (ROOT + "ranks-b/part-0.csv", 3, "q", None),
            (ROOT + "ranks-b/part-1.csv", 2, "r", 4.0),
        ],
        SCHEMAS["rank_rows"],
    )
    return manifest, listing, timing, ranks


def test_artefacts_and_completeness(spark, log):
    manifest, listing, timing, _ = log
    arts = R.artefacts(listing, ROOT)
    assert {r["name"] for r in arts.collect()} == {"ranks-a", "time-a.csv", "ranks-b", "time-b.csv", "ranks-c", "ranks-d", "time-d.csv", "stray.txt", "ranks-z"}
    assert sorted(r["manifest_line"] for r in R.complete_runs(manifest, arts).collect()) == [1, 2, 3, 5]
    assert [tuple(r) for r in R.missing_artefacts(manifest, arts).collect()] == [(4, "time", "time-c.csv")]
    assert sorted(tuple(r) for r in R.orphan_artefacts(manifest, listing, ROOT).collect()) == [("ranks-z", 1, 10), ("stray.txt", 1, 10)]
    anomalies = R.timing_file_anomalies(manifest, arts, R.timings(timing, ROOT))
    assert sorted(tuple(r) for r in anomalies.collect()) == [("time-b.csv", 2), ("time-d.csv", 0)]
    assert sorted(tuple(r) for r in R.manifest_quarantine(manifest).collect()) == [(3, "repeat"), (4, "null"), (5, "variant")]


def test_top_pages_and_report(spark, log):
    manifest, listing, timing, ranks = log
    ranked = R.rank_outputs(ranks, ROOT)
    top = {r["rank_output"]: (r["urlid"], r["rank"]) for r in R.top_page_per_run(ranked).collect()}
    assert top == {"ranks-a/": ("", 7.0), "ranks-b/": ("r", 4.0)}
    topk = [(r["rank_output"], r["position"], r["urlid"]) for r in R.top_k_pages_per_run(ranked, 2).orderBy("rank_output", "position").collect()]
    assert topk == [("ranks-a/", 1, ""), ("ranks-a/", 2, "a,b"), ("ranks-b/", 1, "r"), ("ranks-b/", 2, "p")]
    complete = R.complete_runs(manifest, R.artefacts(listing, ROOT))
    assert sorted(tuple(r) for r in R.number_runs(complete).collect()) == [(1, 0), (2, 1), (3, 2), (5, 3)]
    timed = R.join_run_timings(complete, R.timings(timing, ROOT))
    report = [(r["id"], r["manifest_line"], r["urlid"], r["time"]) for r in R.run_history_report(timed, R.top_page_per_run(ranked), R.number_runs(complete)).collect()]
    assert sorted(report) == [(0, 1, "", 20.0), (1, 2, "r", 1800.0), (1, 2, "r", 1900.0), (2, 3, "", 20.0)]
    joined = R.join_top_pages(R.top_page_per_run(ranked), timed)
    assert joined.count() == 4


def test_order_check_blockwise_matches_brute_force(spark):
    import random

    rnd = random.Random(4)
    rows = []
    for f in ("f1", "f2"):
        for i in range(1, 60):
            rows.append((f, i, None if rnd.random() < 0.1 else rnd.choice([1.0, 2.0, 3.0, 2.5])))
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, rank double")
    expected = {}
    for f in ("f1", "f2"):
        vals = [r for ff, _, r in sorted(rows) if ff == f and r is not None]
        expected[f] = sum(1 for a, b in zip(vals, vals[1:]) if b > a)
    for block in (1, 4, 1000):
        got = {r[0]: r[1] for r in inversions_per_file(df, "file_path", "line_no", "rank", block).collect()}
        assert got == expected


def test_run_time_comparisons(spark):
    rows = [(i, 1.3, v, w, "m", f"r{i}", f"t{i}", t, 10) for i, (v, w, t) in enumerate(
        [("df", 2, 20.0), ("df", 2, 22.0), ("df", 4, 18.0), ("rdd", 2, 1000.0), ("rdd", 4, 600.0), ("rdd", 4, 700.0), ("rdd", None, 5.0)]
    )]
    runs = spark.createDataFrame(rows, SCHEMAS["run_manifest"] + ", time DOUBLE, iterations INT")
    tbw = R.time_by_workers(runs)
    speed = {(r[0], r[1]): r[3] for r in R.speedup_by_workers(tbw).collect()}
    assert speed[("df", 4)] == pytest.approx(21.0 / 18.0) and speed[("rdd", 2)] == pytest.approx(1.0)
    fastest = {r[0]: (r[1], r[2]) for r in R.fastest_worker_count(tbw).collect()}
    assert fastest == {"df": (4, 18.0), "rdd": (4, 650.0)}
    fit = {r["type_implemantation"]: r for r in R.runtime_scaling_fit(runs).collect()}
    # rdd: times 1000 at x=1/2 and 600, 700 at x=1/4: slope = 350 / 0.25 = 1400, intercept = 300.
    assert fit["rdd"]["slope"] == pytest.approx(1400.0) and fit["rdd"]["intercept"] == pytest.approx(300.0)
    interval = {(r[0], r[1]): r for r in R.time_interval_by_workers(runs, 200, 3).collect()}
    for r in interval.values():
        assert r["low"] <= r["mean_time"] <= r["high"]
    assert interval[("df", 4)]["low"] == interval[("df", 4)]["high"] == 18.0
    again = {(r[0], r[1]): r for r in R.time_interval_by_workers(runs, 200, 3).collect()}
    assert again == interval


def test_bootstrap_interval_is_within_its_error(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    times = {("df", 2): rng.lognormal(3, 1, 3000), ("df", None): rng.normal(50, 5, 12), ("rdd", 4): np.array([1.0, 2.0, 9.0])}
    rows = [(i, v, w, float(t)) for (v, w), group in times.items() for i, t in enumerate(group)]
    runs = spark.createDataFrame(rows, "manifest_line long, type_implemantation string, nb_workers int, time double")
    # 3000 times make one block, and thirty
    for block_runs in (4000, 100):
        got = R.time_interval_by_workers(runs, seed=7, block_runs=block_runs).collect()
        assert {r[:2] for r in got} == set(times)
        for r in got:
            group = times[r[:2]]
            means = rng.choice(group, (20_000, len(group))).mean(axis=1) if len(group) < 100 else np.array(
                [rng.choice(group, len(group)).mean() for _ in range(5000)]
            )
            allowed = 0.2 * np.ptp(group) / len(group) ** 0.5
            assert r["mean_time"] == pytest.approx(group.mean())
            assert abs(r["low"] - np.quantile(means, 0.025)) <= allowed
            assert abs(r["high"] - np.quantile(means, 0.975)) <= allowed


def test_manifest_readers_fail_on_mistyped_values(spark):
    import os
    import tempfile

    from linkrank.sources.runlog import read_manifest_file
    from linkrank.sources.tables import read_table

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up manifest whose worker count is not a number.
    path = os.path.join(work, "manifest.csv")
    with open(path, "w") as f:
        f.write("size_input_Go,type_implemantation,nb_workers,type_machine,rank_output,time_output\n")
        f.write("1.3,df,2,m,ranks-a/,time-a.csv\n")
        f.write("1.3,df,two,m,ranks-b/,time-b.csv\n")
    with pytest.raises(Exception):
        read_manifest_file(spark, path).collect()
    # A table whose worker count column has the wrong type.
    tables = os.path.join(work, "tables")
    spark.createDataFrame(
        [(1, 1.3, "df", "2", "m", "ranks-a/", "time-a.csv")],
        "manifest_line BIGINT, size_input_Go DOUBLE, type_implemantation STRING, nb_workers STRING, "
        "type_machine STRING, rank_output STRING, time_output STRING",
    ).write.parquet(os.path.join(tables, "run_manifest.parquet"))
    with pytest.raises(Exception):
        read_table(spark, tables, "run_manifest").collect()


def test_run_time_outliers(spark):
    # Made-up timed runs: one configuration with a slow outlier, one with a NULL
    # variant, and one with too few runs to judge.
    times = [(1, "df", 10.0), (2, "df", 11.0), (3, "df", 10.5), (4, "df", 10.2), (5, "df", 50.0)]
    times += [(6, None, 5.0), (7, None, 5.1), (8, None, 4.9), (9, None, 30.0)]
    times += [(10, "rdd", 1.0), (11, "rdd", 100.0)]
    rows = [(i, 1.3, v, 4, "m", f"r{i}", f"t{i}", t, 10) for i, v, t in times]
    runs = spark.createDataFrame(rows, SCHEMAS["run_manifest"] + ", time DOUBLE, iterations INT")
    got = {r["manifest_line"]: (r["median_time"], r["mad"]) for r in R.run_time_outliers(runs).collect()}
    assert set(got) == {5, 9}
    assert got[5] == pytest.approx((10.5, 0.5))


def test_zero_times_give_no_ratio(spark):
    rows = [("df", 2, 4.0), ("df", 4, 0.0)]
    means = spark.createDataFrame(rows, "type_implemantation string, nb_workers int, mean_time double")
    assert {r.nb_workers: r.speedup for r in R.speedup_by_workers(means).collect()} == {2: 1.0, 4: None}
