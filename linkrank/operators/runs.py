"""Analytics over the history of ranking runs.

The run log has four parts: the manifest (one line per run, naming its rank output
folder and timing artefact), the timing artefacts' data rows, the rank output
files' data rows, and a listing of every file under the outputs folder.

An artefact's name is the first path component after the outputs folder, so a rank
folder 'ranks-x/part-0.csv', a timing file 'time-x.csv' and a timing folder
'time-x.csv/part-0.csv' resolve to 'ranks-x', 'time-x.csv' and 'time-x.csv'. A
manifest value names an artefact after one trailing '/' is removed; a NULL name
matches nothing. Artefact tables are keyed joins (semi, anti, equi), which the
optimizer broadcasts when the listing is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.columns import artefact_name, strip_one_slash
from linkrank.operators.ordered import DEFAULT_BLOCK_LINES, global_positions, inversions_per_file
from linkrank.session import shuffle_partitions

MANIFEST_COLUMNS = [
    "manifest_line",
    "size_input_Go",
    "type_implemantation",
    "nb_workers",
    "type_machine",
    "rank_output",
    "time_output",
]
VARIANTS = ("df", "rdd")
GROUP = ["type_implemantation", "nb_workers"]


# --- readers ------------------------------------------------------------------------


def manifest(rows: DataFrame) -> DataFrame:
    """The manifest columns, unchanged and in declared order."""
    return rows.select(*MANIFEST_COLUMNS)


def timings(timing_rows: DataFrame, outputs_root: str) -> DataFrame:
    """time_output (artefact name of the file), time, iterations; one row per data row."""
    return timing_rows.select(
        artefact_name("file_path", outputs_root).alias("time_output"), "time", "iterations"
    )


def rank_outputs(rank_rows: DataFrame, outputs_root: str) -> DataFrame:
    """rank_output (artefact name + '/'), urlid, rank; one row per data row, NULLs kept."""
    return rank_rows.select(
        F.concat(artefact_name("file_path", outputs_root), F.lit("/")).alias("rank_output"), "urlid", "rank"
    )


def artefacts(listing: DataFrame, outputs_root: str) -> DataFrame:
    """Distinct artefact names present under the outputs folder (column ``name``)."""
    return (
        listing.select(artefact_name("path", outputs_root).alias("name")).where(F.col("name").isNotNull()).distinct()
    )


# --- completeness -------------------------------------------------------------------


def _exists(m: DataFrame, names: DataFrame, value: Column, how: str) -> DataFrame:
    n = names.select(F.col("name").alias("_name"))
    return m.join(n, strip_one_slash(value) == n["_name"], how)


def complete_runs(man: DataFrame, arts: DataFrame) -> DataFrame:
    """Manifest lines whose rank output and timing artefact both exist (repeats each stay)."""
    m = manifest(man)
    return _exists(_exists(m, arts, F.col("rank_output"), "left_semi"), arts, F.col("time_output"), "left_semi")


def missing_artefacts(man: DataFrame, arts: DataFrame) -> DataFrame:
    """manifest_line, kind ('time' or 'rank'), name (as written) for each absent artefact."""
    m = manifest(man)
    time_missing = _exists(m, arts, F.col("time_output"), "left_anti").select(
        "manifest_line", F.lit("time").alias("kind"), F.col("time_output").alias("name")
    )
    rank_missing = _exists(m, arts, F.col("rank_output"), "left_anti").select(
        "manifest_line", F.lit("rank").alias("kind"), F.col("rank_output").alias("name")
    )
    return time_missing.unionByName(rank_missing)


def orphan_artefacts(man: DataFrame, listing: DataFrame, outputs_root: str) -> DataFrame:
    """name, files, bytes of artefacts under the outputs folder that no manifest line names."""
    named = listing.select(artefact_name("path", outputs_root).alias("name"), "length").where(
        F.col("name").isNotNull()
    )
    per_name = named.groupBy("name").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes")
    )
    m = manifest(man)
    wanted = (
        m.select(strip_one_slash("rank_output").alias("name"))
        .unionByName(m.select(strip_one_slash("time_output").alias("name")))
        .where(F.col("name").isNotNull())
    )
    return per_name.join(wanted, "name", "left_anti")


def timing_file_anomalies(man: DataFrame, arts: DataFrame, times: DataFrame) -> DataFrame:
    """time_output, data_rows for existing timing artefacts that do not hold exactly one data row."""
    names = (
        manifest(man)
        .select(strip_one_slash("time_output").alias("time_output"))
        .where(F.col("time_output").isNotNull())
        .distinct()
        .join(arts.select(F.col("name").alias("time_output")), "time_output", "left_semi")
    )
    counts = times.groupBy("time_output").agg(F.count(F.lit(1)).alias("_n"))
    return (
        names.join(counts, "time_output", "left")
        .select("time_output", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("data_rows"))
        .where(F.col("data_rows") != 1)
    )


def manifest_quarantine(man: DataFrame) -> DataFrame:
    """manifest_line, reason for lines unfit for the report: 'null', 'variant' or 'repeat'.

    A repeat is a line whose rank output (trailing '/' removed) an earlier line
    already names. The first line per name comes from a partially aggregated minimum,
    so a name listed many times never gathers its lines into one task.
    """
    m = manifest(man).withColumn("_key", strip_one_slash("rank_output"))
    first = m.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("manifest_line").alias("_first"))
    m = m.join(first, "_key", "left")
    any_null = F.lit(False)
    for c in MANIFEST_COLUMNS[1:]:
        any_null = any_null | F.col(c).isNull()
    reason = (
        F.when(any_null, F.lit("null"))
        .when(~F.col("type_implemantation").isin(*VARIANTS), F.lit("variant"))
        .when(F.col("manifest_line") > F.col("_first"), F.lit("repeat"))
    )
    return m.select("manifest_line", reason.alias("reason")).where(F.col("reason").isNotNull())


def _run_of(name: Column, pattern: str) -> list[Column]:
    """Variant and tag of the run that an artefact's name belongs to, or NULLs."""
    parts = [F.regexp_extract(name, pattern, k) for k in (1, 2)]
    return [F.when(part != "", part).alias(c) for part, c in zip(parts, ("variant", "tag"))]


RANK_NAME, TIME_NAME = r"(?s)^ranks-(df|rdd)-(.+)$", r"(?s)^time-(df|rdd)-(.+)\.csv$"


def lines_without_run(man: DataFrame) -> DataFrame:
    """Manifest lines whose rank output is no name that a ranking run gives."""
    return manifest(man).where(F.coalesce(~strip_one_slash("rank_output").rlike(RANK_NAME), F.lit(True)))


def repaired_manifest(man: DataFrame, arts: DataFrame) -> DataFrame:
    """One row per run that has a manifest line or both of its artefacts, gaps filled.

    Each value is the first that the run's lines hold. Where they hold none, the timing
    artefact is named after the run, and size, workers and machine come from the run of the
    other variant with the same tag, as both ran on one input and cluster. ``listed`` says
    whether the run had a line. ``first_line`` is that line, for the manifest's order.
    """
    attributes = ["size_input_Go", "nb_workers", "type_machine"]
    lines = manifest(man).select("*", *_run_of(strip_one_slash("rank_output"), RANK_NAME)).where("tag is not null")
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("manifest_line"))).alias(c)
    logged = lines.groupBy("variant", "tag").agg(F.min("manifest_line").alias("first_line"), *map(first, ["time_output", *attributes]))
    times = arts.select(*_run_of(F.col("name"), TIME_NAME)).where("tag is not null")
    finished = arts.select(*_run_of(F.col("name"), RANK_NAME)).where("tag is not null").join(times, ["variant", "tag"], "left_semi")
    runs = logged.join(finished, ["variant", "tag"], "full_outer")
    twin = logged.select(
        F.when(F.col("variant") == "df", "rdd").otherwise("df").alias("variant"), "tag", *[F.col(c).alias(f"_{c}") for c in attributes]
    )
    named = F.concat(F.lit("time-"), "variant", F.lit("-"), "tag", F.lit(".csv"))
    return runs.join(twin, ["variant", "tag"], "left").select(
        F.concat(F.lit("ranks-"), "variant", F.lit("-"), "tag", F.lit("/")).alias("rank_output"),
        F.col("variant").alias("type_implemantation"),
        F.coalesce("time_output", named).alias("time_output"),
        *[F.coalesce(c, f"_{c}").alias(c) for c in attributes],
        F.col("first_line").isNotNull().alias("listed"),
        "first_line",
    )


# --- joins and top pages ------------------------------------------------------------


def join_run_timings(complete: DataFrame, times: DataFrame) -> DataFrame:
    """Each complete manifest line with each data row of its timing artefact."""
    t = times.select(F.col("time_output").alias("_tname"), "time", "iterations")
    j = complete.join(t, strip_one_slash(complete["time_output"]) == t["_tname"])
    return j.select(*MANIFEST_COLUMNS, "time", "iterations")


def top_page_per_run(ranked: DataFrame) -> DataFrame:
    """rank_output, urlid, rank: each run's best page by rank, ties by urlid ascending.

    One partially aggregated minimum over (-rank, urlid) per run, so file and line
    order never matter and a run with very many rows is combined map-side.
    """
    best = F.min(F.struct((-F.col("rank")).alias("k"), F.col("urlid").isNull().alias("n"), F.col("urlid").alias("u")))
    return (
        ranked.where(F.col("rank").isNotNull())
        .groupBy("rank_output")
        .agg(best.alias("_b"))
        .select("rank_output", F.col("_b.u").alias("urlid"), (-F.col("_b.k")).alias("rank"))
    )


def top_k_pages_per_run(ranked: DataFrame, k: int = 10) -> DataFrame:
    """rank_output, position, urlid, rank for each run's k best pages.

    A row-number filter over a per-run window is planned with a group limit before
    the shuffle, so each map task sends at most k rows per run. NaN ranks come last.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("rank_output").orderBy(F.isnan("rank"), F.desc("rank"), F.asc_nulls_last("urlid"))
    return (
        ranked.where(F.col("rank").isNotNull())
        .withColumn("position", F.row_number().over(w).cast("bigint"))
        .where(F.col("position") <= k)
        .select("rank_output", "position", "urlid", "rank")
    )


def number_runs(complete: DataFrame) -> DataFrame:
    """manifest_line, id: 0-based position of each complete line in manifest order."""
    parts = shuffle_partitions(complete.sparkSession)
    pos = global_positions(complete.select("manifest_line"), [F.asc("manifest_line")], parts)
    return pos.select("manifest_line", (F.col("position") - 1).alias("id"))


def join_top_pages(top: DataFrame, runs: DataFrame) -> DataFrame:
    """Each top page with its run rows (NULL run columns when no run row matches)."""
    r = runs.select(
        strip_one_slash("rank_output").alias("_rname"),
        *[c for c in MANIFEST_COLUMNS if c != "rank_output"],
        "time",
        "iterations",
    )
    j = top.join(r, strip_one_slash(top["rank_output"]) == r["_rname"], "left")
    return j.select(
        "rank_output",
        "urlid",
        "rank",
        "manifest_line",
        "size_input_Go",
        "type_implemantation",
        "nb_workers",
        "type_machine",
        "time_output",
        "time",
        "iterations",
    )


REPORT_COLUMNS = [
    "id",
    "manifest_line",
    "rank_output",
    "urlid",
    "rank",
    "size_input_Go",
    "type_implemantation",
    "nb_workers",
    "type_machine",
    "time",
    "iterations",
]


def report_rows(runs: DataFrame, top: DataFrame) -> DataFrame:
    """Each timed complete run with its top page."""
    t = top.select(F.col("rank_output").alias("_top_output"), "urlid", "rank")
    j = runs.join(t, strip_one_slash(runs["rank_output"]) == strip_one_slash(t["_top_output"]))
    return j.select(*REPORT_COLUMNS[1:])


def run_history_report(runs: DataFrame, top: DataFrame, ids: DataFrame) -> DataFrame:
    """Each timed complete run with its top page and its number, ordered by id."""
    return report_rows(runs, top).join(ids, "manifest_line").select(*REPORT_COLUMNS).orderBy("id", "manifest_line")


# --- run-time comparisons -----------------------------------------------------------


def comparable_runs(runs: DataFrame, above_gb: float = 1.0, iterations: int = 10, variant: str | None = None):
    """Runs fit for the worker-count comparison; rows with a NULL in a test drop out."""
    out = runs.where((F.col("size_input_Go") > above_gb) & (F.col("iterations") == iterations))
    if variant is not None:
        out = out.where(F.col("type_implemantation") == variant)
    return out


def time_by_workers(comparable: DataFrame) -> DataFrame:
    """type_implemantation, nb_workers, mean_time (of non-NULL times), runs (non-NULL times)."""
    return comparable.groupBy(*GROUP).agg(F.avg("time").alias("mean_time"), F.count("time").alias("runs"))


def runtime_chart_data(comparable: DataFrame) -> DataFrame:
    """One series per variant: mean, min and max time and run count per worker count."""
    rows = comparable.where(
        F.col("type_implemantation").isin(*VARIANTS) & F.col("nb_workers").isNotNull() & F.col("time").isNotNull()
    )
    return rows.groupBy(*GROUP).agg(
        F.avg("time").alias("mean_time"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.count(F.lit(1)).alias("runs"),
    )


def approx_time_quantiles(comparable: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of time per variant and worker count."""
    q = F.percentile_approx("time", [0.5, 0.9], accuracy)
    return (
        comparable.where(F.col("time").isNotNull())
        .groupBy(*GROUP)
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
        .select(*GROUP, "runs", F.col("_q")[0].alias("median_time"), F.col("_q")[1].alias("p90_time"))
    )


def fastest_worker_count(by_workers: DataFrame) -> DataFrame:
    """Per variant, the worker count with the lowest mean time (ties to fewer workers)."""
    best = F.min(F.struct("mean_time", "nb_workers", "runs"))
    return (
        by_workers.where(F.col("nb_workers").isNotNull() & F.col("mean_time").isNotNull())
        .groupBy("type_implemantation")
        .agg(best.alias("_b"))
        .select("type_implemantation", "_b.nb_workers", "_b.mean_time", "_b.runs")
    )


def speedup_by_workers(by_workers: DataFrame, base_workers: int = 2) -> DataFrame:
    """Each variant's mean time at ``base_workers`` divided by its mean time at each count.

    The speed-up is NULL where the mean time is 0.
    """
    rows = by_workers.where(F.col("nb_workers").isNotNull() & F.col("mean_time").isNotNull())
    base = rows.where(F.col("nb_workers") == base_workers).select(
        F.col("type_implemantation").alias("_v"), F.col("mean_time").alias("_base")
    )
    j = rows.join(base, rows["type_implemantation"].eqNullSafe(base["_v"]), "left")
    return j.select(*GROUP, "mean_time", F.try_divide("_base", "mean_time").alias("speedup"))


def variant_time_ratio(runs: DataFrame) -> DataFrame:
    """Per input size, iteration count and worker count: rdd mean time over df mean time.

    The ratio is NULL where the df mean is 0.
    """
    rows = runs.where(
        F.col("time").isNotNull()
        & F.col("size_input_Go").isNotNull()
        & F.col("iterations").isNotNull()
        & F.col("nb_workers").isNotNull()
        & F.col("type_implemantation").isin(*VARIANTS)
    )
    is_df = F.col("type_implemantation") == "df"
    is_rdd = F.col("type_implemantation") == "rdd"
    return (
        rows.groupBy("size_input_Go", "iterations", "nb_workers")
        .agg(
            F.avg(F.when(is_df, F.col("time"))).alias("df_mean"),
            F.avg(F.when(is_rdd, F.col("time"))).alias("rdd_mean"),
            F.count(F.when(is_df, 1)).alias("df_runs"),
            F.count(F.when(is_rdd, 1)).alias("rdd_runs"),
        )
        .where((F.col("df_runs") > 0) & (F.col("rdd_runs") > 0))
        .withColumn("ratio", F.try_divide("rdd_mean", "df_mean"))
    )


def runtime_scaling_fit(comparable: DataFrame) -> DataFrame:
    """Per variant, least squares fit of time = intercept + slope / nb_workers, with rmse.

    Spark's regression aggregates keep centred sums, so one aggregation gives the
    fit and its residual sum of squares (Syy - Sxy^2 / Sxx).
    """
    rows = comparable.where(F.col("time").isNotNull() & (F.col("nb_workers") > 0)).withColumn(
        "_x", F.lit(1.0) / F.col("nb_workers")
    )
    agg = rows.groupBy("type_implemantation").agg(
        F.regr_slope("time", "_x").alias("slope"),
        F.regr_intercept("time", "_x").alias("intercept"),
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("nb_workers").alias("_workers"),
        F.regr_syy("time", "_x").alias("_syy"),
        F.regr_sxy("time", "_x").alias("_sxy"),
        F.regr_sxx("time", "_x").alias("_sxx"),
    )
    sse = F.greatest(F.lit(0.0), F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"))
    return agg.where(F.col("_workers") >= 2).select(
        "type_implemantation", "intercept", "slope", "runs", F.sqrt(sse / F.col("runs")).alias("rmse")
    )


def time_interval_by_workers(comparable: DataFrame, resamples: int = 1000, seed: int = 0, block_runs: int = 1000) -> DataFrame:
    """95% bootstrap interval of the mean time per variant and worker count.

    A group's times are dealt at random into blocks of about ``block_runs``. Each block is
    one row, from which every resample draws as many times as it holds, with replacement;
    the blocks' sums make the resample's mean, and the 2.5th and 97.5th percentiles of the
    means form the interval. A group of one block gives the plain bootstrap. With more, the
    interval is narrower by about one part in twice ``block_runs``. Draws are hashes of the
    seed and their place, so the same seed repeats the result on any partitioning.
    """
    rows = comparable.where(F.col("time").isNotNull()).select(*GROUP, "time", "manifest_line")
    groups = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n"), F.avg("time").alias("mean_time"))
    g = groups.select(F.col("type_implemantation").alias("_t"), F.col("nb_workers").alias("_w"), "_n", "mean_time")
    sized = rows.join(g, F.col("type_implemantation").eqNullSafe(F.col("_t")) & F.col("nb_workers").eqNullSafe(F.col("_w")))
    block = F.pmod(F.xxhash64(F.lit(seed), "manifest_line", "time"), F.ceil(F.col("_n") / block_runs))
    whole = [*GROUP, "_n", "mean_time"]
    blocks = sized.groupBy(*whole, block.alias("_block")).agg(F.sort_array(F.collect_list("time")).alias("_times"))

    def resampled_sum(r: Column) -> Column:
        def draw(d: Column) -> Column:
            place = F.pmod(F.xxhash64(F.lit(seed), *GROUP, "_block", r, d), F.size("_times"))
            return F.get("_times", place.cast("int"))

        return F.aggregate(F.sequence(F.lit(1), F.size("_times")), F.lit(0.0), lambda total, d: total + draw(d))

    sums = F.transform(F.sequence(F.lit(1), F.lit(resamples)), resampled_sum)
    drawn = blocks.select(*whole, F.posexplode(sums).alias("_r", "_sum"))
    means = drawn.groupBy(*whole, "_r").agg((F.sum("_sum") / F.col("_n")).alias("_m"))
    low, high = (F.percentile("_m", share) for share in (0.025, 0.975))
    return means.groupBy(*whole).agg(low.alias("_lo"), high.alias("_hi")).select(
        *GROUP,
        "mean_time",
        F.least(F.col("_lo"), F.col("mean_time")).alias("low"),
        F.greatest(F.col("_hi"), F.col("mean_time")).alias("high"),
    )


# --- agreement between runs -------------------------------------------------------------


def run_agreement(report: DataFrame) -> DataFrame:
    """Per input size and iteration count: runs, distinct top pages, min and max top rank."""
    return report.groupBy("size_input_Go", "iterations").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("urlid").alias("distinct_pages"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )


def page_rank_across_runs(ranked: DataFrame) -> DataFrame:
    """Per page: runs (distinct rank outputs), min, max and mean rank over stored runs."""
    return (
        ranked.where(F.col("urlid").isNotNull() & F.col("rank").isNotNull())
        .groupBy("urlid")
        .agg(
            F.count_distinct("rank_output").alias("runs"),
            F.min("rank").alias("min_rank"),
            F.max("rank").alias("max_rank"),
            F.avg("rank").alias("mean_rank"),
        )
    )


def rank_spread_by_config(ranked: DataFrame, complete: DataFrame) -> DataFrame:
    """Pages whose rank differs between runs of the same input size and variant.

    Each run's attributes come from its first complete manifest line.
    """
    first = (
        complete.withColumn("_name", strip_one_slash("rank_output"))
        .where(F.col("_name").isNotNull())
        .groupBy("_name")
        .agg(F.min(F.struct("manifest_line", "size_input_Go", "type_implemantation")).alias("_f"))
        .select("_name", "_f.size_input_Go", "_f.type_implemantation")
    )
    r = ranked.where(F.col("rank").isNotNull()).withColumn("_rname", strip_one_slash("rank_output"))
    j = r.join(first, r["_rname"] == first["_name"])
    return (
        j.groupBy("size_input_Go", "type_implemantation", "urlid")
        .agg(
            F.count_distinct("_name").alias("runs"),
            F.min("rank").alias("min_rank"),
            F.max("rank").alias("max_rank"),
        )
        .where(F.col("max_rank") > F.col("min_rank"))
    )


def rank_output_order_check(rank_rows: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """file_path, data_rows, inversions for rank files whose non-NULL ranks ever rise."""
    inv = inversions_per_file(rank_rows, "file_path", "line_no", "rank", block_lines)
    counts = rank_rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("data_rows"))
    return counts.join(inv.where(F.col("inversions") > 0), "file_path").select(
        "file_path", "data_rows", "inversions"
    )


def run_time_outliers(runs: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Runs whose time lies far from the median of runs with the same configuration.

    A configuration is (variant, workers, input size, iterations), NULL counting as a
    value. A run is an outlier when its time differs from the configuration's median
    by more than ``threshold`` scaled median absolute deviations (1.4826 * MAD), in a
    configuration with at least three timed runs and a non-zero MAD.
    """
    keys = ["type_implemantation", "nb_workers", "size_input_Go", "iterations"]
    rows = runs.where(F.col("time").isNotNull())

    def same(a: DataFrame, b: DataFrame):
        cond = None
        for k in keys:
            c = a[k].eqNullSafe(b["_" + k])
            cond = c if cond is None else cond & c
        return cond

    med = rows.groupBy(*keys).agg(F.median("time").alias("median_time"), F.count(F.lit(1)).alias("runs"))
    med = med.select(*[F.col(k).alias("_" + k) for k in keys], "median_time", "runs")
    with_med = rows.join(med, same(rows, med))
    mad = with_med.groupBy(*[f"_{k}" for k in keys]).agg(
        F.median(F.abs(F.col("time") - F.col("median_time"))).alias("mad")
    )
    mad = mad.select(*[F.col(f"_{k}").alias(f"__{k}") for k in keys], "mad")
    cond = None
    for k in keys:
        c = with_med[f"_{k}"].eqNullSafe(mad[f"__{k}"])
        cond = c if cond is None else cond & c
    j = with_med.join(mad, cond)
    out = j.where(
        (F.col("runs") >= 3)
        & (F.col("mad") > 0)
        & (F.abs(F.col("time") - F.col("median_time")) > F.lit(threshold * 1.4826) * F.col("mad"))
    )
    return out.select("manifest_line", *keys, "time", "median_time", "mad")


# --- iteration sweeps ----------------------------------------------------------------


def rank_stability_across_iterations(ranks: DataFrame, sweep: DataFrame) -> DataFrame:
    """How each page's rank and position move from one iteration count to the next.

    ``ranks`` holds rank_output, urlid and rank; ``sweep`` names each rank_output's
    input_file, type_implemantation and iterations. A page's position is 1 + the number of
    the run's pages with a higher rank. Runs of one input, variant and count are averaged.
    Sides of a step on which the page is not ranked are NULL.
    """
    group, step = ["input_file", "type_implemantation"], ["from_iterations", "to_iterations"]
    logged = [*group, "iterations"]
    runs = sweep.select(strip_one_slash("rank_output").alias("run"), *logged).dropna().distinct()
    pages = ranks.where("urlid is not null and rank is not null")
    pages = pages.groupBy(strip_one_slash("rank_output").alias("run"), "urlid").agg(F.max("rank").alias("rank"))
    # Numbered over all runs at once, so that no task has to sort a whole run.
    numbered = global_positions(pages, [F.asc("run"), F.desc("rank")], shuffle_partitions(ranks.sparkSession))
    ties = numbered.groupBy("run", "rank").agg(F.min("position").alias("_first"))
    starts = ties.groupBy("run").agg(F.min("_first").alias("_start"))
    placed = numbered.drop("position").join(ties, ["run", "rank"]).join(starts.join(runs, "run"), "run")
    position = F.col("_first") - F.col("_start") + 1
    means = placed.groupBy(*logged, "urlid").agg(F.avg("rank").alias("rank"), F.avg(position).alias("position"))

    by_count = Window.partitionBy(*group).orderBy("iterations")  # one row per input, variant and count
    counts = placed.select(*logged).distinct()
    counts = counts.select(*logged, F.lag("iterations").over(by_count).alias("_before"), F.lead("iterations").over(by_count).alias("_after"))
    here = [F.col("rank").alias("rank"), F.col("position").alias("position")]
    leaving = F.struct(F.col("iterations").alias("a"), F.col("_after").alias("b"), F.lit(True).alias("leaving"), *here)
    arriving = F.struct(F.col("_before").alias("a"), F.col("iterations").alias("b"), F.lit(False).alias("leaving"), *here)
    sides = means.join(counts, logged).select(*group, "urlid", F.explode(F.array(leaving, arriving)).alias("s"))
    sides = sides.where("s.a is not null and s.b is not null")
    return sides.groupBy(*group, "urlid", F.col("s.a").alias(step[0]), F.col("s.b").alias(step[1])).agg(
        F.max(F.when(F.col("s.leaving"), F.col("s.rank"))).alias("from_rank"),
        F.max(F.when(~F.col("s.leaving"), F.col("s.rank"))).alias("to_rank"),
        F.max(F.when(F.col("s.leaving"), F.col("s.position"))).alias("from_position"),
        F.max(F.when(~F.col("s.leaving"), F.col("s.position"))).alias("to_position"),
    )
