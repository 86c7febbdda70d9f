"""Command line for the jobs: ``spark-submit linkrank/cli.py <job> ...`` or ``python -m linkrank``.

Jobs:
  ingest    DUMP ADJACENCY_OUT [--budget N] [--allow-truncated]
  rank      ADJACENCY OUTPUTS_DIR [--iterations N] [--raw] [--single-file]
  pipeline  DUMP OUTPUTS_DIR [--adjacency PATH] [--iterations N] [--budget N]
  report    MANIFEST OUTPUTS_DIR REPORT_OUT

Ranking jobs print the manifest row of the run as one JSON line, so it can be
appended to the run manifest.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="linkrank")
    sub = p.add_subparsers(dest="job", required=True)
    ing = sub.add_parser("ingest", help="triple dump -> adjacency file")
    ing.add_argument("dump")
    ing.add_argument("adjacency_out")
    ing.add_argument("--budget", default=None, help="character budget; missing or non-numeric means no limit")
    ing.add_argument("--allow-truncated", action="store_true")
    rank = sub.add_parser("rank", help="adjacency file -> rank output and timing artefact")
    rank.add_argument("adjacency")
    rank.add_argument("outputs_dir")
    rank.add_argument("--iterations", type=int, default=10)
    rank.add_argument("--raw", action="store_true", help="quote-unaware reading, per-line strategy")
    rank.add_argument("--single-file", action="store_true")
    pipe = sub.add_parser("pipeline", help="triple dump -> adjacency file -> rank output")
    pipe.add_argument("dump")
    pipe.add_argument("outputs_dir")
    pipe.add_argument("--adjacency", default=None)
    pipe.add_argument("--iterations", type=int, default=10)
    pipe.add_argument("--budget", default=None)
    pipe.add_argument("--allow-truncated", action="store_true")
    pipe.add_argument("--raw", action="store_true", help="per-line strategy")
    for job in (rank, pipe):
        job.add_argument("--size-gb", type=float, default=None, help="input size for the manifest row")
        job.add_argument("--workers", type=int, default=None, help="worker count for the manifest row")
        job.add_argument("--machine", default=None, help="machine type for the manifest row")
    rep = sub.add_parser("report", help="manifest + outputs folder -> run report tables")
    rep.add_argument("manifest")
    rep.add_argument("outputs_dir")
    rep.add_argument("report_out")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"linkrank-{args.job}").getOrCreate()
    from linkrank.plans import jobs

    if args.job == "ingest":
        _, result = jobs.ingest_job(spark, args.dump, args.adjacency_out, args.budget, args.allow_truncated)
    elif args.job == "rank":
        run = jobs.rank_adjacency_job(
            spark, args.adjacency, args.outputs_dir, args.iterations, raw=args.raw, single_file=args.single_file,
            size_input_gb=args.size_gb, nb_workers=args.workers, machine=args.machine,
        )
        result = run.manifest_row
    elif args.job == "pipeline":
        run = jobs.dump_to_rankings_job(
            spark, args.dump, args.outputs_dir, args.adjacency, args.iterations, args.budget, args.allow_truncated,
            raw=args.raw, size_input_gb=args.size_gb, nb_workers=args.workers, machine=args.machine,
        )
        result = run.manifest_row
    else:
        from linkrank.sources.runlog import (
            qualified_outputs_root,
            read_manifest_file,
            read_output_listing,
            read_rank_rows,
            read_timing_rows,
        )

        outputs = args.outputs_dir.rstrip("/") + "/"
        listing = read_output_listing(spark, outputs)
        root = qualified_outputs_root(listing, outputs)
        report, missing = jobs.run_report_job(
            read_manifest_file(spark, args.manifest),
            listing,
            read_timing_rows(spark, outputs + "time-*"),
            read_rank_rows(spark, outputs + "ranks-*/part-*"),
            args.report_out,
            root,
        )
        result = {"runs": report.count(), "missing_artefacts": missing.count()}
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
