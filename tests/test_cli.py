"""The command line runs ingest, pipeline, rank and report end to end."""

from __future__ import annotations

import bz2
import os
import tempfile

from linkrank.cli import main


def test_command_line_jobs(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dump = os.path.join(work, "dump")
    os.makedirs(dump)
    # A made-up triple dump for the test.
    lines = ["# header", "<a> <p> <b> .", "<a> <p> <c> .", "<b> <p> <a> .", "<c> <p> <a> .", "<c> <p> <b> ."]
    with open(os.path.join(dump, "part.ttl.bz2"), "wb") as f:
        f.write(bz2.compress(("\n".join(lines) + "\n").encode()))
    summary = main(["ingest", dump, os.path.join(work, "adjacency"), "--budget", "none"], spark)
    # Stretch starts cost subject and object (6 each for a, b, c); repeats cost 3.
    assert summary == {"chars": 6 + 3 + 6 + 6 + 3, "mb": 24 / 1e6, "truncated": False}
    outputs = os.path.join(work, "outputs")
    first = main(["rank", os.path.join(work, "adjacency"), outputs, "--iterations", "3"], spark)
    second = main(["pipeline", dump, outputs, "--adjacency", os.path.join(work, "adjacency")], spark)
    third = main(["rank", os.path.join(work, "adjacency"), outputs, "--raw", "--single-file"], spark)
    manifest = os.path.join(work, "manifest.csv")
    with open(manifest, "w") as f:
        f.write("size_input_Go,type_implemantation,nb_workers,type_machine,rank_output,time_output\n")
        for row in (first, second, third):
            f.write(f"0.001,{row['type_implemantation']},1,local,{row['rank_output']},{row['time_output']}\n")
    report = main(["report", manifest, outputs, os.path.join(work, "report")], spark)
    assert report == {"runs": 3, "missing_artefacts": 0}
