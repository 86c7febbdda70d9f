"""Reading compressed text files split across tasks, in order, line by line."""

from __future__ import annotations

import bz2
import os
import tempfile

import pytest

from linkrank.sources.lines import read_text_lines, read_triple_lines
from tests.conftest import conf_set


def _dump_text(n: int) -> bytes:
    """Made-up dump text for the test, with a few damaged lines."""
    out = []
    for i in range(1, n + 1):
        out.append(f"<s{i // 7}> <p> <o{i * 31 % 1000}> .".encode())
    out[10] = b"<bad\xff\xfebytes> <p> <x> ."  # deliberately invalid UTF-8
    out[20] = b"<cr> <p> <y> .\r"
    out[30] = b""
    return b"\n".join(out) + b"\n"


def _expected(data: bytes) -> list[str]:
    return data.decode("utf-8", "replace").split("\n")[:-1]


@pytest.fixture(scope="module")
def dump_dir():
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a, b = _dump_text(30000), _dump_text(1200)
    with open(os.path.join(d, "a.ttl.bz2"), "wb") as f:
        f.write(bz2.compress(a, compresslevel=1))
    with open(os.path.join(d, "b.ttl"), "wb") as f:
        f.write(b)
    return d, {"a.ttl.bz2": _expected(a), "b.ttl": _expected(b)}


def test_lines_numbered_across_splits(spark, dump_dir):
    d, expected = dump_dir
    with conf_set(spark, spark__sql__files__maxPartitionBytes=16 * 1024, spark__sql__files__openCostInBytes=1):
        df = read_triple_lines(spark, d)
        assert df.rdd.getNumPartitions() > 2
        rows = df.collect()
    got = {}
    for r in rows:
        got.setdefault(r["dump_file"], {})[r["line_no"]] = r["line"]
    for name, lines in expected.items():
        assert got[name] == {i: line for i, line in enumerate(lines, 1)}
    assert "�" in got["a.ttl.bz2"][11] and got["a.ttl.bz2"][21].endswith("\r")


def test_truncated_archive(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data = _dump_text(40000)
    packed = bz2.compress(data, compresslevel=1)
    with open(os.path.join(d, "cut.ttl.bz2"), "wb") as f:
        f.write(packed[: len(packed) // 2])
    with pytest.raises(Exception):
        read_text_lines(spark, d).collect()
    rows = read_text_lines(spark, d, allow_truncated=True).collect()
    lines = _expected(data)
    assert 0 < len(rows) < len(lines)
    for r in rows:
        assert r["line"] == lines[r["line_no"] - 1] or r["line_no"] == len(rows)


def test_equal_names_in_different_folders_stay_apart(spark, tmp_path):
    for folder, text in (("a", "one\ntwo\n"), ("b", "three\n")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "dump.txt").write_text(text)
    got = {tuple(r) for r in read_text_lines(spark, f"{tmp_path}/*/dump.txt").collect()}
    assert got == {("a/dump.txt", 1, "one"), ("a/dump.txt", 2, "two"), ("b/dump.txt", 1, "three")}
    assert {r[0] for r in read_text_lines(spark, f"{tmp_path}/a").collect()} == {"dump.txt"}
    assert {r[0] for r in read_text_lines(spark, f"{tmp_path}/a/dump.txt").collect()} == {"dump.txt"}
