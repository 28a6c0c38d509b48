"""CSV reads by header on invented files."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from classbook.sources.delimited import LISTING_TASKS, read_delimited, read_layouts, read_lines

HEADER = ["Nombre", "Email", "Nota"]


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_quotes_na_tokens_and_spaces(spark):
    folder = tempfile.mkdtemp(prefix="classbook-csv-")
    # Invented rows: a quoted cell holding the separator and a doubled quote.
    write(folder, "a.csv", 'Nombre;Email;Nota\n"x""y;z";NA;Apto \n;;N/A\nÑu; b@x ;#N/A\n')
    got = [tuple(r) for r in read_delimited(spark, folder, HEADER).orderBy("line_in_file").collect()]
    assert [g[2:] for g in got] == [('x"y;z', None, "Apto "), (None, None, None), ("Ñu", " b@x ", None)]
    assert [g[1] for g in got] == [1, 2, 3]


def test_wrong_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="classbook-csv-")
    write(folder, "a.csv", "Email;Nombre;Nota\nx;y;z\n")
    with pytest.raises(Exception):
        read_delimited(spark, folder, HEADER).collect()


def test_line_order_survives_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="classbook-csv-")
    lines = "".join(f"n{i:06d};e{i}@x;Apto\n" for i in range(20000))
    write(folder, "big.csv", "Nombre;Email;Nota\n" + lines)
    write(folder, "small.csv", "Nombre;Email;Nota\nq;w;e\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_delimited(spark, folder, HEADER).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = {r["line_in_file"]: r["Nombre"] for r in rows if r["file_path"].endswith("big.csv")}
    assert len(big) == 20000
    assert all(big[k] == f"n{k - 1:06d}" for k in big)
    small = [r for r in rows if r["file_path"].endswith("small.csv")]
    assert [r["line_in_file"] for r in small] == [1]


def test_layouts_stack_by_name(spark):
    folder = tempfile.mkdtemp(prefix="classbook-csv-")
    os.makedirs(os.path.join(folder, "a"))
    os.makedirs(os.path.join(folder, "b"))
    write(os.path.join(folder, "a"), "a.csv", "Nombre;X\nana;1\n")
    write(os.path.join(folder, "b"), "b.csv", "Y;Nombre\n2;bea\n")
    df = read_layouts(
        spark,
        {"A": (os.path.join(folder, "a"), ["Nombre", "X"]), "B": (os.path.join(folder, "b"), ["Y", "Nombre"])},
    )
    got = sorted((r["layout"], r["Nombre"], r["X"], r["Y"]) for r in df.collect())
    assert got == [("A", "ana", "1", None), ("B", "bea", None, "2")]


@pytest.mark.parametrize("columns", [["*"], ["Email"]])
@pytest.mark.parametrize("line", ["a;b;c;lost", "a;b"])
def test_line_of_wrong_width_fails(spark, line, columns):
    folder = tempfile.mkdtemp(prefix="classbook-csv-")
    write(folder, "a.csv", f"Nombre;Email;Nota\n{line}\n")  # an invented broken line
    with pytest.raises(Exception):
        read_delimited(spark, folder, HEADER).select(*columns).collect()


def test_quoted_line_break_stays_in_its_cell(spark):
    folder = tempfile.mkdtemp(prefix="classbook-csv-")
    write(folder, "a.csv", 'Nombre;Email;Nota\n"Ana\nUno";a@x;Apto\nBea;b@x;Apto\n')
    got = sorted((r["line_in_file"], r["Nombre"]) for r in read_delimited(spark, folder, HEADER).collect())
    assert got == [(1, "Ana\nUno"), (2, "Bea")]


def test_cells_of_any_text_survive_many_splits(spark):
    rng = random.Random(8)
    # Made-up cells with everything that could end a cell or a line early.
    texts = ["plain", "", " ", "a;b", '"', '""', ';"', "two\nlines", "\n\n", "carriage\r", "\r\n", "\ufeffmark", "ñ 漢字", '"\n";\n"', "\\"]
    rows = [[rng.choice(texts) + rng.choice(texts) for _ in HEADER] for _ in range(3000)]
    folder = tempfile.mkdtemp(prefix="classbook-csv-")

    def cell(text):
        return '"' + text.replace('"', '""') + '"' if set(text) & set(';"\r\n') else text

    lines = [";".join(map(cell, row)) for row in [HEADER, *rows]]
    for name, end in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write("\ufeff" + end.join(lines) + end)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        read = read_delimited(spark, folder, HEADER)
        assert spark.read.option("lineSep", "\n").text(folder).rdd.getNumPartitions() > 20
        got = {(os.path.basename(r["file_path"]), r["line_in_file"]): tuple(r[2:]) for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = [tuple(c or None for c in row) for row in rows]
    for name in ("unix.csv", "windows.csv"):
        assert [got[name, i] for i in range(1, len(rows) + 1)] == want
    assert len(got) == 2 * len(rows)


def test_open_quote_fails(spark):
    folder = tempfile.mkdtemp(prefix="classbook-csv-")
    write(folder, "a.csv", 'Nombre;Email;Nota\n"a;b;c\nd;e;f\n')  # invented: the quote is never closed
    with pytest.raises(Exception, match="never closed"):
        read_delimited(spark, folder, HEADER).collect()


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"source_file={i}").mkdir()
        (tmp_path / f"source_file={i}" / "a.csv").write_text("Nombre\nAna\n")
    context = spark.sparkContext
    before = spark.conf.get(LISTING_TASKS)
    context.setJobGroup("listing", "folders of text files")
    try:
        lines = read_lines(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    assert tasks and max(tasks) <= 4 * context.defaultParallelism < 40
    assert spark.conf.get(LISTING_TASKS) == before
    assert lines.count() == 80
