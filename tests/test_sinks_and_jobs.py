"""Writers, the staged in-place rewrite, the path-based jobs and the landing stream."""

import os

import pytest

from conftest import write_files
from tableprep.plans import jobs
from tableprep.plans.tables import STAFF_SCHEMA
from tableprep.sources.csv import read_csv

HEADER = "EmployeeID,FirstName,LastName,Department,Salary\n"
# Invented employee files.
LANDING = {
    "staff/dt=2026-01-01/a.csv": HEADER + '1,Ann,Lee,Engineering,10\n2,"B, Jr.",NA,Sales,\n3,"C\nD",Fox,Engineering,NaN\n',
    "staff/dt=2026-01-02/b.csv": HEADER + "4,Dee,,engineering,4.5\n5,Eve,Gil,HR,5,extra\n\n",
}


@pytest.fixture()
def staff(spark):
    # Invented employee rows: quotes, commas, a line feed, padding, a token as text, null and NaN.
    rows = [
        (1, "Ann", "Lee", "Engineering", 10.0),
        (1, "Ann", "Lee", "Engineering", 10.0),
        (2, 'Bo "B", Jr.', "  Ray", "Sales\nEMEA", float("nan")),
        (3, None, "", "NA", None),
        (None, "Cy", "x,y", "Eng", 1.0e7),
    ]
    return spark.createDataFrame(rows, STAFF_SCHEMA)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_clean_and_filter_job(spark, workdir):
    src = write_files(workdir + "/in", LANDING)
    out = jobs.clean_and_filter(spark, src, workdir + "/out")
    assert _sorted(out.collect()) == _sorted([(1, "Ann", "Lee", "Engineering", 10.0), (3, "C\nD", "Fox", "Engineering", 0.0)])
    cleaned = read_csv(spark, src).rows().collect()
    assert len(cleaned) == 4 and all(None not in tuple(r) for r in cleaned)
    rejects = spark.read.parquet(src + ".rejects").collect()
    assert [(r.file_name, r.line_no, r.cell_count) for r in rejects] == [("staff/dt=2026-01-02/b.csv", 3, 6)]
    with pytest.raises(ValueError):
        jobs.clean_and_filter(spark, src, workdir + "/out2", column="department")


def test_csv_to_parquet_requires_input(spark, workdir):
    with pytest.raises(FileNotFoundError):
        jobs.csv_to_parquet(spark, workdir + "/absent", workdir + "/out")
    assert not os.path.exists(workdir + "/out")


def test_export_by_value(spark, workdir):
    src = write_files(workdir + "/in", LANDING)
    counts = {r.Department: r.records for r in jobs.export_by_value(spark, src, workdir + "/out").collect()}
    assert counts == {"Engineering": 2, "Sales": 1, "engineering": 1}
    folders = sorted(p for p in os.listdir(workdir + "/out") if not p.startswith(("_", ".")))
    assert folders == ["Department_value=Engineering", "Department_value=Sales", "Department_value=engineering"]


def test_count_csv_rows(spark, workdir):
    root = write_files(workdir, {"x/a.csv": "h\n1\n2\n\n", "x/b.csv": "h\n", "x/c.csv": "h\n3\n"})
    assert jobs.count_csv_rows(spark, root) == 3
    for size in ("16", str(128 * 1024 * 1024)):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert jobs.count_csv_rows(spark, root) == 3


def test_command_line(spark, workdir, capsys):
    from tableprep.__main__ import main

    src = write_files(workdir + "/in", LANDING)
    assert main(["filter-csv", src, workdir + "/eng"], spark) == 0
    assert capsys.readouterr().out.strip().endswith("/eng")
    assert read_csv(spark, workdir + "/eng").rows().count() == 2
    assert main(["count-csv-rows", src], spark) == 0
    assert "rows: 6" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["no-such-job"], spark)


def test_clean_csv_rerun_after_stopped_run(spark, workdir):
    src = write_files(workdir + "/in", LANDING)
    # A run stopped while staging: a partial staged copy and no backup.
    write_files(workdir, {"in.staging-stopped/part-0.csv": HEADER + "9,Half,Written,HR,1\n"})
    jobs.clean_csv(spark, src)
    rows = read_csv(spark, src).rows().collect()
    assert len(rows) == 4 and all(None not in tuple(r) for r in rows)
    assert os.path.exists(workdir + "/in.staging-stopped/part-0.csv")
    assert jobs.clean_csv(spark, src).rows().count() == 4


def test_rejected_records_keep_their_text_over_reruns(spark, workdir):
    # Invented records; the second holds a cell too many.
    src = write_files(workdir, {"in/a.csv": "id,name\n1,Ada\n2,Bo,extra\n3,\n", "in/notes.txt": "keep me"}) + "/in"
    jobs.clean_csv(spark, src)
    jobs.clean_csv(spark, src)
    rejects = spark.read.parquet(src + ".rejects").collect()
    assert [(r.line_no, r.cells) for r in rejects] == [(3, ["2", "Bo", "extra"])]
    assert open(src + "/notes.txt").read() == "keep me"


def test_jobs_finish_an_interrupted_swap_first(spark, workdir):
    for name, job in (("one", lambda p: jobs.clean_csv(spark, p)), ("two", lambda p: jobs.clean_and_filter(spark, p, p + "-out", "id", 1))):
        src = write_files(workdir, {f"{name}/a.csv": "id,name\n1,Ada\n"}) + f"/{name}"
        write_files(workdir, {f"{name}.backup-00000000000000000001-old/a.csv": "id,name\n9,Old\n"})
        os.rename(src, src + ".backup-00000000000000000002-new")
        job(src)
        assert [tuple(r) for r in read_csv(spark, src).rows().collect()] == [(1, "Ada")]


def test_named_file_is_read_whatever_its_extension(spark, workdir):
    root = write_files(workdir, {"a folder/staff.txt": "id,name\n1,Ada\n"})
    read = read_csv(spark, root + "/a folder/staff.txt")
    assert [tuple(r) for r in read.rows(with_source=True).collect()] == [("staff.txt", 2, 1, "Ada")]


@pytest.mark.parametrize("name", ["staff.csv", "staff list.txt"])
def test_single_file_stays_a_file(spark, workdir, name):
    path = write_files(workdir, {name: HEADER + '2,"B, Jr.",NA,Engineering,\n\n1,"C\nD",Fox,Engineering,5\n3,Al,Ray,HR,5\n'}) + "/" + name
    result = jobs.clean_and_filter(spark, path, workdir + "/engineers.csv")
    assert result.count() == 2
    cleaned = HEADER + '2,"B, Jr.",0,Engineering,0\n1,"C\nD",Fox,Engineering,5\n'
    assert open(path).read() == cleaned + "3,Al,Ray,HR,5\n"
    assert open(workdir + "/engineers.csv").read() == cleaned
    jobs.clean_csv(spark, path)
    assert open(path).read() == cleaned + "3,Al,Ray,HR,5\n"
    left = [f for f in os.listdir(workdir) if not f.endswith((".crc", ".rejects"))]
    assert sorted(left) == sorted([name, "engineers.csv"])


def test_named_files_are_cleaned_together(spark, workdir):
    names = ["b.csv", "a.csv", "none.csv"]
    write_files(workdir, {"b.csv": "id,Department\n1,Engineering\n2,\n", "a.csv": "id,Department\n,Engineering\n4,x,y\n", "none.csv": "id,Department\n", "other.csv": "id,Department\n,\n"})
    files = [f"{workdir}/{name}" for name in names]
    for _ in range(2):
        jobs.clean_files(spark, files, workdir + "/out.txt")
        found = [open(f).read() for f in files + [workdir + "/other.csv", workdir + "/out.txt"]]
        assert found == [
            "id,Department\n1,Engineering\n2,0\n", "id,Department\n0,Engineering\n", "id,Department\n", "id,Department\n,\n",
            "id,Department\n0,Engineering\n1,Engineering\n",
        ]
    assert [r.cells for r in spark.read.parquet(workdir + "/out.txt.rejects").collect()] == [["4", "x", "y"]]
    for bad in (dict(files=files, extract=files[1]), dict(files=files, extract=workdir + "/o", column="department"), dict(files=[workdir + "/absent.csv"], extract=workdir + "/o")):
        with pytest.raises((ValueError, FileNotFoundError)):
            jobs.clean_files(spark, **bad)
    assert found[:4] == [open(f).read() for f in files + [workdir + "/other.csv"]]


def test_stopped_file_swap_is_restored(spark, workdir):
    write_files(workdir, {"a.csv.backup-1": "id,v\n1,\n"})
    jobs.clean_csv(spark, workdir + "/a.csv")
    assert open(workdir + "/a.csv").read() == "id,v\n1,0.0\n"


def test_extract_inside_the_source_is_refused(spark, workdir):
    src = write_files(workdir + "/in", LANDING)
    with pytest.raises(ValueError, match="overlaps"):
        jobs.clean_and_filter(spark, src, src + "/engineers")
    assert read_csv(spark, src).rows().filter("LastName is null").count() == 2


def test_files_are_merged_by_header(spark, workdir):
    files = {
        "a.csv": "id,name,pay\n1,Ann,5\n2,Bo\n3,Cy,6,extra\n",
        "b.csv": "pay,id,site\n7.5,4,NA\n,5,North\n",
        "c.csv": "name,id\nDee,6\n",
        "d.csv": "",
    }
    src = write_files(workdir + "/in", files)
    jobs.merge_by_header(spark, src, workdir + "/out")
    found = spark.read.parquet(workdir + "/out")
    assert found.dtypes == [("id", "bigint"), ("name", "string"), ("pay", "double"), ("site", "string")]
    rows = [(1, "Ann", 5.0, None), (2, "Bo", None, None), (4, None, 7.5, None), (5, None, None, "North"), (6, "Dee", None, None)]
    assert _sorted(found.collect()) == _sorted(rows)
    assert [r.cells for r in spark.read.parquet(workdir + "/out.rejects").collect()] == [["3", "Cy", "6", "extra"]]
    write_files(src, {"e.csv": "NAME\nFay\n"})
    with pytest.raises(ValueError, match="differ only in case"):
        jobs.merge_by_header(spark, src, workdir + "/out")
