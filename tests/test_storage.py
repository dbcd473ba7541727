"""Operations on many files at once."""

import os

import pytest

from conftest import write_files
from tableprep import storage


def test_many_files_are_listed_and_moved(spark, workdir):
    names = ["a b.csv", "x/.hidden", "x/y/_note", "x/y/ü=1%.csv"]
    write_files(workdir, dict.fromkeys(names, "1\n"))
    os.mkdir(f"{workdir}/empty")
    assert sorted(storage.list_files(spark, workdir)) == sorted(names)
    assert [c.rsplit("/", 1)[-1] for c in storage.list_children(spark, workdir)] == ["a b.csv", "empty", "x"]
    assert storage.list_children(spark, f"{workdir}/empty") == storage.list_files(spark, f"{workdir}/empty") == []

    storage.rename_all(spark, [(f"{workdir}/{name}", f"{workdir}/new/{name}") for name in names])
    assert sorted(storage.list_files(spark, workdir)) == sorted(f"new/{name}" for name in names)
    write_files(workdir, {"fresh": "2\n"})
    storage.rename_all_over(spark, [(f"{workdir}/fresh", f"{workdir}/new/a b.csv")])
    assert open(f"{workdir}/new/a b.csv").read() == "2\n"
    with pytest.raises(Exception):
        storage.rename_all(spark, [(f"{workdir}/absent", f"{workdir}/new/absent")])


def test_part_files_go_by_the_value_of_their_folder(spark, workdir):
    rows = spark.createDataFrame([("a/b", "1"), ("c", "2")], "name string, line string")
    rows.write.partitionBy("name").text(f"{workdir}/out")
    found = storage.part_files(spark, f"{workdir}/out", "name")
    assert sorted(found) == ["a%2Fb", "c"]
    assert open(found["c"].removeprefix("file:")).read() == "2\n"
    assert storage.part_files(spark, f"{workdir}/out", "other") == {}
