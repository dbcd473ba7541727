"""Erasing records from CSV files in place."""

import os

import pytest

from conftest import write_files
from tableprep.sinks import erase_records

HEADER = "Id,Name,Note\n"
# Invented records.
FILES = {
    "a.csv": HEADER + '1,Ann,x\n\n 20 ,"Bo\n\nB, Jr.",y\n3,"say ""hi""",  z\n+20\n20,Cy,x,over,long\n200,Di,NA\n',
    "b.csv": HEADER + "1,Ann,20\n20x,Bo,\nNA,Cy,\n",
    "all.csv": HEADER + "20,Ann,\n020,Ann,",
    "windows.csv": '\uFEFFName,Id\r\nAnn,1\r\n"B\r\no",20\r\n\r\nCy,2\r\n',
    "header.csv": "Id\n",
    "empty.csv": "",
}
LEFT = {
    "a.csv": HEADER + '1,Ann,x\n\n3,"say ""hi""",  z\n200,Di,NA\n',
    "all.csv": HEADER,
    "windows.csv": "\uFEFFName,Id\r\nAnn,1\r\n\r\nCy,2\r\n",
}
COUNTS = {"a.csv": (6, 3), "b.csv": (3, 0), "all.csv": (2, 2), "windows.csv": (3, 1), "header.csv": (0, 0), "empty.csv": (0, 0)}


def _erase(spark, folder, names=FILES, column="Id"):
    files = [os.path.join(folder, name) for name in names]
    return {os.path.basename(r.file_name): (r.records, r.erased) for r in erase_records(spark, files, column, lambda n: n == 20).collect()}


def _bytes(folder, name):
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def test_only_chosen_records_go(spark, workdir):
    write_files(workdir, FILES)
    before = {name: os.stat(os.path.join(workdir, name)) for name in FILES}
    assert _erase(spark, workdir) == COUNTS
    for name, text in FILES.items():
        assert _bytes(workdir, name) == LEFT.get(name, text).encode()
        same = os.stat(os.path.join(workdir, name)).st_ino == before[name].st_ino
        assert same == (name not in LEFT)
    assert {name for name in os.listdir(workdir) if not name.endswith(".crc")} == set(FILES)
    assert all(erased == 0 for _, erased in _erase(spark, workdir).values())


def test_other_encodings_keep_their_bytes(spark, workdir):
    path = os.path.join(workdir, "latin.csv")
    with open(path, "wb") as file:
        file.write("Id,Größe\n20,ü\n1,é\n".encode("latin-1"))
    assert _erase(spark, workdir, ["latin.csv"]) == {"latin.csv": (2, 1)}
    assert _bytes(workdir, "latin.csv") == "Id,Größe\n1,é\n".encode("latin-1")


@pytest.mark.parametrize("text", ["Number,Name\n20,Ann\n", "Id,Name\r20,Ann\r", 'Id,Name\n20,"Ann\n'])
def test_a_file_that_cannot_be_searched_stops_the_run(spark, workdir, text):
    write_files(workdir, {"good.csv": "Id\n20\n", "bad.csv": text})
    with pytest.raises(Exception, match="bad.csv"):
        _erase(spark, workdir, ["good.csv", "bad.csv"])
    assert _bytes(workdir, "good.csv") == b"Id\n20\n"
    assert {name for name in os.listdir(workdir) if not name.endswith(".crc")} == {"good.csv", "bad.csv"}
