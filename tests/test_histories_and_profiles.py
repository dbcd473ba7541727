"""Tables kept in buckets, histories with late records, and profiles of landing folders."""

import datetime
import glob
import os
import random

from conftest import write_files

from tableprep.plans.tables import STAFF_SCHEMA
from tableprep.streaming import history_table, landing_profile, merge_history, profile_landing

HEADER = "EmployeeID,FirstName,LastName,Department,Salary\n"
RECORDS = "id long, team string, day date, no long"


def _periods(records):
    """The history by a plain loop."""
    days = {}
    for key, team, day, no in records:
        if key is not None and day is not None:
            days[key, day] = max(days.get((key, day), (-1, None)), (no, team), key=lambda r: r[0])
    found = []
    for key, day in sorted(days):
        team = days[key, day][1]
        if found and found[-1][0] == key:
            if found[-1][1] == team:
                continue
            found[-1][3] = day
        found.append([key, team, day, None])
    return sorted(map(tuple, found), key=repr)


def test_periods_do_not_depend_on_the_order_of_deliveries(spark, workdir):
    rng = random.Random(7)
    day = lambda n: datetime.date(2024, 1, 1) + datetime.timedelta(days=n)
    records = [(rng.randrange(6), rng.choice(["A", "B", None]), day(rng.randrange(15)), no) for no in range(120)]
    records += [(None, "A", day(1), 200), (1, "A", None, 201)]
    for name, parts in (("one", 1), ("five", 5)):
        root = f"{workdir}/{name}"
        rng.shuffle(records)
        for part in range(parts):
            for copy in range(2 if part == 1 else 1):  # one delivery lands twice
                spark.createDataFrame(records[part::parts], RECORDS).coalesce(1).write.parquet(f"{root}/in/{part}-{copy}")
                merge_history(
                    spark, f"{root}/in", f"{root}/table", f"{root}/state", spark.createDataFrame([], RECORDS).schema, "id", "team", "day", "no", buckets=4
                ).awaitTermination()
        assert sorted(map(tuple, history_table(spark, f"{root}/table").collect()), key=repr) == _periods(records)
        assert {r.no for r in spark.read.parquet(f"{root}/table.incomplete").collect()} == {200, 201}


def test_profiles_add_up_over_runs(spark, workdir):
    rng = random.Random(3)
    salaries = []
    for run in range(3):
        lines = []
        for n in range(4000):
            salary = rng.randrange(50_000)
            salaries.append(salary)
            lines.append(f"{run * 4000 + n},Ann,,{'Sales' if n % 2 else 'sales'},{salary}\n")
        write_files(f"{workdir}/in", {f"{run}.csv": HEADER + "".join(lines), f"empty{run}.csv": HEADER, f"gap{run}.csv": HEADER + "NA,,,,\n"})
        for _ in range(2):
            profile_landing(spark, f"{workdir}/in", f"{workdir}/profile", f"{workdir}/state", STAFF_SCHEMA).awaitTermination()
    found = {r.column_name: r for r in landing_profile(spark, f"{workdir}/profile").collect()}
    assert {name: (r.records, r.missing) for name, r in found.items()} == {
        "EmployeeID": (12003, 3), "FirstName": (12003, 3), "LastName": (12003, 12003), "Department": (12003, 3), "Salary": (12003, 3)
    }
    assert tuple(found["LastName"])[3:] == (0, None, None, None, None, None)
    assert tuple(found["Department"])[3:] == (2, None, None, None, None, None)
    assert abs(found["EmployeeID"].distinct_values - 12000) < 600
    pay = found["Salary"]
    assert (pay.lowest, pay.highest) == (min(salaries), max(salaries))
    for share, value in ((0.25, pay.q25), (0.5, pay.median), (0.75, pay.q75)):
        assert value in set(salaries)
        assert abs(sum(s <= value for s in salaries) / len(salaries) - share) < 0.02
