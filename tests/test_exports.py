"""CSV files give back every value; the texts are made up to be awkward."""

import csv
import glob

from runway.sources.csv_files import read_csv, write_csv
from tests.compare import multiset

AWKWARD = [None, "", " ", " padded ", "007", "a,b", 'say "hi"', '"', '""', "two\nlines", "\r", "win\r\nline", "back\\slash", "\\", '\\"', "中文 é",
           "#note", "NULL", "null", "'", "\t", "=1+1", "a\\,b", "end\\"]


def test_values_survive(spark, scratch_dir):
    rows = [(a, AWKWARD[-i], i, i / 7, i % 2 == 0) for i, a in enumerate(AWKWARD)] + [(None, None, None, None, None), ("", "", None, 1e-300, None)]
    df = spark.createDataFrame(rows + rows[:3], "a string, b string, n int, x double, y boolean")
    path = f"{scratch_dir}/export"
    write_csv(df, path)
    write_csv(df, path, rows_per_file=4)
    assert multiset(read_csv(spark, path, df.schema).collect()) == multiset(df.collect())
    files = glob.glob(f"{path}/*.csv")
    read = []
    for name in files:
        with open(name, encoding="utf-8", newline="") as file:
            header, *found = csv.reader(file)
            assert header == df.columns
            read += [r[:2] for r in found]
    assert sorted(read) == sorted([a or "", b or ""] for a, b, *_ in rows + rows[:3])
