"""CSV records that span lines, against Python's csv module. All file texts are made up for the tests."""

import csv
import io
import random

import pytest

from matchframe import session
from matchframe.sources import feeds

HEADER = ["a", "b", "c"]


def made_up_file(rng, records):
    """Records with line feeds, commas and quotes inside quotes, and stray quotes outside of them."""
    text = ",".join(HEADER) + "\n"
    for i in range(records):
        quoted = lambda: '"' + "".join(rng.choice(["x", ",", "\n", '""', "\n\n", "é"]) for _ in range(rng.randint(0, 6))) + '"'
        fields = [str(i)] + [rng.choice([quoted, quoted, lambda: 'in"ch', lambda: "", lambda: '"open" and "more'])() for _ in range(2)]
        text += ",".join(fields) + "\n"
    return text


@pytest.mark.parametrize("part", [3, 100_000])
def test_records_equal_those_of_the_csv_module(spark, scratch, monkeypatch, part):
    monkeypatch.setattr(feeds, "LINES_A_PART", part)
    rng = random.Random(part)
    expected = []
    for name in ("one.csv", "two.csv"):
        text = made_up_file(rng, 400)
        with open(f"{scratch}/{name}", "w", newline="") as file:
            file.write(text)
        expected += [(name, *record) for record in list(csv.reader(io.StringIO(text, newline="")))[1:]]
    with open(f"{scratch}/plain.csv", "w") as file:
        file.write("c,b,a\n3,2,1\n")
    expected.append(("plain.csv", "1", "2", "3"))
    found = []
    for size in ("512b", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = feeds.csv_records(spark, scratch, HEADER).select("feed_file", *HEADER)
            found.append(sorted(map(tuple, rows.collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == [sorted(expected)] * 2


def test_a_quote_that_is_never_closed_fails(spark, scratch, monkeypatch):
    monkeypatch.setattr(feeds, "MOST_LINES", 5)
    with open(f"{scratch}/open.csv", "w") as file:
        file.write('a,b,c\n1,"2,3\n' + "4,5,6\n" * 10)
    with pytest.raises(Exception, match="a quote opened in line 2 of open.csv is not closed"):
        feeds.csv_records(spark, scratch, HEADER).collect()


def test_only_lines_with_quotes_are_put_in_order(spark, scratch, monkeypatch):
    rows = {}

    def written(df, label):
        table = session.written(df, label)
        rows[label] = table.count()
        return table

    monkeypatch.setattr(feeds, "written", written)
    with open(f"{scratch}/notes.csv", "w") as file:
        file.write("a,b,c\n" + "1,2,3\n" * 500 + '4,"5\n\n5",6\n' + "7,8,9\n" * 500)
    found = feeds.csv_records(spark, scratch, HEADER)
    assert [tuple(r) for r in found.where("a = 4").select("line_no", *HEADER).collect()] == [(502, "4", "5\n\n5", "6")]
    assert found.count() == 1001
    assert rows["quotes"] == 2 and rows["spans"] == 3
