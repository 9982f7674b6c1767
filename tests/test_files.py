"""Scans of raw files: notes above the header, region in the file name, values between white space."""

from pyspark.sql.types import DoubleType, LongType, StructField, StructType
from lumenfold.plans.sensors import load_text_log
from lumenfold.sources.files import read_tagged_csv, read_whitespace_rows


def test_csv_with_a_note_and_the_region_in_its_name(spark, tmp_path):
    # Made-up rates; every file has a line above the header. One region has two files, one has a file that is no table.
    folder = tmp_path / "sent files"
    (folder / "rates_West+Coast").mkdir(parents=True)
    (folder / "rates_North East.csv").write_text('Rates,Both sexes\nArea, Year \nAland,2001\n"B, ""land""\nor B",2002\n')
    (folder / "rates_West+Coast" / "1").write_text("Rates,Both sexes\nArea, Year \nCland,\n")
    (folder / "rates_West+Coast" / "2").write_text("Rates,Both sexes\nArea, Year \n Dland ,2003\nCland,\n")
    (folder / "rates_South.csv").write_bytes(b"\x00\x01 no table\n\xff\xfe,7\n")
    (folder / "rates_Unwanted.csv").write_text("Rates\nArea, Year \nEland,2001\n")
    (folder / "notes.csv").write_text("not a region's file\n")
    regions = spark.createDataFrame([("North East",), ("West+Coast",), ("South",), ("Lost",), ("Lost",)], "region string")
    found = read_tagged_csv(spark, str(folder), ["Area", " Year "], "region", r"^rates_([^/]+?)(?:\.csv)?(?:/|$)", regions, f"{tmp_path}/out")
    assert found.rows.columns == ["Area", "Year", "region"]
    west = "West+Coast"
    expected = [("Aland", "2001", "North East"), ('B, "land"\nor B', "2002", "North East"), ("Cland", None, west), ("Cland", None, west), (" Dland ", "2003", west)]
    assert sorted(map(tuple, found.rows.collect()), key=str) == sorted(expected, key=str)
    report = {r.region: (r.files, r.readable, r.rows, r.status) for r in found.files.collect()}
    assert report == {"North East": (1, 1, 2, "loaded"), west: (2, 2, 3, "loaded"), "South": (1, 0, 0, "unreadable"), "Lost": (0, 0, 0, "missing")}


def test_values_between_white_space(spark, tmp_path):
    (tmp_path / "log.txt").write_text("1 0.5  -3\n\n  2\t1e2 x \n3\n")
    schema = StructType([StructField("unit", LongType()), StructField("a", DoubleType()), StructField("b", DoubleType())])
    assert [tuple(r) for r in read_whitespace_rows(spark, str(tmp_path), schema).orderBy("unit").collect()] == [(1, 0.5, -3.0), (2, 100.0, None), (3, None, None)]


def test_text_log_without_header(spark, tmp_path):
    # Made-up log: runs of blanks and tabs, a blank line, a repeated line, NaN and a word in place of a number.
    values = [str(i / 4) for i in range(24)]
    first = " 3\t 7  " + "   ".join(values) + " \t"
    odd = "3 8 NaN broken " + " ".join(values[2:])
    (tmp_path / "log.txt").write_text("\n".join([first, "  ", odd, first]) + "\n")
    rows = load_text_log(spark, f"{tmp_path}/log.txt").orderBy("cycle").collect()
    assert [tuple(r) for r in rows[:2]] == [(3, 7, *[i / 4 for i in range(24)])] * 2
    assert tuple(rows[2]) == (3, 8, None, None, *[i / 4 for i in range(2, 24)])
