"""Exported readings of several layouts. All files are made up for the test."""

from __future__ import annotations

import pytest

from tribo.sources.exports import read_readings

FIRST = "UDI,Product ID,Type ,Air temperature [K], Process temperature [K],Rotational speed [rpm],Torque [Nm],Tool wear [min],Target,Failure Type"
SECOND = "id,Machine failure,Tool wear [min],Torque [Nm],Rotational speed [rpm],Process temperature [K],Air temperature [K],Type,Note,Note"


@pytest.fixture
def write(tmp_path):
    def write(name: str, text: str, charset: str = "utf-8") -> str:
        (tmp_path / name).write_bytes(text.encode(charset))
        return str(tmp_path)

    return write


def test_layouts_and_character_sets_mix(spark, write):
    write("a b%20.csv", FIRST + '\r\n1,"가,나 ""x""\n두 줄",　L ,300.1,310,1500,40.5,7,0,No Failure\r\n1,x,가,,NaN,,NaN,,1,\r\n', "cp949")
    write("empty.csv", "")
    write("header.csv", SECOND + "\n")
    folder = write("b.csv", "﻿" + SECOND + '\n2,0,3,nan,1400.0,309.5,299,"  m ","a\n\n2,0",ü\n3,1,4,41,1,2,3," ",,\n')
    rows = sorted((tuple(r) for r in read_readings(spark, folder).collect()), key=str)
    assert rows == sorted([
        (1, "L", 300.1, 310.0, 1500, 40.5, 7, 0),
        (1, "가", None, None, None, None, None, 1),
        (2, "m", 299.0, 309.5, 1400, None, 3, 0),
        (3, None, 3.0, 2.0, 1, 41.0, 4, 1),
    ], key=str)


@pytest.mark.parametrize("column", ["Type", "Torque [Nm]"])
def test_a_file_without_a_column_is_refused_by_name(spark, write, column):
    write("good.csv", SECOND + "\n")
    folder = write("bad.csv", SECOND.replace(column, "Other") + "\n1,2,3,4,5,6,7,8,9,10\n")
    with pytest.raises(ValueError, match=f"bad.csv has no column {column.split()[0]}"):
        read_readings(spark, folder)


def test_no_rows(spark, write):
    assert read_readings(spark, write("empty.csv", "")).count() == 0
