"""Readers of the text layouts and parsers of the '::' lines, on odd made-up input."""

from __future__ import annotations

import os
import tempfile


from ratingseg.sources import dataset, lines, text_layouts


def _write(folder: str, name: str, data: bytes) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_multichar_reader_permissive(spark):
    path = _write(tempfile.mkdtemp(), "x.dat", b"3::short\nx::bad::D\n")
    rows = text_layouts.read_multichar_delimited(spark, path, "a int, b string, c string").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(3, "short", None), (None, "bad", "D")], key=str)


def test_pipe_users_keep_zip_text_and_spaces(spark):
    path = _write(tempfile.mkdtemp(), "u.user", b"1|24|M|engineer|01234\n2|53| F|Student  |\n")
    rows = {r["user_id"]: tuple(r) for r in text_layouts.read_users_pipe(spark, path).collect()}
    assert rows[1] == (1, 24, "M", "engineer", "01234")
    assert rows[2] == (2, 53, " F", "Student  ", None)


def test_latin1_movies(spark):
    flags = "|".join(["0", "1"] + ["0"] * 17)
    text = f'10|Caf\xe9: Part Two (1999)|01-Jan-1999||http://x.test|{flags}\n20|"Quoted" Title (1997)||||{flags}\n'
    path = _write(tempfile.mkdtemp(), "u.item", text.encode("latin-1"))
    rows = {r["movie_id"]: r for r in text_layouts.read_movies_flags(spark, path).collect()}
    assert rows[10]["title"] == "Café: Part Two (1999)" and rows[10]["action"] == 1
    assert rows[20]["title"] == '"Quoted" Title (1997)' and rows[20]["release_date"] is None


def test_layout_detection():
    assert dataset.detect_layout("gs://bucket/ML-1M/") == "1m"
    assert dataset.detect_layout("/data/ml_1m") == "1m"
    assert dataset.detect_layout("/data/ml-100k") == "100k"


def test_rating_lines(spark):
    # Made-up lines: a header, an empty line, short, long, non-numeric, half star, carriage return.
    raw = ["UserID::MovieID::Rating::Timestamp", "", "1::2::3", "1::2::3::4::web", "1::x2::3::4", "5::6::4.5::7", "8::9::1::10\r", " 8 :: 9 ::2:: 11 "]
    df = spark.createDataFrame(list(enumerate(raw)), "line_no bigint, line string")
    got = {r["line_no"]: tuple(r)[1:] for r in lines.parse_rating_lines(df).collect()}
    assert got[0][-1] is False and got[1][-1] is False and got[2][-1] is False and got[4][-1] is False
    assert got[3] == (1, 2, 3.0, 4, True)
    assert got[5] == (5, 6, 4.5, 7, True)
    assert got[6] == (8, 9, 1.0, 10, True)
    assert got[7] == (8, 9, 2.0, 11, True)


def test_user_lines(spark):
    raw = ["1::M::56::4::86850", "2::f::99::21::", "3::M::x::-1::123", "4::M::25", "x::M::25::4::1"]
    df = spark.createDataFrame(list(enumerate(raw)), "line_no bigint, line string")
    got = {r["line_no"]: tuple(r)[1:] for r in lines.parse_user_lines(df).collect()}
    assert got[0] == (1, "M", 56, 4, "86850", True)
    assert got[1] == (2, "f", 99, 21, "", True)
    assert got[2] == (3, "M", None, -1, "123", True)
    assert got[3][-1] is False and got[4][-1] is False


def test_movie_lines(spark):
    raw = [
        "1::No\xebl (1990)::Action| Sci-Fi |IMAX".encode("latin-1"),
        "2::Café (1990)::children's|Film-Noir|".encode("utf-8"),
        b"3::A::B (1990)::Drama",
        b"",
        b"4::Nothing (2000)::(no genres listed)",
    ]
    df = spark.createDataFrame(list(enumerate(raw)), "line_no bigint, line binary")
    got = {r["line_no"]: r for r in lines.parse_movie_lines(df).collect()}
    assert got[0]["title"] == "Noël (1990)" and got[0]["action"] == 1 and got[0]["scifi"] == 1
    assert got[1]["title"] == "CafÃ© (1990)" and got[1]["childrens"] == 0 and got[1]["filmnoir"] == 1
    assert got[2]["title"] == "A" and got[2]["drama"] == 0
    assert got[3]["accepted"] is False and got[3]["title"] is None
    assert got[4]["accepted"] is True and sum(got[4][g] for g in ["action", "drama", "unknown"]) == 0
