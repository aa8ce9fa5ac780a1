from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.inputs import LABEL_TEXT
from wayfare.operators import codebook


def _labels(spark, text, name="labels/base.sas"):
    return spark.createDataFrame([(name, text)], "file_name string, content string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lines_keep_numbering_with_either_ending(spark):
    for text in (LABEL_TEXT, LABEL_TEXT.replace("\n", "\r\n")):
        lines = codebook.label_lines(_labels(spark, text)).orderBy("line_no").collect()
        assert len(lines) == LABEL_TEXT.count("\n")
        assert lines[0]["value"] == "libname fmt 'somewhere' ;"
        assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))


def test_lines_keep_empty_inner_lines_and_inner_cr(spark):
    lines = codebook.label_lines(_labels(spark, "a\r\n\r\nb\rc\r")).orderBy("line_no").collect()
    assert [r["value"] for r in lines] == ["a", "", "b\rc"]


def test_every_layout_parses(spark):
    for text in (LABEL_TEXT, LABEL_TEXT.replace("\n", "\r\n")):
        lf = _labels(spark, text)
        assert _rows(codebook.country_codes(lf)) == [(7, "FAR ISLES, THE"), (100, "NORTHLAND"), (101, "NORTHLAND")]
        assert _rows(codebook.port_codes(lf)) == [("007", "A=B; C"), ("P01", "KING'S QUAY, SA"), ("PQ", "SHORT CODE")]
        assert _rows(codebook.mode_codes(lf)) == [(1, "Air"), (9, "Unstated")]
        assert _rows(codebook.state_codes(lf)) == [("99", "OTHER"), ("SA", "STATE_0"), ("SB", "STATE_1")]
        assert _rows(codebook.visa_codes(lf)) == [(1, "Work"), (2, "Holiday")]


def test_later_line_wins_and_base_file_is_smallest(spark):
    lf = spark.createDataFrame(
        [
            ("b.sas", "value i94addrl\n'SA'='NEW'\n"),
            ("a.sas", "value i94addrl\n'SA'='OLD'\n'SA'='LATER' ;\n"),
        ],
        "file_name string, content string",
    )
    assert _rows(codebook.state_codes(lf)) == [("SA", "LATER")]
    assert _rows(codebook.state_codes(lf, "b.sas")) == [("SA", "NEW")]


def test_merge_and_diff_of_revisions(spark):
    lf = spark.createDataFrame(
        [
            ("a.sas", "value i94cntyl\n 1 = 'ONE'\n 2 = 'TWO'\nvalue $i94prtl\n 'X1' = 'PORT X'\n"),
            ("b.sas", "value i94cntyl\n 2 = 'TWO (NEW)'\n 3 = 'THREE'\n 1 = 'ONE'\n"),
        ],
        "file_name string, content string",
    )
    merged = _rows(codebook.merged_code_lists(lf))
    assert merged == [
        ("country", "1", "ONE", "b.sas"),
        ("country", "2", "TWO (NEW)", "b.sas"),
        ("country", "3", "THREE", "b.sas"),
        ("port", "X1", "PORT X", "a.sas"),
    ]
    diff = _rows(codebook.label_file_diff(lf))
    assert diff == [
        ("country", "1", "ONE", "ONE", "same"),
        ("country", "2", "TWO", "TWO (NEW)", "changed"),
        ("country", "3", None, "THREE", "added"),
    ]


label_text = st.text(alphabet=string.ascii_uppercase + string.digits + " ,;=#'", min_size=1, max_size=20).filter(
    lambda s: s.strip(" \t") != ""
)
blanks = st.text(alphabet=" \t", max_size=3)


@settings(max_examples=25, deadline=None)
@given(
    entries=st.dictionaries(st.integers(0, 999), label_text, min_size=1, max_size=8),
    pre=blanks, mid=blanks, post=blanks, crlf=st.booleans(),
)
def test_render_then_extract_round_trips(spark, entries, pre, mid, post, crlf):
    lines = ["  value i94cntyl"]
    for code, label in entries.items():
        quoted = label.replace("'", "''")
        lines.append(f"{pre}{code}{mid}={mid}'{quoted}'{post}")
    lines[-1] += " ;"
    text = ("\r\n" if crlf else "\n").join(lines) + "\n"
    got = dict(_rows(codebook.country_codes(_labels(spark, text))))
    assert got == {c: lbl.strip(" \t") for c, lbl in entries.items()}


def test_diff_with_named_files_and_a_single_file(spark):
    lf = spark.createDataFrame(
        [
            ("a.sas", "value i94model\n 1 = 'Air'\n"),
            ("b.sas", "value i94model\n 1 = 'Air (scheduled)'\n 2 = 'Sea'\n"),
            ("c.sas", "value i94model\n 2 = 'Sea'\n"),
        ],
        "file_name string, content string",
    )
    assert _rows(codebook.label_file_diff(lf, "b.sas", "c.sas")) == [("mode", "2", "Sea", "Sea", "same")]
    assert _rows(codebook.label_file_diff(lf, "a.sas", "c.sas")) == [("mode", "2", None, "Sea", "added")]
    only = lf.where("file_name = 'a.sas'")
    assert codebook.label_file_diff(only).count() == 0


port_code = st.text(alphabet=string.ascii_uppercase + string.digits, min_size=2, max_size=3)


@settings(max_examples=15, deadline=None)
@given(
    entries=st.dictionaries(port_code, label_text, min_size=1, max_size=8),
    pad=st.integers(0, 6), tabs=st.text(alphabet=" \t", min_size=0, max_size=3), crlf=st.booleans(),
)
def test_quoted_codes_round_trip(spark, entries, pad, tabs, crlf):
    lines = ["  value $i94prtl"]
    for code, label in entries.items():
        quoted = (label + " " * pad).replace("'", "''")
        lines.append(f"   '{code}'{tabs}={tabs}'{quoted}'")
    lines.append(";")
    text = ("\r\n" if crlf else "\n").join(lines) + "\n"
    got = dict(_rows(codebook.port_codes(_labels(spark, text))))
    assert got == {c: lbl.strip(" \t") for c, lbl in entries.items()}
