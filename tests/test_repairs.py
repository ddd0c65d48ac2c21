"""Tests for repairing non-standard timestamp and point formats. Malformed values are synthetic."""

from tests.awkward import write_tables
from tests.comparing import assert_matches_sql
from tests.examples import record
from tripyard.plain_sql import load_sql
from tripyard.plans.quality.validation import run_repair_records

REPAIRED_TIMES = {
    "2018-03-25T02:30:15Z": "2018-03-25 02:30:15",
    "2018-03-25T02:30": "2018-03-25 02:30:00",
    " 2018-03-25 02:30:15.999 ": "2018-03-25 02:30:15",
    "05.03.2018 02:30": "2018-03-05 02:30:00",
    "2018/03/25 02:30:15": "2018-03-25 02:30:15",
    "2018-03-25": "2018-03-25 00:00:00",
    "1521945015": "2018-03-25 02:30:15",
}
UNCHANGED_TIMES = [
    "2018-03-25 02:30:15",
    "2018-03-25T02:30:15+02:00",
    "30.02.2018 10:00",
    "03/05/2018",
    "0000-01-01",
    "9" * 19,
    "soon",
    "",
    None,
]
REPAIRABLE_POINTS = [
    "point (7.50 -45)",
    "POINT(7.50 -45)",
    " POINT ( 7.50  -45 ) ",
    "POINT (7.50, -45)",
    "POINT (7.50 -45 12.5)",
    "POINT (7.50 -45",
    "7.50 -45",
]
UNCHANGED_POINTS = [
    "POINT (7.5 45)",
    "POINT (7,5 45)",
    "POINT (7.5)",
    "POINT (NaN NaN)",
    "",
    None,
]


def test_report_lists_every_repair(spark, tmp_path):
    records = [record(1, time=text) for text in [*REPAIRED_TIMES, *UNCHANGED_TIMES]]
    records += [
        ("much too long", None, text, None, None)
        for text in REPAIRABLE_POINTS + UNCHANGED_POINTS
    ]
    rows = [(1, line_no, *fields) for line_no, fields in enumerate(records, 1)]
    data_dir = write_tables(tmp_path, {"raw_trips": rows})
    report_df = run_repair_records(spark, data_dir)
    assert report_df.count() == len(REPAIRED_TIMES) + len(REPAIRABLE_POINTS)
    assert_matches_sql(
        report_df, data_dir, load_sql("tripyard.plans.quality", "repair_records")
    )
