"""Tests that large files read in input splits follow the same load rules as landed files."""

from datetime import date

import pytest

from tests.support.compare import assert_same_rows
from tillhouse.entities import ATTENDANCE, DEVICE_EVENT, EXPENSE, REVENUE, SALE
from tillhouse.sources.large_files import large_file_parser, list_large_files
from tillhouse.warehouse.loads import failed_files, load_new_files


@pytest.fixture
def load(spark, warehouse, tmp_path):
    stage_dir = tmp_path / "stage"
    stage_dir.mkdir()

    def write_and_load(entity, file_contents: dict[str, str], multi_line: bool = False):
        for name, body in file_contents.items():
            (stage_dir / name).write_bytes(body.encode())
        files = list_large_files(spark, str(stage_dir))
        parser = large_file_parser(str(stage_dir), multi_line)
        return load_new_files(warehouse, entity, files, parser=parser)

    return write_and_load


def test_invalid_value_in_one_split_rejects_entire_file(load, warehouse, settings):
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    sales = [
        (f"S{n}", "A", 'Pan, 9"', n, 1.5, 2.5, None, date(2025, 1, 1))
        for n in range(1000)
    ]
    valid_csv = "header\n" + "".join(
        f'S{n},A,"Pan, 9""",{n},1.5,2.5,,2025-01-01\n' for n in range(1000)
    )
    file_contents = {
        "good [1] a+b 5%é.csv": valid_csv,
        "bad.csv": valid_csv + "S,A,Pan,many\n",
    }
    assert_same_rows(load(SALE, file_contents), sales)
    (failed_file,) = failed_files(warehouse, SALE).collect()
    assert failed_file.file_path.endswith("bad.csv")
    assert (failed_file.records, failed_file.bad_records) == (1001, 1)
    assert load(SALE, {}).isEmpty()


def test_parses_null_markers_and_quoted_line_breaks(load):
    body = 'header\nX1,NULL,"",2.5,NULL," two\nlines\\"\n'
    loaded_df = load(EXPENSE, {"claims.csv": body})
    assert_same_rows(loaded_df, [("X1", None, None, 3, None, " two\nlines\\")])


def test_reports_every_file_and_rejects_unterminated_quote(load, warehouse):
    # The last file is intentionally truncated.
    file_contents = {
        "a.csv": "header\n",
        "b.csv": "header\nS1\n",
        "c.csv": 'header\nS2,"A\nS3,B\n',
    }
    assert [row.sales_id for row in load(SALE, file_contents).collect()] == ["S1"]
    history = warehouse.load_history(SALE).read().orderBy("file_path").collect()
    assert [row.status for row in history] == ["empty", "ok", "unreadable"]


def test_loads_multiline_json(load):
    loaded_df = load(
        ATTENDANCE, {"pretty.json": '[\n{"status":\n"Absent"}\n]'}, multi_line=True
    )
    assert_same_rows(loaded_df, [(None, None, None, "Absent")])


def test_preserves_quotes_when_quoting_is_disabled(load):
    loaded_df = load(
        REVENUE, {"revenue.csv": 'header\r\nR1,"A, 7 ,2025-01-01,North"\r\n'}
    )
    assert_same_rows(loaded_df, [("R1", '"A', " 7 ", date(2025, 1, 1), 'North"')])


def test_malformed_json_line_rejects_entire_file(load):
    # The second file is intentionally truncated.
    valid_json = (
        '{"date": "2025-01-01"}\n[{"status": "Absent"}, {"employee_id": "E1"}]\n'
    )
    loaded_df = load(
        ATTENDANCE, {"good.json": valid_json, "cut.json": valid_json + '{"date": "20'}
    )
    expected = [
        (None, date(2025, 1, 1), None),
        (None, None, "Absent"),
        ("E1", None, None),
    ]
    assert_same_rows(loaded_df.drop("shift_time"), expected)


def test_skips_malformed_events_without_rejecting_file(load):
    # The second and third lines are intentionally invalid.
    body = '{"event_id": 1}\nnot json\n{"event_id": "bad"}\n{"event_id": 2.5}\n'
    assert_same_rows(
        load(DEVICE_EVENT, {"events.json": body}).select("event_id"), [(1,), (3,)]
    )
