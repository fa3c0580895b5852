"""Folders of weekly CSV files: reading real files, and archives that restore the history."""

import datetime as dt
import time

from headcount.plans import jobs
from headcount.testing import rows_of

# Invented lines: a correction of 08:00, a cut-off payload, None, a repeated name and escaped quotes.
LINES = [
    '''monday,08:00,"{'Gym': (5, 40), 'Pool': (7, 30)}"''',
    '''monday,08:00,"{'Gym': (-2, 40, None, 3)}"''',
    '''monday,08:30,"{'Gym': (5, 40"''',
    '''monday,09:00,''',
    '''sunday,09:30,"{""D'Or, 1+1"": (1, 2), 'a\\\\b': (3, 4), 'a\\\\b': (6, 4)}"''',
]


def _folder(tmp_path, end):
    (tmp_path / "7").mkdir()
    (tmp_path / "7" / "sala ñ+_2025_semana_01.csv").write_bytes((end.join(LINES) + end).encode())
    return str(tmp_path)


def test_reads_files_by_line_under_both_week_rules(spark, tmp_path, scratch):
    for end in ("\n", "\r\n"):
        (tmp_path / repr(end)[1:-1].replace("\\", "-")).mkdir()
        folder = _folder(tmp_path / repr(end)[1:-1].replace("\\", "-"), end)
        quarantine = scratch("quarantine")
        for rule, monday in (("iso", dt.datetime(2024, 12, 30)), ("monday_first", dt.datetime(2025, 1, 6))):
            found = jobs.load_weekly_folder(spark, folder, quarantine, rule).collect()
            assert {(r.place, r.ts - monday, r.occupancy, r.capacity, r.entries, r.exits, r.line_no) for r in found} == {
                ("Gym", dt.timedelta(hours=8), 0, 40, None, 3, 2),
                ("D'Or, 1+1", dt.timedelta(days=6, hours=9.5), 1, 2, None, None, 5),
                ("a\\b", dt.timedelta(days=6, hours=9.5), 6, 4, None, None, 5)}
            assert {(r.site_id, r.file_name) for r in found} == {(7, "sala ñ+_2025_semana_01.csv")}
        assert {(r.line_no, r.reason) for r in spark.read.parquet(quarantine).collect()} == {
            (3, "bad_payload"), (4, "null_payload")}


def test_archive_restores_every_reading_and_a_rerun_changes_nothing(spark, data_dir, scratch):
    tables_dir, folder = f"{data_dir}/sf0.001", scratch("archive")
    stored = jobs.dedup_keep_last(spark, tables_dir).selectExpr(
        "site_id", "place", "ts", "if(occupancy < 0, 0, occupancy) occupancy", "capacity",
        "if(exits is null, null, entries) entries", "if(entries is null, null, exits) exits")
    expected = rows_of(stored.toPandas(), stored.columns)
    for _ in range(2):
        restored = jobs.restore_weekly_archive(spark, tables_dir, folder)
        assert rows_of(restored.select(stored.columns).toPandas(), stored.columns) == expected
