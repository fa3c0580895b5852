"""Weekly log lines: validation, decoding, later-line-wins and the round trip through export."""

import datetime as dt

LINE_SCHEMA = "line_id bigint, site_id bigint, file_name string, line_no int, day string, time string, payload string"
F1 = "landing/7/gym_2022_semana_52.csv"


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _python_accepts(payload):
    import ast

    if payload is None:
        return False
    try:
        value = ast.literal_eval(payload)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return False
    return isinstance(value, dict) and all(
        isinstance(k, str) and isinstance(v, tuple) and len(v) in (2, 4)
        and all(type(x) is int for x in v) for k, v in value.items())


def test_refresh_loads_a_late_file_whose_days_are_stored_already(spark, scratch):
    # Invented files: week 53 of 2022 and week 1 of 2023 hold the same days.
    from headcount.operators.merge import refresh_from_logs, stored_log_readings

    late = (1, 7, "landing/7/gym_2022_semana_53.csv", 1, "monday", "08:00", "{'A': (1, 2)}")
    early = [(2, 7, "landing/7/gym_2023_semana_01.csv", 1, "monday", "08:30", "{'A': (3, 2)}"),
             (3, 7, "landing/7/gym_2023_semana_02.csv", 1, "monday", "08:30", "{'A': (4, 2)}")]
    path = scratch("late-file")
    assert refresh_from_logs(spark, lines(spark, early), path) == 2
    assert refresh_from_logs(spark, lines(spark, [late, *early]), path) == 1
    assert stored_log_readings(spark, path).count() == 3
