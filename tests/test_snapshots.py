"""API snapshots: first entry per id, completeness gate, collector lines."""

import datetime as dt

from headcount.sources import snapshots as snaps

SNAP_SCHEMA = "seq bigint, site_id bigint, ts timestamp_ntz, fetched_at timestamp_ntz, body string"
PLACE_SCHEMA = "place_id bigint, site_id bigint, place string, api_id int, capacity int, active_from timestamp_ntz"
T0 = dt.datetime(2024, 1, 8, 9, 0)


def _places(spark):
    return spark.createDataFrame([
        (11, 5, "Gym", 1, 100, dt.datetime(2023, 1, 1)),
        (12, 5, "Sala d'Aigua", 2, 50, dt.datetime(2023, 1, 1)),
        (13, 5, "Late Room", 3, 10, dt.datetime(2024, 1, 8, 12, 0)),
    ], PLACE_SCHEMA)


def _snapshots(spark):
    # Invented API bodies: a complete one with a repeated and an unknown id, one missing a place,
    # one with zeros and nulls, a cut-off body, an error page, a null body and an exact replay.
    full = ('[{"IdRecinto": 2, "Ocupacion": -1, "Aforo": 50, "Entradas": 3, "Salidas": 4}, '
            '{"IdRecinto": 1, "Ocupacion": 7, "Aforo": 100, "Entradas": 1, "Salidas": 0}, '
            '{"IdRecinto": 1, "Ocupacion": 99, "Aforo": 100}, {"IdRecinto": 77, "Ocupacion": 5}]')
    rows = [
        (1, 5, T0, T0, full),
        (1, 5, T0, T0, full),
        (2, 5, T0, T0, '[{"IdRecinto": 1, "Ocupacion": 4, "Aforo": 100, "Entradas": 0, "Salidas": 0}]'),
        (3, 5, T0, T0, '[{"IdRecinto": 1, "Ocupacion": 0, "Aforo": 0, "Entradas": 0, "Salidas": 0}, '
                       '{"IdRecinto": 2, "Ocupacion": null, "Aforo": 50, "Nombre": "x"}]'),
        (4, 5, T0, T0, '[{"IdRecinto": 1, "Ocupacion": 4, "Af'),
        (5, 5, T0, T0, '<html><body>503</body></html>'),
        (6, 5, T0, T0, None),
    ]
    return spark.createDataFrame(rows, SNAP_SCHEMA)


def test_normalize_first_entry_wins(spark):
    out = {(r.seq, r.place): (r.occupancy, r.capacity, r.entries, r.exits)
           for r in snaps.normalize_snapshots(_snapshots(spark), _places(spark)).collect()}
    assert out == {
        (1, "Gym"): (7, 100, 1, 0), (1, "Sala d'Aigua"): (-1, 50, 3, 4),
        (2, "Gym"): (4, 100, 0, 0),
        (3, "Gym"): (0, 0, 0, 0), (3, "Sala d'Aigua"): (None, 50, None, None),
    }


def test_complete_gate(spark):
    out = {r.seq: (r.configured, r.found, r.complete)
           for r in snaps.complete_snapshots(_snapshots(spark), _places(spark)).collect()}
    assert out == {1: (2, 2, True), 2: (2, 1, False), 3: (2, 2, True),
                   4: (2, 0, False), 5: (2, 0, False), 6: (2, 0, False)}


def test_collect_lines(spark):
    out = {r.seq: (r.iso_year, r.iso_week, r.day, r.time, r.payload)
           for r in snaps.collect_snapshots(_snapshots(spark), _places(spark)).collect()}
    assert out == {
        1: (2024, 2, "monday", "09:00", "{'Gym': (7, 100, 1, 0), \"Sala d'Aigua\": (-1, 50, 3, 4)}"),
        3: (2024, 2, "monday", "09:00", "{'Gym': (0, 0, 0, 0), \"Sala d'Aigua\": (None, 50, None, None)}"),
    }
    s = snaps.collect_summary(_snapshots(spark), _places(spark)).collect()[0]
    assert (s.written, s.incomplete, s.malformed) == (2, 1, 3)


def test_configured_count_follows_activation(spark):
    later = dt.datetime(2024, 1, 8, 12, 0)
    body = '[{"IdRecinto": 1}, {"IdRecinto": 2}]'  # made up for the test
    rows = spark.createDataFrame([(1, 5, T0, T0, body), (2, 5, later, later, body), (3, 6, T0, T0, body)], SNAP_SCHEMA)
    out = {r.seq: (r.configured, r.found, r.complete) for r in snaps.complete_snapshots(rows, _places(spark)).collect()}
    assert out == {1: (2, 2, True), 2: (3, 2, False), 3: (0, 0, True)}


def test_places_that_share_an_id_are_all_found(spark):
    places = _places(spark).unionByName(spark.createDataFrame(
        [(14, 5, "Gym Annex", 1, 20, dt.datetime(2023, 1, 1))], PLACE_SCHEMA))
    out = {r.seq: (r.configured, r.found, r.complete) for r in snaps.complete_snapshots(_snapshots(spark), places).collect()}
    assert out[1] == (3, 3, True) and out[2] == (3, 2, False)
    read = snaps.complete_readings(_snapshots(spark), places).where("seq = 1").collect()
    assert {r.place: r.occupancy for r in read} == {"Gym": 7, "Gym Annex": 7, "Sala d'Aigua": -1}


def test_text_after_the_array_makes_a_body_malformed(spark):
    import datetime as dt

    # Invented bodies.
    t = dt.datetime(2024, 1, 8, 8, 0)
    df = spark.createDataFrame([(1, 1, t, t, '[{"IdRecinto": 1}] '), (2, 1, t, t, '[{"IdRecinto": 1}] <html>')],
                               "seq bigint, site_id bigint, ts timestamp_ntz, fetched_at timestamp_ntz, body string")
    assert {r.seq: r.valid for r in snaps.distinct_snapshots(df).collect()} == {1: True, 2: False}
