import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    s = (SparkSession.builder.master("local[*]").appName("headcount-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    from headcount.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(s, str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    from headcount.session import scratch_path

    return lambda name: scratch_path(spark, name)


READINGS_SCHEMA = ("seq bigint, site_id bigint, place string, ts timestamp_ntz, occupancy int, "
                   "capacity int, entries int, exits int, received_at timestamp_ntz")


def make_readings(spark, rows):
    """Readings from (seq, site_id, place, ts, occupancy) tuples; other values NULL or ts."""
    full = [(seq, site, place, ts, occ, 100, None, None, ts) for seq, site, place, ts, occ in rows]
    return spark.createDataFrame(full, READINGS_SCHEMA)
