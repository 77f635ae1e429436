import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session():
    from bosun.session import build_session
    return build_session("local[4]", shuffle_partitions=8, app_name="bosun-tests")


@pytest.fixture(scope="session")
def spark():
    yield _session()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the landed sets sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def landed(spark, feed, rows, vessel=None, source=None, batch=2026030102, crew=None):
    """A small landed feed: one row per (payload, _seq) pair given in `rows`.

    The payloads are made up for the tests."""
    import datetime as dt
    data = []
    for i, r in enumerate(rows):
        if isinstance(r, tuple):
            payload, extra = r[0], r[1]
        else:
            payload, extra = r, {}
        data.append((payload, extra.get("vessel", vessel), extra.get("source", source),
                     extra.get("batch", batch), extra.get("seq", i + 1),
                     dt.datetime(2026, 3, 1, 2, 30), extra.get("crew", crew)))
    schema = ("payload string, _vessel_id string, _source string, _batch_id bigint, _seq bigint, "
              "_landed_at timestamp, _crew_member_id string")
    df = spark.createDataFrame(data, schema)
    if feed != "contract_feed":
        df = df.drop("_crew_member_id")
    return df
