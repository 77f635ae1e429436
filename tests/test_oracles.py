"""Queries compared with cross-check SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from bosun import params
from bosun.operators.landing import PAYLOAD_SHAPES_SQL, parse_landed_payloads
from bosun.sources.feeds import read_feeds


def _duck(root):
    con = duckdb.connect()
    for feed in params.ALL_FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{root}/{feed}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_shapes_match_duckdb_sql(spark, data_dir, folder):
    root = os.path.normpath(os.path.join(data_dir, folder))
    ours = sorted(tuple(r) for r in parse_landed_payloads(read_feeds(spark, root)).collect())
    theirs = sorted(tuple(r) for r in _duck(root).execute(PAYLOAD_SHAPES_SQL).fetchall())
    assert ours == theirs
