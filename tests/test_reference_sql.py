"""Every query with reference SQL returns the same rows as that SQL run in DuckDB.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys). The reference SQL sits beside each query as ``<NAME>_SQL``.
"""

import pytest

from setfold.plans import jobs, listener_updates, listeners, new_playlists, people, play_reports, playlist_titles, playlists, recommendations, refits, shared_tables, title_periods
from tests.helpers import compare, data_root, duck

MODULES = (playlists, listeners, shared_tables, jobs, recommendations, listener_updates, new_playlists, title_periods, play_reports, playlist_titles, refits, people)


def _cases():
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                yield pytest.param(getattr(mod, name), getattr(mod, attr), id=name)


CASES = list(_cases())
_connections = {}


def _con(scale):
    if scale not in _connections:
        _connections[scale] = duck(data_root(scale))
    return _connections[scale]


# The 10% sample of the smallest tables holds fewer than ten playlists.
NEEDS_LARGER = {"cluster_playlists"}


@pytest.mark.parametrize("query,sql", CASES)
def test_small_tables(spark, query, sql):
    scale = "sf0.01" if query.__name__ in NEEDS_LARGER else "sf0.001"
    ok, msg = compare(query(spark, data_root(scale)), _con(scale), sql)
    assert ok, msg


def test_too_small_sample_is_refused(spark):
    with pytest.raises(ValueError):
        playlists.cluster_playlists(spark, data_root("sf0.001"))


@pytest.mark.parametrize("query,sql", CASES)
def test_odd_tables(spark, query, sql):
    root = data_root("odd")
    ok, msg = compare(query(spark, root), _con("odd"), sql)
    assert ok, msg
