import math
import os
import tempfile

import duckdb
import pytest

from meterlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="meterlens-test-")
    s = build_session("local[8]", shuffle_partitions=8, checkpoint_dir=scratch)
    yield s
    s.stop()


TABLES = ("readings", "reading_files", "predictions", "embeddings")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, key=1, rel=1e-6):
    """Spark rows equal DuckDB rows, matched on the first ``key`` columns.

    Doubles compare within a relative tolerance; everything else exactly.
    """
    a = rows_of_spark(df, 12)
    b = rows_of_duck(con, sql, 12)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    da = {r[:key]: r for r in a}
    db = {r[:key]: r for r in b}
    assert len(da) == len(a) and len(db) == len(b), "key is not unique"
    assert set(da) == set(db), f"keys differ: {list(set(da) ^ set(db))[:5]}"
    bad = [(da[k], db[k]) for k in da if not _close_row(da[k], db[k], rel)]
    for x in bad[:5]:
        print("mismatch", x)
    assert not bad, f"{len(bad)} rows differ"


def _close(x, y, rel):
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9)
    if isinstance(y, float) and isinstance(x, (int,)):
        return math.isclose(float(x), y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def _close_row(ra, rb, rel):
    return len(ra) == len(rb) and all(_close(a, b, rel) for a, b in zip(ra, rb))
