import os

import pytest

from faultscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="faultscope-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def rows(df, digits=6):
    """Sorted plain tuples, floats rounded, for order-free comparison."""
    def norm(v):
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, list):
            return tuple(v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=lambda r: [(x is None, str(x)) for x in r])


def _sort_key(r):
    return [(x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in r]


def same_rows(got, want, rel=1e-9):
    """Order-free equality of row lists, floats compared with a tolerance."""
    import math

    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return None
        return tuple(v) if isinstance(v, list) else v

    a = sorted((tuple(norm(v) for v in r) for r in got), key=_sort_key)
    b = sorted((tuple(norm(v) for v in r) for r in want), key=_sort_key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True
