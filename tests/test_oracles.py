"""Every job that has a ``*_SQL`` statement beside it returns what that statement returns.

Run over the smallest scale and over the copy of the tables with nulls and repeated keys.
"""

import importlib
import pkgutil

import pytest

import flowtally.plans
from tests.compare import assert_same
from tests.conftest import duck_for


def _pairs():
    out = []
    for info in pkgutil.iter_modules(flowtally.plans.__path__):
        mod = importlib.import_module(f"flowtally.plans.{info.name}")
        for const in dir(mod):
            if const.endswith("_SQL") and not const.startswith("_"):
                fn = getattr(mod, const[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, const), id=f"{info.name}.{fn.__name__}"))
    return out


_DUCKS = {}


@pytest.mark.parametrize("fn,sql", _pairs())
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_matches_sql(spark, which, fn, sql):
    from tests.conftest import data_root
    root = data_root(which)
    if which not in _DUCKS:
        _DUCKS[which] = duck_for(root)
    assert_same(fn(spark, root), _DUCKS[which], sql)
