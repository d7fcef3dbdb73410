"""Run independent tests concurrently, since Spark leaves most cores idle on tiny inputs.

A test is eligible if it is marked ``together`` and needs only its parameters, ``tmp_path`` and
session-scoped fixtures. These tests run first so that other tests' patches cannot affect them.
"""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_SHARED_FIXTURES = {"spark", "cluster", "sample", "odd", "empty"}
# Fixtures parametrized with the name of a shared fixture.
_SELECTOR_FIXTURES = {"season", "session"}
_OUTCOME_KEY = pytest.StashKey[Future]()


def _get_parameters(item: pytest.Function) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _can_run_concurrently(item: pytest.Function) -> bool:
    required_args = inspect.signature(item.function).parameters.keys()
    available_args = {*_SHARED_FIXTURES, "tmp_path", *_get_parameters(item)}
    return bool(item.get_closest_marker("together")) and required_args <= available_args


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=lambda item: not _can_run_concurrently(item))


@pytest.fixture(scope="session", autouse=True)
def start_together(request, tmp_path_factory):
    def resolve_arg(item: pytest.Function, name: str) -> object:
        if name == "tmp_path":
            return tmp_path_factory.mktemp("together")
        if name in _SHARED_FIXTURES | _SELECTOR_FIXTURES:
            return request.getfixturevalue(_get_parameters(item).get(name, name))
        return _get_parameters(item)[name]

    pool = ThreadPoolExecutor(6)
    for item in filter(_can_run_concurrently, request.session.items):
        arg_names = inspect.signature(item.function).parameters
        item.stash[_OUTCOME_KEY] = pool.submit(
            item.function, *(resolve_arg(item, name) for name in arg_names)
        )
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True
