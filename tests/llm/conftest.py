"""Session fixture covering both join strategies: broadcast and sharded shuffle."""

import pytest


@pytest.fixture(params=["spark", "cluster"])
def session(request):
    return request.getfixturevalue(request.param)
