"""Fault injection for interrupting a job at a chosen call."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import pytest


@contextmanager
def stopping_at(
    owner: object, name: str, when: Callable[..., bool], afterwards: bool = False
) -> Iterator[None]:
    """Patch ``owner.name`` to raise if its arguments satisfy ``when``, and expect that failure.

    If ``afterwards`` is true, the original call completes before the error is raised.
    """
    original = getattr(owner, name)

    def inject_failure(*args: object) -> None:
        should_fail = when(*args)
        if afterwards or not should_fail:
            original(*args)
        if should_fail:
            raise OSError("stopped on purpose")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
