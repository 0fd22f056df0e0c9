"""Fault injection helpers for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    """Raised to simulate a crash."""


@contextmanager
def failing(
    owner: type, method: str, *, after: bool = False, call: int = 1
) -> Iterator[None]:
    """Inject a failure before or after the method's nth call and assert that the block raises it."""
    original, calls = getattr(owner, method), []

    def failing_method(*args, **kwargs):
        calls.append(None)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("planted failure")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="planted failure"
    ):
        monkeypatch.setattr(owner, method, failing_method)
        yield
