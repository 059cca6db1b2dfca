"""Fault injection helpers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class InjectedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashing(
    owner: object, method: str, when: Callable[..., bool] | None = None
) -> Iterator[None]:
    """Inject a crash on ``method`` calls matching ``when`` (default: all) and assert the block raises."""
    original = getattr(owner, method)

    def inject_crash(*args, **kwargs):
        if when is None or when(*args, **kwargs):
            raise InjectedCrash("injected crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="injected crash"
    ):
        patch.setattr(owner, method, inject_crash)
        yield


def into_the_ledger(source: str, target: str) -> bool:
    """Match the move into the ledger that finalizes a commit, after all its rows are in place."""
    return "/ledger/" in target
