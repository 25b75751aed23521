"""Fault injection for simulating a node failure at a chosen step of a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

MESSAGE = "made-up failure"


@contextmanager
def crash_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch ``owner.name`` to raise instead of running on invocation number ``call``, and expect the block to fail."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise RuntimeError(MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=MESSAGE):
        patch.setattr(owner, name, fail_on_nth_call)
        yield
