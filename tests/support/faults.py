"""Fault injection for simulating a job crash at a specific point."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class InjectedFailure(Exception):
    pass


@contextmanager
def stop_at(owner, name, call=1, after=False):
    """Patch a function or method to raise ``InjectedFailure`` on call number ``call``.

    The failure is raised before that call runs, or once it has returned if ``after`` is set.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure(f"stopped at {name}")

    with patch.object(owner, name, wrapper):
        yield
