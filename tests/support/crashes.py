"""Simulate a job crash after a table's data files are written but before they are committed."""

from contextlib import contextmanager

from quotesieve.sources.filesystem import create_text

_folders_to_fail = set()


class SimulatedCrash(Exception):
    pass


def create_text_or_crash(spark, path, content):
    """Stands in for ``filesystem.create_text`` throughout the tests."""
    if path.rpartition("/commits/")[0] in _folders_to_fail:
        raise SimulatedCrash(path)
    create_text(spark, path, content)


@contextmanager
def crash_on_commit(table_folder):
    _folders_to_fail.add(str(table_folder))
    try:
        yield
    finally:
        _folders_to_fail.remove(str(table_folder))
