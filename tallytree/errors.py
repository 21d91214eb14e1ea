"""User-facing errors that can be fixed by changing an argument or an input."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class TallytreeError(Exception):
    """Base class for user-facing errors."""


class InputError(TallytreeError):
    """An input or setting is missing or invalid."""


class SchemaError(TallytreeError):
    """A table is missing a declared field, or the field has the wrong type."""


class TableExistsError(TallytreeError):
    """A write would replace a committed table, but overwrite was not requested."""


@contextmanager
def checking_sql(what: str) -> Iterator[None]:
    """Re-raise an ``AnalysisException`` from user-supplied SQL as an ``InputError``."""
    try:
        yield
    except AnalysisException as error:
        raise InputError(f"{what} is not valid: {error}") from error
