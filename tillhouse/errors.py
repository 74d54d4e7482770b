"""Exceptions that callers of load jobs are expected to handle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


class TillhouseError(Exception):
    """Base class for expected errors, all of which leave published data unchanged."""


class MissingSettingError(TillhouseError):
    """One or more required settings are missing."""

    def __init__(self, *names: str):
        super().__init__(f"missing setting: {', '.join(names)}")
        self.names = names


class MissingSourceError(TillhouseError):
    """The source data was not found at the given location."""


class MissingColumnsError(TillhouseError):
    """The input is missing a required column that has no default."""


class ConcurrentPublishError(TillhouseError):
    """A concurrent job published first; this job must retry from the newer release."""


class IncompleteWriteError(TillhouseError):
    """The rows read back from a table do not match the rows written to it."""


class ConstraintViolationError(TillhouseError):
    """Rows violate the warehouse's constraints and cannot be published."""

    def __init__(self, violations: Iterable[Mapping]):
        self.findings = list(violations)
        super().__init__(f"constraints violated: {self.findings}")


def require_settings(**settings: object) -> None:
    """Raise `MissingSettingError` listing any settings that are None or empty."""
    missing = [name for name, value in settings.items() if not value]
    if missing:
        raise MissingSettingError(*missing)
