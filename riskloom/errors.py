"""Exceptions for expected job failures."""


class RiskloomError(Exception):
    """Base class for all riskloom errors."""


class MissingInputError(RiskloomError):
    """A required extract, table, month or champion model does not exist."""


class InvalidDataError(RiskloomError):
    """An input exists but fails validation."""


class GovernanceError(RiskloomError):
    """Continuing would violate a modelling rule, such as the minimum recall or the ban on data leakage."""
