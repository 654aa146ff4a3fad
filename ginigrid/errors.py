"""Exceptions raised for invalid configuration, input or stored data."""


class GinigridError(Exception):
    """Base class for data and configuration errors, as opposed to bugs in the code."""


class SetupError(GinigridError):
    """A setting or argument is missing or invalid."""


class LayoutError(GinigridError):
    """An input is missing a file, column or position that its layout requires."""


class DuplicateKeyError(GinigridError):
    """A table that must have one row per key contains duplicate keys."""


class IncompleteOutputError(GinigridError):
    """A stored table is required, but the job that writes it has not finished."""


class TooManyRowsError(GinigridError):
    """A configuration or metadata table, such as a file listing, exceeds its row limit."""
