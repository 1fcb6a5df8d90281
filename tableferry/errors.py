"""Exceptions for problems the caller must fix, as opposed to Spark or database failures."""


class LoadError(Exception):
    """An operation was rejected because it could not be performed safely."""


class ControlError(LoadError):
    """A source's control row is missing or invalid."""


class LayoutError(LoadError):
    """A partition layout is incompatible with the source or the existing target."""


class SchemaError(LoadError):
    """The source types cannot be converted to the target schema without data loss."""
