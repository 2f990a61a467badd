"""Exception types that callers can handle separately."""


class TaktlineError(Exception):
    """Base class for all errors raised by this library."""


class MissingInputError(TaktlineError):
    """A required table, column or setting is missing."""


class DataQualityError(TaktlineError):
    """A data quality check failed, so nothing was published."""


class PublishConflictError(TaktlineError):
    """A concurrent writer published first. Retrying the job builds on that writer's tables."""
