"""Exceptions raised by sensorlake jobs."""


class MissingInputError(FileNotFoundError):
    """A required input table or model does not exist."""


class TooFewRowsError(ValueError):
    """The input has too few usable rows for training."""


class ArchivedDateError(ValueError):
    """A job would overwrite an archived Silver date partition."""


class SplitBatchError(ValueError):
    """Records for a numbered batch arrived after that batch, or a later one, was processed."""
