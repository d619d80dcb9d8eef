"""Exceptions for expected job failures."""


class JobError(Exception):
    """Raised when a job's input or output fails validation. The message tells the operator what to do next."""


class ReconciliationError(JobError):
    """Raised when stored data does not reconcile with its input."""
