"""Exceptions that fail a job. Invalid rows never fail a job; they are reported and skipped."""


class PagemillError(RuntimeError):
    """Base class for errors raised by this package."""


class MissingInputError(PagemillError):
    """A job has nothing to work on: no manifest, no training pages, no saved model."""


class OutputExistsError(PagemillError):
    """Writing to the output location would overwrite existing data."""


class NotConvergedError(PagemillError):
    """Training reached the iteration limit without converging."""


class SetupError(PagemillError):
    """The cluster is missing a prerequisite, such as a shared directory or an OCR engine."""
