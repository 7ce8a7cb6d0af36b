"""Exceptions that prevent a job from publishing its result."""


class DataError(Exception):
    """Base class for errors caused by invalid data or storage state."""


class MissingTableError(DataError, LookupError):
    """A table has not been built or has been dropped."""


class InvalidSourceExportError(DataError):
    """An export cannot be loaded without mis-mapping or losing values."""


class HeaderMismatchError(InvalidSourceExportError):
    """An export does not begin with the expected header."""


class ReconciliationError(DataError):
    """Rows were lost or duplicated between two layers."""


class QualityError(DataError):
    """A hard data quality check failed."""


class ExportError(DataError):
    """Exported files do not match the source table when read back."""


class CatalogError(DataError):
    """A name that the warehouse needs is taken by something else."""
