"""Exceptions raised by the library."""


class TillwiseError(Exception):
    """Base class for all Tillwise exceptions."""


class ConfigurationError(TillwiseError, ValueError):
    """Raised when a setting, metric name or product dimension is invalid."""


class UnknownTenantError(TillwiseError, LookupError):
    """Raised when the requested tenant is not configured."""


class MissingTableError(TillwiseError, LookupError):
    """Raised when a required table does not exist."""


class SchemaError(TillwiseError, ValueError):
    """Raised when a table is missing a column or has a column of the wrong type."""


class PublishError(TillwiseError, RuntimeError):
    """Raised when publishing new results fails; previously published results are unchanged."""


class TenantsFailedError(TillwiseError, RuntimeError):
    """Raised when any tenant fails to refresh; ``failures`` maps tenant names to their errors."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
        self.failures = failures
