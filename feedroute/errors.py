"""Errors raised before or while a job runs.

All but :class:`PartialAppendError` are raised before anything is written, so a
caller that catches one knows the target tables are untouched.
"""


class FeedrouteError(Exception):
    """Base class of the errors raised by this library."""


class DimensionError(FeedrouteError):
    """The label table cannot serve as a one-row-per-key lookup."""


class SchemaMismatchError(FeedrouteError):
    """Input files or a target table do not have the declared columns and types."""


class SinkTargetError(FeedrouteError):
    """An output table is missing or does not accept the rows to append."""


class PartialAppendError(FeedrouteError):
    """An append failed after writing had begun; tells how far each output table got.

    ``written`` tables hold all their rows, the ``partly`` written one may hold
    some, and ``missing`` ones hold none.
    """

    def __init__(self, written, partly, missing, cause):
        self.written = list(written)
        self.partly = list(partly)
        self.missing = list(missing)
        self.cause = cause
        super().__init__(
            f"append failed: complete in {self.written or 'no table'}, perhaps partly written in "
            f"{self.partly or 'no table'}, not written to {self.missing or 'no other table'}: {cause}"
        )
