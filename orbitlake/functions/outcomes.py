"""Fetch outcomes: the bounded retry policy and the status/message classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ATTEMPTS = 3
BASE_WAIT_S = 5
MESSAGE_LIMIT = 500

SUCCESS = "success"
FAILED_PERMANENT = "failed_permanent"
FAILED_RETRYABLE = "failed_retryable"
#: A scene that was handled, but that a revised catalogue item has taken off the work list since.
WITHDRAWN = "withdrawn"


def attempts(transient_failures: Column, max_attempts: int = MAX_ATTEMPTS) -> Column:
    """Attempts made when the server fails the first ``transient_failures`` requests."""
    return F.least(transient_failures + F.lit(1), F.lit(max_attempts)).cast("int")


def total_wait_s(n_attempts: Column, base_s: int = BASE_WAIT_S) -> Column:
    """Backoff waited before the last attempt: base * 2^(k-1) after each failed attempt k."""
    return (F.lit(base_s) * (F.pow(F.lit(2), n_attempts - F.lit(1)) - F.lit(1))).cast("int")


def fetch_failed(transient_failures: Column, max_attempts: int = MAX_ATTEMPTS) -> Column:
    """True when every allowed attempt failed."""
    return transient_failures >= F.lit(max_attempts)


def truncate_message(msg: Column) -> Column:
    return F.substring(msg, 1, MESSAGE_LIMIT)
