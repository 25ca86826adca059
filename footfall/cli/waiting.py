"""Block on a streaming query, with periodic status reports and signal handling."""

import signal
import time
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

_SECONDS_BETWEEN_REPORTS = 60
_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)


def await_termination(query: StreamingQuery, report_status: Callable[[], None]) -> bool:
    """Wait for the query, reporting periodically. Return True if it finishes, False on Ctrl-C or SIGTERM."""
    received_signals = []
    # The handler only records the signal, since calling Spark from it would break the interrupted call.
    old_handlers = {
        sig: signal.signal(sig, lambda signum, _: received_signals.append(signum))
        for sig in _STOP_SIGNALS
    }
    try:
        last_report_time = time.monotonic()
        while not query.awaitTermination(1):
            if received_signals:
                query.stop()
                return False
            if time.monotonic() - last_report_time >= _SECONDS_BETWEEN_REPORTS:
                report_status()
                last_report_time = time.monotonic()
        return True
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)
