"""Job status reports and heartbeats, persisted to storage so that any other process can monitor a job."""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from footfall.functions.times import utc_now
from footfall.sources.files import Directory

RUNNING = "running"
STOPPED = "stopped"
FAILED = "failed"

SECONDS_BETWEEN_SIGNS_OF_LIFE = 5
MAX_SILENCE = timedelta(minutes=1)

_MAX_RETAINED_REPORTS = 4


@dataclass(frozen=True)
class JobStatus:
    state: str = STOPPED
    source: str | None = None
    error: str | None = None
    topic_folder: str | None = None
    """The job's input path, if its topic is folder-backed."""
    reported_at: str | None = None


class StatusWriter:
    """Writes numbered status reports to a per-run folder, retaining only the most recent ones."""

    def __init__(self, spark: SparkSession, path: str):
        runs_dir = Directory(spark, path)
        last_run = max(
            (int(name.partition("-")[0]) for name in runs_dir.names()), default=0
        )
        self._folder = runs_dir.new_folder(f"{last_run + 1:08d}-")
        self._reports = 0

    def report(self, status: JobStatus) -> None:
        self._reports += 1
        timestamped_status = replace(status, reported_at=utc_now().isoformat())
        self._folder.create_json(
            f"{self._reports:012d}.json", asdict(timestamped_status)
        )
        if self._reports > _MAX_RETAINED_REPORTS:
            self._folder.remove(f"{self._reports - _MAX_RETAINED_REPORTS:012d}.json")

    def report_if_possible(self, status: JobStatus) -> None:
        """Write a report, logging storage errors instead of raising. For heartbeats, where a few may be missed."""
        try:
            self.report(status)
        except (OSError, Py4JJavaError):
            logging.getLogger(__name__).exception(
                "A job could not report that it is running."
            )


@contextmanager
def signs_of_life(spark: SparkSession, path: str) -> Iterator[None]:
    """Send heartbeats from a background thread while the context is active."""
    writer = StatusWriter(spark, path)
    stop_event = threading.Event()

    def send_heartbeats() -> None:
        while not stop_event.wait(SECONDS_BETWEEN_SIGNS_OF_LIFE):
            writer.report_if_possible(JobStatus(RUNNING))

    writer.report(JobStatus(RUNNING))
    heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()


def read_status(
    spark: SparkSession, path: str, heartbeat_timeout: timedelta = MAX_SILENCE
) -> JobStatus:
    """Return the job's latest status.

    A job that never ran is stopped. A running job whose last report is older than `heartbeat_timeout` has failed.
    """
    for run_name in reversed(Directory(spark, path).names()):
        if report := _read_latest_report(Directory(spark, f"{path}/{run_name}")):
            status = JobStatus(**report)
            if (
                status.state == RUNNING
                and utc_now() - datetime.fromisoformat(status.reported_at)
                > heartbeat_timeout
            ):
                return replace(
                    status,
                    state=FAILED,
                    error=f"No sign of life since {status.reported_at}.",
                )
            return status
    return JobStatus()


def is_alive(spark: SparkSession, path: str) -> bool:
    """Return whether the job is running. If its last report says so, block until the next report or a timeout."""
    initial_status = latest_status = read_status(spark, path, MAX_SILENCE)
    while latest_status.state == RUNNING and latest_status == initial_status:
        time.sleep(0.5)
        latest_status = read_status(spark, path, MAX_SILENCE)
    return latest_status.state == RUNNING


def _read_latest_report(run_dir: Directory) -> dict | None:
    while filenames := run_dir.names():
        try:
            return run_dir.read_json(filenames[-1])
        except Py4JJavaError:
            # The job may have rotated this report out since the listing, in which case retry.
            if run_dir.has(filenames[-1]):
                raise
    return None
