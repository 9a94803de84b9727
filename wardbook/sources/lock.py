"""A lease-based folder lock that allows only one job at a time to modify a warehouse."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wardbook.common.files import Files

LEASE_SECONDS = 120.0


class AlreadyRunning(RuntimeError):
    """Raised when another job holds the lease."""


@contextmanager
def exclusive(
    spark: SparkSession, folder: str, lease: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the lease for the duration of the block, or raise ``AlreadyRunning``.

    A heartbeat thread touches a numbered lock file, which is removed on exit. A killed job leaves
    a stale lock file that expires after ``lease`` seconds, so the next number can be claimed.
    """
    files = Files(spark, folder)
    locks = files.names(folder)
    is_held = (
        bool(locks) and time.time() - files.modified(f"{folder}/{locks[-1]}") < lease
    )
    next_number = int(locks[-1]) + 1 if locks else 1
    lock_file = None if is_held else files.claim(f"{folder}/{next_number:06}")
    if lock_file is None:
        raise AlreadyRunning(f"another job holds the lease in {folder}")

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease / 4):
            lock_file.touch(time.time())

    heartbeat = threading.Thread(target=renew_lease, daemon=True)
    heartbeat.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        lock_file.remove()
