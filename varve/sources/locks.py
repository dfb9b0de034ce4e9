"""Lease-based table locks for mutual exclusion across Spark applications.

A job writes its own claim file and then lists all claims. It acquires the lock if there is no other
active claim; otherwise it deletes its claim and retries. This requires only list-after-write
consistency, which object stores also provide. The holder renews its lease in the background, so a
crashed job's claim expires and is ignored from then on.
"""

import logging
import random
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError

from varve.sources.storage import Location

LEASE_SECONDS = 600.0
LOCK_TIMEOUT_SECONDS = 6 * 3600.0
_MAX_BACKOFF_SECONDS = 5.0

# The holder renews this often per lease, and treats it as lost well before others can acquire it.
_RENEWALS_PER_LEASE = 10
_LEASE_SAFETY_FACTOR = 0.75

logger = logging.getLogger(__name__)


class LeaseLostError(RuntimeError):
    """Raised when a lease was not renewed in time, so another job may now hold the lock."""


@contextmanager
def table_lock(
    table: Location,
    name: str = "writers",
    lease_seconds: float = LEASE_SECONDS,
    wait_seconds: float = LOCK_TIMEOUT_SECONDS,
) -> Iterator[Callable[[], None]]:
    """Hold a named table lock for a ``with`` block; raise TimeoutError if not acquired in time.

    Yields a function that raises if the lease was lost; call it before committing anything.
    Losing the lease also cancels the block's Spark jobs.
    """
    lock_dir = table / "_locks" / name
    claim = lock_dir.fresh_child("claim")
    deadline = time.monotonic() + wait_seconds
    backoff_seconds = 0.05
    try:
        while not _is_only_active_claim(lock_dir, claim, lease_seconds):
            claim.remove()
            if time.monotonic() > deadline:
                raise TimeoutError(f"another job still holds {table}")
            time.sleep(random.uniform(0, backoff_seconds))
            backoff_seconds = min(backoff_seconds * 1.3, _MAX_BACKOFF_SECONDS)
        with _keep_lease_alive(claim, lease_seconds) as require_lease:
            yield require_lease
            require_lease()
    finally:
        claim.remove()


def _is_only_active_claim(
    lock_dir: Location, claim: Location, lease_seconds: float
) -> bool:
    claim.write_json({})
    modified_ms = {entry.name: entry.modified_ms for entry in lock_dir.entries()}
    # Measure claim age by the storage system's clock to avoid clock skew between jobs.
    now_ms = modified_ms.pop(claim.name)
    return all(
        now_ms - other_ms > lease_seconds * 1000 for other_ms in modified_ms.values()
    )


@contextmanager
def _keep_lease_alive(
    claim: Location, lease_seconds: float
) -> Iterator[Callable[[], None]]:
    sc, released, renewed_at = (
        claim.spark.sparkContext,
        threading.Event(),
        time.monotonic(),
    )

    def is_lease_valid() -> bool:
        return time.monotonic() - renewed_at < lease_seconds * _LEASE_SAFETY_FACTOR

    def require_lease() -> None:
        if not is_lease_valid():
            raise LeaseLostError(f"{claim} could not be renewed in time")

    def renew_lease() -> None:
        nonlocal renewed_at
        while not released.wait(lease_seconds / _RENEWALS_PER_LEASE):
            try:
                if is_lease_valid():
                    claim.write_json({})
                if is_lease_valid():
                    renewed_at = time.monotonic()
                else:
                    sc.cancelJobsWithTag(claim.name)
            except Py4JError:
                logger.warning("Could not renew %s; trying again", claim)

    thread = threading.Thread(target=renew_lease, name="varve-lease", daemon=True)
    thread.start()
    sc.addJobTag(claim.name)
    try:
        yield require_lease
    finally:
        released.set()
        thread.join()
        sc.removeJobTag(claim.name)
