"""Running independent Spark writes side by side.

A batch job often ends in several writes that do not depend on each other
(one per table, plus rejects and reports). Submitting them from a few driver
threads lets the scheduler run their stages together instead of one after
another; each write is still an ordinary, fault-tolerant Spark job.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

MAX_CONCURRENT_WRITES = 8


def run_all(actions: list[Callable[[], object]], workers: int = MAX_CONCURRENT_WRITES) -> list[object]:
    """Run the callables concurrently and return their results in order; errors propagate."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
