"""Running independent writes as concurrent Spark jobs.

Writing several small report tables one after another leaves the cluster
idle between jobs.  Spark accepts jobs from several driver threads at once,
so independent writes are submitted together; the first error is raised
once all have finished, so a failed write is never silent.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(tasks: list[Callable[[], object]], max_workers: int = 8) -> list[object]:
    """Runs the callables in parallel threads and returns their results in order."""
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]
