"""Precompute results for parametrized test cases concurrently.

There are many jobs, and on such small datasets a single job leaves most cores idle.
"""

from concurrent.futures import ThreadPoolExecutor


def prefetched(request, compute):
    """Yield ``compute(name)`` futures, keyed by name, for selected cases using the calling fixture."""
    cases = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in cases)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compute, name) for name in names}
    pool.shutdown(cancel_futures=True)
