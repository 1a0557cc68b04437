"""Helpers for checking which queries Spark executes and which files it reads."""

from contextlib import contextmanager
from pathlib import Path


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of each query in the block."""

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        latest = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        return [latest.apply(index) for index in range(latest.size())]

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    plans = []
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() > last_id
    ]


@contextmanager
def unreadable(paths):
    """Temporarily corrupt the given files with zero bytes so any query that reads one fails."""
    original_contents = {Path(path): Path(path).read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def list_scratch_tables(spark):
    """Return the paths of the intermediate tables currently in the checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))
