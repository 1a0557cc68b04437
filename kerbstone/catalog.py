"""Registry of all queries over a data directory, indexed by subject and by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from kerbstone.jobs import queries as jobs
from kerbstone.models import queries as models
from kerbstone.plans.agencies import queries as agencies
from kerbstone.plans.estimates import queries as estimates
from kerbstone.plans.hotspots import queries as hotspots
from kerbstone.plans.offenders import queries as offenders
from kerbstone.plans.quality import queries as quality
from kerbstone.plans.timeline import queries as timeline
from kerbstone.streaming import queries as streams

Query = Callable[..., DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


SUBJECTS = {
    "jobs": get_public_functions(jobs),
    "timeline": get_public_functions(timeline),
    "offenders": get_public_functions(offenders),
    "hotspots": get_public_functions(hotspots),
    "agencies": get_public_functions(agencies),
    "quality": get_public_functions(quality),
    "estimates": get_public_functions(estimates),
    "models": get_public_functions(models),
    "streams": get_public_functions(streams),
}
QUERIES = {
    name: query for subject in SUBJECTS.values() for name, query in subject.items()
}


def writes_tables(query: Query) -> bool:
    """Return whether the query writes its own tables, i.e. accepts an `output` path."""
    return "output" in inspect.signature(query).parameters


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
