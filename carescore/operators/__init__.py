"""DataFrame jobs: ingest, scoring, history analysis, drill-downs, lists and journeys.

Some jobs carry a reference statement in DuckDB SQL (a ``.sql`` file beside
this module, named for what it computes) that states their result over the
raw tables with default parameters; the test suite compares the two.
"""

from pathlib import Path


def sql_text(name: str) -> str:
    """The reference SQL statement ``name`` stored beside these modules."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
