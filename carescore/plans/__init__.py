"""Jobs over a folder of tables: each takes (spark, base_dir, parameters) and returns a DataFrame.

Some jobs carry a reference statement in DuckDB SQL (a ``.sql`` file beside
these modules) that states their result with default parameters.
"""

from pathlib import Path


def plan_sql(name: str) -> str:
    """The reference SQL statement ``name`` stored beside these modules."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
