"""Reading the raw tables with declared schemas, and the score history store."""

from pathlib import Path


def source_sql(name: str) -> str:
    """The reference SQL statement ``name`` stored beside these modules."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
