"""Jobs: the concept tables, candidate search documents and marketplace reports.

Builders take DataFrames and return DataFrames. Functions ending in ``_job`` take a
session and the folder of a source export, read the tables they need and apply the
run parameters of ``marketnest.settings``.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns for the default run parameters.

    The SQL reads the source tables as views under their own names. It exists to test
    the Spark jobs against an independent statement of their result.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
