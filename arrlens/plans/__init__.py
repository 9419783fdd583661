"""End-to-end jobs: each reads the input tables from a data folder and returns
a DataFrame (and, where the job publishes, writes its tables first).

``sql/`` holds a plain-SQL statement (DuckDB dialect, over the input tables
registered as views under their names) of what each exactly-defined job
returns.  The statements are written with ordinary joins, independently of
the Spark plans, and the tests compare the two.
"""

from importlib import resources

_INCLUDE = "-- include: "
_FRAGMENTS = {"arr_by_level_changes", "merged_records"}
_DEFAULTS = {"extra_months": "0"}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name``.

    A line ``-- include: NAME`` stands for the shared expressions in
    ``sql/NAME.sql`` and is replaced by them; ``setting=value`` after the name
    fills in ``:setting`` there.
    """
    lines = []
    for line in _read(name).splitlines():
        if line.startswith(_INCLUDE):
            fragment, *settings = line[len(_INCLUDE):].split()
            text = _read(fragment).rstrip()
            for setting, value in (_DEFAULTS | dict(s.split("=") for s in settings)).items():
                text = text.replace(f":{setting}", value)
            lines.append(text)
        else:
            lines.append(line)
    return "\n".join(lines) + "\n"


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement (shared fragments excluded)."""
    names = []
    for entry in resources.files(__package__).joinpath("sql").iterdir():
        if entry.name.endswith(".sql") and entry.name[: -len(".sql")] not in _FRAGMENTS:
            names.append(entry.name[: -len(".sql")])
    return sorted(names)
