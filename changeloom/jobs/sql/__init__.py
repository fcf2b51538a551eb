"""DuckDB reference queries that the tests use to cross-check each job's output.

``<name>.sql`` selects the deterministic columns of one result, excluding arbitrary masks, run
times and JSON formatting. The statements read views named after the logs through the CTEs in
``shared``.
"""

from importlib.resources import files

# Maps each typed log to the name the statements use for its rows.
_TYPED_LOGS = {
    "person_log": "persons",
    "address_log": "addresses",
    "person_address_log": "links",
    "geocode_log": "geocodes",
    "attribute_log": "attributes",
    "preference_log": "preferences",
    "document_log": "attachments",
}


def load_statement(name: str) -> str:
    """Load the named SQL statement and prepend the shared CTEs."""
    typed_log_ctes = (
        _read_sql_file("shared/typed_log").format(log=log, rows=alias)
        for log, alias in _TYPED_LOGS.items()
    )
    other_ctes = (
        _read_sql_file(f"shared/{part}")
        for part in ("registry", "topics", "team_lists")
    )
    ctes = ",\n".join([*typed_log_ctes, *other_ctes])
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql_file(name)}\n)"


def find_statement_name(job: str) -> str | None:
    """Return a job's statement name, if any. Streaming jobs fall back to their batch version."""
    candidates = (job, job.removesuffix("_stream"))
    return next(
        (
            name
            for name in candidates
            if files(__name__).joinpath(f"{name}.sql").is_file()
        ),
        None,
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
