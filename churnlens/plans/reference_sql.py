"""Reference SQL for the jobs, in the DuckDB dialect.

Each ``sql/<name>.sql`` file states, as one plain SQL query over the delivered
tables (``subscriber_extract``, ``subscriber_changes``, ``tenure_bands``), what the
job of the same name returns.  A file may read another file's result by name; its
first line then says so (``-- uses: clean_subscribers``), and :func:`reference_sql`
puts the queries it uses in front as common table expressions.  Rounding is done
in whole hundredths, so the SQL's numbers are exact like the jobs' own.

The files serve as an independent statement of each job's result, against which
the Spark jobs are tested.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- uses:"):
            uses = [u.strip() for u in stripped[len("-- uses:"):].split(",") if u.strip()]
            break
    return uses, text


def _dependencies(name: str, seen: list[str]) -> list[str]:
    uses, _ = _read(name)
    for dep in uses:
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)
    return seen


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.strip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The complete reference query for ``name``, with the queries it uses inlined."""
    body = _strip_comments(_read(name)[1])
    deps = _dependencies(name, [])
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_strip_comments(_read(dep)[1])}\n)" for dep in deps)
    if body.startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {ctes},\n{body[len('WITH RECURSIVE'):].lstrip()}"
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
