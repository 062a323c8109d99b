"""DuckDB statements of what jobs return, for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` computes what the job of that name returns, over the
tables registered as views under their own names. A first-line comment
``-- uses: a, b`` names shared subqueries (other files in ``sql/``) that are
prepended as common table expressions. Tests run these against DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Files that only serve as building blocks for others.
HELPERS = ("reviews_parsed_with_branch", "reviews_parsed_with_author", "staged_union", "staged_typed", "staged_latest", "resolved_payloads")


def _raw(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _uses(text: str) -> list[str]:
    m = re.match(r"--\s*uses:\s*(.+)", text)
    return [u.strip() for u in m.group(1).split(",")] if m else []


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def load(name: str) -> str:
    """The complete statement for job ``name``."""
    text = _raw(name)
    ctes = [f"{u} AS ({_strip_comments(_raw(u))})" for u in _uses(text)]
    body = _strip_comments(text)
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + ", ".join(ctes) + ", " + body[5:]
    return "WITH " + ", ".join(ctes) + " " + body


def load_all() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    return {n: load(n) for n in names if n not in HELPERS}
