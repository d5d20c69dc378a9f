"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` file states one job's result over the raw tables,
registered as views under their table names. Files that need the cleaned
feeds, the paired table or the fact table start with the shared
``sql/_stays.sql`` prelude of common table expressions (the page jobs start
with the crawl walk of ``sql/_crawl_walk.sql``, the visit jobs go on with ``sql/_visits.sql``); a file may extend
that prelude with further expressions by starting with a comma. The SQL is an
independent statement of the rules, used by the test suite to check the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PRELUDE = "_stays.sql"
CRAWL_PRELUDE = "_crawl_walk.sql"
VISIT_PRELUDE = "_visits.sql"
VISIT_JOBS = ("stay_history", "adoption_return_rate", "stay_survival_curve", "visit_mart")
CRAWL_JOBS = ("ingest_feed_pages", "crawl_audit", "paged_feed_scan_capped")


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if "-- standalone" in body:
        return body
    prelude = (SQL_DIR / (CRAWL_PRELUDE if name in CRAWL_JOBS else PRELUDE)).read_text()
    if name in VISIT_JOBS:
        prelude = prelude.rstrip() + "\n" + (SQL_DIR / VISIT_PRELUDE).read_text()
    return prelude.rstrip() + "\n" + body


def oracle_queries() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.name.startswith("_")}
