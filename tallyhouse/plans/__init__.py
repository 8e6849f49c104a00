"""Built-in jobs that run on a directory of Parquet tables.

Each job takes a Spark session and that directory, and returns its main result. Jobs that write
tables take ``output_dir``, which defaults to an empty directory under ``spark.checkpoint.dir``.
Time-dependent jobs take ``as_of``. Where a job has a SQL equivalent, it is stored next to the
job as ``<job>.sql``, in DuckDB's dialect, and the tests compare the two.
"""

from datetime import datetime
from pathlib import Path

# Default run timestamp for all jobs.
DEFAULT_AS_OF = datetime(2025, 10, 15, 7, 5)


def equivalent_sql() -> dict[str, str]:
    """Return the SQL equivalents of jobs run with their default settings, keyed by job name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }
