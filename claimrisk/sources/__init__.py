"""Sources and sinks: raw inputs by name, headed CSV, Parquet result tables."""

from claimrisk.sources.tables import (
    EmptyInputError,
    conform,
    dataset_dir,
    materialize,
    missing_columns,
    read_csv,
    read_input,
    read_raw,
    require_nonempty,
    table_path,
    work_dir,
    write_csv,
    write_table,
)

__all__ = [
    "EmptyInputError", "conform", "dataset_dir", "materialize", "missing_columns",
    "read_csv", "read_input", "read_raw", "require_nonempty", "table_path", "work_dir",
    "write_csv", "write_table",
]
