"""Reading raw inputs, writing result tables and the shared work folder.

Inputs are bound to their declared columns **by name** and cast with
``try_cast``, so reordered or partly missing columns never shift values into the
wrong field. Results that later steps reuse are written as Parquet under the
work folder, which lives in the cluster's shared checkpoint location.
"""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.schema import EXPECTED_COLUMNS

log = logging.getLogger("claimrisk")

WORK_DIR_CONF = "claimrisk.work.dir"
INPUT_FORMAT_CONF = "claimrisk.input.format"
CSV_MULTILINE_CONF = "claimrisk.csv.multiline"


class EmptyInputError(ValueError):
    """Raised when an input table has no rows."""


def input_format(spark: SparkSession) -> str:
    """``parquet`` (default) or ``csv``, from the ``claimrisk.input.format`` setting."""
    fmt = (spark.conf.get(INPUT_FORMAT_CONF, None) or "parquet").lower()
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported input format: {fmt}")
    return fmt


def csv_line_breaks(spark: SparkSession) -> bool:
    """Whether quoted CSV cells may hold line breaks (``claimrisk.csv.multiline``, default false).

    Spark can't split such a file, so each file is then read by one task.
    """
    return (spark.conf.get(CSV_MULTILINE_CONF, None) or "false").lower() == "true"


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """An input table exactly as stored.

    Parquet by default. With ``claimrisk.input.format=csv`` the table is
    ``<name>.csv`` (a file or a folder of files) with a header row; every
    cell is read as text and the declared columns are cast by header name.
    """
    if input_format(spark) == "csv":
        return read_csv_table(spark, table_path(source_dir, name, "csv"), EXPECTED_COLUMNS[name])
    return spark.read.parquet(table_path(source_dir, name))


def conform(df: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Cast the declared columns that exist to their declared types, by name.

    Integer columns go through double first, since CSV writers often print a
    whole number as ``2.0``. Undeclared columns pass through unchanged.
    """
    present = set(df.columns)
    casts = {}
    for name, typ in columns:
        if name not in present:
            continue
        current = dict(df.dtypes)[name]
        if current == typ:
            continue
        c = F.col(name)
        if typ == "int" and current == "string":
            casts[name] = F.when(c.try_cast("double") == F.floor(c.try_cast("double")),
                                 c.try_cast("double").try_cast("int"))
        else:
            casts[name] = c.try_cast(typ)
    return df.withColumns(casts) if casts else df


def missing_columns(df: DataFrame, table: str) -> list[str]:
    """Expected raw columns that the table lacks, compared exactly."""
    present = set(df.columns)
    return [c for c, _ in EXPECTED_COLUMNS[table] if c not in present]


def warn_missing_columns(df: DataFrame, table: str) -> list[str]:
    missing = missing_columns(df, table)
    if missing:
        log.warning("%s lacks expected columns: %s", table, ", ".join(missing))
    return missing


def require_nonempty(df: DataFrame, name: str) -> DataFrame:
    """Fail with an error naming the input when it has no rows."""
    if df.isEmpty():
        raise EmptyInputError(f"input table '{name}' has no rows")
    return df


_VALIDATED: set[tuple[str, str]] = set()


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw input bound to its declared types by name; fails when empty.

    The emptiness check and the missing-column warning run once per state of
    the input's files and application.
    """
    df = conform(read_raw(spark, source_dir, name), EXPECTED_COLUMNS[name])
    key = (spark.sparkContext.applicationId, input_fingerprint(spark, source_dir, [name]))
    if key not in _VALIDATED:
        warn_missing_columns(df, name)
        require_nonempty(df, name)
        _VALIDATED.add(key)
    return df


# --------------------------------------------------------------------------- CSV


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, replacing earlier output; quotes protect commas and quotes.

    Surrounding white space is kept: ids such as ``PRV123 `` differ from
    ``PRV123`` and must survive the round trip.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", None).option("emptyValue", '""')
     .csv(path))


def read_csv(spark: SparkSession, path: str, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Read headed CSV as text and bind declared columns by header name.

    The output holds the declared columns in declared order, each cast with
    ``try_cast``; a declared column absent from the file is an error.
    """
    columns = list(columns)
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("inferSchema", False).option("mode", "FAILFAST")
           .option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    missing = [c for c, _ in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns: {', '.join(missing)}")
    return conform(raw.select(*[c for c, _ in columns]), columns).select(
        *[F.col(c).cast(t).alias(c) for c, t in columns])


def read_csv_table(spark: SparkSession, path: str,
                   columns: Iterable[tuple[str, str]]) -> DataFrame:
    """A headed CSV input: all cells as text, declared columns cast by header name.

    Columns the file lacks are left out (the loaders name them); columns it
    has beyond the declared ones pass through as text.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("inferSchema", False).option("multiLine", csv_line_breaks(spark))
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return conform(raw, columns)


# ------------------------------------------------------------------ work folder


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and saved models.

    Uses ``claimrisk.work.dir`` when set, otherwise a folder under the
    cluster's checkpoint location (``spark.checkpoint.dir``).
    """
    conf = spark.conf.get(WORK_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir or claimrisk.work.dir")
    return f"{ckpt.rstrip('/')}/claimrisk"


_FINGERPRINT: list[str] = []


def code_fingerprint() -> str:
    """Short hash of the package's source files, computed once per process."""
    if not _FINGERPRINT:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        digest = hashlib.md5()
        for folder, dirs, files in sorted(os.walk(root)):
            dirs.sort()
            for name in sorted(files):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    digest.update(os.path.relpath(path, root).encode())
                    with open(path, "rb") as fh:
                        digest.update(fh.read())
        _FINGERPRINT.append(digest.hexdigest()[:8])
    return _FINGERPRINT[0]


def input_fingerprint(spark: SparkSession, source_dir: str,
                      names: Iterable[str] = tuple(EXPECTED_COLUMNS)) -> str:
    """Short hash of each input's size, number of files and modification time.

    A folder's time changes when a file in it is added, removed or replaced.
    """
    jvm, digest = spark.sparkContext._jvm, hashlib.md5()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name, input_format(spark)))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        state = "absent"
        if fs.exists(path):
            sizes = fs.getContentSummary(path)
            state = (f"{sizes.getLength()} {sizes.getFileCount()} "
                     f"{fs.getFileStatus(path).getModificationTime()}")
        digest.update(f"{path}:{state};".encode())
    return digest.hexdigest()[:10]


def _source_name(source_dir: str) -> str:
    norm = os.path.normpath(source_dir)
    return f"{os.path.basename(norm) or 'data'}-{hashlib.md5(norm.encode()).hexdigest()[:10]}"


def dataset_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder in the work folder for what this code makes of these input files.

    Fingerprints of the input files and of the package source are part of the
    name. Changed inputs or rules so get a new folder, while tables that were
    read earlier stay where they are; unchanged ones are reused by any application.
    """
    return (f"{work_dir(spark)}/{_source_name(source_dir)}-{input_fingerprint(spark, source_dir)}"
            f"-{code_fingerprint()}")


#: Raised by hand when a stream's state or tables can't be continued by the new code.
STREAM_FORMAT = 5


def stream_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder for the progress and tables of streams, kept as files arrive and code changes."""
    return f"{work_dir(spark)}/{_source_name(source_dir)}-streams-{STREAM_FORMAT}"


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table or model was written to ``path`` to the end."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(fs.exists(jvm.org.apache.hadoop.fs.Path(root, mark))
               for mark in ("_SUCCESS", "metadata/_SUCCESS"))


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write ``build()`` to ``path`` unless that was done before, then read it back.

    ``path`` lies in a folder of ``dataset_dir``, so it always stands for the same
    result. Reading the written table cuts the lineage: later jobs that share
    this result neither recompute it nor carry its plan.
    """
    if not is_complete(spark, path):
        write_table(build(), path)
    return spark.read.parquet(path)
