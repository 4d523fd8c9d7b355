"""Writing results: plain tables, quarantine tables, and the report."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.duesight.output.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables.

    In order: ``spark.duesight.output.dir``, the cluster's ``spark.checkpoint.dir`` (or the
    context's checkpoint directory), then the SQL warehouse directory where the session keeps
    its tables. The folder comes from the session's settings, never from a temporary folder.
    """
    root = _configured_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def has_shared_dir(spark: SparkSession) -> bool:
    """Whether a shared folder is configured explicitly (output or checkpoint directory)."""
    return bool(_configured_dir(spark))


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's output under the shared folder."""
    return f"{shared_dir(spark)}/duesight/{name}/run-{uuid.uuid4().hex}"


def state_path(spark: SparkSession, name: str, root: str, request) -> str:
    """A folder under the shared folder that is the same for every run over ``root`` with equal settings."""
    own = hashlib.sha256(f"{root.rstrip('/')}|{request!r}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/duesight/{name}/state-{own}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return the written table read back (lineage cut)."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    # Read back with the known schema, so an empty result is still a typed table.
    out = df.sparkSession.read.schema(df.schema).format(fmt).load(path)
    return out.select(*[f"`{c.replace('`', '``')}`" for c in df.columns])


class Scratch:
    """Intermediate tables of one computation, each of which is removed once it has served.

    Leaving the ``with`` block removes all that are left, so a result that still reads them must be
    stored before, outside of this object.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name = spark, name
        self._held: list[tuple[DataFrame, str]] = []

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, which cuts its lineage."""
        path = run_dir(self._spark, self._name)
        self._held.append((write_table(df, path), path))
        return self._held[-1][0]

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``table`` returned."""
        for own in [x for x in self._held if any(x[0] is t for t in tables)]:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(own[1])
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._held.remove(own)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        self.drop(*[df for df, _ in self._held])


#: CSV options under which every text value reads back as it was written.
_CSV = {"escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class EmptyReportError(ValueError):
    """Raised instead of writing a report with no rows."""


def write_report(report: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a finished report to ``path`` as Parquet, CSV (with header) or JSON.

    Column order and types are kept (dates as ``yyyy-MM-dd`` in text
    formats); a report without rows is refused rather than written. Text in
    CSV is kept as it is, line breaks and edge spaces included; ``\\N`` marks
    a null, so that empty text stays empty text.
    """
    report = write_table(report, run_dir(report.sparkSession, "report_rows"))
    if not report.take(1):
        raise EmptyReportError("the report has no rows; nothing was written")
    writer = report.write.mode("overwrite").format(fmt)
    if fmt in ("csv", "json"):
        writer = writer.option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    if fmt == "csv":
        writer = writer.options(header=True, **_CSV)
    writer.save(path)
    reader = report.sparkSession.read.format(fmt)
    if fmt == "parquet":
        return reader.load(path)
    if fmt == "csv":
        reader = reader.options(header=True, multiLine=True, dateFormat="yyyy-MM-dd", timestampNTZFormat="yyyy-MM-dd HH:mm:ss", **_CSV)
    return reader.schema(report.schema).load(path)
