"""Versioned fingerprint state stored as Parquet, partitioned by month.

Each update writes a complete new version in its own folder
``<root>/v<number>`` and never touches the version it read, so a failed or
concurrent run leaves the current version intact. A version becomes current
once its ``_SUCCESS`` marker exists; readers take the highest such number.
Listing uses the Hadoop file system of the session, so the root may be any
shared file system path.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, path


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` that finished writing, ascending."""
    jvm, fs, path = _fs_and_path(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def read_current_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed state version, or None when there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(version_path(root, versions[-1]))


def write_state_version(state: DataFrame, root: str, partition_by: tuple[str, ...] = ("month",)) -> DataFrame:
    """Write ``state`` as the next version under ``root`` and return it as read back."""
    spark = state.sparkSession
    versions = committed_versions(spark, root)
    target = version_path(root, (versions[-1] + 1) if versions else 1)
    state.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    back = spark.read.schema(state.schema).parquet(target)  # a state without rows has no file to tell
    return back.select(*state.columns)


# A month-scoped store: versions hold only the months they changed, and the manifest of a
# version, written last, names the version that holds each month. An update thus reads one
# manifest and the months it touches, however many versions there are. Versions that no
# manifest in use names may be deleted at any time.
MONTH_STATE = "state_key string, id string, fingerprint string, observed_at timestamp, month date"
_MANIFEST = "month date, version bigint"


def _months_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def _manifest_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/manifests/{version}"


def _manifest(spark: SparkSession, root: str, version: int) -> dict:
    rows = spark.read.schema(_MANIFEST).parquet(_manifest_path(root, version)).collect()
    return {r.month: r.version for r in rows}


def has_months(spark: SparkSession, root: str, version: int) -> bool:
    """Whether ``version`` of a month-scoped store is complete."""
    jvm, fs, _ = _fs_and_path(spark, root)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(_manifest_path(root, version), "_SUCCESS"))


def latest_months(spark: SparkSession, root: str) -> int | None:
    """The latest complete version of a month-scoped store, or None when there is none."""
    _, fs, path = _fs_and_path(spark, f"{root.rstrip('/')}/manifests")
    if not fs.exists(path):
        return None
    versions = sorted((int(s.getPath().getName()) for s in fs.listStatus(path)), reverse=True)
    return next((v for v in versions if has_months(spark, root, v)), None)


def read_months(spark: SparkSession, root: str, version: int, months: Collection | None = None) -> DataFrame:
    """The state as of ``version``, of all months or only of ``months``."""
    folders = [
        f"{_months_path(root, held)}/month={month or '__HIVE_DEFAULT_PARTITION__'}"
        for month, held in _manifest(spark, root, version).items()
        if months is None or month in months
    ]
    state = spark.read.schema(MONTH_STATE).option("basePath", root)
    columns = ["state_key", "month", "id", "fingerprint", "observed_at"]
    return (state.parquet(*folders) if folders else spark.createDataFrame([], MONTH_STATE)).select(*columns)


def write_months(state: DataFrame, root: str, version: int, base: int | None = None) -> None:
    """Write the months present in ``state`` as ``version``; all others stay as in version ``base``."""
    spark, target = state.sparkSession, _months_path(root, version)
    state.write.mode("overwrite").partitionBy("month").parquet(target)
    held = {} if base is None else _manifest(spark, root, base)
    written = spark.read.schema(MONTH_STATE).parquet(target).select("month").distinct().collect()
    held |= {r.month: version for r in written}
    manifest = spark.createDataFrame(list(held.items()), _MANIFEST)
    manifest.coalesce(1).write.mode("overwrite").parquet(_manifest_path(root, version))
