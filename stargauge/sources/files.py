"""File operations missing from the Spark API, for any Hadoop-compatible file system."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join_path(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def is_parquet(location: str) -> bool:
    """Return whether the path has a ``.parquet`` extension."""
    return location.rstrip("/").endswith(".parquet")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths matching a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(path)
    if not matches:
        raise FileNotFoundError(pattern)
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def fingerprint(spark: SparkSession, pattern: str) -> str:
    """Return a digest of the path, size and modification time of every file under a pattern."""
    total_bytes = get_total_bytes(spark, pattern)
    files_df = spark.read.load(pattern, "binaryFile", recursiveFileLookup=True)
    (digest,) = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{total_bytes}:{digest}"


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input files of ``df`` as a single column, keeping the file list in the JVM."""
    return df.sparkSession.range(1).select(F.explode(F.lit(df._jdf.inputFiles())))


def resolve_physical_uris(spark: SparkSession, uris: Iterable[str]) -> list[str]:
    """Resolve URIs through any mount table to their physical locations."""
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    uri_cls = getattr(spark._jvm, "java.net.URI")
    hadoop_conf = _get_hadoop_configuration(spark)
    paths = (path_cls(uri_cls(uri)) for uri in uris)
    return [
        path.getFileSystem(hadoop_conf).resolvePath(path).toUri().toString()
        for path in paths
    ]


def get_hadoop_settings(spark: SparkSession, prefixes: Iterable[str]) -> dict[str, str]:
    """Return the session's Hadoop settings whose keys start with any of ``prefixes``."""
    return {
        prefix + suffix: value
        for prefix in prefixes
        for suffix, value in _get_hadoop_configuration(spark)
        .getPropsWithPrefix(prefix)
        .items()
    }


class ManagedFolder:
    """A folder created by this run. It is the only kind of path the library can delete."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._system, self._path = _get_filesystem_and_path(spark, location)
        if self._system.exists(self._path):
            raise FileExistsError(location)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits normally."""
        self._system.deleteOnExit(self._path)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(_get_hadoop_configuration(spark)), path


def _get_hadoop_configuration(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()
