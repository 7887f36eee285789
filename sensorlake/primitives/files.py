"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

from sensorlake.errors import MissingInputError


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` JVM objects for `path`."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getFileStatus(jvm_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.createNewFile(jvm_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within its file system, merging into an existing directory."""
    file_system, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    if file_system.isDirectory(target_path):
        for entry in file_system.listStatus(source_path):
            name = entry.getPath().getName()
            move(spark, f"{source}/{name}", f"{target}/{name}")
        return
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def glob_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return sorted entry names matching a glob, or an empty list if the directory is missing."""
    file_system, jvm_path = hadoop_path(spark, f"{directory}/{pattern}")
    return sorted(
        entry.getPath().getName() for entry in file_system.globStatus(jvm_path) or []
    )


def glob_paths(spark: SparkSession, pattern: str) -> set[str]:
    """Return the full paths of the files and directories matching a glob."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return {
        entry.getPath().toString() for entry in file_system.globStatus(jvm_path) or []
    }


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return bool(file_system.globStatus(jvm_path))


def has_data(spark: SparkSession, path: str, suffix: str = "") -> bool:
    """Return whether `path` is or contains a data file with `suffix`. Stops at the first match."""
    file_system, root = hadoop_path(spark, path)

    def contains_data_file(jvm_path) -> bool:
        entries = file_system.listStatusIterator(jvm_path)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if (
                name.endswith(suffix)
                if entry.isFile()
                else contains_data_file(entry.getPath())
            ):
                return True
        return False

    return file_system.exists(root) and contains_data_file(root)


def require_data(spark: SparkSession, path: str, suffix: str = "") -> None:
    """Raise `MissingInputError` if `path` contains no matching data files."""
    if not has_data(spark, path, suffix):
        suffix_hint = f" (their names must end in {suffix})" if suffix else ""
        raise MissingInputError(f"No data files found at {path}{suffix_hint}")
