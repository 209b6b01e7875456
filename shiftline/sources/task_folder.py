"""File I/O for Python tasks that need custom file names, which Spark's writers do not support."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shiftline.sources.folder import Folder
from shiftline.sources.shipping import distribute_package

# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}
_SETTING_PREFIXES = ("fs.", "dfs.", "hadoop.security.")


@dataclass(frozen=True)
class TaskFolder:
    """A shared directory and its file system settings, serializable for use in tasks."""

    uri: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "TaskFolder":
        """Create a TaskFolder for ``path`` from the session's Hadoop configuration."""
        distribute_package(spark)
        uri = Folder(spark, path).uri
        hadoop_conf = spark._jsc.hadoopConfiguration()
        if uri.startswith("file:"):
            return cls(uri)
        settings = {
            prefix + name: value
            for prefix in _SETTING_PREFIXES
            for name, value in hadoop_conf.getPropsWithPrefix(prefix).items()
        }
        return cls(uri, settings)

    def create(self, name: str) -> pa.NativeFile:
        """Open the file ``name`` for writing, creating parent directories as needed."""
        filesystem, root = self.connect()
        filesystem.create_dir(f"{root}/{name}".rpartition("/")[0])
        return filesystem.open_output_stream(f"{root}/{name}", compression=None)

    def open(self, name: str) -> pa.NativeFile:
        """Open the file ``name`` for random-access reading."""
        filesystem, root = self.connect()
        return filesystem.open_input_file(f"{root}/{name}")

    def move(self, name: str, target: "TaskFolder", new_name: str) -> None:
        """Move a file to the ``target`` directory on the same file system."""
        filesystem, root = self.connect()
        path = f"{target.connect()[1]}/{new_name}"
        filesystem.create_dir(path.rpartition("/")[0])
        filesystem.move(f"{root}/{name}", path)

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and this directory's path within it."""
        scheme, _, rest = self.uri.partition(":")
        if scheme in ("s3", "s3a", "s3n"):
            options = {
                arg: self.settings.get(key) or None for key, arg in _S3_OPTIONS.items()
            }
            return fs.S3FileSystem(**options), rest.removeprefix("//")
        if scheme in ("hdfs", "viewfs"):
            authority = urlsplit(self.uri).netloc
            client = fs.HadoopFileSystem(
                f"{scheme}://{authority}", 0, extra_conf=self.settings
            )
            return client, rest.removeprefix(f"//{authority}")
        return fs.FileSystem.from_uri(quote(self.uri, safe=":/@"))
