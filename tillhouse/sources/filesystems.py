"""Access the session's file systems from Python workers on the executors.

Workers cannot call Hadoop, so they use ``pyarrow.fs``, which handles local paths, HDFS, S3 and GCS.
"""

import sys

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_S3_SETTINGS_PATTERN = (
    r"^fs\.s3a\.(bucket\..+\.)?(endpoint|endpoint\.region|path\.style\.access"
    r"|connection\.ssl\.enabled|access\.key|secret\.key|session\.token|assumed\.role\.arn)$"
)


class FileSystems:
    """A file system resolver, serialized with tasks so executors use the driver's object store.

    The S3 endpoint, region, path style and credentials come from Hadoop's ``fs.s3a`` settings,
    including per-bucket overrides. Unset options fall back to the executor's environment.
    """

    def __init__(self, spark: SparkSession):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._settings = dict(hadoop_conf.getValByRegex(_S3_SETTINGS_PATTERN))
        self._opened: dict[tuple[str, str], fs.FileSystem] = {}

    def open(self, uri: str) -> pa.NativeFile:
        filesystem, path = self.locate(uri)
        return filesystem.open_input_file(path)

    def create(self, uri: str) -> pa.NativeFile:
        filesystem, path = self.locate(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        return filesystem.open_output_stream(path, compression=None)

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a fully qualified Hadoop path (not URL-encoded) to a file system and path."""
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + rest.lstrip("/")
        authority, _, path = rest.lstrip("/").partition("/")
        if (scheme, authority) not in self._opened:
            self._opened[scheme, authority] = (
                fs.S3FileSystem(**self.s3_options(authority))
                if scheme in ("s3", "s3a")
                else fs.FileSystem.from_uri(f"{scheme}://{authority}")[0]
            )
        is_absolute = scheme in ("hdfs", "viewfs")
        return self._opened[scheme, authority], (
            f"/{path}" if is_absolute else f"{authority}/{path}"
        )

    def s3_options(self, bucket: str) -> dict[str, str | bool]:
        """Translate a bucket's Hadoop S3A settings into ``pyarrow.fs.S3FileSystem`` arguments."""

        def get_setting(name: str) -> str:
            global_value = self._settings.get(f"fs.s3a.{name}", "")
            return self._settings.get(
                f"fs.s3a.bucket.{bucket}.{name}", global_value
            ).strip()

        scheme, _, endpoint = get_setting("endpoint").rpartition("://")
        ssl_disabled = get_setting("connection.ssl.enabled").lower() == "false"
        options = {
            "endpoint_override": endpoint,
            "scheme": scheme or ("http" if ssl_disabled else "https"),
            "force_virtual_addressing": get_setting("path.style.access").lower()
            != "true",
            "region": get_setting("endpoint.region"),
            "access_key": get_setting("access.key"),
            "secret_key": get_setting("secret.key"),
            "session_token": get_setting("session.token"),
            "role_arn": not get_setting("access.key")
            and get_setting("assumed.role.arn"),
        }
        return {name: value for name, value in options.items() if value}
