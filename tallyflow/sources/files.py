"""File operations that the DataFrame API does not provide. This is the only module that calls Hadoop directly."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark also decompresses these extensions, although no Hadoop codec is registered for them.
_OTHER_COMPRESSED_SUFFIXES = (".gzip", ".zstd")


class Folder:
    """A directory on any Hadoop file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        fs = self._resolve("").getFileSystem(self._settings)
        # The default local file system would leave a hidden checksum file next to each output file.
        is_checksum_fs = is_instance_of(
            self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        self._system = fs.getRawFileSystem() if is_checksum_fs else fs

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` (default: the directory itself) exists."""
        return self._system.exists(self._resolve(name))

    def mounted_path(self) -> str | None:
        """Return the absolute path if the directory is on a locally mounted file system, otherwise ``None``."""
        uri = self._system.makeQualified(self._resolve("")).toUri()
        return uri.getPath().rstrip("/") if uri.getScheme() == "file" else None

    def compressed_suffixes(self) -> tuple[str, ...]:
        """Return the lowercase extensions that Spark reads as compressed, including those of custom cluster codecs."""
        factory = (
            self._gateway.jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        )
        get_codec = factory(self._settings).getCodecByClassName
        codecs = (
            get_codec(codec_class.getCanonicalName())
            for codec_class in factory.getCodecClasses(self._settings)
        )
        return (
            *(codec.getDefaultExtension().lower() for codec in codecs),
            *_OTHER_COMPRESSED_SUFFIXES,
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._resolve(""))

    def names(self, subdir: str, prefix: str) -> list[str]:
        """Return the sorted names in ``subdir`` that start with ``prefix``."""
        entry_names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._resolve(subdir))
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_new_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Raises ``FileExistsError`` if it already exists."""
        with self.staging() as staging_name:
            with closing(self._system.create(self._resolve(staging_name))) as stream:
                stream.write(text.encode())
            if self.exists(name) or not self._rename(staging_name, name):
                raise FileExistsError(f"{self.path}/{name}")

    def copy_in(self, source: Folder, source_name: str, name: str) -> None:
        """Atomically copy a file from any file system to ``name``.

        The copy is staged under a fixed hidden name, so a retry overwrites anything left by an interrupted call.
        """
        self._refuse_folder(name)
        staging_name = f".{name}.staged"
        source_path = source._resolve(source_name)
        conf = self._system.getConf()
        self._hadoop.FileUtil.copy(
            source._system,
            source_path,
            self._system,
            self._resolve(staging_name),
            False,
            conf,
        )
        self.put_in_place(staging_name, name)

    def put_in_place(self, staging_name: str, name: str) -> None:
        """Rename a fully written file to its final name, replacing any existing file."""
        self._refuse_folder(name)
        if self._rename(staging_name, name):
            return
        # HDFS and object stores need an explicit OVERWRITE option to rename onto an existing file.
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop.FileUtil.rename(
            self._system, self._resolve(staging_name), self._resolve(name), options
        )

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique hidden staging name, and recursively delete that path on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._resolve(name), True)

    def _refuse_folder(self, name: str) -> None:
        if self._system.isDirectory(self._resolve(name)):
            raise IsADirectoryError(f"{self.path}/{name}")

    def _rename(self, source: str, target: str) -> bool:
        """Rename ``source``. Return False if an existing ``target`` prevents it, even on file systems that raise."""
        try:
            return self._system.rename(self._resolve(source), self._resolve(target))
        except Py4JJavaError as error:
            if is_instance_of(
                self._gateway,
                error.java_exception,
                "org.apache.hadoop.fs.FileAlreadyExistsException",
            ):
                return False
            raise

    def _resolve(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")
