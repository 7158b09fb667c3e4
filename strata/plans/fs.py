"""Small metadata operations on the cluster file system (Hadoop FileSystem API).

Used on the driver for commit markers and listings only; data always moves
through Spark readers and writers.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

#: Bytes of Parquet for each shuffle partition. Rows with JSON take some six times as much in a shuffle.
PARTITION_INPUT = 8 << 20
MOST_SHUFFLE_PARTITIONS = 10_000


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p):
        return p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p = self._path(path)
        return bool(self._fs(p).exists(p))

    def mkdirs(self, path: str) -> None:
        p = self._path(path)
        self._fs(p).mkdirs(p)

    def list_names(self, path: str) -> list[str]:
        p = self._path(path)
        fs = self._fs(p)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file: to a temporary name first, then renamed into place."""
        p = self._path(path)
        fs = self._fs(p)
        tmp = self._path(path + ".tmp")
        out = fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if fs.exists(p):
            fs.delete(p, False)
        fs.rename(tmp, p)

    def create_new(self, path: str) -> bool:
        """Create an empty file; False if it exists, decided by the file system in one step."""
        p = self._path(path)
        fs = self._fs(p)
        fs.mkdirs(p.getParent())
        try:
            return bool(fs.createNewFile(p)) if fs.getScheme() != "file" else bool(self._jvm.java.io.File(p.toUri().getPath()).createNewFile())
        except Py4JJavaError:
            if fs.exists(p):
                return False
            raise

    def touch(self, path: str) -> None:
        """Rewrite an empty file, which renews its modification time."""
        p = self._path(path)
        self._fs(p).create(p, True).close()

    def modified(self, path: str) -> float | None:
        """Modification time in seconds, or None if the file has gone."""
        p = self._path(path)
        fs = self._fs(p)
        return fs.getFileStatus(p).getModificationTime() / 1000 if fs.exists(p) else None

    def size(self, path: str) -> int:
        """Bytes of all files under ``path``."""
        p = self._path(path)
        return self._fs(p).getContentSummary(p).getLength()

    def delete(self, path: str) -> None:
        p = self._path(path)
        self._fs(p).delete(p, False)

    def read_text(self, path: str) -> str:
        p = self._path(path)
        fs = self._fs(p)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job state: the session's ``spark.checkpoint.dir``.

    On a cluster it must be set to a shared folder. A local session without one
    (a single machine, as in tests) gets a fresh temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; strata keeps job state there")
        import tempfile

        d = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def spread(spark: SparkSession, *paths: str, share: int = PARTITION_INPUT) -> None:
    """Give the session enough shuffle partitions for the tables at ``paths``, so that no task's part grows with them.

    The number is only ever raised. Adaptive execution joins the partitions of small shuffles again.
    """
    fs, now = FileSystem(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = min(MOST_SHUFFLE_PARTITIONS, sum(map(fs.size, paths)) // share)
    if wanted > now:
        spark.conf.set("spark.sql.shuffle.partitions", wanted)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the work folder, and read back.

    Cuts the lineage, survives lost executors, and gives the optimizer the size in bytes.
    """
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
