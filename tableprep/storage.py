"""File-system helpers on top of the Hadoop FileSystem that Spark itself uses.

Going through Hadoop keeps every path operation valid for HDFS, object stores
and local disks alike, exactly as Spark's readers and writers see them.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterable, Sequence
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession


@lru_cache(maxsize=None)
def _java(context, name: str):
    """The Java class ``name``; looking it up takes longer than most file operations."""
    return reduce(getattr, name.split("."), context._jvm)


def _path(spark: SparkSession, path: str):
    hpath = _java(spark.sparkContext, "org.apache.hadoop.fs.Path")(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _names(spark: SparkSession, statuses) -> list[str]:
    """The paths of an array of file statuses, fetched at once."""
    context = spark.sparkContext
    paths = _java(context, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    count = len(paths)
    objects = context._gateway.new_array(_java(context, "java.lang.Object"), count)
    _java(context, "java.lang.System").arraycopy(paths, 0, objects, 0, count)
    joined = _java(context, "org.apache.commons.lang3.StringUtils").join(objects, "\0")
    return joined.split("\0") if joined else []


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path``, as Spark reports it in ``_metadata.file_path``."""
    fs, hpath = _path(spark, path)
    uri = fs.makeQualified(hpath).toUri().toString().rstrip("/")
    return uri.replace("file:///", "file:/", 1) if uri.startswith("file:///") else uri


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def is_complete_output(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _path(spark, src)
    _, hdst = _path(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def rename_all(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Rename many files of one file system; each folder they go to is made once."""
    made, path_class = set(), _java(spark.sparkContext, "org.apache.hadoop.fs.Path")
    for src, dst in moves:
        folder = dst.rpartition("/")[0]
        if folder not in made:
            fs, hfolder = _path(spark, folder)
            fs.mkdirs(hfolder)
            made.add(folder)
        if not fs.rename(path_class(src), path_class(dst)):
            raise OSError(f"could not rename {src} to {dst}")


def run_name() -> str:
    """A name for a run; later runs sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace(spark: SparkSession, new: str, path: str, run: str | None = None) -> None:
    """Move ``new`` to ``path``; what is there stays as ``PATH.backup-RUN`` until that is done."""
    backup = f"{path}.backup-{run or run_name()}"
    if exists(spark, path):
        rename(spark, path, backup)
    rename(spark, new, path)
    delete_own(spark, backup)


def rename_all_over(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Move each new file to its path in one step, taking the place of the file there."""
    if not moves:
        return
    jvm, path_class = spark.sparkContext._jvm, _java(spark.sparkContext, "org.apache.hadoop.fs.Path")
    fs, _ = _path(spark, moves[0][1])
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename_type = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename_type, 1)
    options[0] = rename_type.OVERWRITE
    for new, path in moves:
        context.rename(fs.makeQualified(path_class(new)), fs.makeQualified(path_class(path)), options)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging copies, backups)."""
    fs, hpath = _path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(_names(spark, fs.listStatus(hpath)))


def part_files(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """The first part file of each value of ``column``, by the value as its folder names it, of a partitioned write."""
    fs, hpath = _path(spark, f"{folder}/{column}=*/part-*")
    found = sorted(_names(spark, fs.globStatus(hpath)), reverse=True)
    return {name.rsplit("/", 2)[-2].removeprefix(f"{column}="): name for name in found}


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Every file below ``path``, as a path relative to it."""
    fs, hpath = _path(spark, path)
    root = fs.makeQualified(hpath).toString().rstrip("/") + "/"
    found, folders = [], [hpath]
    while folders:
        # A recursive listing would also fetch each file's owner and blocks, which takes far longer.
        statuses = fs.listStatus(folders.pop())
        for name, status in zip(_names(spark, statuses), statuses):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                found.append(name.removeprefix(root))
    return found


def leftovers(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Staged copies and backups that stopped runs left beside ``files``."""
    names = {qualify(spark, path) for path in files}
    folders = {name.rpartition("/")[0] for name in names}
    beside = [child for folder in sorted(folders) for child in list_children(spark, folder)]
    original = lambda child: qualify(spark, child).partition(".staging-")[0].partition(".backup-")[0]
    return [child for child in beside if (".staging-" in child or ".backup-" in child) and original(child) in names]


def byte_order_marks(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Those of ``files``, as a scan names them, that open with a UTF-8 byte-order mark."""
    found = []
    for path in files:
        fs, hpath = _path(spark, path)
        stream = fs.open(hpath)
        if [stream.read() for _ in range(3)] == [0xEF, 0xBB, 0xBF]:
            found.append(qualify(spark, path))
        stream.close()
    return found


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    fs, hpath = _path(spark, path)
    fs.setTimes(hpath, int(millis), -1)


def file_numbers(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """``source_file``, as a scan names it, ``path``, as given, and ``file``, the place in the list, of each file."""
    rows = [(qualify(spark, path), path, number) for number, path in enumerate(files)]
    return spark.createDataFrame(rows, "source_file string, path string, file int")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or keep restartable state write below it, so
    that work survives the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS or an object store) before running jobs that keep state"
        )
    return root.rstrip("/")


def work_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the checkpoint folder and read back, for results that later steps read more than once.

    A lost executor costs nothing of it.  A local session without such a folder gets a temporary one.
    """
    spark = df.sparkSession
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir() and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="work-tables-"))
    path = f"{checkpoint_root(spark)}/{unique_name(name)}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
