"""The cleaned store: append-only Parquet folders, one per feed.

Each load of a feed lands in its own folder ``<store>/<feed>/load_<id>``,
where the id is derived from the load time. A load is first written by
Spark into a hidden attempt folder (names starting with ``_`` are skipped
by every Parquet reader) and becomes visible only when that folder is
renamed into place, a single metadata operation. So:

- readers never see a partly written load;
- loading the same feed with the same load time again is a no-op, which
  makes batch loads restartable without doubling rows;
- earlier loads are never touched, and nothing is ever deleted.

``rewrite_store`` replaces all loads of a feed at once, for example to remove
persons. It writes them to a new folder ``<store>/<feed>.rewrite_<number>``.
The newest such folder is the feed's store from then on; the older ones are
left to whoever keeps the storage, see ``replaced_dirs``.

The store of a feed is read with ``recursiveFileLookup`` over the feed
folder, which unions all visible loads (appends accumulate, as in a plain
append-only table).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..feeds import FeedSpec


# Surrogate keys are hex digits, which only a codec with entropy coding makes smaller.
CODEC = "zstd"
# A rewrite of no more loads than this leaves their rows in the tasks that made them.
FEW_LOADS = 8


def load_id(at: dt.datetime | str | None) -> str:
    """Folder-safe id of a load time: its UTC digits, e.g. 20270101T000000000000."""
    from ..operators.cleaning import load_instant
    return load_instant(at).strftime("%Y%m%dT%H%M%S%f")


def feed_dir(store_root: str, spec: FeedSpec | str) -> str:
    name = spec.store if isinstance(spec, FeedSpec) else spec
    return f"{store_root.rstrip('/')}/{name}"


def load_dir(store_root: str, spec: FeedSpec | str, at) -> str:
    return f"{feed_dir(store_root, spec)}/load_{load_id(at)}"


def _feed_dirs(spark: SparkSession, store_root: str, spec: FeedSpec) -> list[str]:
    """The folders that have held a feed's loads, the present one last."""
    first = feed_dir(store_root, spec)
    names = list_names(spark, store_root)
    rewritten = sorted(n for n in names if n.startswith(f"{spec.store}.rewrite_"))
    held = [first] if spec.store in names or not rewritten else []
    return held + [f"{store_root.rstrip('/')}/{n}" for n in rewritten]


def store_dir(spark: SparkSession, store_root: str, spec: FeedSpec) -> str:
    """The folder that holds a feed's loads now."""
    return _feed_dirs(spark, store_root, spec)[-1]


def replaced_dirs(spark: SparkSession, store_root: str, spec: FeedSpec) -> list[str]:
    """Folders of a feed that rewrites have replaced. They can be deleted once no job reads them any more."""
    return _feed_dirs(spark, store_root, spec)[:-1]


class _Fs:
    """Hadoop file-system calls through the session's JVM (any URI scheme)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self._Path(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self.fs.rename(self._Path(src), self._Path(dst)))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self._Path(path))]


def path_exists(spark: SparkSession, path: str) -> bool:
    return _Fs(spark, path).exists(path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    return _Fs(spark, path).list_names(path)


def rename_if_absent(spark: SparkSession, src: str, dst: str) -> bool:
    """Move folder ``src`` to ``dst`` unless ``dst`` exists; True if moved."""
    fs = _Fs(spark, dst)
    parent = dst.rstrip("/").rsplit("/", 1)[0]
    fs.mkdirs(parent)
    if fs.exists(dst):
        return False
    return fs.rename(src, dst)


def commit_folder(spark: SparkSession, df: DataFrame, target: str,
                  count_rows: bool = True) -> int | None:
    """Write ``df`` as Parquet so that ``target`` appears complete or not at all.

    Returns the number of rows written (counted while writing, no second
    pass), or None when ``target`` already existed and nothing was written.
    """
    fs = _Fs(spark, target)
    if fs.exists(target):
        return None
    parent, name = target.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/_attempt_{name}_{uuid.uuid4().hex[:12]}"
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows")) if count_rows else df
    out.write.mode("errorifexists").parquet(attempt, compression=CODEC)
    fs.mkdirs(parent)
    if fs.exists(target):
        return None
    if not fs.rename(attempt, target):
        raise OSError(f"could not move {attempt} to {target}")
    return int(obs.get["rows"]) if count_rows else 0


def write_load(spark: SparkSession, df: DataFrame, store_root: str, spec: FeedSpec,
               at) -> tuple[str, int | None]:
    """Append one load of a feed to its store; a repeated load is skipped.

    Returns the load folder and the rows written (None if it already existed).
    """
    target = f"{store_dir(spark, store_root, spec)}/load_{load_id(at)}"
    return target, commit_folder(spark, df, target)


def read_store(spark: SparkSession, store_root: str, spec: FeedSpec) -> DataFrame:
    """Every load ever appended to a feed's store, with the cleaned schema."""
    return (spark.read.schema(spec.clean_schema).option("recursiveFileLookup", "true")
            .parquet(store_dir(spark, store_root, spec)))


def read_load(spark: SparkSession, store_root: str, spec: FeedSpec, at) -> DataFrame:
    """The rows of one load of a feed."""
    return spark.read.schema(spec.clean_schema).parquet(f"{store_dir(spark, store_root, spec)}/load_{load_id(at)}")


def rewrite_store(spark: SparkSession, store_root: str, spec: FeedSpec, change: Callable[[DataFrame], DataFrame]) -> str:
    """Replace a feed's store by ``change`` of its rows; returns the new folder.

    ``change`` gets all rows, with the name of their load in the column ``load``, and keeps
    that column. Every load stays, if only as an empty folder, so repeating it still adds
    nothing. The new folder appears whole or not at all. Loads that arrive meanwhile would be
    missing from it, so they make this fail, and it can be run again.
    """
    old = store_dir(spark, store_root, spec)
    loads = lambda: {n for n in list_names(spark, old) if n.startswith("load_")}
    before = loads()
    rows = read_store(spark, store_root, spec).withColumn("load", F.regexp_extract("_metadata.file_path", r"/(load_\w+)/[^/]+$", 1))
    number = int(old.rsplit(".rewrite_", 1)[1]) + 1 if ".rewrite_" in old.rsplit("/", 1)[1] else 1
    target = f"{feed_dir(store_root, spec)}.rewrite_{number:06d}"
    attempt = f"{store_root.rstrip('/')}/_attempt_{spec.store}_{uuid.uuid4().hex[:12]}"
    changed = change(rows)
    if len(before) > FEW_LOADS:
        # Rows of a load come together in files of a good size; a large load is split over several tasks.
        changed = spark.sql("SELECT /*+ REBALANCE(load) */ * FROM {rows}", rows=changed)
    changed.write.partitionBy("load").parquet(attempt, compression=CODEC)
    fs = _Fs(spark, attempt)
    for name in before:
        if not fs.exists(f"{attempt}/load={name}"):
            fs.mkdirs(f"{attempt}/{name}")
        elif not fs.rename(f"{attempt}/load={name}", f"{attempt}/{name}"):
            raise OSError(f"could not name {name} in {attempt}")
    if loads() != before:
        raise RuntimeError(f"{old} got new loads while it was rewritten; run this again")
    if not rename_if_absent(spark, attempt, target):
        raise OSError(f"could not move {attempt} to {target}")
    return target
