"""Tables keyed by one column, split by a hash of the key, for loads that touch few rows.

A table is a folder. ``data/<write>/part=N/`` holds what one write made of part
N, and ``log/00000001.json``, ``log/00000002.json``... say which write each
part is current in. A load rewrites only the parts that hold its keys and then
publishes the next log file, which succeeds for one writer alone. Whoever comes
second builds on the other's parts and tries again, so no load is lost. Readers
take the newest log file, whose data files never change.

Every written row also says what its load changed, so the history of changes
needs no second copy. Old writes stay, for readers and for that history.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTS = 64

_LOG_FILE = re.compile(r"^(\d{8})\.json$")
_CHANGES = "load string, change string, changed array<string>"


@dataclass
class State:
    """One version of a table: the write that each part is current in, and the write of each finished load."""

    version: int
    key: str
    parts: int
    schema: str
    writes: dict[str, str] = field(default_factory=dict)
    loads: dict[str, str | None] = field(default_factory=dict)


def _fs(spark: SparkSession, path: str):
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), Path


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole content, unless it exists; of several writers one gets True.

    Uses a hard link on local disks and a rename that never overwrites elsewhere. HDFS does both
    atomically. An object store needs a Hadoop connector whose renames check the target atomically.
    """
    fs, Path = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    staged = Path(f"{path}.{uuid.uuid4().hex}")
    out = fs.create(staged, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getScheme() == "file":
            place = lambda p: jvm.java.io.File(p.toUri().getPath()).toPath()
            jvm.java.nio.file.Files.createLink(place(Path(path)), place(staged))
        else:
            options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(staged.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(staged, Path(path), options)
        return True
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    finally:
        if fs.exists(staged):
            fs.delete(staged, False)


def state(spark: SparkSession, root: str) -> State | None:
    """The newest version of the table, or None before it is created."""
    fs, Path = _fs(spark, root)
    log = Path(f"{root}/log")
    found = [_LOG_FILE.match(s.getPath().getName()) for s in fs.listStatus(log)] if fs.exists(log) else []
    newest = max((m.group(1) for m in found if m), default=None)
    if newest is None:
        return None
    stream = fs.open(Path(f"{root}/log/{newest}.json"))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return State(int(newest), **json.loads(text))


def _publish_state(spark: SparkSession, root: str, new: State) -> bool:
    content = {name: value for name, value in vars(new).items() if name != "version"}
    return publish(spark, f"{root}/log/{new.version:08d}.json", json.dumps(content))


def _part(key: str, parts: int):
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _write(rows: DataFrame, root: str, key: str, parts: int) -> str:
    name = uuid.uuid4().hex
    rows.withColumn("part", _part(key, parts)).repartition("part").write.partitionBy("part").parquet(f"{root}/data/{name}")
    return name


def _read(spark: SparkSession, root: str, now: State, parts: list[str]) -> DataFrame:
    schema = StructType.fromJson(json.loads(now.schema))
    paths = [f"{root}/data/{now.writes[p]}/part={p}" for p in parts if p in now.writes]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def create(spark: SparkSession, root: str, rows: DataFrame, key: str, parts: int = PARTS) -> bool:
    """Create the table from ``rows``, one for each key; an existing table is left alone and gives False.

    ``parts`` stays as it is. Choose it so that one part is a comfortable size for one task.
    """
    if state(spark, root):
        return False
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (column.split() for column in _CHANGES.split(", "))]
    held = [str(r[0]) for r in rows.select(_part(key, parts)).distinct().collect()]
    write = _write(rows.select("*", *empty), root, key, parts)
    return _publish_state(spark, root, State(1, key, parts, rows.schema.json(), dict.fromkeys(held, write)))


def read(spark: SparkSession, root: str) -> DataFrame:
    """The table as it is now; later loads don't alter what this DataFrame reads."""
    now = state(spark, root)
    if now is None:
        raise FileNotFoundError(f"no table under {root}")
    return _read(spark, root, now, list(now.writes))


def merged(current: DataFrame, rows: DataFrame, key: str, load: str, stamps: tuple[str, ...] = ()) -> DataFrame:
    """``current`` with ``rows`` in place of those with the same key, and what that changed.

    ``change`` is ``inserted``, ``updated`` or null, and ``changed`` lists the columns with another
    value. Nulls are equal, and the columns in ``stamps`` never count as a change.
    """
    names = [c for c in current.columns if c != key]
    old, new = (df.select(key, F.struct(*names).alias(side)) for df, side in ((current, "old"), (rows, "new")))
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in names if c not in stamps]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("old").isNull(), "inserted").when(F.size("changed") > 0, "updated")
    found = old.join(new, key, "full_outer").withColumn("changed", changed)
    return found.select(key, F.coalesce("new", "old").alias("row"), F.lit(load).alias("load"), change.alias("change"), "changed").select(
        key, *[F.col(f"row.{c}").alias(c) for c in names], "load", "change", "changed")


def upsert(spark: SparkSession, root: str, rows: DataFrame, load: str, stamps: tuple[str, ...] = ()) -> bool:
    """Insert or replace ``rows``, one for each key, as the load named ``load``; a finished load isn't repeated and gives False.

    ``rows`` are read more than once, so pass a stored table.
    """
    now = state(spark, root)
    touched = [str(r[0]) for r in rows.select(_part(now.key, now.parts)).distinct().collect()]
    write, base = None, None
    while load not in now.loads:
        if touched and base != (base := [now.writes.get(p) for p in touched]):
            current = _read(spark, root, now, touched)
            write = _write(merged(current, rows.select(*current.columns), now.key, load, stamps), root, now.key, now.parts)
        new = State(now.version + 1, now.key, now.parts, now.schema, now.writes | dict.fromkeys(touched, write), now.loads | {load: write})
        if _publish_state(spark, root, new):
            return True
        now = state(spark, root)
    return False


def changes(spark: SparkSession, root: str) -> DataFrame:
    """``load``, the key, ``change`` and ``changed`` of every row that a load inserted or gave another value."""
    now = state(spark, root)
    key = StructType.fromJson(json.loads(now.schema))[now.key]
    schema = f"{now.key} {key.dataType.simpleString()}, {_CHANGES}"
    paths = [f"{root}/data/{write}" for write in now.loads.values() if write]
    found = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return found.where("change is not null").select("load", now.key, "change", "changed")
