"""Ledger tables in files: typed reads, writes and atomically published versions.

A plain ledger location is a folder holding one ``{table}.{format}`` entry per
table, as exported from the operational database.  A :class:`LedgerStore` adds
versioning on top: every change is written to a fresh version folder and only
becomes visible when the version's manifest is renamed into place, so readers
never see a half-written ledger and a failed run leaves the previous version
untouched.  Unchanged tables are not copied; the manifest points at the files
of the version that wrote them.  Nor is a table copied for a few changed rows:
they are kept in files of their own and take the stored rows' place on reading.
"""

from __future__ import annotations

import json
import time
import uuid
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.model import INPUT_SCHEMAS, SCHEMAS, TABLES, Ledger


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column types."""


# Files whose stored types were already checked, keyed by path, format and the
# path's size and modification time, so a changed file is checked again.
_CHECKED: set[tuple] = set()


def declared_schema(name: str) -> T.StructType:
    return SCHEMAS.get(name) or INPUT_SCHEMAS[name]


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}"


def _check_types(name: str, found: T.StructType, declared: T.StructType, optional: bool = False) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have and optional and field.name != declared.fieldNames()[0]:
            continue
        if field.name not in have:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


# Text formats keep microseconds, blanks and line breaks, and tell empty text from null.
_TEXT_OPTIONS = {
    "csv": {
        "header": "true",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "nullValue": "\\N",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}


def text_options(fmt: str) -> dict[str, str]:
    return dict(_TEXT_OPTIONS.get(fmt, {}))


def read_paths(
    spark: SparkSession, name: str, paths: list[str], fmt: str = "parquet", check: bool = True
) -> DataFrame:
    """Reads one table from files with its declared schema.

    For self-describing formats the stored types are compared with the declared
    ones first (a footer read, no data scan) and a mismatch raises.
    """
    schema = declared_schema(name)
    if check and fmt in ("parquet", "orc"):
        stamp = _FileSystem(spark, paths[0]).stamp(paths[0])
        key = (paths[0], fmt, stamp)
        if key not in _CHECKED:
            _check_types(name, spark.read.format(fmt).load(paths[0]).schema, schema)
            _CHECKED.add(key)
    reader = spark.read.format(fmt).schema(schema).options(**text_options(fmt))
    return reader.load(paths)


def read_table(
    spark: SparkSession, location: str, name: str, fmt: str = "parquet", check: bool = True
) -> DataFrame:
    return read_paths(spark, name, [table_path(location, name, fmt)], fmt, check)


def read_records(spark: SparkSession, location: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Those of the six tables that a folder has, to load into a ledger.

    They may lack declared columns other than the id; those they have must be of
    the declared types.
    """
    files = _FileSystem(spark, location)
    found = {}
    for name in TABLES:
        path = table_path(location, name, fmt)
        if files.exists(path):
            reader = spark.read.format(fmt).options(**text_options(fmt))
            found[name] = (reader if fmt in ("parquet", "orc") else reader.schema(declared_schema(name))).load(path)
            _check_types(name, found[name].schema, declared_schema(name), optional=True)
    return found


def read_ledger(spark: SparkSession, location: str, fmt: str = "parquet") -> Ledger:
    """The six ledger tables of a location, each with its declared schema: those of
    the latest version if it is a :class:`LedgerStore`, else the plain tables."""
    store = LedgerStore(spark, location, fmt)
    if store.latest() is not None:
        return store.read()
    return Ledger(**{name: read_table(spark, location, name, fmt) for name in TABLES})


def stream_table(
    spark: SparkSession,
    location: str,
    name: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reads a table as a stream of the files that appear in it, with its declared
    schema.  A table stored as a single file is watched through its folder with a
    file-name filter."""
    path = table_path(location, name, fmt)
    reader = spark.readStream.format(fmt).schema(declared_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _FileSystem(spark, path).is_dir(path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.{fmt}").load(location)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes to a path that must not exist yet; existing data is never overwritten."""
    df.write.mode("errorifexists").format(fmt).options(**text_options(fmt)).save(path)


def write_ledger(ledger: Ledger, location: str, fmt: str = "parquet") -> None:
    for name, df in ledger.items():
        write_table(df, table_path(location, name, fmt), fmt)


class _FileSystem:
    """The Hadoop file system behind a path, for listing and the commit rename."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def stamp(self, p: str) -> tuple[int, int]:
        status = self._fs.getFileStatus(self._path(p))
        return int(status.getLen()), int(status.getModificationTime())

    def is_dir(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p))) and bool(
            self._fs.getFileStatus(self._path(p)).isDirectory()
        )

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(p)))

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def create_new(self, p: str, text: str) -> bool:
        """Creates a file with ``text``; False if it exists already."""
        if self.exists(p):
            return False
        try:
            out = self._fs.create(self._path(p), False)
        except Py4JJavaError as error:
            if "AlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def publish_text(self, p: str, text: str) -> None:
        """Writes text under a temporary name, then renames it to ``p`` in one step."""
        tmp = f"{p}.{uuid.uuid4().hex}.tmp"
        out = self._fs.create(self._path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(self._path(tmp), self._path(p)):
            raise OSError(f"could not publish {p}")


MANIFEST = "_MANIFEST.json"
# Column of changed rows that tells later changes of a table from earlier ones.
TURN = "_turn"
# A claim without a version is given up after so many seconds.
CLAIM_SECONDS = 600


class ConcurrentWrite(RuntimeError):
    """Another writer published a version that this one does not build on."""


class LedgerStore:
    """Versioned ledger under one root folder; see the module docstring.

    ``writer`` names a writer of which only one runs at a time, such as a
    stream; after a stop it goes on without waiting for its own old claim.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", writer: str | None = None):
        self.spark = spark
        self.writer = writer or uuid.uuid4().hex
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._fs = _FileSystem(spark, self.root)
        self._seen: str | None = None  # the version that changes are based on
        self._manifests: dict[str, dict] = {}  # those read so far; a published one never changes

    def _versions_dir(self) -> str:
        return f"{self.root}/versions"

    def committed_versions(self) -> list[str]:
        base = self._versions_dir()
        return [
            v for v in self._fs.children(base)
            if v in self._manifests or v != "first" and self._fs.exists(f"{base}/{v}/{MANIFEST}")
        ]

    def latest(self) -> str | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def manifest(self, version: str | None = None) -> dict:
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed ledger under {self.root}")
        if version not in self._manifests:
            self._manifests[version] = json.loads(self._fs.read_text(f"{self._versions_dir()}/{version}/{MANIFEST}"))
        return self._manifests[version]

    def read(self, version: str | None = None) -> Ledger:
        entry = self.manifest(version)
        self._seen = entry["version"]
        return Ledger(**{name: self._current(entry, name) for name in TABLES})

    def appended_since(self, version: str) -> Ledger:
        """The rows that later versions appended to the tables of ``version``."""
        before, entry = self.manifest(version), self.manifest()
        self._seen = entry["version"]
        tables = {}
        for name in TABLES:
            paths = [p for p in entry["tables"][name] if p not in before["tables"][name]]
            tables[name] = (
                read_paths(self.spark, name, paths, entry["format"], False) if paths
                else self.spark.createDataFrame([], declared_schema(name))
            )
        return Ledger(**tables)

    def _current(self, entry: dict, name: str) -> DataFrame:
        """A table's rows, each id's latest changed ones in place of the stored ones."""
        stored = read_paths(self.spark, name, entry["tables"][name], entry["format"], False)
        paths = entry.get("changes", {}).get(name)
        if not paths:
            return stored
        schema = declared_schema(name)
        key = schema.fieldNames()[0]
        reader = self.spark.read.format(entry["format"]).options(**text_options(entry["format"]))
        changed = reader.schema(T.StructType([*schema.fields, T.StructField(TURN, T.IntegerType())])).load(paths)
        latest = changed
        if len(paths) > 1:
            newest = F.rank().over(Window.partitionBy(key).orderBy(F.desc(TURN)))
            latest = changed.withColumn("_newest", newest).filter("_newest = 1")
        kept = stored.join(changed.select(key), key, "left_anti")
        return kept.select(*schema.fieldNames()).unionByName(latest.select(*schema.fieldNames()))

    def read_extra(self, name: str, version: str | None = None) -> DataFrame:
        """A side table (for example rejected submissions) published with a version."""
        entry = self.manifest(version)
        return self.spark.read.format(entry["format"]).load(entry["extra"][name])

    def _new_version(self) -> str:
        existing = [v for v in self._fs.children(self._versions_dir()) if v != "first"]
        seq = 1 + max((int(v.split("-")[0]) for v in existing), default=0)
        return f"{seq:08d}-{uuid.uuid4().hex[:8]}"

    def initialize(self, location: str, fmt: str = "parquet") -> str:
        """First version: points at the tables of a plain location without copying them."""
        if self.latest() is not None:
            raise FileExistsError(f"{self.root} already holds a ledger")
        for name in TABLES:
            read_table(self.spark, location, name, fmt)
        tables = {name: [table_path(location, name, fmt)] for name in TABLES}
        return self._commit(self._new_version(), tables, {}, fmt, {"source": location})

    def publish(
        self,
        replaced: dict[str, DataFrame] | None = None,
        appended: dict[str, DataFrame] | None = None,
        extra: dict[str, DataFrame] | None = None,
        info: dict | None = None,
        changed: dict[str, DataFrame] | None = None,
    ) -> str:
        """Writes a new version and makes it visible in one rename.

        ``replaced`` tables are rewritten in full, ``appended`` ones gain a new file
        set next to their existing files, ``changed`` rows take the place of those
        with their ids, ``extra`` side tables travel with the version.  Everything is written before the manifest appears.

        An empty store takes a first version whose ``replaced`` has all tables.

        Raises :class:`ConcurrentWrite`, publishing nothing, if another writer has
        published since this store was last read.
        """
        base = self.manifest(self._seen) if self._seen or self.latest() else {"version": None, "tables": {}}
        if not base["tables"] and set(replaced or {}) != set(TABLES):
            raise ValueError("the first version of a ledger needs all tables")
        version = self._new_version()
        vdir = f"{self._versions_dir()}/{version}"
        tables = {name: list(paths) for name, paths in base["tables"].items()}
        changes = {name: list(paths) for name, paths in base.get("changes", {}).items()}
        for name, df in (replaced or {}).items():
            path = f"{vdir}/{name}.{self.fmt}"
            write_table(df.select(*declared_schema(name).fieldNames()), path, self.fmt)
            tables[name] = [path]
            changes.pop(name, None)
        for name, df in (changed or {}).items():
            path = f"{vdir}/{name}.changed.{self.fmt}"
            earlier = changes.get(name, [])
            write_table(df.select(*declared_schema(name).fieldNames(), F.lit(len(earlier)).alias(TURN)), path, self.fmt)
            changes[name] = [*earlier, path]
        for name, df in (appended or {}).items():
            path = f"{vdir}/{name}.appended.{self.fmt}"
            write_table(df.select(*declared_schema(name).fieldNames()), path, self.fmt)
            tables[name] = tables[name] + [path]
        extras = {}
        for name, df in (extra or {}).items():
            path = f"{vdir}/{name}.{self.fmt}"
            write_table(df, path, self.fmt)
            extras[name] = path
        return self._follow(base["version"], version, tables, extras, self.fmt, info or {}, changes)

    def adopt(self, other: LedgerStore, info: dict | None = None) -> str:
        """Publishes the latest version of another store, whose files it refers to,
        with the side tables of all versions that the other made after its first."""
        versions = other.committed_versions()
        entry, extra = other.manifest(versions[-1]), {}
        for version in versions[1:]:
            extra |= other.manifest(version)["extra"]
        return self._follow(
            self._seen or self.latest(), self._new_version(), entry["tables"], extra, entry["format"], info or entry["info"],
            entry.get("changes", {}),
        )

    def _follow(
        self, base: str | None, version: str, tables: dict, extra: dict, fmt: str, info: dict, changes: dict
    ) -> str:
        """Publishes the version after ``base``, which only one writer can do.

        The first to create the next claim file of ``base`` may go on.  A claim
        names its writer and version; if that version never appeared, because
        the writer died, the same writer takes over at once and any other
        after ``CLAIM_SECONDS``, with a claim of its own.  A writer that was
        only slow finds the newer claim and publishes nothing.
        """
        folder = f"{self._versions_dir()}/{base or 'first'}"
        text = json.dumps({"writer": self.writer, "version": version})
        for attempt in count():
            claim = f"{folder}/_FOLLOWED.{attempt}"
            if self.latest() == base and self._fs.create_new(claim, text):
                break
            if self.latest() != base or not self._given_up(claim):
                raise ConcurrentWrite(f"version {base} has a successor already ({claim})")
        if self._fs.exists(f"{folder}/_FOLLOWED.{attempt + 1}"):
            raise ConcurrentWrite(f"another writer took over from {claim}")
        return self._commit(version, tables, extra, fmt, info, changes)

    def _given_up(self, claim: str) -> bool:
        """Whether the writer of a claim, whose version is not there, will not come back."""
        text = self._fs.read_text(claim)  # empty if the writer died while writing it
        if text and json.loads(text)["writer"] == self.writer:
            return True
        return time.time() - self._fs.stamp(claim)[1] / 1000 > CLAIM_SECONDS

    def _commit(self, version: str, tables: dict, extra: dict, fmt: str, info: dict, changes: dict | None = None) -> str:
        entry = {
            "version": version, "format": fmt, "tables": tables, "changes": changes or {}, "extra": extra, "info": info
        }
        self._fs.publish_text(f"{self._versions_dir()}/{version}/{MANIFEST}", json.dumps(entry))
        self._seen = version
        return version
