"""The post store: one Parquet dataset per table below a root folder.

Parquet tables accept neither UPDATE nor MERGE, so the store is append-only:

* ``staging`` holds raw payloads plus the derived ``post_id`` key; it is never
  rewritten by a load.
* ``processed`` is an append-only log of stamps ``(staging_id, processed_at,
  stamp_seq)``.  A row's processed time is its latest stamp, else the time it
  arrived with.
* ``rejects`` keeps refused rows with a reason.
* the five targets only ever receive new keys.

Jobs that must replace rows (a reset, a refresh, a compaction) write new files
and then switch to them all at once, by one row file added to ``versions``. That
table lists, for each version, where every table's rows lie. Files are never
changed or removed, so a reader that began earlier finishes on the version it
opened, and a job that stops half-way leaves the old one in place.

One writer per store is assumed; readers may see a load in progress.
"""

from __future__ import annotations

import dataclasses
import re
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake import schemas as S
from postlake.functions import json as J
from postlake.functions.convert import to_id, ts_literal
from postlake.sources.tables import read_table, table_path

STORE_STAGING = T.StructType(S.STAGING.fields + [T.StructField("post_id", S.ID, True)])

STORE_SCHEMAS = dict(S.TABLES, staging=STORE_STAGING)

# Tables a layered store reads from its base folder.
BASE_TABLES = ["staging"] + S.TARGETS


def post_key(payload_col: str = "payload"):
    """The stored post key of a staging row (see ``with_post_key``)."""
    # Each value is bound to a name before it is used twice: an expression that
    # is only repeated would parse the payload anew each time.
    text = F.transform(F.array(J.parse_payload(payload_col)), lambda v: J.exact_text(v, "$.id_str"))
    return F.get(F.transform(text, to_id), F.lit(0))


VERSIONS = "version long, table_name string, part string, path string"


@dataclasses.dataclass(frozen=True)
class Content:
    """Where a table's rows lie: the ``folder`` that takes appends, single
    ``files`` kept from earlier folders, and ``base`` files of the folder that the
    store is layered over (None: all of them)."""

    folder: str
    files: tuple[str, ...] = ()
    base: tuple[str, ...] | None = None


class Store:
    """A folder of Parquet tables named ``<root>/<table>.parquet``.

    With ``base_dir`` the store is layered over a read-only folder of the
    same tables: reads see the base rows plus the store's own, and every
    write goes to the store's own files.  A job can then load against a
    snapshot of any size without copying it."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir

        self._contents: dict[str, Content] | None = None
        self._version = 0

    def contents(self) -> dict[str, Content]:
        """The version that this object reads, opened on first use."""
        if self._contents is None:
            found: dict[str, dict[str, list[str]]] = {}
            try:
                listed = self.spark.read.schema(VERSIONS).parquet(table_path(self.root, "versions"))
                self._version = listed.agg(F.max("version")).first()[0] or 0
                for r in listed.where(F.col("version") == self._version).collect():
                    found.setdefault(r.table_name, {}).setdefault(r.part, []).append(r.path)
            except AnalysisException:  # never switched
                pass
            self._contents = {name: Content(parts["folder"][0], tuple(parts.get("file", ())),
                                            None if "all base" in parts else tuple(parts.get("base", ())))
                              for name, parts in found.items()}
        return self._contents

    def content(self, name: str) -> Content:
        return self.contents().get(name, Content(table_path(self.root, name)))

    def switch(self, new: dict[str, Content]) -> None:
        """Make ``new`` the content of its tables, all at once; other tables
        stay as they are."""
        contents = {name: self.content(name) for name in STORE_SCHEMAS} | new
        rows = []
        for name, c in contents.items():
            rows.append((self._version + 1, name, "folder", c.folder))
            rows += [(self._version + 1, name, "file", f) for f in c.files]
            rows += [(self._version + 1, name, "all base", "")] if c.base is None else [
                (self._version + 1, name, "base", f) for f in c.base]
        # One file, which appears whole or not at all.
        self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(table_path(self.root, "versions"))
        self._contents, self._version = contents, self._version + 1

    def new_folder(self, name: str) -> str:
        """A path for the next content of a table, not used by any version."""
        return f"{self.root}/{name}-{uuid.uuid4().hex}.parquet"

    def path(self, name: str) -> str:
        """The folder that takes a table's new rows."""
        return self.content(name).folder

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def create_tables(self, names: list[str] | None = None, fresh: bool = False, reset: bool = False) -> None:
        """Create every missing table empty, with its declared schema.
        Existing tables are left as they are, unless a ``reset`` is requested:
        then all tables start anew, without rows, rejects or stamps. ``fresh`` skips
        the existence check for ``names`` known not to exist yet (a new store)."""
        if reset:
            new = {name: Content(self.new_folder(name), base=()) for name in STORE_SCHEMAS}
            for name, content in new.items():
                self._create(name, content.folder)
            self.switch(new)
            return
        if fresh and names is None:
            self._contents = {}  # a new store has no versions to look for
        for name in STORE_SCHEMAS:
            if (names is None or name in names) and (fresh or not self.exists(name)):
                self._create(name, self.path(name))

    def _create(self, name: str, folder: str) -> None:
        self.spark.createDataFrame([], STORE_SCHEMAS[name]).write.mode("errorifexists").parquet(folder)

    def read(self, name: str, with_file: bool = False) -> DataFrame:
        """A table with its declared schema (base rows first when layered).
        ``with_file`` adds the file that each row lies in as ``_file``."""
        schema, content = STORE_SCHEMAS[name], self.content(name)
        file = [F.col("_metadata.file_path").alias("_file")] if with_file else []
        own = self.spark.read.schema(schema).parquet(content.folder, *content.files).select("*", *file)
        if self.base_dir is None or name not in BASE_TABLES or content.base == ():
            return own
        base = read_table(self.spark, self.base_dir, name, content.base, with_file)
        if name == "staging":
            base = base.withColumn("post_id", post_key())
        return conform(base, schema, ["_file"] if with_file else []).unionByName(own)

    def without_files(self, name: str, replaced: set[str], folder: str) -> Content:
        """The table's content once the rows of the ``replaced`` files lie in
        ``folder`` instead, which takes appends from then on."""
        content = self.content(name)
        own = self.spark.read.parquet(content.folder).inputFiles() + list(content.files)
        base = () if self.base_dir is None or name not in BASE_TABLES else content.base
        if base is None:
            base = read_table(self.spark, self.base_dir, name).inputFiles()
        gone = set(map(_plain, replaced))
        return Content(folder, *(tuple(f for f in map(_plain, files) if f not in gone) for files in (own, base)))

    def append(self, name: str, df: DataFrame) -> None:
        """Insert-select: columns are matched by name onto the table's full
        schema; absent columns become typed NULLs.  No key check is made."""
        (conform(df, STORE_SCHEMAS[name])
         .write.mode("append").parquet(self.path(name)))

    def append_staging(self, rows: DataFrame) -> None:
        """Append raw staging rows, deriving and storing their post key."""
        self.append("staging", rows.withColumn("post_id", post_key()))

    # -- processed stamps -------------------------------------------------

    def stamps(self) -> DataFrame:
        """Latest stamp per staging row."""
        return (self.read("processed").groupBy("staging_id")
                .agg(F.max_by("processed_at", "stamp_seq").alias("stamped_at")))

    def scan_staging(self) -> DataFrame:
        """Staging with each row's effective processed time and flag."""
        st = self.read("staging")
        eff = F.coalesce(F.col("stamped_at"), F.col("processed_at"))
        return (st.join(self.stamps(), "staging_id", "left")
                .select("staging_id", "payload", "ingested_at", eff.alias("processed_at"),
                        eff.isNotNull().alias("processed_flag"), "post_id"))

    def pending(self) -> DataFrame:
        """Staging rows that are not processed: no processed time on arrival
        (pushed down to the scan) and no stamp since.

        The stamp log grows with staging, so it is first narrowed to the
        staging-id range of the unstamped rows (ids rise with arrival, so
        this is a recent slice and row groups outside it are skipped)."""
        st = self.read("staging").where(F.col("processed_at").isNull())
        lo, hi = st.agg(F.min("staging_id"), F.max("staging_id")).first()
        done = self.read("processed").select("staging_id")
        if lo is not None:
            done = done.where(F.col("staging_id").between(lo, hi))
        return st.join(done, "staging_id", "left_anti")

    def stamp(self, rows: DataFrame, now) -> None:
        """Append stamps ``now`` for the ``staging_id`` values of ``rows``."""
        self.append("processed", self.numbered_stamps(rows.select("staging_id", ts_literal(now).alias("processed_at"))))

    def numbered_stamps(self, rows: DataFrame) -> DataFrame:
        """Stamps (``staging_id, processed_at``) that will count as later than all
        in the log."""
        seq = (self.read("processed").agg(F.max("stamp_seq")).first()[0] or 0) + 1
        return rows.withColumn("stamp_seq", F.lit(seq).cast("bigint"))

    def count(self, name: str) -> int:
        return self.read(name).count()


def _plain(file: str) -> str:
    """A file's address as readers take it, however Spark reports it."""
    return re.sub(r"^(\w+):///", r"\1:/", unquote(file))


def conform(df: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Select ``df`` onto ``schema`` by column name, casting each column and
    filling absent ones with typed NULLs; ``keep`` names further columns."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ], *(keep or []))


def layout_staging(staging: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write staging to ``path`` partitioned by ingest date, rows ordered by
    post key within each file, so pending scans prune whole days and id
    lookups skip row groups by their min/max statistics.

    Rows are range-partitioned on (ingest_date, post_id) rather than hashed
    by day, so one busy day is split over many tasks."""
    spark = staging.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (staging.withColumn("ingest_date", F.to_date("ingested_at"))
     .repartitionByRange(n, "ingest_date", "post_id")
     .sortWithinPartitions("ingest_date", "post_id")
     .write.partitionBy("ingest_date").mode("errorifexists").parquet(path))


def seed_store(spark: SparkSession, tables_dir: str, root: str) -> Store:
    """A new store at ``root`` layered over the staging and target tables of
    ``tables_dir`` (read in place, ids widened to ``decimal(20,0)``), with
    every own table created empty.  ``tables_dir`` is never written."""
    store = Store(spark, root, base_dir=tables_dir)
    store.create_tables(fresh=True)
    return store


def empty_store(spark: SparkSession, root: str) -> Store:
    """A store with every table created empty."""
    store = Store(spark, root)
    store.create_tables(fresh=True)
    return store
