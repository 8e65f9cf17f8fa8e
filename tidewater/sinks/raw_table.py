"""The raw landing table.

Stored as Parquet under its location, partitioned by ``processed_date`` (the
UTC date of the landing run), ``topic`` and ``file_set``, with the offset also
kept as a number (``offset_num``) so offset ranges prune row groups.  The
catalog holds two objects per table name ``db.table``: the partitioned
storage table ``db.table_store`` and the view ``db.table`` that shows
exactly the seven raw columns.

A file set is what one write put into one topic and date.  A short list beside
the table names the sets that no reader may see.  A rewrite adds its new sets
to the list, writes them, and then publishes a list with the old sets in their
place: at that moment readers change from old to new files.  Sets that land
meanwhile are on neither list.  Replaced files stay in storage, unseen, until
retention removes their date.

Retention overwrites a date with no rows, which makes Spark remove its files
and its catalog entries.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import offset_number, utc_date
from tidewater.operators.sizing import small_side
from tidewater.schemas import RAW_COLUMNS, RAW_PARTITION_COLUMNS, RAW_STORE_COLUMNS, RAW_STORE_DDL
from tidewater.sinks.versioned import VersionedTable

_STORE_COLUMNS = RAW_STORE_COLUMNS
_DATA_COLUMNS = [c for c in _STORE_COLUMNS if c not in RAW_PARTITION_COLUMNS]

#: (processing date, topic) of rows.
Place = tuple[dt.date | None, str | None]
#: A place and one of its file sets.
Partition = tuple[dt.date | None, str | None, str]

#: Files below this size count as small, and compaction makes files of about the other.
SMALL_FILE_BYTES = 32 << 20
FULL_FILE_BYTES = 256 << 20


def _quote_ident(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _quote_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _plain_path(path: str) -> str:
    """A location without a ``file:`` scheme or trailing slash, for comparison."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return path.rstrip("/")


def split_table_name(name: str) -> tuple[str, str]:
    """``db.table`` into its two parts; anything else is an error."""
    parts = name.split(".")
    if len(parts) != 2 or not all(p.strip() for p in parts):
        raise ValueError(f"raw table name must be database.table, got {name!r}")
    return parts[0], parts[1]


def _file_set(write: str, place: Place) -> str:
    """Name of the file set that ``write`` puts into a place."""
    text = "/".join(str(part) for part in place if part is not None)
    return f"{write}-{zlib.crc32(text.encode()):x}"


def _with_file_set(stored: DataFrame, write: str) -> DataFrame:
    """``stored`` with the names that :func:`_file_set` gives."""
    place = F.crc32(F.concat_ws("/", F.col("processed_date").cast("string"), "topic"))
    return stored.withColumn("file_set", F.concat(F.lit(f"{write}-"), F.lower(F.hex(place))))


@contextlib.contextmanager
def _static_overwrite(spark: SparkSession) -> Iterator[None]:
    """Run the block with static partition overwrite (only named partitions)."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "STATIC")
    spark.conf.set(key, "STATIC")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


class RawTable:
    """A raw landing table at ``path``, optionally registered as ``name``."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        if not path or not path.strip():
            raise ValueError("raw table path is blank")
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        if name:
            split_table_name(name)

    @property
    def store_name(self) -> str:
        if not self.name:
            raise ValueError("the raw table has no catalog name")
        return f"{self.name}_store"

    # -- reading -----------------------------------------------------------

    @property
    def _unseen(self) -> VersionedTable:
        """Names of file sets, or of whole writes, that no reader may see."""
        return VersionedTable(self.spark, f"{self.path}_unseen_files", "name STRING")

    def _visible(self) -> str:
        """SQL condition that holds for the file sets readers may see."""
        if not self._unseen.exists():
            return "true"
        names = ", ".join(_quote_text(row["name"]) for row in self._unseen.read().collect())
        if not names:
            return "true"
        return f"file_set NOT IN ({names}) AND substring_index(file_set, '-', 1) NOT IN ({names})"

    def stored(self) -> DataFrame:
        """Stored rows with ``offset_num`` and the partition columns.

        Filters on ``topic`` and ``processed_date`` prune directories;
        filters on ``offset_num`` reach Parquet row-group statistics.  A
        registered table is read through the catalog, which prunes
        partitions before any file is listed; an unregistered one is read by
        path.
        """
        if self.is_registered():
            return self.spark.table(self.store_name).select(*_STORE_COLUMNS).where(self._visible())
        try:
            files = self.spark.read.schema(RAW_STORE_DDL).option("basePath", self.path).parquet(self.path)
        except AnalysisException as error:
            text = str(error)
            if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
                return self.spark.createDataFrame([], RAW_STORE_DDL)
            raise
        return files.where(self._visible())

    def rows(self) -> DataFrame:
        """The seven raw columns of every stored row."""
        return self.stored().select(*RAW_COLUMNS)

    def exists(self) -> bool:
        """True when the table's location exists (registered or not)."""
        if self.is_registered():
            return True
        try:
            self.spark.read.schema(RAW_STORE_DDL).parquet(self.path)
        except AnalysisException as error:
            text = str(error)
            if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
                return False
            raise
        return True

    # -- writing -----------------------------------------------------------

    @staticmethod
    def to_store(batch: DataFrame) -> DataFrame:
        """Raw rows in stored form but for their file set: numeric offset and processing date."""
        return batch.select(
            *RAW_COLUMNS,
            offset_number("offset").alias("offset_num"),
            utc_date("processed_timestamp").alias("processed_date"),
        )

    def append(self, batch: DataFrame, places: Iterable[Place] | None = None) -> None:
        """Append raw rows under their processing date and topic.

        ``batch`` has the seven raw columns.  Rows are sorted by partition
        and offset inside each write task so row-group offset statistics
        are tight.  A failed job commits nothing and raises.

        A registered table lists the batch's partitions before their files are
        written, so that a run that dies in between leaves nothing unseen.
        ``places`` names the processing dates and topics of the batch; without
        it, the batch is computed an extra time to find them.
        """
        stored, write = self.to_store(batch), uuid.uuid4().hex[:12]
        if self.is_registered():
            if places is None:
                places = [tuple(row) for row in stored.select("processed_date", "topic").distinct().collect()]
            self._add_partitions([(*place, _file_set(write, place)) for place in places])
        self._write(stored, write)

    def _write(self, stored: DataFrame, write: str) -> None:
        (
            _with_file_set(stored, write)
            .select(*_STORE_COLUMNS)
            .sortWithinPartitions(*RAW_PARTITION_COLUMNS, "partition", "offset_num")
            .write.mode("append")
            .partitionBy(*RAW_PARTITION_COLUMNS)
            .parquet(self.path)
        )

    def _add_partitions(self, partitions: Iterable[Partition]) -> None:
        """List partitions in the catalog; those known already stay as they are."""
        specs = " ".join(f"PARTITION ({self._spec(*partition)})" for partition in partitions)
        if specs:
            self.spark.sql(f"ALTER TABLE {_quote_ident(self.store_name)} ADD IF NOT EXISTS {specs}")

    # -- catalog -----------------------------------------------------------

    def is_registered(self) -> bool:
        return bool(self.name) and self.spark.catalog.tableExists(self.store_name)

    def register(self) -> None:
        """Make the landed files queryable as ``name``; safe to repeat.

        Creates the database, the partitioned storage table at ``path`` and
        the seven-column view only when missing, then lists the date
        partitions present so files landed since the last registration are
        visible.  A name already bound to another location is an error.
        """
        db, _table = split_table_name(self.name or "")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_ident(db)}")
        store = _quote_ident(self.store_name)
        if self.spark.catalog.tableExists(self.store_name):
            location = self._location()
            if location and _plain_path(location) != _plain_path(self.path):
                raise ValueError(f"{self.store_name} is registered at {location}, not {self.path}")
        else:
            columns = RAW_STORE_DDL
            partitioned = ", ".join(f"`{c}`" for c in RAW_PARTITION_COLUMNS)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {store} ({columns}) USING parquet "
                f"PARTITIONED BY ({partitioned}) LOCATION {_quote_text(self.path)}"
            )
        self.spark.catalog.recoverPartitions(self.store_name)
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {_quote_ident(self.name or '')} AS {self._view_text()}")

    def _view_text(self) -> str:
        projection = ", ".join(f"`{c}`" for c in RAW_COLUMNS)
        return f"SELECT {projection} FROM {_quote_ident(self.store_name)} WHERE {self._visible()}"

    def _location(self) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_ident(self.store_name)}").collect()
        for row in rows:
            if row["col_name"] == "Location":
                return row["data_type"]
        return None

    def partitions(self) -> list[Partition]:
        """(processing date, topic, file set) of every registered partition."""
        missing = "__HIVE_DEFAULT_PARTITION__"
        found = []
        for row in self.spark.sql(f"SHOW PARTITIONS {_quote_ident(self.store_name)}").collect():
            spec = {k: unquote(v) for k, v in (part.split("=", 1) for part in row[0].split("/"))}
            day, topic = spec["processed_date"], spec["topic"]
            found.append(
                (
                    None if day == missing else dt.date.fromisoformat(day),
                    None if topic == missing else topic,
                    spec["file_set"],
                )
            )
        return found

    def _spec(self, day: dt.date | None, topic: str | None, file_set: str) -> str:
        day_text = "NULL" if day is None else f"DATE '{day.isoformat()}'"
        topic_text = "NULL" if topic is None else _quote_text(topic)
        return f"processed_date = {day_text}, topic = {topic_text}, file_set = {_quote_text(file_set)}"

    def _empty(self, specs: Iterable[str]) -> None:
        """Overwrite partitions with no rows: Spark removes their files and catalog entries.

        A spec may leave the columns after the first open, and then covers
        all partitions below.
        """
        view = "tidewater_no_rows"
        self.spark.createDataFrame([], RAW_STORE_DDL).createOrReplaceTempView(view)
        with _static_overwrite(self.spark):
            for spec in specs:
                open_columns = [c for c in RAW_PARTITION_COLUMNS if f"{c} = " not in spec]
                columns = ", ".join(f"`{c}`" for c in _DATA_COLUMNS + open_columns)
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {_quote_ident(self.store_name)} "
                    f"PARTITION ({', '.join([spec, *open_columns])}) SELECT {columns} FROM {view}"
                )

    def purge(self, as_of: dt.date, days: int | None, topics: list[str] | None = None) -> int:
        """Delete rows whose processing date is on or before ``as_of - days``.

        ``days`` null means 15.  Rows without a processing time stay.  Only
        the given ``topics`` are purged when named.  A table that does not
        exist is a no-op.  Each date (and named topic) is emptied by one
        statement, whatever number of runs landed there.  Returns how many
        topic dates were removed; purging again removes nothing.
        """
        if not self.exists():
            return 0
        if not self.is_registered():
            self.register()
        cutoff = as_of - dt.timedelta(days=15 if days is None else days)
        expired = {
            (day, topic)
            for day, topic, _ in self.partitions()
            if day is not None and day <= cutoff and (topics is None or topic in topics)
        }
        if topics is None:
            self._empty(f"processed_date = DATE '{day}'" for day in sorted({day for day, _ in expired}))
        else:
            self._empty(f"processed_date = DATE '{day}', topic = {_quote_text(topic)}" for day, topic in sorted(expired))
        return len(expired)

    # -- rewriting ---------------------------------------------------------

    def _hide(self, add: Iterable[str], remove: Iterable[str] = ()) -> None:
        """Publish the list of unseen file sets with some added and some removed."""
        added = self.spark.createDataFrame([(name,) for name in add], "name STRING")
        remove, unseen = list(remove), self._unseen
        if unseen.exists():
            unseen.update(lambda names: names.where(~F.col("name").isin(remove)).unionByName(added).distinct().coalesce(1))
        else:
            unseen.write(added.coalesce(1))
        self.spark.sql(f"ALTER VIEW {_quote_ident(self.name or '')} AS {self._view_text()}")

    def _replace(self, replaced: list[str], rows: DataFrame) -> None:
        """Let readers see ``rows`` (stored form) in place of the file sets ``replaced``.

        A run that dies on the way leaves the old rows in sight; what it had
        written stays unseen.  ``rows`` may be read from the replaced sets.
        """
        write, written = uuid.uuid4().hex[:12], Observation("file sets")
        self._hide([write])
        self._write(rows.observe(written, F.collect_set(F.struct("processed_date", "topic")).alias("places")), write)
        self._add_partitions([(*place, _file_set(write, place)) for place in written.get["places"]])
        self._hide(replaced, [write])

    def replace_topic(self, topic: str, rows: DataFrame) -> None:
        """Replace every stored row of ``topic`` with ``rows`` (seven raw columns).

        Other topics' files are untouched, and the topic's old rows stay when
        the new ones cannot be written.
        """
        if not self.is_registered():
            self.register()
        replaced = [file_set for _, own, file_set in self.partitions() if own == topic]
        self._replace(replaced, self.to_store(rows.where(F.col("topic") == F.lit(topic))))

    def erase(self, topic: str, keys: DataFrame) -> None:
        """Remove the rows of ``topic`` that have a value and one of ``keys`` (column ``key``).

        Only file sets that hold such rows are rewritten, and a failed run
        loses no row.  The replaced files are removed at once, also those
        that a run left when it died at this point.
        """
        if not self.is_registered():
            self.register()
        keys = small_side(keys.select("key").distinct())
        listed = {file_set: (day, own) for day, own, file_set in self.partitions()}
        everything = self.spark.table(self.store_name).where(F.col("topic") == F.lit(topic))
        holding = everything.where("value IS NOT NULL").join(keys, "key", "left_semi").select("file_set").distinct()
        found = {row["file_set"] for row in holding.collect()}
        if not found:
            return
        own = self.stored().where((F.col("topic") == F.lit(topic)) & F.col("file_set").isin(sorted(found)))
        erased = keys.withColumn("_erased", F.lit(True))
        kept = own.join(erased, "key", "left").where("_erased IS NULL OR value IS NULL")
        self._replace(sorted(found), kept)
        self._empty(self._spec(*listed[file_set], file_set) for file_set in sorted(found))

    def compact(self, small: int = SMALL_FILE_BYTES, full: int = FULL_FILE_BYTES) -> int:
        """Rewrite topic dates that hold several files of less than ``small`` bytes.

        The file sets with small files become one set with files of about
        ``full`` bytes; all rows stay as they are, repeats included.  Returns
        the number of topic dates rewritten.  Compacting again finds nothing
        to do.
        """
        if not self.exists():
            return 0
        if not self.is_registered():
            self.register()
        place, file_set = (F.regexp_extract("path", r"(processed_date=.*)/file_set=([^/]+)/", i) for i in (1, 2))
        sets = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(self.path)
            .select(place.alias("place"), file_set.alias("file_set"), "length")
            .where(self._visible())
            .groupBy("place", "file_set")
            .agg(F.count_if(F.col("length") < small).alias("small"), F.sum("length").alias("bytes"))
            .where("small > 0")
        )
        places = sets.groupBy("place").agg(
            F.sum("small").alias("small"),
            F.greatest(F.lit(1), F.floor(F.sum("bytes") / full)).alias("files"),
            F.collect_list("file_set").alias("file_sets"),
        )
        rewritten = places.where("small > 1").select("files", "file_sets").collect()
        if not rewritten:
            return 0
        files = self.spark.createDataFrame(
            [(name, row["files"]) for row in rewritten for name in row["file_sets"]], "file_set STRING, files BIGINT"
        )
        replaced = [name for row in rewritten for name in row["file_sets"]]
        rows = self.stored().where(F.col("file_set").isin(replaced)).join(small_side(files), "file_set")
        share = F.pmod(F.xxhash64("partition", "offset_num"), F.col("files"))
        tasks = sum(row["files"] for row in rewritten)
        self._replace(replaced, rows.repartition(tasks, "processed_date", "topic", share))
        return len(rewritten)
