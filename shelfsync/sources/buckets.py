"""Tables in buckets by key, whose updates rewrite only the buckets that they touch.

A row's bucket follows from a hash of its key. Each version of a table is a small list of its current
data files, and a write adds files and then publishes the next list. A reader opens the files of one list,
so it sees a version as a whole, whatever is written meanwhile. Old files and lists stay.

The number of buckets doubles as the table grows, so that a bucket stays about as large. What a few
keys read or rewrite thus doesn't depend on the size of the table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsync.sources import snapshots

FIRST_BUCKETS = 16
BUCKET_BYTES = 128_000_000
# A bucket of more files is written anew as one, so that many small appends don't slow down its readers.
MOST_FILES = 24
# About the most changes that are broadcast at once.
MOST_CHANGES = 1_000_000
_BUCKET = "_bucket"


def within_buckets(rows: DataFrame, *keys: str) -> list[str]:
    """What to group ``rows`` by: ``keys``, and the bucket first if the rows were dealt to buckets, so that
    they stay where they are."""
    return [_BUCKET, *keys] if _BUCKET in rows.columns else list(keys)


def with_matches(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """``rows`` with, as the struct ``_match``, the row of ``others`` that has their key, or null.

    Of rows dealt to buckets each key must have one. They are grouped instead of joined, as Spark deals the rows
    of a join anew.
    """
    found = F.struct(*[c for c in others.columns if c != _BUCKET])
    others = others.where(F.col(key).isNotNull())
    if _BUCKET not in rows.columns:
        return rows.join(others.select(key, found.alias("_match")), key, "left").select(*rows.columns, "_match")
    keys = within_buckets(rows, key)
    own = rows.select(*keys, F.struct(*[c for c in rows.columns if c != _BUCKET]).alias("_row"))
    found = others.select(*keys, found.alias("_match"))
    both = own.unionByName(found, allowMissingColumns=True)
    grouped = both.groupBy(*keys).agg(*[F.any_value(c, ignoreNulls=True).alias(c) for c in ("_row", "_match")])
    return grouped.where("_row is not null").select(_BUCKET, "_row.*", "_match").select(*rows.columns, "_match")


def enough_buckets(size: int, buckets: int = FIRST_BUCKETS, bucket_bytes: int = BUCKET_BYTES) -> int:
    """``buckets``, doubled until they hold ``size`` bytes."""
    while buckets * bucket_bytes < size:
        buckets *= 2
    return buckets


def _lots(sizes: dict[int, int], most: int) -> list[list[int]]:
    """The keys of ``sizes`` in lots of ``most`` together, or of one key that is larger."""
    lots: list[list[int]] = []
    held = 0
    for key, size in sizes.items():
        if not lots or held + size > most:
            lots.append([])
            held = 0
        lots[-1].append(key)
        held += size
    return lots


class ConflictError(RuntimeError):
    """Another write has changed the same buckets meanwhile."""


@dataclass(frozen=True)
class Version:
    """A list of current files: for each bucket their paths below the table's folder, with their bytes."""

    number: int = 0
    buckets: int = FIRST_BUCKETS
    files: dict[int, list[tuple[str, int]]] = field(default_factory=dict)

    @property
    def bytes(self) -> int:
        return sum(size for files in self.files.values() for _, size in files)


class BucketedTable:
    """The table below ``root`` with rows of ``schema``, in buckets by the columns ``keys``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], buckets: int = FIRST_BUCKETS, bucket_bytes: int = BUCKET_BYTES):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, list(keys)
        self._first_buckets, self._bucket_bytes = buckets, bucket_bytes

    def current(self) -> Version:
        """The newest version; an empty one if nothing was written yet."""
        fs, pattern = snapshots.hadoop_path(self.spark, f"{self.root}/versions/*.json")
        newest = max((status.getPath() for status in fs.globStatus(pattern) or []), key=lambda path: path.getName(), default=None)
        if newest is None:
            return Version(buckets=self._first_buckets)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream := fs.open(newest), "UTF-8")
        stream.close()
        saved = json.loads(text)
        return Version(int(newest.getName().split(".")[0]), saved["buckets"], {int(b): [tuple(f) for f in files] for b, files in saved["files"].items()})

    def read(self, version: Version | None = None, buckets: Sequence[int] | None = None) -> DataFrame:
        """The rows of a version (the current one by default), or those of some buckets."""
        version = version or self.current()
        wanted = version.files if buckets is None else {b: version.files.get(b, []) for b in buckets}
        paths = [f"{self.root}/{path}" for files in wanted.values() for path, _ in files]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema).limit(0)

    def read_for(self, rows: DataFrame) -> DataFrame:
        """The buckets that the keys of ``rows`` fall into; they hold other keys as well."""
        version = self.current()
        return self.read(version, self._touched(rows, version))

    def replace(self, rows: DataFrame, unite: Callable[[DataFrame], DataFrame] | None = None, expected_bytes: int = 0) -> Version:
        """Make ``rows`` the whole content.

        ``unite`` may make one of several rows of a key. It gets the rows dealt to buckets and should group them
        by ``within_buckets``, so that they are shuffled once. With ``expected_bytes``, about the size of the content,
        a large table gets enough buckets at once instead of being written twice.
        """
        base = self.current()
        return self._publish(base, self._fitted(rows, enough_buckets(expected_bytes, base.buckets, self._bucket_bytes), unite), None)

    def append(self, rows: DataFrame) -> Version:
        """Add ``rows``. Appends of several writers never disturb each other."""
        base = self.current()
        new = self._write(rows, base.buckets)
        while True:
            files = {b: [*base.files.get(b, []), *new.get(b, [])] for b in base.files.keys() | new.keys()}
            try:
                added = self._commit(Version(base.number + 1, base.buckets, files))
                break
            except ConflictError:
                later = self.current()
                if later.buckets != base.buckets:
                    new = self._write(self.read(Version(0, base.buckets, new)), later.buckets)
                base = later
        if added.bytes > added.buckets * self._bucket_bytes:
            return self._publish(added, self._fitted(self.read(added), added.buckets), None)
        crowded = [b for b, files in added.files.items() if len(files) > MOST_FILES]
        return self._publish(added, (added.buckets, self._write(self.read(added, crowded), added.buckets)), crowded) if crowded else added

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], dealt: bool = False) -> Version:
        """Rewrite the buckets that the keys of ``changes`` fall into, as ``merge(their rows, changes)``.

        ``changes`` is read twice, so it should be a written table. ``merge`` must not move rows to other keys.
        With ``dealt`` it gets both dealt to buckets and must match them by ``with_matches`` or group them by
        ``within_buckets``; its result is then written without another shuffle.
        """
        base = self.current()
        touched = self._touched(changes, base)
        if not touched:
            return base
        rows = self.read(base, touched)
        if dealt:
            merged = self._save(merge(self._dealt(rows, base.buckets), self._dealt(changes, base.buckets)), base.buckets)
        else:
            merged = self._write(merge(rows, changes), base.buckets)
        return self._publish(base, (base.buckets, merged), touched)

    def amend(self, changes: DataFrame, amended: Callable[[DataFrame, DataFrame], DataFrame]) -> Version:
        """Change or remove rows by the ``changes`` to their keys, as ``amended(some rows, their changes)``; no row is added.

        The changes are written by bucket, one per key. Those of some buckets at a time are then broadcast, so they should
        be narrow, and the rows are written again without a shuffle however large the table is.
        """
        base = self.current()
        files: dict[int, list[tuple[str, int]]] = {}
        touched: list[int] = []
        for lot, few in self._in_lots(changes, base):
            files |= self._save(amended(self.read(base, lot), few), base.buckets)
            touched += lot
        return self._publish(base, (base.buckets, files), touched) if touched else base

    def matching(self, keys: DataFrame) -> DataFrame:
        """The rows that have one of the ``keys``, as a written copy. A null key matches a null.

        The keys of some buckets at a time are broadcast, so the rows are never shuffled however many keys there are.
        """
        base = self.current()
        copies = []
        for lot, few in self._in_lots(keys.select(*self.keys), base):
            rows = self.read(base, lot)
            copies.append(snapshots.publish(rows.join(few, [rows[k].eqNullSafe(few[k]) for k in self.keys], "left_semi"), f"{self.root}/matching"))
        return self.spark.read.schema(self.schema).parquet(*copies) if copies else self.spark.createDataFrame([], self.schema)

    def _in_lots(self, rows: DataFrame, version: Version) -> Iterator[tuple[list[int], DataFrame]]:
        """Some buckets at a time, with those of ``rows`` that fall into them, one per key, to be broadcast."""
        each = self._dealt(rows, version.buckets).groupBy(_BUCKET, *self.keys).agg(F.any_value(F.struct(*rows.columns)).alias("_row")).select(_BUCKET, "_row.*")
        saved = snapshots.materialize(each, f"{self.root}/changes", partition_by=_BUCKET)
        touched = {r[0]: r["count"] for r in saved.groupBy(_BUCKET).count().orderBy(_BUCKET).collect()}
        for lot in _lots(touched, MOST_CHANGES):
            yield lot, F.broadcast(saved.where(F.col(_BUCKET).isin(lot)).drop(_BUCKET))

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def _touched(self, rows: DataFrame, version: Version) -> list[int]:
        return [r[0] for r in rows.select(self._bucket(version.buckets)).distinct().collect()]

    def _write(self, rows: DataFrame, buckets: int) -> dict[int, list[tuple[str, int]]]:
        """The files that ``rows`` were written to, by bucket."""
        return self._save(self._dealt(rows.select(*self.schema.names), buckets), buckets)

    def _dealt(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn(_BUCKET, self._bucket(buckets)).repartition(_BUCKET)

    def _save(self, dealt: DataFrame, buckets: int) -> dict[int, list[tuple[str, int]]]:
        folder = f"data/{snapshots.new_version()}"
        rows = dealt.select(*self.schema.names, self._bucket(buckets).alias(_BUCKET))
        rows.write.partitionBy(_BUCKET).parquet(f"{self.root}/{folder}", compression=snapshots.COMPRESSION)
        fs, pattern = snapshots.hadoop_path(self.spark, f"{self.root}/{folder}/{_BUCKET}=*/part-*")
        files: dict[int, list[tuple[str, int]]] = {}
        for status in fs.globStatus(pattern) or []:
            path = status.getPath()
            bucket = path.getParent().getName()
            files.setdefault(int(bucket.split("=")[1]), []).append((f"{folder}/{bucket}/{path.getName()}", status.getLen()))
        return files

    def _fitted(self, rows: DataFrame, buckets: int, unite: Callable[[DataFrame], DataFrame] | None = None) -> tuple[int, dict[int, list[tuple[str, int]]]]:
        """``rows`` written to ``buckets`` buckets, or to more if those turn out too large."""
        files = self._save(unite(self._dealt(rows, buckets)), buckets) if unite else self._write(rows, buckets)
        if Version(0, buckets, files).bytes <= buckets * self._bucket_bytes:
            return buckets, files
        more = enough_buckets(Version(0, buckets, files).bytes, buckets, self._bucket_bytes)
        return more, self._write(self.read(Version(0, buckets, files)), more)

    def _publish(self, base: Version, written: tuple[int, dict[int, list[tuple[str, int]]]], touched: list[int] | None) -> Version:
        """Publish files in place of those in the ``touched`` buckets of ``base`` (None: of all)."""
        buckets, files = written
        while True:
            now = self.current()
            if now.number != base.number and (touched is None or now.buckets != buckets or any(now.files.get(b) != base.files.get(b) for b in touched)):
                raise ConflictError(f"{self.root} was changed by another write; run this one again")
            kept = {} if touched is None else {b: f for b, f in now.files.items() if b not in touched}
            try:
                return self._commit(Version(now.number + 1, buckets, kept | files))
            except ConflictError:
                continue

    def _commit(self, version: Version) -> Version:
        """Publish a list under its number. Of two writers with one number, one gets a ``ConflictError``."""
        jvm = self.spark.sparkContext._jvm
        name = f"{version.number:020d}.json"
        fs, draft = snapshots.hadoop_path(self.spark, f"{self.root}/drafts/{snapshots.new_version()}.json")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps({"buckets": version.buckets, "files": version.files}).encode()))
        out.close()
        target = jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions/{name}")
        fs.mkdirs(target.getParent())
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(target):
            raise ConflictError(name)
        try:
            # A rename without the option to overwrite fails if the list is there already.
            context.rename(draft, target, self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        except Exception as error:
            if fs.exists(target):
                raise ConflictError(name) from error
            raise
        return version
