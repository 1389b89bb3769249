"""Keyed tables whose every change is one commit, with an index of their keys.

Files are never changed. A log entry names the files that make up a version of
the table, so readers see a whole version, and a run that stops half-way
leaves the last one as it was. The key index says which partitions may
hold a key: an upsert opens those and no others, and a key whose date changed
leaves no copy behind.

Streams add small batches of changes. These are part of the table at once, and
go into its partitions together every few batches. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger.operators.joins import broadcast_if_small
from fxledger.operators.metrics import SUMS, added_sums, hourly_sums
from fxledger.plans.store import PartitionedTable
from fxledger.schemas import FACTS
from fxledger.session import Reused
from fxledger.sources import files


@dataclass
class Version:
    """What a log entry holds: the commit that wrote each partition folder, the
    commits of changes not merged yet, the same for the hourly sums, and the
    last micro-batch applied of each stream."""

    number: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)
    sums: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class LedgerTable(PartitionedTable):
    """A table at ``path`` with one row for each ``key``.

    ``version_col``: of several versions of a key, the one with the largest value
    stays (rows without one always lose). ``moving``: a key's partition can
    change, so an index of keys is kept, cut into ``slices`` folders; take more for
    a table whose upserts are small against its size.
    """

    merge_every = 20

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], partition_col: str,
                 partition_of: Column, *args, version_col: str | None = None, moving: bool = True, slices: int = 16):
        super().__init__(spark, path, schema, key, partition_col, partition_of, *args)
        self.version_col, self.moving, self.slices = version_col, moving, slices
        # Folders made here that the table no longer uses; readers may still be busy with them until the next merge.
        self._made: set[str] = set()
        self._unused: set[str] = set()

    # versions ----------------------------------------------------------
    def version(self) -> Version | None:
        """The latest version, or None before the table is created."""
        entries = [n for n in files.names(self.spark, f"{self.path}/log") if n.endswith(".json") and not n.startswith(".")]
        return Version(**json.loads(files.read_text(self.spark, f"{self.path}/log/{entries[-1]}"))) if entries else None

    def _commit(self, before: Version | None, **changed) -> None:
        """Make a new version; the files it names are complete by now."""
        now = Version(**(asdict(before or Version()) | changed | {"number": before.number + 1 if before else 1}))
        files.write_text(self.spark, f"{self.path}/log/{now.number:012d}.json", json.dumps(asdict(now)))
        if before:
            gone = {f"data/commit={c}/{p}" for p, c in before.partitions.items() if now.partitions.get(p) != c}
            gone |= {f"sums/commit={c}/{p}" for p, c in before.sums.items() if now.sums.get(p) != c}
            gone |= {f"changes/commit={c}" for c in before.changes if c not in now.changes}
            self._unused |= {g for g in gone if g.split("/")[1] in self._made}

    def _tidy(self) -> None:
        """Delete what earlier merges of this run wrote and replaced."""
        for folder in self._unused:
            files.remove(self.spark, f"{self.path}/{folder}")
        self._unused = set()

    def _new_commit(self) -> str:
        name = uuid.uuid4().hex[:16]
        self._made.add(f"commit={name}")
        return name

    # reading -----------------------------------------------------------
    def exists(self) -> bool:
        return self.version() is not None

    def _files(self, kind: str, folders: Iterable[str], schema: T.StructType) -> DataFrame:
        paths = [f"{self.path}/{kind}/{f}" for f in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        with_commit = T.StructType([*schema, T.StructField("commit", T.StringType())])
        return self.spark.read.schema(with_commit).option("basePath", f"{self.path}/{kind}").parquet(*paths).drop("commit")

    def _merged(self, version: Version, names: Iterable[str] | None = None) -> DataFrame:
        """Rows of the partitions, or of those with the given folder names."""
        wanted = version.partitions if names is None else names
        return self._files("data", [f"commit={version.partitions[n]}/{n}" for n in sorted(wanted)], self._stored_schema())

    def _newest(self, rows: DataFrame) -> DataFrame:
        order = Window.partitionBy(*self.key).orderBy(F.col(self.version_col).desc_nulls_last())
        return rows.withColumn("_r", F.row_number().over(order)).where("_r = 1").drop("_r")

    def _pending(self, version: Version) -> DataFrame:
        return self._newest(self._partitioned(self._files("changes", [f"commit={c}" for c in version.changes], self.schema)))

    def _overlaid(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """``rows`` with newer ``changes`` in their place. Only changes are shuffled, unless they are many."""
        newer = broadcast_if_small(changes.select(*self.key, F.col(self.version_col).alias("_newer")))
        met = rows.join(newer, self.key, "left")
        stays = F.coalesce(F.col(self.version_col) > F.col("_newer"), F.lit(False))
        late = met.where(stays).select(*self.key)
        return met.where(F.col("_newer").isNull() | stays).drop("_newer").unionByName(changes.join(late, self.key, "left_anti"))

    def read_stored(self) -> DataFrame:
        """All rows with the partition column, changes not merged yet included."""
        version = self.version() or Version()
        rows = self._merged(version)
        return self._overlaid(rows, self._pending(version)) if version.changes else rows

    def read_partitions(self, values: Iterable[str | None]) -> DataFrame:
        """Rows of the partitions with these values, as text; no other is opened."""
        version = self.version() or Version()
        return self._merged(version, self._named(version, values)).select(*self.schema.fieldNames())

    def current(self, keys: DataFrame) -> DataFrame:
        """The table's rows that have one of ``keys``, from partitions that may hold them."""
        version = self.version() or Version()
        with Reused() as reused:
            marked = reused.keep(self._marked(keys.select(*self.key).distinct()))
            held = self._merged(version, self._holding(version, marked)) if self.moving else self._merged(version)
        wanted = broadcast_if_small(keys.select(*self.key).distinct())
        rows = held.join(wanted, self.key, "left_semi")
        if version.changes:
            rows = self._overlaid(rows, self._pending(version).join(wanted, self.key, "left_semi"))
        return rows.select(*self.schema.fieldNames())

    # key index ---------------------------------------------------------
    def _marked(self, rows: DataFrame) -> DataFrame:
        mark = F.xxhash64(*self.key)
        return rows.select("*", mark.alias("mark"), F.pmod(mark, F.lit(self.slices)).cast("int").alias("slice"))

    def _index(self, marked: DataFrame) -> DataFrame:
        """(mark, part) of the stored keys that share a hash with those of ``marked``."""
        schema = "mark long, part string, slice int"
        if not files.names(self.spark, f"{self.path}/keys"):
            return self.spark.createDataFrame([], schema).drop("slice")
        slices = [r[0] for r in marked.select("slice").distinct().collect()]
        index = self.spark.read.schema(schema).parquet(f"{self.path}/keys").where(F.col("slice").isin(slices))
        return index.join(broadcast_if_small(marked.select("mark")), "mark", "left_semi").select("mark", "part")

    def _holding(self, version: Version, marked: DataFrame) -> list[str]:
        return self._named(version, [r[0] for r in self._index(marked).select("part").distinct().collect()])

    def _named(self, version: Version, values: Iterable[str | None]) -> list[str]:
        """Folder names of the partitions with these values, as text."""
        value = lambda name: None if name.endswith("=__HIVE_DEFAULT_PARTITION__") else unquote(name.split("=", 1)[1])
        wanted = set(values)
        return [n for n in version.partitions if value(n) in wanted]

    def _remember(self, marked: DataFrame, known: DataFrame | None = None) -> None:
        """Add keys to the index, before the rows themselves: an entry too many costs an upsert a look, no more."""
        entries = marked.select("mark", F.col(self.partition_col).cast("string").alias("part"), "slice")
        if known is not None:
            entries = entries.join(broadcast_if_small(known), (entries["mark"] == known["mark"]) & entries["part"].eqNullSafe(known["part"]), "left_anti")
        entries.hint("rebalance", "slice").write.mode("append").partitionBy("slice").parquet(f"{self.path}/keys")

    # writing -----------------------------------------------------------
    def _write_partitions(self, rows: DataFrame, kind: str = "data") -> dict[str, str]:
        commit = self._new_commit()
        folder = f"{self.path}/{kind}/commit={commit}"
        rows.hint("rebalance", self.partition_col).write.partitionBy(self.partition_col).parquet(folder)
        return {n: commit for n in files.names(self.spark, folder) if "=" in n}

    def _partitions_replaced(self, version: Version, names: Iterable[str], rows: DataFrame) -> dict:
        """Write ``rows`` in place of the partitions ``names``; the fields of the version that change."""
        written = self._write_partitions(rows)
        return {"partitions": {n: c for n, c in version.partitions.items() if n not in names} | written}

    def _changes_added(self, version: Version, rows: DataFrame) -> dict:
        """Write ``rows`` as pending changes; the fields of the version that change."""
        commit = self._new_commit()
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/changes/commit={commit}")
        return {"changes": [*version.changes, commit]}

    def create(self, rows: DataFrame) -> "LedgerTable":
        """Create the table from ``rows``; fails if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} holds a table")
        self.replace_partitions(rows, [])
        return self

    def replace_partitions(self, rows: DataFrame, dates: Sequence) -> None:
        """Make the partitions ``dates``, and those of ``rows``, hold exactly ``rows``."""
        version = self.version()
        if version and version.changes:
            self.merge()
            version = self.version()
        held = version or Version()
        changed = self._partitions_replaced(held, self._named(held, [None if d is None else str(d) for d in dates]), self._partitioned(rows))
        new = {n: c for n, c in changed["partitions"].items() if held.partitions.get(n) != c}
        if self.moving and new:
            self._remember(self._marked(self._merged(Version(partitions=new))))
        self._commit(version, **changed)

    def upsert(self, new: DataFrame, version_col: str | None = None) -> None:
        """Replace rows whose key occurs in ``new`` and add the others.

        With ``version_col`` a stored row stays if its version is larger, so
        older input never undoes newer rows.
        """
        self.merge()
        self._replace_keys(self.version(), new, version_col)

    def _replace_keys(self, version: Version | None, new: DataFrame, version_col: str | None, **changed) -> None:
        part, held = self.partition_col, version or Version()
        with Reused() as reused:
            incoming = reused.keep(self._marked(self._partitioned(new)))
            dates = [r[0] for r in incoming.select(F.col(part).cast("string")).distinct().collect()]
            if not dates:
                if changed or not version:
                    self._commit(version, **changed)
                return
            if self.moving:
                known = reused.keep(self._index(incoming))
                dates += [r[0] for r in known.select("part").distinct().collect()]
                self._remember(incoming, known)
            touched = self._named(held, dates)
            before, rows = self._merged(held, touched), incoming.drop("mark", "slice")
            if version_col is None:
                after = before.join(broadcast_if_small(rows.select(*self.key)), self.key, "left_anti").unionByName(rows)
            else:
                both = before.withColumn("_new", F.lit(0)).unionByName(rows.withColumn("_new", F.lit(1)))
                order = Window.partitionBy(*self.key).orderBy(F.col(version_col).desc_nulls_last(), F.col("_new").desc())
                after = both.withColumn("_r", F.row_number().over(order)).where("_r = 1").drop("_r", "_new")
            self._commit(version, **self._partitions_replaced(held, touched, after), **changed)

    def add(self, rows: DataFrame, batch: int, stream: str = "") -> None:
        """Add a micro-batch of changes, unless this batch of ``stream`` was added before.

        It costs what the batch holds, whatever the table's size. When
        ``merge_every`` batches wait, they go into the partitions.
        """
        version = self.version()
        held = version or Version()
        if batch > held.batches.get(stream, -1):
            self._commit(version, **self._changes_added(held, rows), batches=held.batches | {stream: batch})
            if len(held.changes) + 1 >= self.merge_every:
                self.merge()

    def merge(self) -> None:
        """Move the pending changes into the partitions, in one commit."""
        version = self.version()
        if version and version.changes:
            self._tidy()
            self._replace_keys(version, self._pending(version), self.version_col, changes=[])


class SummedFacts(LedgerTable):
    """Revenue facts with their sums per hour, country and currency.

    Sums are part of the same commit as the facts they add up. Rewritten
    partitions are summed anew; a micro-batch of changes adds its new facts and
    takes off those that they replace, so corrected facts leave nothing behind.
    """

    def _sums(self, version: Version, names: Iterable[str]) -> DataFrame:
        schema = T.StructType([*SUMS, T.StructField(self.partition_col, self.partition_type)])
        return self._files("sums", [f"commit={version.sums[n]}/{n}" for n in sorted(names)], schema)

    def hourly_sums(self) -> DataFrame:
        """hour_timestamp, country, currency, usd (null without amounts), facts, rate_sum and rates."""
        version = self.version() or Version()
        return self._sums(version, version.sums).select(*SUMS.fieldNames())

    def _with_partition(self, sums: DataFrame) -> DataFrame:
        return sums.withColumn(self.partition_col, self.partition_fn(F.col("hour_timestamp")))

    def _partitions_replaced(self, version: Version, names: Iterable[str], rows: DataFrame) -> dict:
        changed = super()._partitions_replaced(version, names, rows)
        new = {n: c for n, c in changed["partitions"].items() if version.partitions.get(n) != c}
        sums = self._write_partitions(self._with_partition(hourly_sums(self._merged(Version(partitions=new)))), "sums")
        return changed | {"sums": {n: c for n, c in version.sums.items() if n not in names} | sums}

    def _changes_added(self, version: Version, rows: DataFrame) -> dict:
        with Reused() as reused:
            rows = reused.keep(rows.select(*self.schema.fieldNames()))
            met = reused.keep(self.current(rows))
            held = met.select(*self.key, F.col(self.version_col).alias("_held"), F.lit(1).alias("_met"))
            newer = reused.keep(rows.join(broadcast_if_small(held), self.key, "left").where(
                F.col("_met").isNull() | F.coalesce(F.col(self.version_col) > F.col("_held"), F.col("_held").isNull())).drop("_held", "_met"))
            replaced = met.join(broadcast_if_small(newer.select(*self.key)), self.key, "left_semi")
            delta = reused.keep(self._with_partition(added_sums(hourly_sums(newer), hourly_sums(replaced, -1))))
            touched = self._named(Version(partitions=version.sums), [r[0] for r in delta.select(F.col(self.partition_col).cast("string")).distinct().collect()])
            after = self._with_partition(added_sums(self._sums(version, touched), delta).where("facts > 0"))
            sums = {n: c for n, c in version.sums.items() if n not in touched} | self._write_partitions(after, "sums")
            return super()._changes_added(version, newer) | {"sums": sums}


def fact_table(spark: SparkSession, path: str, schema: T.StructType | None = None, granularity: str = "day",
               version_col: str | None = None, summed: bool = False) -> LedgerTable:
    """Revenue facts keyed by transaction id, partitioned by transaction date.

    ``granularity="hour"`` partitions by transaction hour instead
    (``txn_hour`` = ``yyyy-MM-dd-HH``), so an hourly batch on a very large
    table rewrites hours rather than whole days. ``summed``: keep hourly sums too.
    """
    kind = SummedFacts if summed else LedgerTable
    if granularity == "hour":
        label = lambda t: F.date_format(t, "yyyy-MM-dd-HH")
        return kind(spark, path, schema or FACTS, ["transaction_id"], "txn_hour", label(F.col("transaction_date")), T.StringType(), label, version_col=version_col)
    return kind(spark, path, schema or FACTS, ["transaction_id"], "txn_date", F.to_date("transaction_date"), version_col=version_col)
