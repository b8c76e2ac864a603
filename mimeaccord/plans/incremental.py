"""Verdicts and agreement counts that are kept current, batch by batch.

A store is a folder with one subfolder per batch. Each holds the whole result up to then:

* ``verdicts``: one row per path and, per compared tool, that tool's last record stamped with its
  input order (``struct(received_at, run_id, file_name, line_no, value)``), null where it has none;
* ``counts``: ``pair, n`` for these verdicts;
* ``mark``: the last ``received_at`` that was read, the tools, the property and the withdrawn runs' table. It is
  written last, so a batch without one failed half way and is never read.

A batch is one plain job: the verdicts of the batch before and those of the new records are put together,
and the later stamp wins. A run continues from the marked ``received_at``, itself included: reading a record twice
changes nothing.

A tool that joins later brings the records it had before. Withdrawing runs reads the history again
without them, as a stored verdict may have replaced an earlier one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from mimeaccord.functions.order import ORDER_COLUMNS
from mimeaccord.operators.agreement import count_agreements
from mimeaccord.operators.context import sized_lookup
from mimeaccord.operators.records import compared_records
from mimeaccord.operators.verdicts import merge_stamped, numbered_tools, stamped_verdicts, unstamp
from mimeaccord.settings import DEFAULT_TOOLS, MIME, pair_labels
from mimeaccord.sources.tables import ident_lines, ident_runs
from mimeaccord.workspace import new_work_dir

# Before any arrival: the first of January of year 1, in microseconds.
BEGINNING = -62_135_596_800_000_000
# When the added tool joins the comparison in :func:`tool_backfill_job`, and its name.
TOOL_ADDED_AT = datetime(2024, 9, 1, tzinfo=timezone.utc)
ADDED_TOOL = "ffident"

_MARK = "batch long, folder string, read_until long, tools array<string>, property string, withdrawn string"


def _moment(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


class VerdictStore:
    """The verdicts and pair counts in ``root``.

    ``tools`` and ``prop`` are those of a new store. One already in use keeps its own tools,
    added ones included; opening it for another property is an error.
    """

    def __init__(self, spark: SparkSession, root: str, tools: Sequence[str] = DEFAULT_TOOLS, prop: str = MIME):
        self.spark, self.root, self.prop = spark, root.rstrip("/"), prop
        # Batch folders that this object has written.
        self._made: list[str] = []
        self.last = self._newest()
        if self.last and self.last["property"] != prop:
            raise ValueError(f"the store in {root} compares {self.last['property']}, not {prop}")
        self.tools = tuple(self.last["tools"] if self.last else tools)

    def _located(self, folder: str) -> tuple:
        """The file system that holds ``folder``, and its path there."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _newest(self) -> Row | None:
        """The mark of the last complete batch."""
        files, path = self._located(self.root)
        if not files.exists(path) or not files.globStatus(self._located(f"{self.root}/*/mark/_SUCCESS")[1]):
            return None
        marks = self.spark.read.schema(_MARK).json(f"{self.root}/*/mark")
        return marks.orderBy(F.desc("batch")).first()

    def _state(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.last['folder']}/verdicts")

    def verdicts(self) -> DataFrame:
        """``path`` and one plain verdict column per tool."""
        names = [f"tool_{i}" for i in range(len(self.tools))]
        if self.last is None:
            plain = self.spark.createDataFrame([], ", ".join(["path string", *[f"{n} string" for n in names]]))
        else:
            plain = unstamp(self._state(), names)
        return plain.select("path", *[F.col(n).alias(t) for n, t in zip(names, self.tools)])

    def counts(self) -> DataFrame:
        """``pair, n`` for pairs with at least one agreeing path."""
        if self.last is None:
            return self.spark.createDataFrame([], "pair string, n long")
        return self.spark.read.parquet(f"{self.last['folder']}/counts")

    def _stamps(self, lines: DataFrame, tools: Sequence[str], of: Sequence[str], withdrawn: str | None) -> DataFrame:
        """The stamped verdicts that ``lines`` hold of the tools ``of``, with a column for each of ``tools``."""
        if withdrawn:
            lines = lines.join(sized_lookup(self.spark.read.parquet(withdrawn))[0], "run_id", "left_anti")
        records, names = numbered_tools(compared_records(lines, of, self.prop, keep=ORDER_COLUMNS), tools)
        return stamped_verdicts(records, names)

    def _write(self, state: DataFrame, tools: Sequence[str], read_until: int | Observation, withdrawn: str | None) -> bool:
        """Write a batch and make it hold; False, and nothing changes, if it has read no line."""
        batch = self.last["batch"] + 1 if self.last else 0
        folder = f"{self.root}/{batch:010d}-{uuid.uuid4().hex}"
        state.write.parquet(f"{folder}/verdicts")
        self._made.append(folder)
        until = read_until.get["until"] if isinstance(read_until, Observation) else read_until
        if until is not None:
            names = [f"tool_{i}" for i in range(len(tools))]
            verdicts = unstamp(self.spark.read.parquet(f"{folder}/verdicts"), names)
            count_agreements(verdicts, names, labels=pair_labels(tools)).write.parquet(f"{folder}/counts")
            self._mark(Row(batch=batch, folder=folder, read_until=until, tools=list(tools), property=self.prop, withdrawn=withdrawn))
            self.tools = tuple(tools)
        self._tidy()
        return until is not None

    def _mark(self, mark: Row) -> None:
        self.spark.createDataFrame([mark], _MARK).coalesce(1).write.json(f"{mark['folder']}/mark")
        self.last = mark

    def _tidy(self) -> None:
        """Remove what this object has written for earlier batches, but for the last one's predecessor, which may still be read."""
        while len(self._made) > 2:
            files, path = self._located(self._made.pop(0))
            files.delete(path, True)

    def apply(self, lines: DataFrame) -> bool:
        """Merge the records of ``lines`` (one batch) into the store; False if there are no lines."""
        read = Observation()
        seen = lines.observe(read, F.max(F.unix_micros("received_at")).alias("until"))
        withdrawn = self.last and self.last["withdrawn"]
        state = self._stamps(seen, self.tools, self.tools, withdrawn)
        if self.last:
            state = merge_stamped(self._state().unionByName(state), [c for c in state.columns if c != "path"])
        return self._write(state, self.tools, read, withdrawn)

    def add_tool(self, tool: str, lines: DataFrame) -> bool:
        """Compare ``tool`` as well, from its first record on; False if the store already does.

        ``lines`` is the whole history; of it, the tool's records are read up to where the store
        has got. The next batch reads on for all tools.
        """
        if tool in self.tools:
            return False
        until, withdrawn = (self.last["read_until"], self.last["withdrawn"]) if self.last else (BEGINNING, None)
        tools = (*self.tools, tool)
        state = self._stamps(lines.where(F.col("received_at") <= _moment(until)), tools, [tool], withdrawn)
        if self.last:
            stored = self._state().unionByName(state, allowMissingColumns=True)
            state = merge_stamped(stored, [c for c in state.columns if c != "path"])
        return self._write(state, tools, until, withdrawn)

    def withdraw(self, runs: DataFrame, lines: DataFrame) -> bool:
        """Correct the store as if no line of ``runs`` (``run_id``) had ever arrived.

        False if all of them were withdrawn before. ``lines`` is the whole history, which is read again up
        to where the store has got. Lines of these runs that arrive later are ignored.
        """
        asked = runs.select(F.col("run_id").cast("long")).where("run_id IS NOT NULL").distinct()
        until = self.last["read_until"] if self.last else BEGINNING
        if self.last and self.last["withdrawn"]:
            before = self.spark.read.parquet(self.last["withdrawn"])
            if asked.join(before, "run_id", "left_anti").isEmpty():
                return False
            asked = asked.union(before).distinct()
        withdrawn = f"{self.root}/withdrawn-{uuid.uuid4().hex}"
        asked.write.parquet(withdrawn)
        read = lines.where(F.col("received_at") <= _moment(until))
        return self._write(self._stamps(read, self.tools, self.tools, withdrawn), self.tools, until, withdrawn)


def month_bounds(lines: DataFrame) -> list[datetime]:
    """Upper bounds (exclusive) of monthly batches covering every ``received_at``."""
    span = lines.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).collect()[0]
    if span["lo"] is None:
        return []
    lo = span["lo"].astimezone(timezone.utc)
    hi = span["hi"].astimezone(timezone.utc)
    bounds, year, month = [], lo.year, lo.month
    while True:
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
        bound = datetime(year, month, 1, tzinfo=timezone.utc)
        bounds.append(bound)
        if bound > hi:
            return bounds


def run_batches(
    store: VerdictStore, lines: DataFrame, bounds: Sequence[datetime], stop_after: int | None = None
) -> int:
    """Apply what has arrived since the last complete batch, in batches that end before each of ``bounds``.

    ``stop_after`` ends the run after that many batches, as a stop between batches would.
    Returns the number of batches applied in this run.
    """
    applied = 0
    for upper in sorted(bounds):
        if stop_after is not None and applied >= stop_after:
            break
        window = F.col("received_at") < F.lit(upper)
        if store.last is not None:
            if upper.timestamp() * 1_000_000 <= store.last["read_until"]:
                continue
            window = window & (F.col("received_at") >= _moment(store.last["read_until"]))
        applied += store.apply(lines.where(window))
    return applied


def _store_for(spark: SparkSession, folder: str) -> VerdictStore:
    lines = ident_lines(spark, folder)
    store = VerdictStore(spark, new_work_dir(spark, "verdict-store"))
    run_batches(store, lines, month_bounds(lines))
    return store


def incremental_agreement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement counts after feeding ``ident_lines`` to a new store month by month."""
    return _store_for(spark, folder).counts()


def verdicts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict table after merging ``ident_lines`` into a new store month by month."""
    return _store_for(spark, folder).verdicts()


def tool_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """``pair, n`` of a store that compares three tools until a fourth is added with all it had reported."""
    lines = ident_lines(spark, folder)
    store = VerdictStore(spark, new_work_dir(spark, "verdict-store"))
    run_batches(store, lines, [TOOL_ADDED_AT])
    store.add_tool(ADDED_TOOL, lines)
    run_batches(store, lines, month_bounds(lines)[-1:])
    return store.counts()


def withdraw_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict table after all runs of the kind ``rerun`` were taken back out of it."""
    lines = ident_lines(spark, folder)
    store = VerdictStore(spark, new_work_dir(spark, "verdict-store"))
    run_batches(store, lines, month_bounds(lines)[-1:])
    store.withdraw(ident_runs(spark, folder).where(F.col("run_kind") == "rerun"), lines)
    return store.verdicts()
