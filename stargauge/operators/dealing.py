"""Shuffling and joining very many narrow rows as compressed columns.

A shuffle stores row after row, so a rating takes twice the room that it does in a table, and more
as the tasks multiply and fewer values repeat within a block. A join then sorts the rows, and may
spill them. Here the rows for each task travel in parcels, each a small Parquet file, and stream
past that task's part of the table to which they are joined.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from stargauge.operators.joins import lookup
from stargauge.operators.parcels import groups
from stargauge.operators.skew import Salt, select_key_columns
from stargauge.sources.sizing import is_broadcastable

DEALT_ROWS_PER_TASK = 2_000_000
ROWS_PER_BATCH = 50_000

Batches = Iterable[pa.RecordBatch]

_PARCELS = "task int, is_joined boolean, content binary"
_PIECE = "_piece"


@dataclass(frozen=True)
class Dealt:
    """Rows on their way to the task of their ``key``, where ``read`` unpacks them bit by bit."""

    parcels: DataFrame
    fields: list[StructField]
    key: str
    n_tasks: int
    read: Callable[[Batches], Iterable[pa.Table]]

    def join(self, table: DataFrame, null_safe: bool = False) -> "Dealt":
        """A left join to a table with one row per key. Deal the rows anew before a further one."""
        added = [field for field in _fields(table) if field.name != self.key]
        side = deal(table, self.key, self.n_tasks).parcels.withColumn(
            "is_joined", F.lit(True)
        )
        read = partial(
            _join_shuffle_blocks,
            key=self.key,
            null_safe=null_safe,
            table=_empty_arrow_table(table),
        )
        parcels = self.parcels.unionByName(side)
        return replace(self, parcels=parcels, fields=[*self.fields, *added], read=read)

    def deal(self, key: str, unused: Sequence[str] = ()) -> "Dealt":
        """Send the rows on by another key, without their ``unused`` columns."""
        read, n_tasks = self.read, self.n_tasks

        def pass_on(parcels: Batches) -> Batches:
            return _pack_shuffle_blocks(
                (rows.drop_columns(unused) for rows in read(parcels)), key, n_tasks
            )

        fields = [field for field in self.fields if field.name not in unused]
        return Dealt(
            self._arrived().mapInArrow(pass_on, _PARCELS),
            fields,
            key,
            n_tasks,
            _unpack_shuffle_blocks,
        )

    def in_each_task(
        self, work: Callable[[pa.Table], Batches], schema: StructType | str
    ) -> DataFrame:
        """What ``work`` makes of all the rows of each task that has any. No key may be hot."""
        read = self.read

        def whole(parcels: Batches) -> Batches:
            parts = list(read(parcels))
            return iter(work(pa.concat_tables(parts).combine_chunks()) if parts else ())

        return self._arrived().mapInArrow(whole, schema)

    def rows(self) -> DataFrame:
        """The rows as an ordinary table again."""
        read = self.read

        def unpacked(parcels: Batches) -> Batches:
            return (
                batch
                for rows in read(parcels)
                for batch in rows.to_batches(ROWS_PER_BATCH)
            )

        return self._arrived().mapInArrow(unpacked, StructType(self.fields))

    def _arrived(self) -> DataFrame:
        arrived = self.parcels.repartitionById(self.n_tasks, "task")
        return arrived.sortWithinPartitions(F.desc("is_joined"))


def deal(rows: DataFrame, key: str, n_tasks: int) -> Dealt:
    """Send all the rows of a key to the same task. Every column travels, so select them first."""

    def pack(batches: Batches) -> Batches:
        return _pack_shuffle_blocks(
            (pa.Table.from_batches([batch]) for batch in batches), key, n_tasks
        )

    return Dealt(
        rows.mapInArrow(pack, _PARCELS),
        _fields(rows),
        key,
        n_tasks,
        _unpack_shuffle_blocks,
    )


def lookup_and_repartition(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    key: str,
    n_tasks: int,
    null_safe: bool = False,
    origin: DataFrame | None = None,
    unused: Sequence[str] = (),
) -> Dealt:
    """A left :func:`lookup` ``on`` a key that may be hot, whose result is dealt by another."""
    if is_broadcastable(table):
        return deal(
            lookup(rows, table, on, null_safe=null_safe).drop(*unused), key, n_tasks
        )
    if salt := Salt.for_hot_keys(select_key_columns(rows, [on], origin)):
        rows = rows.withColumn(_PIECE, salt.of_row())
        table = table.withColumn(_PIECE, F.explode(salt.all_of_key()))
    return deal(rows, on, n_tasks).join(table, null_safe).deal(key, unused)


def _fields(rows: DataFrame) -> list[StructField]:
    return [
        StructField(it.name, it.dataType) for it in rows.schema if it.name != _PIECE
    ]


def _empty_arrow_table(table: DataFrame) -> pa.Table:
    return to_arrow_schema(StructType(_fields(table))).empty_table()


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """The same rows, in tables of about as many as a task can hold."""
    pool, n_rows = [], 0
    for table in filter(len, tables):
        pool.append(table)
        if (n_rows := n_rows + len(table)) >= DEALT_ROWS_PER_TASK:
            full = pa.concat_tables(pool).combine_chunks()
            pool = []
            n_rows = 0
            yield full
    if pool:
        yield pa.concat_tables(pool).combine_chunks()


def _pack_shuffle_blocks(tables: Iterable[pa.Table], key: str, n_tasks: int) -> Batches:
    for rows in _coalesce_tables(tables):
        kind, null = (
            (pa.int64(), 0)
            if pa.types.is_integer(rows[key].type)
            else (pa.string(), "")
        )
        codes = pd.util.hash_array(np.asarray(rows[key].cast(kind).fill_null(null)))
        tasks = (codes % n_tasks).astype(np.int32)
        if _PIECE in rows.column_names:
            tasks, rows = (
                tasks + np.asarray(rows[_PIECE])
            ) % n_tasks, rows.drop_columns(_PIECE)
        contents = {
            task: _serialize_table(rows.take(own))
            for task, own in groups(tasks).items()
        }
        yield pa.record_batch(
            {
                "task": pa.array(list(contents), pa.int32()),
                "is_joined": [False] * len(contents),
                "content": list(contents.values()),
            }
        )


def _serialize_table(rows: pa.Table) -> bytes:
    numbers = [
        it.name
        for it in rows.schema
        if it.type in (pa.int32(), pa.int64(), pa.float64())
    ]
    pq.write_table(
        rows,
        content := pa.BufferOutputStream(),
        compression="zstd",
        use_dictionary=[name for name in rows.column_names if name not in numbers],
        use_byte_stream_split=numbers,
        write_statistics=False,
        store_schema=False,
    )
    return content.getvalue().to_pybytes()


def _deserialize_table(content: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(content.as_buffer())).read(use_threads=False)


def _unpack_shuffle_blocks(parcels: Batches) -> Iterator[pa.Table]:
    return (
        _deserialize_table(content) for batch in parcels for content in batch["content"]
    )


def _join_shuffle_blocks(
    parcels: Batches, key: str, null_safe: bool, table: pa.Table
) -> Iterator[pa.Table]:
    """The rows with the columns of a ``table``, whose own parcels come first and fill it."""
    parts = []

    def own_rows() -> Iterator[pa.Table]:
        for batch in parcels:
            parts.extend(_unpack_shuffle_blocks([batch.filter(batch["is_joined"])]))
            yield from _unpack_shuffle_blocks(
                [batch.filter(pc.invert(batch["is_joined"]))]
            )

    for rows in _coalesce_tables(own_rows()):
        side = (pa.concat_tables(parts) if parts else table).combine_chunks()
        matches = pc.index_in(rows[key], side[key], skip_nulls=not null_safe)
        found = side.drop_columns(key).take(matches)
        yield pa.table(
            [*rows.columns, *found.columns], [*rows.column_names, *found.column_names]
        )
