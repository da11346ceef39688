"""Comparing the members of groups with each other, in tasks of bounded size.

A group is cut into blocks of members.  Every pair of blocks becomes a cell,
compared in one task: so a group that holds a large share of all rows is
spread over many tasks, and no task ever holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_in_cells(members: DataFrame, group: str, member: str, blocks: str,
                     compare: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``compare`` applied to the rows of each pair of blocks of each group.

    ``blocks`` is the number of blocks of the row's group.  The table given to
    ``compare`` has the columns of ``members`` and two more: ``_side`` (the
    row's block) and ``_other`` (whether the cell pairs two different blocks).
    Within one block all pairs are meant; between two, only pairs across.
    """
    own = F.pmod(F.xxhash64(member), F.col(blocks)).cast("int")
    rows = (members.withColumn("_side", own)
            .withColumn("_with", F.explode(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int"))))
            .withColumn("_other", F.col("_with") != F.col("_side"))
            .withColumn("_cell", F.xxhash64(group, F.least("_side", "_with"), F.greatest("_side", "_with")))
            .drop("_with"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _runs(batches, "_cell"):
            if cell.num_rows > 1:
                yield from compare(cell)

    return (rows.repartition("_cell").sortWithinPartitions("_cell").mapInArrow(run, schema))


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal keys, which may go on over several batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key))
        ends = [*(i + 1 for i in pc.indices_nonzero(pc.not_equal(keys[1:], keys[:-1])).to_pylist()), batch.num_rows]
        at = 0
        for end in ends:
            if held and held[0].column(held[0].schema.get_field_index(key))[0].as_py() != keys[at].as_py():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, end - at))
            at = end
    if held:
        yield pa.Table.from_batches(held)
