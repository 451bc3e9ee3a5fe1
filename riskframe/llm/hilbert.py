"""Sharding along a Hilbert curve, so that files can be pruned on several columns at once.

Each dimension is cut at its quantiles (for numbers, approximate ones) into 2^bits steps; a
row's steps name a cell of a small grid, and the cells follow a Hilbert curve, on which
neighbours are similar in every dimension. Rows sorted by cell are cut into equal runs, one
per shard. The minimum and maximum of any dimension then cover a small part of its range in
most shards.

Ranks are exact without a global sort: a full cell is dealt to buckets by a hash of the row
id, the buckets' counts give each bucket its first rank, and rows are numbered inside their
bucket. A cell that holds a large share of all rows is spread over many buckets.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.ranking import running_total
from riskframe.sources.workspace import shared_root

BUCKET_ROWS = 10_000


def curve_index(steps: tuple[int, ...], bits: int) -> int:
    """Position on the Hilbert curve of a grid point, by the transposed form of its index."""
    x, dims = list(steps), len(steps)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            if x[i] >> level & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            flip ^= (1 << level) - 1
    index = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            index = index << 1 | ((value ^ flip) >> level & 1)
    return index


def sortable(name: str, kind: T.DataType) -> Column:
    """The column itself if it holds strings, else a number in the order of its values."""
    if isinstance(kind, T.StringType):
        return F.col(name)
    if isinstance(kind, (T.NumericType, T.BooleanType)):
        return F.col(name).cast("double")
    return F.unix_micros(F.col(name).cast("timestamp")).cast("double")


def string_cuts(df: DataFrame, name: str, steps: int) -> list[str]:
    """Values that cut a string column into ``steps`` runs of about equally many rows.

    Whole values are compared, so a common beginning does no harm. The distinct values are
    dealt to tasks in their order, where a running total of their counts finds the cuts.
    """
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("rows"))
    # Saved, because the bounds between tasks may differ when they are drawn again.
    counts = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    counts = running_total(counts, [], ["value"], "rows", "before", bucket_col="part", total_col="total")
    first, last = F.expr(f"before * {steps} div total"), F.expr(f"(before + rows) * {steps} div total")
    found = counts.select("value", (F.least(last, F.lit(steps - 1)) - first).alias("times")).where("times > 0").collect()
    return [value for value, times in sorted(found) for _ in range(times)]


def shard_by_curve(df: DataFrame, dimensions: list[str], id_col: str, shards: int = 16, bits: int = 4) -> DataFrame:
    """Add ``shard`` (row counts at most one apart) and ``slot`` (0, 1, ... in each shard).

    A null or NaN counts as the lowest step of its dimension. Rows of one cell follow no
    particular order; repeated rows get a slot each. Columns named ``shard`` or ``slot`` are
    replaced. The grid has ``2 ** (bits * len(dimensions))`` cells, at most 32,768.
    """
    if bits * len(dimensions) > 15:
        raise ValueError("the grid is too fine: lower bits or the number of dimensions")
    shared_root(df.sparkSession)
    kinds = {field.name: field.dataType for field in df.schema}
    steps = 1 << bits
    texts = [isinstance(kinds[name], T.StringType) for name in dimensions]
    values = [sortable(name, kinds[name]) for name in dimensions]
    values = [value if text else F.nanvl(value, F.lit(None).cast("double")) for value, text in zip(values, texts)]
    shares = [i / steps for i in range(1, steps)]
    df = df.drop("shard", "slot").withColumns({f"_value{i}": value for i, value in enumerate(values)})
    values = [f"_value{i}" for i in range(len(dimensions))]
    numbers = [F.percentile_approx(value, shares, 10_000) for value, text in zip(values, texts) if not text]
    found = iter(df.agg(*numbers).first() if numbers else [])
    edges = [string_cuts(df, value, steps) if text else next(found) for value, text in zip(values, texts)]
    cell = F.lit(0)
    for value, cuts in zip(values, edges):
        cell = cell * steps + sum((F.coalesce(F.col(value) > cut, F.lit(False)).cast("int") for cut in cuts or []), F.lit(0))
    df = df.withColumn("_cell", cell).drop(*values)

    order = {sum(s * steps ** (len(p) - 1 - i) for i, s in enumerate(p)): curve_index(p, bits)
             for p in itertools.product(range(steps), repeat=len(dimensions))}
    counts = sorted((order[row[0]], row[0], row[1]) for row in df.groupBy("_cell").count().collect())
    before, cells = 0, []
    for _, number, count in counts:
        cells.append((number, before, -(-count // BUCKET_ROWS)))
        before += count
    total = before
    cells = df.sparkSession.createDataFrame(cells, "_cell int, _before bigint, _buckets int")

    # At most 32,768 cells, whatever the size of the table.
    rows = df.join(F.broadcast(cells), "_cell")
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(id_col), "_buckets"))
    sizes = rows.groupBy("_cell", "_bucket", "_before").count()
    earlier = Window.partitionBy("_cell").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_cell", "_bucket", (F.col("_before") + F.coalesce(F.sum("count").over(earlier), F.lit(0))).alias("_first"))
    inside = Window.partitionBy("_cell", "_bucket").orderBy(id_col)
    ranked = rows.drop("_before").withColumn("_row", F.row_number().over(inside) - 1).join(firsts, ["_cell", "_bucket"])
    rank = F.col("_first") + F.col("_row")
    shard = F.expr(f"(_first + _row) * {shards} div {max(total, 1)}")
    start = F.expr(f"(cast(shard AS bigint) * {total} + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard.cast("int")).withColumn("slot", rank - start)
            .drop("_cell", "_bucket", "_buckets", "_first", "_row"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order within each file."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
