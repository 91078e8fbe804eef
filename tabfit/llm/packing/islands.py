"""Distributed bin packing with an island-model genetic algorithm.

Pieces are hash-partitioned into shards, so each shard follows the corpus's length distribution.
Each shard is searched on several islands, one Spark group per island. After every epoch, each
island's best packing migrates to the next island in a ring topology. The search operates only on
lengths and bin IDs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabfit.llm.packing.genetic import Island
from tabfit.tables.columns import unique_column_name
from tabfit.tables.workspace import materialize

_PACKINGS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "island": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "bins": pa.list_(pa.int32()),
        "cost": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. Even an optimally packed shard wastes half a sequence on average."""

    shard_size: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 30
    seed: int = 0


def pack(
    pieces: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Bin-pack pieces into sequences of size ``capacity``, adding ``sequence_id`` and ``offset``.

    Pieces in a sequence are contiguous from offset 0, and no shard uses more sequences than
    best-fit decreasing would. Every row is placed separately, including duplicates. Raises
    ``ValueError`` if any ``length`` is null, below 1 or above ``capacity``.
    """
    row_id_col = unique_column_name(pieces, "row")
    pieces = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    pieces = materialize(pieces, "pieces")
    has_valid_length = F.col("length").between(1, capacity)
    n_pieces, n_valid = pieces.agg(F.count("*"), F.count_if(has_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    n_shards = max(1, -(-n_pieces // config.shard_size))
    item = F.struct(
        F.col("length").cast("int").alias("length"), F.col(row_id_col).alias("row")
    )
    shards = pieces.groupBy(
        F.pmod(F.xxhash64(row_id_col), n_shards).alias("shard")
    ).agg(F.sort_array(F.collect_list(item), asc=False).alias("items"))
    assignments = (
        shards.join(_find_best_packings(shards, capacity, config), "shard")
        .select("shard", F.inline(F.arrays_zip("items", "bins")))
        .select(
            "items.*", (F.shiftleft("shard", 32) + F.col("bins")).alias("sequence_id")
        )
    )
    end_offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("row"))
    layout = assignments.select("row", "sequence_id", end_offset - F.col("length"))
    return pieces.join(
        layout.toDF(row_id_col, "sequence_id", "offset"), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the packed pieces of each sequence.

    Returns ``sequence_id``, the token bytes in ``ids``, and each piece's start in ``offsets``.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    offsets = F.col("pieces.offset")
    return sequences.select("sequence_id", ids.alias("ids"), offsets.alias("offsets"))


def _find_best_packings(
    shards: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    packings = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("items.length").alias("lengths"),
    )
    for epoch in range(config.epochs):
        packings = _run_epoch(packings, capacity, config, epoch)
    return packings.groupBy("shard").agg(
        F.min(F.struct("cost", "bins"))["bins"].alias("bins")
    )


def _run_epoch(
    packings: DataFrame, capacity: int, config: SearchConfig, epoch: int
) -> DataFrame:
    def evolve_island(group: pa.Table) -> pa.Table:
        shard_id = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        if epoch:
            population = [bins.values.to_numpy() for bins in group["bins"]]
            population.sort(key=np.ndarray.tobytes)
        else:
            population = island.founders(config.population)
        population = island.evolve(population, config.population, config.generations)

        destinations = [island_id] * len(population) + [
            (island_id + 1) % config.islands
        ]
        population.append(population[0])
        costs = [island.cost(packing) for packing in population]
        columns = [
            [shard_id] * len(destinations),
            destinations,
            [lengths] * len(destinations),
            population,
            costs,
        ]
        return pa.table(columns, schema=_PACKINGS_SCHEMA)

    # Islands are small but CPU-heavy, so set the partition count to prevent AQE coalescing.
    n_partitions = int(packings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    islands = packings.repartition(n_partitions, "shard", "island").groupBy(
        "shard", "island"
    )
    return islands.applyInArrow(evolve_island, from_arrow_schema(_PACKINGS_SCHEMA))
