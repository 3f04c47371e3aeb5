"""Pack tokenized documents into few fixed-length sequences, splitting only documents that exceed that length.

Pieces that fill a whole sequence skip the search. The rest are randomly assigned to shards of bounded size, each
an independent bin-packing problem. Each shard is solved by an island-model genetic algorithm (``bin_genetics``),
with each island running in one task. Between epochs, a shuffle migrates each island's best packing to the next
island in a ring. The best packing of each shard is selected, and underfilled sequences from all shards are then
repacked together in a second pass. All randomness is seeded, so a retried task produces the same packing.

Edge cases: null text is treated as empty, and an empty document yields only the end-of-document token. Each row is
packed independently, including duplicates and rows with a null id. Empty input returns an empty result. Other
columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetrace.functions.draws import random_bits
from kinetrace.llm.arrays import counts_to_offsets
from kinetrace.llm.batches import Columns, map_batches, iter_text_slices
from kinetrace.llm.bin_genetics import BinPackingProblem
from kinetrace.llm.documents import select_id_and_text
from kinetrace.llm.tokens import TOKEN_ID, Vocabulary
from kinetrace.session import parallelism
from kinetrace.storage import materialize_to_parquet

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
_ISLANDS_PER_TASK = 64


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for packing. The cost per piece is independent of the dataset size."""

    shard_pieces: int = 16_384
    islands: int = 3
    population: int = 6
    epochs: int = 3
    children_per_epoch: int = 80
    poor_fill: float = 0.9
    """Sequences below this fill ratio are repacked across shards in a second pass."""
    seed: int = 1


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``eod_token_id`` and split the result into pieces of ``capacity`` tokens.

    Only the first piece of a document may be shorter.

    Output columns: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids`` (little-endian
    32-bit integers).
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = vocabulary.encoder()
        itemsize = TOKEN_ID.itemsize
        eod_bytes = np.array(eod_token_id, TOKEN_ID).tobytes()
        for chunk in (chunk for batch in batches for chunk in iter_text_slices(batch)):
            rows = []
            for doc_id, text in zip(
                chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()
            ):
                token_bytes = (
                    encode(text or "").astype(TOKEN_ID, copy=False).tobytes()
                    + eod_bytes
                )
                for piece, end in enumerate(
                    reversed(range(len(token_bytes) // itemsize, 0, -capacity))
                ):
                    start = max(0, end - capacity)
                    rows.append(
                        (
                            doc_id,
                            piece,
                            start,
                            end - start,
                            token_bytes[start * itemsize : end * itemsize],
                        )
                    )
            yield dict(
                zip(
                    ("doc_id", "piece", "start", "length", "token_ids"),
                    map(list, zip(*rows)),
                )
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return map_batches(
        select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text")),
        tokenize_batches,
        schema,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``. ``length`` must be from 1 to ``capacity``."""
    length = F.col("length").cast("int")
    valid_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"length must be 1 to {capacity}")
    )
    # Materialize the generated keys with the rows so that they are stable across later reads.
    keyed = pieces.select(
        F.monotonically_increasing_id().alias("key"),
        valid_length.alias("length"),
        F.struct(pieces.drop("sequence_id", "offset")["*"]).alias("row"),
    )
    keyed = materialize_to_parquet(keyed, "pieces")
    full_pieces = keyed.filter(F.col("length") == capacity)
    partial_pieces = keyed.filter(F.col("length") < capacity)

    first_pass = materialize_to_parquet(
        _pack_shards(partial_pieces, "key", capacity, config), "placements"
    )
    is_underfilled = F.col("load") < config.poor_fill * capacity
    second_pass = _pack_shards(
        first_pass.filter(is_underfilled), "sequence_id", capacity, config
    )
    packed_partial = partial_pieces.join(
        first_pass.filter(~is_underfilled).union(second_pass).drop("length"), "key"
    )
    packed_full = full_pieces.select(
        "row.*",
        F.col("key").alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    return packed_full.union(packed_partial.select("row.*", "sequence_id", "offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` rows into ``token_ids``, ``doc_ids`` and ``offsets`` per sequence."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
        )
    )


def _pack_shards(
    pieces: DataFrame, bin_column: str, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Optimize the initial packing given by ``bin_column``. Pieces in the same bin go to the same shard."""
    n_shards = max(1, math.ceil(pieces.count() / config.shard_pieces))
    n_islands = n_shards * config.islands
    n_tasks = max(
        min(n_islands, parallelism(pieces.sparkSession)), n_islands // _ISLANDS_PER_TASK
    )
    partition_id = ((F.col("shard") * config.islands + F.col("island")) % n_tasks).cast(
        "int"
    )

    shard = F.pmod(random_bits(config.seed, bin_column), F.lit(n_shards)).alias("shard")
    members = F.sort_array(
        F.collect_list(F.struct("key", "length", F.col(bin_column).alias("bin")))
    ).alias("members")
    populations = (
        pieces.groupBy(shard)
        .agg(members)
        .select(
            "shard",
            F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
            F.col("members.key").alias("keys"),
            F.col("members.length").alias("lengths"),
            F.col("members.bin").alias("packing"),
        )
    )
    for epoch in range(config.epochs):
        islands = (
            populations.withColumn("task", partition_id)
            .repartitionById(n_tasks, "task")
            .groupBy("task", "shard", "island")
        )
        populations = islands.applyInArrow(
            _make_island_epoch_fn(epoch, capacity, config), _ISLAND_SCHEMA
        )
    return populations.groupBy("shard").applyInArrow(
        lambda best_packings: _compute_placements(best_packings, capacity),
        "key bigint, length int, sequence_id bigint, offset bigint, load bigint",
    )


# One row per packing. Only an island's first row carries the shard's piece keys and lengths.
_ISLAND_SCHEMA = "shard bigint, island int, keys array<bigint>, lengths array<int>, packing array<bigint>"


def _decode_shard(
    rows: pa.Table, capacity: int
) -> tuple[np.ndarray, BinPackingProblem, list[np.ndarray]]:
    """Return a shard's piece keys, bin-packing problem and packings, sorted best first regardless of row order."""
    keys, lengths = (
        rows[name].drop_null()[0].values.to_numpy() for name in ("keys", "lengths")
    )
    problem = BinPackingProblem(lengths, capacity)
    packings = [
        np.unique(packing.values.to_numpy(), return_inverse=True)[1]
        for packing in rows["packing"]
    ]
    return (
        keys,
        problem,
        sorted(
            packings, key=lambda packing: (problem.cost(packing), packing.tobytes())
        ),
    )


def _make_island_epoch_fn(epoch: int, capacity: int, config: EvolutionConfig):
    def evolve_island(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        island = rows["island"][0].as_py()
        keys, problem, population = _decode_shard(rows, capacity)
        rng = np.random.default_rng([config.seed, shard, island, epoch])
        if epoch == 0:
            population += problem.founders(config.population, rng)
        survivors = problem.evolve(population, config.children_per_epoch, rng)[
            : config.population
        ]
        if epoch == config.epochs - 1:
            target_islands, packings = [island], survivors[:1]
        else:
            target_islands = [island] * len(survivors) + [(island + 1) % config.islands]
            packings = survivors + survivors[:1]
        null_padding = [None] * (len(target_islands) - 1)
        return pa.table(
            {
                "shard": [shard] * len(target_islands),
                "island": pa.array(target_islands, pa.int32()),
                "keys": [keys, *null_padding],
                "lengths": [problem.lengths, *null_padding],
                "packing": packings,
            }
        )

    return evolve_island


def _compute_placements(best_packings: pa.Table, capacity: int) -> pa.Table:
    """Compute each piece's placement in the best packing. A sequence's id is the key of its first piece."""
    keys, problem, (packing, *_) = _decode_shard(best_packings, capacity)
    order = np.argsort(packing, kind="stable")
    loads = problem.loads(packing)
    keys = keys[order]
    lengths = problem.lengths[order]
    bins = packing[order]
    return pa.table(
        {
            "key": keys,
            "length": lengths,
            "sequence_id": keys[np.searchsorted(bins, bins)],
            "offset": counts_to_offsets(lengths)[:-1] - counts_to_offsets(loads)[bins],
            "load": loads[bins],
        }
    )
