"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in a codebook.

Codebooks are fitted by Lloyd's rounds in which parts stay where they are.  A part
lives with the entry it belongs to: all parts are laid out by position, entry and
salt, which splits crowded entries.  In each round the owners find the nearest entry
of the parts they hold; only parts with a new entry are shuffled to its owners, and
each owner adds up what it then holds.  Only the codebooks, of a fixed size, pass
through the driver.

All arithmetic is on whole numbers, so codes don't depend on how the table is split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrel.workspace import Rounds

POSITIONS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
OWNER_PARTS = 1 << 18
_LARGEST = 1 << 27  # keeps squared distances within 64 bits


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null for a vector that is null, empty or has a null or non-finite component.

    Numbers beyond ``2**27`` count as that.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.least(F.greatest(
        x.cast("double") * scale, F.lit(-float(_LARGEST))), F.lit(float(_LARGEST)))).cast("int")))


def _numbers(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and its squared distance."""
    best, distance = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    for number, entry in enumerate(entries):
        away = ((parts - entry) ** 2).sum(axis=1)
        best[away < distance] = number
        distance = np.minimum(distance, away)
    return best, distance


def nearest_entry(position: Column, part: Column, codebooks: np.ndarray) -> Column:
    """Number of the entry nearest to a part, in the codebook of its position."""
    @F.arrow_udf("int")
    def find(positions: pa.Array, parts: pa.Array) -> pa.Array:
        at, numbers = positions.to_numpy(), _numbers(parts, codebooks.shape[2])
        out = np.zeros(len(at), np.int32)
        for k in np.unique(at):
            out[at == k] = _nearest(numbers[at == k], codebooks[k])[0]
        return pa.array(out)

    return find(position, part)


def fit_codebooks(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", positions: int = POSITIONS,
                  entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks for vectors cut into equal consecutive parts: an array by position, entry and place within the part.

    The first entries are the parts of the vectors with the smallest keys, in order.
    In each round every part goes to its nearest entry, and entries become the means
    of their parts, rounded down; an entry without parts stays.  Unusable vectors, as
    of :func:`whole_numbers`, and those of another length than the first take no
    part.  Without any vector the array is empty.
    """
    whole = vectors.select(F.col(key).alias("key"), whole_numbers(F.col(vector), scale).alias("whole")).where("whole IS NOT NULL")
    first = [row["whole"] for row in whole.orderBy(F.asc_nulls_last("key"), "whole").limit(entries).collect()]
    if not first:
        return np.zeros((positions, 0, 0), np.int64)
    length = len(first[0])
    if length % positions:
        raise ValueError(f"vectors of {length} components can't be cut into {positions} equal parts")
    width = length // positions
    codebooks = np.array([x for x in first if len(x) == length], np.int64).reshape(-1, positions, width).transpose(1, 0, 2).copy()

    cut = F.transform(F.sequence(F.lit(0), F.lit(positions - 1)), lambda k: F.slice("whole", k * width + 1, width))
    whole = whole.where(F.size("whole") == length)
    salts = 1 + whole.count() // OWNER_PARTS
    salt = F.pmod(F.xxhash64("key", "part"), F.lit(salts)).cast("int")
    members = (whole.select("key", F.posexplode(cut).alias("position", "part"))
               .select("position", F.lit(-1).alias("entry"), salt.alias("salt"), "part"))
    staging = Rounds("codebook-parts")
    for _ in range(rounds):
        found = members.withColumn("now", nearest_entry(F.col("position"), F.col("part"), codebooks))
        stay = found.where("now = entry").drop("now")
        move = found.where("now != entry").withColumn("entry", F.col("now")).drop("now").repartition("position", "entry", "salt")
        members = staging.staged(stay.unionByName(move))
        staging.drop_all_but(1)
        sums = members.groupBy("position", "entry").agg(
            F.count(F.lit(1)).alias("n"), *(F.sum(F.col("part")[k].cast("bigint")).alias(f"s{k}") for k in range(width)))
        for position, entry, n, *totals in sums.collect():
            codebooks[position, entry] = [total // n for total in totals]
    staging.drop_all_but(0)
    return codebooks


def encode_vector(vector: Column, codebooks: np.ndarray, scale: int = SCALE) -> Column:
    """Struct of ``code``, two hexadecimal digits for each part, and ``error``, the squared distance to what it stands for.

    Null for a vector that took no part in fitting.
    """
    positions, _, width = codebooks.shape

    @F.arrow_udf("struct<code:string,error:bigint>")
    def encode(vectors: pa.Array) -> pa.Array:
        usable = np.array([n == positions * width for n in vectors.value_lengths().to_pylist()], bool)
        numbers = _numbers(vectors.filter(pa.array(usable)), positions * width)
        codes, errors = np.zeros((len(numbers), positions), np.uint8), np.zeros(len(numbers), np.int64)
        for k in range(positions):
            codes[:, k], away = _nearest(numbers[:, k * width:(k + 1) * width], codebooks[k])
            errors += away
        place = pa.array(np.cumsum(usable) - 1, mask=~usable)
        return pa.StructArray.from_arrays([pa.array([x.tobytes().hex() for x in codes], pa.string()).take(place),
                                           pa.array(errors).take(place)], ["code", "error"], mask=pa.array(~usable))

    return encode(whole_numbers(vector, scale)) if codebooks.size else F.lit(None).cast("struct<code:string,error:bigint>")
