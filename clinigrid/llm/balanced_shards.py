"""Split documents into equally large shards that keep linked documents together.

Labels spread under quotas. Linked rows start in the shard of their key. In every
round the members of a link vote, and those in a shard with fewer votes ask to move
to the one with the most votes that still has room. Where more ask than there is
room for, a share of them moves. Rows without links take no part: they fill what
is left in the end, so that all shards have the same number of rows, give or take one.

A link may hold any share of the rows. It sends one count for each shard, fills one
shard after another, and none of its rows are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinigrid.llm.staging import stage

SHARDS = 16
ROUNDS = 12
#: Rounds end once less than this share of the linked rows asks to move.
SETTLED_SHARE = 0.001
#: While labels spread, linked rows may exceed an even split by this share of a shard, or nothing could move.
#: Links that are larger than this share of a shard leave as much room to smaller ones.
SLACK = 0.1
#: Rows are numbered in so many groups for each shard.
BUCKETS = 4096


def _numbered(rows: DataFrame, by: Column) -> DataFrame:
    """``rows`` with a gapless ``number`` from 0 within each value of ``by``, without gathering the rows of one value.

    Rows are numbered within small groups of keys. The groups' offsets are a
    table of at most ``BUCKETS`` rows for each value of ``by``.
    """
    dealt = rows.withColumn("of", by).withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(BUCKETS)))
    before = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("of", "bucket").count().select(
        "of", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("of", "bucket").orderBy("key", "link"))
    placed = dealt.join(F.broadcast(offsets), ["of", "bucket"]).withColumn("number", F.col("offset") + place - 1)
    return placed.drop("of", "bucket", "offset")


def _by_shard(values: list[float | int], shard: Column | str) -> Column:
    return F.get(F.array(*map(F.lit, values)), F.col(shard) if isinstance(shard, str) else shard)


def _totals(rows: DataFrame, shard: str, n: str, shards: int) -> list[int]:
    """The sum of ``n`` for each shard; at most one row for each reaches the driver."""
    found = dict(rows.groupBy(shard).agg(F.sum(n)).collect())
    return [found.get(i) or 0 for i in range(shards)]


def _spread_labels(linked: DataFrame, total: int, shards: int, rounds: int) -> DataFrame:
    """``linked`` with the ``shard`` that each row has once the labels have settled."""
    n_linked = linked.count()
    quota = max(total / shards, (1 + SLACK) * n_linked / shards)
    reserve = SLACK * quota
    for turn in range(rounds):
        votes = linked.groupBy("link", "shard").agg(F.count("*").alias("n"))
        # Equal numbers of votes are decided by a hash, so that no shard is favoured.
        vote = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
        votes = votes.groupBy("link").agg(F.collect_list(vote).alias("votes"), (F.sum("n") > reserve).alias("large"))
        votes = stage(votes, "shard-votes")
        cast = votes.select(F.explode("votes").alias("vote"))
        room = [quota - load for load in _totals(cast.select("vote.shard", "vote.n"), "shard", "n", shards)]
        # Small links come first, and large ones leave them a reserve.
        rooms = room + [free - reserve for free in room]
        offset = F.when(F.col("large"), shards).otherwise(0)
        most = F.array_max(F.filter("votes", lambda v: _by_shard(rooms, v["shard"] + offset) >= 1))
        votes = votes.withColumn("best", most).withColumn("goal", F.col("best.shard") + offset)
        asking = votes.select("best", "goal", F.explode("votes").alias("vote")).where("vote < best")
        asked = _totals(asking.select("goal", "vote.n"), "goal", "n", 2 * shards)
        if sum(asked) <= SETTLED_SHARE * n_linked:
            break
        left = room + [free - reserve - small for free, small in zip(room, asked)]
        admitted = [min(1.0, max(0.0, free) / ask) if ask else 0.0 for free, ask in zip(left, asked)]
        chance = F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(1 << 20)) / F.lit(1 << 20)
        own = F.get(F.filter("votes", lambda v: v["shard"] == F.col("shard")), F.lit(0))
        moves = (own < F.col("best")) & (chance < _by_shard(admitted, "goal"))
        moved = linked.join(votes, "link").withColumn("shard", F.when(moves, F.col("best.shard")).otherwise(F.col("shard")))
        linked = stage(moved.select(linked.columns), "shard-labels")
    return linked


def balanced_shards(
    docs: DataFrame, link: str, key: str = "doc_id", shards: int = SHARDS, rounds: int = ROUNDS
) -> DataFrame:
    """The rows of ``docs`` with a ``shard`` from 0 and a ``slot``, gapless from 0 within the shard.

    Rows with equal ``link`` are linked and come into the same shard where there
    is room; a null link links nothing. The numbers of rows of any two shards
    differ by one at most. All columns of ``docs`` pass through several
    shuffles, so leave long texts out. Columns named ``shard`` or ``slot`` are
    replaced. Rows with a null or repeated key are rows like any other. An empty
    table gives an empty result.
    """
    others = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = stage(docs.select(F.struct(*others).alias("row"), F.col(key).alias("key"), F.col(link).alias("link")), "shard-rows")
    total = rows.count()
    shared = stage(rows.where("link IS NOT NULL").groupBy("link").count().where("count > 1").select("link"), "shared-links")
    start = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")
    linked = stage(rows.join(shared, "link", "left_semi").select("row", "key", "link", start), "shard-labels")
    alone = rows.join(shared, "link", "left_anti").select("row", "key", "link")
    linked = _spread_labels(linked, total, shards, rounds)

    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    loads = _totals(linked.withColumn("n", F.lit(1)), "shard", "n", shards)
    kept = [min(size, load) for size, load in zip(sizes, loads)]
    first_gap = [sum(sizes[:i]) - sum(kept[:i]) for i in range(shards)]
    numbered = stage(_numbered(linked, F.col("shard")), "shard-slots")
    fits = F.col("number") < _by_shard(sizes, "shard")
    rest = _numbered(alone.unionByName(numbered.where(~fits).select("row", "key", "link")), F.lit(0))
    filled = rest.withColumn("shard", F.size(F.filter(F.array(*map(F.lit, first_gap)), lambda gap: gap <= F.col("number"))) - 1)
    slot = F.col("number") - _by_shard(first_gap, "shard") + _by_shard(kept, "shard")
    placed = numbered.where(fits).select("row", "shard", F.col("number").alias("slot"))
    return placed.unionByName(filled.select("row", "shard", slot.alias("slot"))).select("row.*", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 16 shards of equal numbers of rows that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest")
    )
    return balanced_shards(docs, "digest").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
