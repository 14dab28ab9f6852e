"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  Every document starts in a shard given by its place
in the order of groups, which spreads each group over the shards.  In each round the groups
look at where their members are and ask to move to the shard that already holds most of
them; a shard admits newcomers up to its quota, large groups first.  This goes on until no
scattered group finds room.  Documents without
links then fill what is left of every shard, and a final pass cuts the shards to size, so
row counts differ by one at most.

A group too large for half a shard counts as several.  The joins of a round run on one row
per group and shard, however many documents a group has.
"""

from __future__ import annotations

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.numbering import index_rows
from marquee.session import checkpoint_root

#: A shard may run over its share by this much while groups are still moving.
_SLACK = 1.05
_LEVELS, _DRAWS, _PLACES = 64, 64, 4096


def _admitted(asked: DataFrame, rooms: Column, lot: Column) -> DataFrame:
    """The groups that their ``wish`` has room for, in order of ``step``.

    Demand is summed per step, so no shard's list is ever sorted whole.  The first step that does
    not fit whole is summed again by ``lot``, and admitted as far as it fits.  The first group in
    each shard's line always moves.
    """
    room = F.element_at(rooms, F.col("wish") + 1)
    steps = (asked.groupBy("wish", "step").agg(F.sum("moving").alias("demand"))
             .withColumn("ahead", F.sum("demand").over(Window.partitionBy("wish").orderBy("step")) - F.col("demand"))
             .where(F.col("ahead") < room))
    waiting = asked.withColumn("place", lot).join(steps, ["wish", "step"])
    whole = F.col("ahead") + F.col("demand") <= room
    line = Window.partitionBy("wish").orderBy("place")
    places = (waiting.where(~whole).groupBy("wish", "step", "place", "ahead").agg(F.sum("moving").alias("wanted"), F.min("team").alias("first"))
              .withColumn("used", F.col("ahead") + F.sum("wanted").over(line))
              .withColumn("leads", (F.col("ahead") == 0) & (F.row_number().over(line) == 1)).drop("ahead", "wanted"))
    part = (waiting.where(~whole).join(places, ["wish", "step", "place"])
            .where((F.col("used") <= room) | (F.col("leads") & (F.col("team") == F.col("first")))))
    return waiting.where(whole).select("team", "wish", "total").unionByName(part.select("team", "wish", "total"))


def _propagate(state: DataFrame, quotas: list[int]) -> DataFrame:
    """Move groups together; ``state`` has one row (``team``, ``shard``, ``n``) per group and shard."""
    shards = len(quotas)
    for number in count():
        total = state.groupBy("team").agg(F.sum("n").alias("total"), F.count("*").alias("places"))
        scattered = total.where("places > 1")
        # Half of the members of scattered groups are expected to leave and make room.
        load = [0.0] * shards
        for shard, n in state.groupBy("shard").sum("n").collect():
            load[shard] += n
        for shard, n in state.join(scattered, "team", "left_semi").groupBy("shard").sum("n").collect():
            load[shard] -= n / 2
        room = [int(_SLACK * quota - n) + 1 for quota, n in zip(quotas, load)]
        emptiest = sorted(range(shards), key=lambda shard: -room[shard])[:max(1, shards // 4)]
        rooms = F.array(*map(F.lit, room))
        # The shard with most members that still has room for the others, by lot among equals; else one of the emptiest with room.
        fits = F.element_at(rooms, F.col("shard") + 1) >= F.col("total") - F.col("n")
        lot = F.xxhash64("team", "shard", F.lit(number))
        roomy = F.filter(F.array(*map(F.lit, emptiest)), lambda shard: F.element_at(rooms, shard + 1) >= F.col("total"))
        spare = F.get(roomy, F.pmod(F.xxhash64("team", F.lit(number)), F.greatest(F.size(roomy), F.lit(1))).cast("int"))
        asked = (state.join(scattered, "team").groupBy("team", "total")
                 .agg(F.max(F.when(fits, F.struct("n", lot.alias("lot"), "shard"))).alias("best"))
                 .select("team", "total", F.coalesce("best.shard", spare).alias("wish"),
                         (F.col("total") - F.coalesce("best.n", F.lit(0))).alias("moving")).where("wish is not null"))
        # Large groups first, then by lot.
        step = ((_LEVELS - F.floor(F.log2("total"))) * _DRAWS + F.pmod(F.xxhash64("team", F.lit(number)), F.lit(_DRAWS))).cast("long")
        place = F.pmod(F.xxhash64(F.lit(number), "team"), F.lit(_PLACES))
        moved = (_admitted(asked.withColumn("step", step), rooms, place)
                 .select("team", F.col("wish").alias("shard"), F.col("total").alias("n")).checkpoint())
        if moved.isEmpty():
            return state
        state = state.join(moved, "team", "left_anti").unionByName(moved).checkpoint()


def shard_documents(documents: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return each row's id, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0.

    ``size`` is the text's length in bytes plus 16 for the row itself.  Shards hold equal numbers
    of rows, give or take one.  A null text counts as empty; repeated rows and null ids each take
    a slot.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link")).checkpoint()
    size = rows.count()
    quotas = [size // shards + (shard < size % shards) for shard in range(shards)]
    team_size = max(1, quotas[0] // 2)

    linked = rows.groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    placed = index_rows(rows.join(linked, "link", "left"), [F.col("members").isNotNull(), F.col("link"), F.col("id"), F.col("size")])
    lone = placed.where("members is null").count()
    first = placed.where("members is not null").groupBy("link").agg(F.min("position").alias("first"))
    team = F.col("first") + F.floor((F.col("position") - F.col("first")) / team_size) * team_size
    members = placed.where("members is not null").join(first, "link").withColumn("team", team).drop("link", "first", "members").checkpoint()
    state = (members.groupBy("team", ((F.col("position") - 1) % shards).cast("int").alias("shard")).agg(F.count("*").alias("n"))
             .checkpoint())
    state = _propagate(state, quotas)

    # Members take their group's places in order; the others fill the shards up.
    before = Window.partitionBy("team").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ranges = state.withColumn("low", F.col("team") + F.coalesce(F.sum("n").over(before), F.lit(0)))
    settled = (members.join(ranges, "team").where("position >= low and position < low + n")
               .select("id", "size", "text_crc32", "shard", "team"))
    load = dict(state.groupBy("shard").sum("n").collect())
    free = list(accumulate(max(0, quota - load.get(shard, 0)) for shard, quota in enumerate(quotas)))
    shard = F.size(F.filter(F.array(*[F.lit(limit).cast("long") for limit in free]), lambda limit: limit < F.col("position")))
    others = placed.where("members is null").select("id", "size", "text_crc32", F.least(shard, F.lit(shards - 1)).alias("shard"),
                                                    (-F.col("position")).alias("team"))
    ordered = index_rows(settled.unionByName(others), [F.col("shard"), F.col("team"), F.col("id"), F.col("size")])
    ends = list(accumulate(quotas))
    final = F.size(F.filter(F.array(*[F.lit(end).cast("long") for end in ends]), lambda end: end < F.col("position")))
    starts = F.array(*[F.lit(end - quota).cast("long") for end, quota in zip(ends, quotas)])
    return ordered.select(F.col("id").alias(id_column), "size", "text_crc32", final.alias("shard"),
                          (F.col("position") - 1 - F.element_at(starts, final + 1)).alias("slot"))
