"""Channels that fall silent although others of their run go on.

Time is cut into slots of a tenth of a second. A slot is live for a run if enough of its 10 ms bins hold a
reading of any channel, and a channel is silent in a live slot without a reading of its own. Slots that aren't live
are skipped, so a pause of the whole run neither raises nor ends an alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cellmetry.operators.sequence import chunk_id
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

SLOT_US = 100_000
BIN_US = 10_000

#: A slot with readings in so many of its ten bins is live.
LIVE_BINS = 5


def slot_activity(clean: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Per run and slot (its start is ``time``), which ``bins`` and which ``channels`` have readings, as bits."""
    channel = F.coalesce(*[F.when((F.col("field") == f) & (F.col("robot_id") == r), F.lit(1 << i))
                           for i, (_, f, r) in enumerate(spec.channel_parts())])
    us = F.unix_micros("time")
    rows = clean.select("run_uuid", (us - F.pmod(us, F.lit(SLOT_US))).alias("slot"), channel.alias("channel"),
                        F.expr(f"shiftleft(1, int(pmod(unix_micros(time), {SLOT_US}) div {BIN_US}))").alias("bin"))
    return (rows.where("channel IS NOT NULL").groupBy("run_uuid", F.timestamp_micros("slot").alias("time"))
            .agg(F.bit_or("bin").alias("bins"), F.bit_or("channel").alias("channels")))


def chunk_silences(slots: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """The unbroken silences of each channel within each time chunk of a run, from the rows of :func:`slot_activity`.

    Several rows of one slot count together. ``at_start`` and ``at_end`` tell whether a silence includes the chunk's
    first or last live slot, and may go on in a neighbour. A row without a channel stands for each chunk with a live slot.
    """
    live = (slots.groupBy("run_uuid", "time").agg(F.bit_or("bins").alias("bins"), F.bit_or("channels").alias("channels"))
            .where(F.bit_count("bins") >= LIVE_BINS).withColumn("chunk", chunk_id(F.col("time"), spec.chunk_seconds)))
    chunk = Window.partitionBy("run_uuid", "chunk")
    live = live.select("*", F.row_number().over(chunk.orderBy("time")).alias("nth"), F.count("*").over(chunk).alias("n_live"))
    names = F.array(*[F.when(F.col("channels").bitwiseAND(F.lit(1 << i)) == 0, F.lit(c)) for i, c in enumerate(spec.channels)])
    marked = F.concat(F.array_compact(names), F.when(F.col("nth") == 1, F.array(F.lit(""))).otherwise(F.array().cast("array<string>")))
    silent = live.select("run_uuid", "chunk", "time", "nth", "n_live", F.explode(marked).alias("channel"))
    order = Window.partitionBy("run_uuid", "chunk", "channel").orderBy("time")
    return (silent.withColumn("stretch", F.col("nth") - F.row_number().over(order))
            .groupBy("run_uuid", "chunk", F.nullif("channel", F.lit("")).alias("channel"), "stretch")
            .agg(F.min("time").alias("silent_from"), F.timestamp_micros(F.unix_micros(F.max("time")) + SLOT_US).alias("silent_to"),
                 F.count("*").alias("n_slots"), (F.min("nth") == 1).alias("at_start"), (F.max("nth") == F.max("n_live")).alias("at_end"))
            .drop("stretch"))


def joined_silences(silences: DataFrame) -> DataFrame:
    """Silences of whole runs, from all the rows of :func:`chunk_silences` of these runs.

    Only silences at the border of a chunk are ordered by run and channel: two per chunk at most.
    """
    order = Window.partitionBy("run_uuid").orderBy("chunk")
    chunks = silences.where("channel IS NULL").select("run_uuid", "chunk", F.lead("chunk").over(order).alias("next_chunk"))
    found = silences.where("channel IS NOT NULL")
    border = found.where("at_start OR at_end").join(chunks, ["run_uuid", "chunk"])
    order = Window.partitionBy("run_uuid", "channel").orderBy("silent_from")
    goes_on = F.col("at_start") & F.lag("at_end").over(order) & (F.lag("next_chunk").over(order) == F.col("chunk"))
    border = (border.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("alarm", F.sum("begins").over(order)).groupBy("run_uuid", "channel", "alarm")
              .agg(F.min("silent_from").alias("silent_from"), F.max("silent_to").alias("silent_to"), F.sum("n_slots").alias("n_slots")))
    names = ["run_uuid", "channel", "silent_from", "silent_to", "n_slots"]
    return found.where("NOT at_start AND NOT at_end").select(*names).unionByName(border.select(*names))
