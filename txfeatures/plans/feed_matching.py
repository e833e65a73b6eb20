"""One-to-one matches between two transaction sources whose clocks differ by minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.session import ensure_checkpoint_dir

MICROS = 1_000_000


def possible_pairs(partner: DataFrame, core: DataFrame, max_seconds: int) -> DataFrame:
    """Pairs of one client and amount that are at most ``max_seconds`` apart: ``partner, tx_id, offset`` (microseconds).

    Time is cut into bins of that length, and each partner row looks into its own bin and both neighbours, so the join
    runs on equal keys and a busy client's rows are spread over time.
    """
    bin_length = max_seconds * MICROS
    micros = F.unix_micros(F.col("event_time").cast("timestamp"))
    place = F.floor(micros / bin_length)
    left = partner.select(F.struct("source_file", "line_no").alias("partner"), "client_id", "amount", micros.alias("_at"),
                          F.explode(F.array(place - 1, place, place + 1)).alias("_bin"))
    right = core.select("tx_id", "client_id", "amount", micros.alias("_core_at"), place.alias("_bin"))
    offset = F.col("_at") - F.col("_core_at")
    return (left.join(right, ["client_id", "amount", "_bin"]).where(F.abs(offset) <= bin_length)
            .select("partner", "tx_id", offset.alias("offset")))


def closest_first(pairs: DataFrame) -> DataFrame:
    """The pairs that remain when the closest is taken first, then the closest between rows still free, and so on.

    A pair that is the best choice of both its rows is taken whatever happens elsewhere, so each round takes all such
    pairs at once and drops those of rows no longer free. Every round settles at least the closest pair of each
    neighbourhood; ties go to the smaller ``tx_id``, then to the partner's file and line.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    rank = F.struct(F.abs("offset"), "tx_id", "partner")
    left, taken = pairs.distinct().checkpoint(), None
    while not left.isEmpty():
        best = (left.withColumn("_own", F.min(rank).over(Window.partitionBy("partner")))
                .withColumn("_other", F.min(rank).over(Window.partitionBy("tx_id")))
                .where((rank == F.col("_own")) & (rank == F.col("_other"))).select("partner", "tx_id", "offset").checkpoint())
        taken = best if taken is None else taken.unionByName(best)
        left = (left.join(best.select("partner"), "partner", "left_anti").join(best.select("tx_id"), "tx_id", "left_anti")
                .select("partner", "tx_id", "offset").checkpoint())
    return pairs.limit(0) if taken is None else taken


def match_partner_rows(partner: DataFrame, core: DataFrame, max_seconds: int = 600) -> DataFrame:
    """For each partner row, the core transaction that it repeats: ``source_file, line_no, tx_id, offset_seconds``.

    Rows can match if client and amount are equal and their times are at most ``max_seconds`` apart. No row is used
    twice (see ``closest_first``). ``offset_seconds`` is partner time minus core time; it and ``tx_id`` are null for rows
    without a match, null fields included. ``core`` counts each ``tx_id`` once; partner rows have a key of file and line.
    """
    matches = closest_first(possible_pairs(partner, core.dropDuplicates(["tx_id"]), max_seconds))
    found = matches.select("partner.*", "tx_id", (F.col("offset") / MICROS).alias("offset_seconds"))
    return (partner.select("source_file", "line_no").join(found, ["source_file", "line_no"], "left")
            .select("source_file", "line_no", "tx_id", "offset_seconds"))
