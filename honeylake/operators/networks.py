"""The smallest exact list of networks that covers a set of addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeylake.functions.ipaddr import address_bits
from honeylake.session import shared_dir


def network_text(prefix: Column, host_bits: Column) -> Column:
    """'address/length' of a network given by its leading bits and its number of free bits."""
    width = F.length(prefix) + host_bits
    first = F.rpad(prefix, 128, "0")
    dotted = F.concat_ws(".", *[F.conv(F.substring(first, 8 * i + 1, 8), 2, 10) for i in range(4)])
    groups = F.concat_ws(":", *[F.lpad(F.lower(F.conv(F.substring(first, 16 * i + 1, 16), 2, 16)), 4, "0")
                                for i in range(8)])
    return F.concat(F.when(width == 32, dotted).otherwise(groups), F.lit("/"),
                    F.length(prefix).cast("string"))


def smallest_networks(scored: DataFrame) -> DataFrame:
    """(network, addresses, threat_score) covering exactly the valid addresses of ``scored``.

    Every address counts towards each network around it that the whole set
    could still fill, so the number of candidates per address grows with the
    logarithm of the set. A network is full when it holds as many addresses as
    it has room for; it belongs to the result unless its sibling is full too,
    because then the network around both is. Invalid address text is left out
    and spellings of one address count once.
    """
    shared_dir(scored.sparkSession)
    known = (scored.select(address_bits(F.col("clientIP")).alias("bits"), "threat_score")
             .where(F.col("bits").isNotNull()).groupBy("bits")
             .agg(F.max("threat_score").alias("threat_score")).checkpoint())
    widest = max(known.count().bit_length() - 1, 0)
    free = F.explode(F.sequence(F.lit(0), F.least(F.length("bits"), F.lit(widest))))
    full = (known.select("bits", "threat_score", free.alias("free"))
            .groupBy("free", F.expr("left(bits, length(bits) - free)").alias("prefix"))
            .agg(F.count(F.lit(1)).alias("addresses"), F.max("threat_score").alias("threat_score"))
            .where("addresses = shiftleft(1L, free)"))
    alone = (full.groupBy("free", F.expr("left(prefix, length(prefix) - 1)").alias("around"))
             .agg(F.count(F.lit(1)).alias("siblings"),
                  F.max(F.struct("prefix", "addresses", "threat_score")).alias("n"))
             .where("siblings = 1"))
    return alone.select(network_text(F.col("n.prefix"), F.col("free")).alias("network"),
                        "n.addresses", "n.threat_score")
