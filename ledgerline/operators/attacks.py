"""Attacks seen over time: accounts tried from many addresses, and what a blocking rule would stop.

Inputs come from :func:`ledgerline.operators.authlog.timed_attempts`; rows
without an event time are left out.  Attempts are counted per second first
(syslog stamps carry whole seconds), so what follows depends on how long the
log is, not on how busy an account or address was.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.indexing import prefix_offsets
from ledgerline.session import checkpoint_dir, ship_package

HOUR = 3600


def _per_second(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``t`` (event time in seconds) and ``n``, the attempts in that second."""
    return (events.where(F.col("event_time").isNotNull())
            .groupBy(*keys, F.unix_seconds("event_time").alias("t")).agg(F.count(F.lit(1)).alias("n")))


def _with_previous(seconds: DataFrame, keys: Sequence[str], span: int) -> DataFrame:
    """Add ``previous``: the time before ``t`` of the same ``keys``, if less than ``span`` seconds ago.

    Each row also stands in the chunk of ``span`` seconds after its own, as
    context, so a window holds two chunks at most and no key is gathered.
    """
    chunk = F.floor(F.col("t") / span)
    copies = (seconds.withColumn("_context", F.explode(F.array(F.lit(False), F.lit(True))))
              .withColumn("_chunk", chunk + F.col("_context").cast("int")))
    before = F.lag("t").over(Window.partitionBy(*keys, "_chunk").orderBy("t"))
    return (copies.withColumn("previous", before).where(~F.col("_context"))
            .withColumn("previous", F.when(F.col("t") - F.col("previous") < span, F.col("previous")))
            .drop("_context", "_chunk"))


def distributed_attacks(events: DataFrame, span: int = HOUR) -> DataFrame:
    """Per account name, the ``span`` seconds in which the most addresses tried it.

    Only spans that start at a failure count; the earliest of equals is taken.
    Columns: ``username, window_start, addresses, attempts``.

    A span that starts at second s sees an address if the address has a failure
    in s to s + span - 1.  So every failure makes its address visible from
    the span before it on, and the number of visible addresses is a running sum
    of addresses that come into sight and leave it.  The sum is taken in blocks:
    an account with a third of all failures is spread over tasks.
    """
    checkpoint_dir(events.sparkSession)
    seconds = _per_second(events, ["username", "remote_ip"]).checkpoint(eager=True)
    sight = _with_previous(seconds, ["username", "remote_ip"], span)
    first = F.greatest(F.col("t") - (span - 1), F.coalesce(F.col("previous") + 1, F.col("t") - (span - 1)))
    changes = sight.select("username", F.explode(F.array(
        F.struct(first.alias("t"), F.lit(1).alias("change"), F.lit(False).alias("start")),
        F.struct(F.col("t"), F.lit(0).alias("change"), F.lit(True).alias("start")),
        F.struct((F.col("t") + 1).alias("t"), F.lit(-1).alias("change"), F.lit(False).alias("start")))).alias("c"))
    steps = (changes.groupBy("username", "c.t")
             .agg(F.sum("c.change").alias("change"), F.max("c.start").alias("start")))
    visible = (prefix_offsets(steps, ["username"], ["t"], F.col("change"), "before").where("start")
               .select("username", "t", (F.col("before") + F.col("change")).alias("addresses")))
    best = (visible.groupBy("username").agg(F.max(F.struct("addresses", (-F.col("t")).alias("t"))).alias("b"))
            .select(F.col("username").alias("_name"), (-F.col("b.t")).alias("_start"), "b.addresses"))
    # Attempts are looked up by name and chunk, so a busy name's seconds stay spread.
    chunks = F.sequence(F.floor(F.col("_start") / span), F.floor((F.col("_start") + span - 1) / span))
    tried = seconds.withColumn("_chunk", F.floor(F.col("t") / span)).join(
        best.withColumn("_at", F.explode(chunks)),
        F.col("username").eqNullSafe(F.col("_name")) & (F.col("_chunk") == F.col("_at"))
        & F.col("t").between(F.col("_start"), F.col("_start") + (span - 1)))
    return (tried.groupBy("username", "_start", "addresses").agg(F.sum("n").alias("attempts"))
            .select("username", F.timestamp_seconds("_start").alias("window_start"), "addresses", "attempts"))


class _Address:
    """One address under the blocking rule, fed its attempts per second in order."""

    def __init__(self, failures: int, within: int, ban: int) -> None:
        self.failures, self.within, self.ban = failures, within, ban
        self.recent: list[tuple[int, int]] = []  # second and attempts, not banned yet
        self.start: int | None = None
        self.blocked = 0

    def feed(self, t, n) -> Iterator[tuple[int, int]]:
        """Take sorted seconds ``t`` with ``n`` attempts each; yields the bans that ended."""
        i = 0
        while i < len(t):
            if self.start is not None:
                end = int(t.searchsorted(self.start + self.ban))
                self.blocked += int(n[i:end].sum()) if end > i else 0
                i = max(i, end)
                if i < len(t):
                    yield from self.close()
                continue
            now, count = int(t[i]), int(n[i])
            self.recent = [(s, c) for s, c in self.recent if s >= now - self.within]
            beyond = sum(c for _, c in self.recent) + count - self.failures
            if beyond >= 0:
                self.start, self.blocked, self.recent = now, beyond, []
            else:
                self.recent.append((now, count))
            i += 1

    def close(self) -> Iterator[tuple[int, int]]:
        """The ban that is open, if any."""
        if self.start is not None:
            yield self.start, self.blocked
            self.start = None


def address_bans(events: DataFrame, failures: int = 5, within: int = HOUR, ban: int = 24 * HOUR) -> DataFrame:
    """When each address would be banned, and how many failures each ban would stop.

    An address is banned for ``ban`` seconds at its ``failures``-th failure
    within ``within`` seconds.  Failures during a ban are blocked and count
    towards no other; those before it don't either.  Columns: ``remote_ip,
    ban_start, ban_end, blocked``.

    Each ban depends on the one before, so an address is replayed in order, in
    one task.  It reads the attempts per second as a stream, at most 86,400
    small rows a day however busy the address is, and keeps fewer than
    ``failures`` of them.
    """
    ship_package(events.sparkSession)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, address = None, None
        for batch in batches:
            found = []
            # An address's rows follow each other; the last may go on in the next batch.
            for ip, rows in batch.groupby("remote_ip", sort=False, dropna=False):
                ip = None if pd.isna(ip) else ip
                if address is None or ip != current:
                    found += [(current, *b) for b in address.close()] if address else []
                    current, address = ip, _Address(failures, within, ban)
                found += [(ip, *b) for b in address.feed(rows["t"].to_numpy(), rows["n"].to_numpy())]
            yield pd.DataFrame(found, columns=["remote_ip", "start", "blocked"])
        if address:
            yield pd.DataFrame([(current, *b) for b in address.close()], columns=["remote_ip", "start", "blocked"])

    bans = (_per_second(events, ["remote_ip"]).repartition("remote_ip").sortWithinPartitions("remote_ip", "t")
            .mapInPandas(replay, "remote_ip string, start bigint, blocked bigint"))
    return bans.select("remote_ip", F.timestamp_seconds("start").alias("ban_start"),
                       F.timestamp_seconds(F.col("start") + ban).alias("ban_end"), "blocked")
