"""Matching the lines of bank statements with a household's own entries.

Banks book a payment up to three days after it was made.  A line fits an entry of
the same account and value from those days, and takes the earliest one that is
still free.  Within a day, entries differ only in their order, so the matching is
first worked out on the numbers of lines and entries of each day, and then handed
to the rows by their ranks.  An account may so have any number of equal payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from grosz.operators.serial import rank_within
from grosz.sources.storage import checkpointed

MAX_DELAY_DAYS = 3
PAYMENT = ["id_trans_ba", "transaction_value"]

_OPEN = "struct<day:date,free:bigint,used:bigint>"  # a day's entries that no line has taken yet, and how many were taken
_TAKEN = "struct<booking_date:date,transaction_date:date,lines_before:bigint,used:bigint,n:bigint>"

# Of the lines still without an entry (``left``), as many as it has free entries take those of the day ``o``.
_TAKE = f"""
aggregate(
  filter(s.open, o -> o.day >= date_sub(d.day, {{delay}})) || array(named_struct('day', d.day, 'free', d.entries, 'used', 0L)),
  named_struct('left', d.lines, 'open', cast(array() AS array<{_OPEN}>), 'taken', s.taken),
  (t, o) -> named_struct(
    'left', t.left - least(t.left, o.free),
    'open', t.open || filter(array(named_struct('day', o.day, 'free', o.free - least(t.left, o.free),
                                                'used', o.used + least(t.left, o.free))), x -> x.free > 0),
    'taken', t.taken || filter(array(named_struct('booking_date', d.day, 'transaction_date', o.day,
                                                  'lines_before', d.lines - t.left, 'used', o.used,
                                                  'n', least(t.left, o.free))), x -> x.n > 0)))
"""
_MATCH_DAYS = f"""
aggregate(
  days,
  named_struct('left', 0L, 'open', cast(array() AS array<{_OPEN}>), 'taken', cast(array() AS array<{_TAKEN}>)),
  (s, d) -> {_TAKE},
  s -> s.taken)
"""


def matched_days(
    lines: DataFrame, entries: DataFrame, max_delay: int = MAX_DELAY_DAYS, most: Observation | None = None
) -> DataFrame:
    """For each payment and booking date, which entries the day's lines take, by day and rank.

    After the first ``lines_before`` lines of a day, the next ``n`` take entries of ``transaction_date``, after the
    first ``used`` ones.  A day's lines take entries of a few days at most, so it has few rows.

    A payment's days are folded in order.  There are at most as many as the calendar has, whatever the number of rows.
    ``most`` notes how many ``lines`` and ``entries`` a payment has on one day at most.
    """
    sides = lines.select(*PAYMENT, F.col("booking_date").alias("day"), F.lit(1).alias("line"), F.lit(0).alias("entry"))
    sides = sides.unionByName(
        entries.select(*PAYMENT, F.col("transaction_date").alias("day"), F.lit(0).alias("line"), F.lit(1).alias("entry"))
    )
    per_day = sides.groupBy(*PAYMENT, "day").agg(F.sum("line").alias("lines"), F.sum("entry").alias("entries"))
    if most:
        per_day = per_day.observe(most, F.max("lines").alias("lines"), F.max("entries").alias("entries"))
    by_payment = per_day.repartition(*PAYMENT).groupBy(*PAYMENT)  # shuffled as plain rows, not as parts of lists
    days = by_payment.agg(F.array_sort(F.collect_list(F.struct("day", "lines", "entries"))).alias("days"))
    return days.select(*PAYMENT, F.inline(F.expr(_MATCH_DAYS.format(delay=int(max_delay)))))


def reconcile(lines: DataFrame, entries: DataFrame, max_delay: int = MAX_DELAY_DAYS) -> DataFrame:
    """Match statement ``lines`` one to one with ledger ``entries``; return both, and what either side lacks.

    ``lines`` have ``id_trans_ba``, ``transaction_value``, ``line_id`` and
    ``booking_date``; ``entries`` the same account and value,
    ``id_transaction`` and ``transaction_date``.  In order of booking date and
    id, each line takes the earliest fitting entry that is left, on ties the one
    with the smallest id.  No other matching pairs more lines, as all lines
    accept equally old entries.  Rows that lack one of these columns' values
    fit nothing and must be left out.  ``status`` is ``matched``,
    ``only_statement`` or ``only_ledger``.  Both tables are read several times,
    so store them first if they are costly to make.
    """
    most = Observation()
    taken = checkpointed(matched_days(lines, entries, max_delay, most))
    on_a_day = most.get if not (lines.isEmpty() and entries.isEmpty()) else {"lines": 0, "entries": 0}
    lines = rank_within(lines, [*PAYMENT, "booking_date"], ["line_id"], "_line", largest=on_a_day["lines"])
    entries = rank_within(entries, [*PAYMENT, "transaction_date"], ["id_transaction"], "_entry", largest=on_a_day["entries"])

    own = (F.col("_line") > F.col("lines_before")) & (F.col("_line") <= F.col("lines_before") + F.col("n"))
    same_day = [lines[c] == taken[c] for c in (*PAYMENT, "booking_date")]
    lines = lines.join(taken, [*same_day, own], "left").select(
        *(lines[c] for c in (*PAYMENT, "line_id", "booking_date")),
        "transaction_date",
        (F.col("used") + F.col("_line") - F.col("lines_before")).alias("_entry"),
    )
    status = (
        F.when(F.col("id_transaction").isNull(), "only_statement").when(F.col("line_id").isNull(), "only_ledger").otherwise("matched")
    )
    both = lines.join(entries, [*PAYMENT, "transaction_date", "_entry"], "full")
    return both.select(
        *PAYMENT, "line_id", "booking_date", "id_transaction", "transaction_date", status.alias("status")
    )
