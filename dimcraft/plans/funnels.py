"""Page funnels: how many users of a day go through a sequence of pages in order.

Only visits of the funnel's pages are read on. Each step keeps one time per user and day, the
earliest visit of its page after the step before, so that repeated deliveries change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.plans.activity import with_event_ts
from dimcraft.sources.raw import read_raw

#: From signing in to looking at a box score.
BOX_SCORE_PAGES = ["/login", "/search", "/api/v1/boxscore"]


def funnel_of(events: DataFrame, pages: Sequence[str]) -> DataFrame:
    """Per day and step: the page, and the users who visited it after all earlier pages, each later than the one before.

    ``events`` have ``user_id``, ``url`` and ``event_ts``; rows without any of these don't count. Every day on which
    the first page was visited has a row for each step. A page may occur in several steps.
    """
    visits = events.where(F.col("url").isin(list(pages)) & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "user_id", F.col("event_ts").cast("date").alias("date"), "url", "event_ts"
    )
    user_day = ["user_id", "date"]
    reached = visits.where(F.col("url") == pages[0]).groupBy(*user_day).agg(F.min("event_ts").alias("at"), F.lit(1).alias("steps"))
    users = reached
    for step, page in enumerate(pages[1:], 2):
        reached = visits.where(F.col("url") == page).join(reached.select(*user_day, "at"), user_day).where("event_ts > at").groupBy(*user_day).agg(
            F.min("event_ts").alias("at"), F.lit(step).alias("steps")
        )
        users = users.unionByName(reached)
    counts = users.groupBy("date").agg(*[F.count_if(F.col("steps") == k).alias(f"_{k}") for k in range(1, len(pages) + 1)])
    steps = F.array(*[
        F.struct(F.lit(k).alias("step"), F.lit(page).alias("url"), F.col(f"_{k}").alias("n_users")) for k, page in enumerate(pages, 1)
    ])
    return counts.select("date", F.inline(steps))


def web_pages_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users of each day who signed in, then searched, then opened a box score."""
    return funnel_of(with_event_ts(read_raw(spark, source_dir, "web_events")), BOX_SCORE_PAGES)
