"""Properties on generated player histories: gaps between seasons, repeated rows and NULL
points. The generated names and numbers are made up for the test."""

from __future__ import annotations

from compare import rows_of
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimcraft.plans import players
from dimcraft.sources.raw import SCHEMAS

NAMES = ["Ada", "Bo", "Cy", "Dee"]
POINTS = st.one_of(st.none(), st.sampled_from([0.0, 5.5, 10.0, 10.5, 15.0, 15.5, 20.0, 20.5, 31.0]))


@st.composite
def seasons(draw):
    rows = []
    for name in NAMES[: draw(st.integers(1, len(NAMES)))]:
        years = draw(st.lists(st.integers(2000, 2012), min_size=1, max_size=8, unique=True))
        for y in years:
            row = (name, 25, "6-5", 200, None, "X", "2000", "1", "3", 10, draw(POINTS), 1.0, 2.0, 0.5, y)
            rows.append(row)
            if draw(st.booleans()) and draw(st.booleans()):
                rows.append(row)
    return rows


def same(a, b):
    assert rows_of(a.columns, a.collect()) == rows_of(b.columns, b.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=seasons())
def test_generated_histories_obey_the_laws(spark, data):
    raw = spark.createDataFrame(data, SCHEMAS["player_seasons"])
    through = 2012
    snaps = players.players_snapshots(raw, through)
    facts = raw.dropDuplicates()
    # One season advanced by the step equals the backfill's snapshot of that season.
    prev = snaps.where(F.col("current_season") == through - 1)
    same(players.players_step(prev, facts, through), snaps.where(F.col("current_season") == through))
    # The increment of the history equals the backfill one season later.
    version = players.players_scd_version(snaps, through - 1)
    same(players.players_scd_advance(version, snaps.where(F.col("current_season") == through), through - 1, through),
         players.players_scd_version(snaps, through))
    # Runs tile each player's seasons exactly and never repeat a value next to itself.
    runs = players.players_scd_version(snaps, through).collect()
    by_player: dict[str, list] = {}
    for r in runs:
        by_player.setdefault(r.player_name, []).append(r)
    for name, rs in by_player.items():
        rs.sort(key=lambda r: r.start_season)
        first = min(d[14] for d in data if d[0] == name)
        assert rs[0].start_season == first and rs[-1].end_season == through
        for a, b in zip(rs, rs[1:]):
            assert b.start_season == a.end_season + 1
            assert (a.scoring_class, a.is_active) != (b.scoring_class, b.is_active)
