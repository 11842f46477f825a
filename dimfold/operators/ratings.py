"""Strengths of players from the results of their sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDE, MATCH = ("match", "side"), ("match",)


def _lead(strength: str) -> Column:
    """Mean strength of a row's side minus that of all other players in the match."""
    own = F.sum(strength).over(Window.partitionBy(*SIDE))
    return own / F.col("n") - (F.sum(strength).over(Window.partitionBy(*MATCH)) - own) / F.col("n_others")


def _with(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``rows`` with the ``state`` of their players, gathered by match for the sums over sides.

    Both are shuffled by player: players grow with the matches, so they are never broadcast.
    """
    return rows.join(state.hint("shuffle_hash"), "player").repartition("match")


def _per_player(rows: DataFrame) -> DataFrame:
    """What a ``force`` on the lead of each row's side does to every player in the match, summed per player."""
    others = F.col("force") / F.col("n_others")
    pull = F.col("force") - F.sum(others).over(Window.partitionBy(*MATCH)) + F.col("n") * others
    return rows.select("player", pull.alias("pull")).groupBy("player").agg(F.sum("pull").alias("pull"))


def side_strengths(results: DataFrame, path: str, tolerance: float = 1e-9) -> DataFrame:
    """Strength of every player in ``results`` (match, side, player, won): (player, matches, strength).

    Each row is a game of chance that its side wins with the odds exp(x), where x is the side's
    mean strength minus the mean of all other players in the match. The strengths are the most
    likely ones when they are themselves spread normally around 0 with variance 1. Matches
    with a single side are ignored; a player occurs once in a match.

    The sum of losses is minimised by Newton's method, whose linear systems are solved by
    conjugate gradients. Each of these steps, some dozens in all, sums the matches up per player
    and brings no more than a few sums to the driver. Matches, sides and players are numbered
    first, which keeps the rows that every step shuffles short. Every step is written below ``path``.
    The search ends when the gradient is at most ``tolerance`` long; the strengths are then no
    further than that from the exact ones.
    """
    spark, steps = results.sparkSession, iter(range(1 << 30))

    def saved(df: DataFrame) -> DataFrame:
        target = f"{path}/step={next(steps)}"
        df.write.parquet(target)
        return spark.read.schema(df.schema).parquet(target)

    def numbered(column: str) -> DataFrame:
        return saved(results.select(F.col(column).alias("name")).distinct().withColumn("number", F.monotonically_increasing_id())).hint("merge")

    matches, names = numbered("match"), numbered("player")
    by_match = results.join(matches, results["match"].eqNullSafe(matches["name"])).select(
        F.col("number").alias("match"), F.dense_rank().over(Window.partitionBy("number").orderBy("side")).alias("side"), "player", "won")
    results = by_match.join(names, by_match["player"] == names["name"], "left").select("match", "side", F.col("number").alias("player"), "won")

    n, won = F.count(F.lit(1)).over(Window.partitionBy(*SIDE)), F.avg(F.col("won").cast("double")).over(Window.partitionBy(*SIDE))
    # In this order the rows of a player lie together, so that their values compress when shuffled.
    rows = saved(results.select("match", "side", "player", n.alias("n"), (F.count(F.lit(1)).over(Window.partitionBy(*MATCH)) - n).alias("n_others"), won.alias("won")).filter("n_others > 0").orderBy("player", "match"))
    # The curvature of each player's own strength where all sides are even scales the steps.
    even = 0.25 * F.col("n") / F.col("n_others") ** 2
    curved = rows.select("player", (0.25 / F.col("n") + F.sum(even / F.col("n")).over(Window.partitionBy(*MATCH)) - even).alias("c"))
    players = saved(curved.groupBy("player").agg(F.count(F.lit(1)).alias("matches"), (1 + F.sum("c")).alias("scale")))

    def slope(at: DataFrame) -> tuple[DataFrame, float]:
        """``at`` with the direction of descent, and the length of the gradient."""
        force = _with(rows, at.select("player", "strength")).withColumn("force", 1 / (1 + F.exp(-_lead("strength"))) - F.col("won"))
        found = saved(at.join(_per_player(force).hint("shuffle_hash"), "player").select("player", "matches", "scale", "strength", (-F.col("pull") - F.col("strength")).alias("rest")))
        return found, found.agg(F.sqrt(F.coalesce(F.sum(F.col("rest") ** 2), F.lit(0.0)))).first()[0]

    here, length = slope(players.withColumn("strength", F.lit(0.0)))
    while length > tolerance:
        step = newton_step(rows, here, min(0.1, length), saved)
        share, start = 1.0, length
        while True:
            there, length = slope(step.withColumn("strength", F.col("strength") + share * F.col("step")))
            # Some share of the step always leads down; below this one rounding decides.
            if length < start or share < 1e-3:
                break
            share /= 2
        if length >= start:
            break
        here = there
    return here.join(names, here["player"] == names["number"]).select(names["name"].alias("player"), "matches", "strength")


def newton_step(rows: DataFrame, here: DataFrame, accuracy: float, saved) -> DataFrame:
    """``here`` with the ``step`` towards the minimum of the parabola that fits the losses there."""
    state = here.withColumns({"step": F.lit(0.0), "way": F.col("rest") / F.col("scale")})
    first = None
    while True:
        leads = _with(rows, state.select("player", "strength", "way")).select("*", _lead("strength").alias("x"), _lead("way").alias("dx"))
        bent = _per_player(leads.withColumn("force", F.col("dx") / (2 + F.exp("x") + F.exp(-F.col("x")))))
        state = saved(state.join(bent.hint("shuffle_hash"), "player").withColumn("bent", F.col("pull") + F.col("way")).drop("pull"))
        rest, bend, scale = F.col("rest"), F.col("bent"), F.col("scale")
        slope, along, mixed, square = state.agg(F.sum(rest * rest / scale), F.sum(F.col("way") * bend), F.sum(rest * bend / scale), F.sum(bend * bend / scale)).first()
        by = slope / along
        left = max(0.0, slope - 2 * by * mixed + by * by * square)
        first = first or slope
        state = state.withColumns({"step": F.col("step") + by * F.col("way"), "rest": rest - by * bend}).withColumn("way", F.col("rest") / scale + left / slope * F.col("way")).drop("bent")
        if left <= accuracy ** 2 * first:
            return state.select("player", "matches", "scale", "strength", "step")
