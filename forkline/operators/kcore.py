"""Iterative k-core filtering of the user-business review graph."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forkline.session import materialize

log = logging.getLogger(__name__)


def min_interactions(edges: DataFrame, key: str, k: int, weight: str = "cnt",
                     observation: Observation | None = None) -> DataFrame:
    """Keep edges whose ``key`` has at least ``k`` rows (weights summed).

    Degrees come from a grouped sum with a map-side combine; the filter is a
    semi-join on the degree table, which AQE broadcasts when small and
    splits when one key is hot. With ``observation`` the rows entering the
    filter (the sum of all degrees) are observed on the degree table.
    """
    deg = edges.groupBy(key).agg(F.sum(weight).alias("_deg"))
    if observation is not None:
        deg = deg.observe(observation, F.coalesce(F.sum("_deg"), F.lit(0)).alias("rows"))
    return edges.join(deg.filter(F.col("_deg") >= k).select(key), key, "left_semi")


def k_core(df: DataFrame, min_user: int = 3, min_item: int = 3, max_rounds: int = 10,
           user: str = "user_id", item: str = "business_id",
           report: list[int] | None = None, materialize_rows: bool = True) -> tuple[DataFrame, int]:
    """Rows of ``df`` whose user and item survive the k-core rounds.

    Each round keeps users with at least ``min_user`` rows, then, on that
    result, items with at least ``min_item`` rows; repeat reviews count as
    rows. Iteration stops after a round that removes nothing or after
    ``max_rounds`` rounds. Returns the surviving rows and the number of
    rounds run; rows left after each round are appended to ``report``.

    The rounds run on the narrow edge list ``(user, item, cnt)``, one row per
    pair, and every round is written to the shared work folder, its row
    count observed during the write, so plans stay flat and a lost executor
    only repeats one round. When a round's item filter removes nothing, the
    result is already a core: the next round would remove nothing, so it is
    recorded without being run. Survival is a property of the pair, so the
    full rows are recovered with one semi-join at the end (written to the
    work folder with ``materialize_rows``, since splits read them twice).
    """
    rows_left = F.coalesce(F.sum("cnt"), F.lit(0)).alias("rows")
    edges, stats = materialize(df.groupBy(user, item).agg(F.count(F.lit(1)).alias("cnt")), rows_left,
                               name="k_core")
    rows = stats["rows"]
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        after_users = Observation(f"k_core_users_{uuid.uuid4().hex}")
        kept = min_interactions(edges, user, min_user)
        kept = min_interactions(kept, item, min_item, observation=after_users)
        kept, stats = materialize(kept, rows_left, name="k_core")
        left = stats["rows"]
        log.info("k-core round %d: %d rows left", rounds, left)
        if report is not None:
            report.append(int(left))
        edges = kept
        if left == rows:
            break
        rows = left
        # Without rows left, the plan is cut short and nothing is observed.
        if rounds < max_rounds and (left == 0 or after_users.get["rows"] == left):
            rounds += 1
            log.info("k-core round %d: %d rows left (already a core)", rounds, left)
            if report is not None:
                report.append(int(left))
            break
    out = df.join(edges.select(user, item), [user, item], "left_semi")
    if materialize_rows:
        out, _ = materialize(out, name="k_core_rows")
    return out, rounds
