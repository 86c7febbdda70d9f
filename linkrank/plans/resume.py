"""A ranking that survives being stopped: each round is saved, a restart resumes.

Round k's ranks are committed to a versioned table under ``<state_dir>/ranks`` and
logged only once the write is complete. A restart reads the last logged round and
continues from it, so no round is applied twice or skipped. The final ranks are
committed once to the versioned output table; a partial write is never logged, so
it is never read. Restarting a finished job finds the final ranks committed and
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkrank.operators import ranking
from linkrank.sources.versioned import VersionedTable


def resumable_ranking(
    edges: DataFrame,
    state_dir: str,
    out_path: str,
    iterations: int = ranking.ITERATIONS,
    damping: float = ranking.DAMPING,
    stop_after: int | None = None,
    strategy: str = "auto",
) -> DataFrame | None:
    """Run (or resume) ``iterations`` rounds over ``edges``, saving every round.

    ``stop_after`` ends the run after that round has been saved, as an interrupted
    job would; the function then returns None. Otherwise the final ranks are
    committed to the versioned table at ``out_path`` and returned as stored there.
    """
    ranking.check_iterations(iterations)
    spark = edges.sparkSession
    output = VersionedTable(spark, out_path)
    if output.latest_version(before=iterations + 1) == iterations:
        return output.read(iterations)
    saved = VersionedTable(spark, f"{state_dir.rstrip('/')}/ranks")
    last = saved.latest_version(before=iterations + 1)  # a longer run may have gone further
    start = None if last is None else (last, saved.read(last))

    def save(k: int, ranks: DataFrame) -> DataFrame:
        return saved.commit(ranks, k)

    final = None
    for k, ranks in ranking.edge_rank_rounds(edges, iterations, damping, strategy, start, save):
        if k == 0 and start is None:
            ranks = save(0, ranks)
        final = ranks
        if stop_after is not None and k >= stop_after and k < iterations:
            return None
    return output.commit(final, iterations)
