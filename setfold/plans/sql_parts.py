"""Pieces of reference SQL (DuckDB dialect) shared by the query modules.

The reference SQL restates what each query returns, independently of the
Spark plan: sets are split with list functions, assignment scores every set
against every centroid and ranks with a window, and a fit is unrolled into one
pair of materialised steps per round. Tests compare the Spark results with it.
"""

from __future__ import annotations


def split_sql(col: str, sep: str) -> str:
    """Split on a literal separator and drop trailing empty fields (empty text gives [''])."""
    return (
        f"(CASE WHEN regexp_matches({col}, '^({sep})+\\z') THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({col}, '({sep})+\\z', ''), '{sep}') END)"
    )


def set_sql(col: str, sep: str = "<SEP>") -> str:
    """A set value: distinct items sorted by code point."""
    return f"list_sort(list_distinct({split_sql(col, sep)}))"


PLAYLIST_SETS_CTE = f"sets AS (SELECT playlist_id AS id, {set_sql('line')} AS items FROM playlists)"

PLAY_FIELDS_CTE = f"fields AS (SELECT event_id, line, played_at, received_at, {split_sql('line', ',')} AS f FROM play_log)"

PLAYS_CTE = (
    PLAY_FIELDS_CTE
    + ", plays AS (SELECT DISTINCT event_id, f[1] AS user_id, f[2] AS song_id FROM fields WHERE len(f) >= 2)"
)

MISMATCH_IDS_CTE = (
    "mismatched AS (SELECT DISTINCT regexp_extract(line, '^[^<]*<([^ ]*) ', 1) AS song_id "
    "FROM mismatch_log WHERE regexp_matches(line, '^[^<]*<[^ ]* '))"
)

CATALOG_CTE = (
    f"records AS (SELECT record_no, line, {split_sql('line', '<SEP>')} AS f FROM track_catalog), "
    "valid AS (SELECT record_no, f[2] AS song_id, f[4] AS title FROM records WHERE len(f) = 4), "
    "titles AS (SELECT song_id, arg_max(title, record_no) AS title, max(record_no) AS record_no FROM valid GROUP BY song_id)"
)

LISTENER_SETS_CTE = (
    PLAYS_CTE
    + ", "
    + MISMATCH_IDS_CTE
    + ", "
    + CATALOG_CTE
    + ", kept AS (SELECT * FROM plays WHERE song_id NOT IN (SELECT song_id FROM mismatched)), "
    "named AS (SELECT k.event_id, k.user_id, coalesce(t.title, k.song_id) AS item FROM kept k LEFT JOIN titles t ON k.song_id = t.song_id), "
    "listener_sets AS (SELECT user_id, list_sort(list_distinct(list(item))) AS items FROM named GROUP BY user_id)"
)


def seeds_cte(sets: str = "sets", k: int = 10, seed: int = 42, name: str = "seeds") -> str:
    return (
        f"{name} AS (SELECT (row_number() OVER (ORDER BY md5('{seed}:' || id::VARCHAR), id) - 1)::INTEGER AS cluster_id, "
        f"id, items FROM {sets} QUALIFY cluster_id < {k})"
    )


def assign_cte(name: str, sets: str, centroids: str) -> str:
    """Best centroid per set by a full score grid and a window; none when nothing overlaps."""
    return (
        f"{name}_scores AS MATERIALIZED (SELECT s.id, c.cluster_id, len(list_intersect(s.items, c.items)) AS n_common, "
        f"len(list_distinct(list_concat(s.items, c.items))) AS n_total FROM {sets} s CROSS JOIN {centroids} c), "
        f"{name}_best AS (SELECT id, cluster_id, n_common::DOUBLE / n_total AS similarity FROM {name}_scores "
        f"WHERE n_common > 0 QUALIFY row_number() OVER (PARTITION BY id ORDER BY n_common::DOUBLE / n_total DESC, cluster_id) = 1), "
        f"{name} AS MATERIALIZED (SELECT s.id, b.cluster_id, coalesce(b.similarity, 0.0) AS similarity, s.items "
        f"FROM {sets} s LEFT JOIN {name}_best b ON s.id = b.id)"
    )


def update_cte(name: str, assigned: str, k: int, threshold: float) -> str:
    """New centroids for ids 0..k-1 from the members' item counts."""
    return (
        f"{name}_counts AS (SELECT cluster_id, item, count(*) AS n FROM (SELECT cluster_id, unnest(items) AS item "
        f"FROM {assigned} WHERE cluster_id IS NOT NULL) GROUP BY ALL), "
        f"{name}_kept AS (SELECT cluster_id, item FROM {name}_counts "
        f"QUALIFY n::DOUBLE >= max(n) OVER (PARTITION BY cluster_id)::DOUBLE * {float(threshold)!r}::DOUBLE), "
        f"{name} AS MATERIALIZED (SELECT g.cluster_id::INTEGER AS cluster_id, "
        f"coalesce(list_sort(list(k.item) FILTER (WHERE k.item IS NOT NULL)), []::VARCHAR[]) AS items "
        f"FROM range({k}) g(cluster_id) LEFT JOIN {name}_kept k ON g.cluster_id = k.cluster_id GROUP BY g.cluster_id)"
    )


def fit_ctes(
    sets: str = "sets",
    k: int = 10,
    seed: int = 42,
    threshold: float = 0.65,
    rounds: int = 50,
    stop_on_empty: bool = True,
    init: str | None = None,
) -> str:
    """Unrolled fit: CTEs ``c0`` (start), ``a<r>``/``c<r>`` per round, ``stops`` and ``final``.

    ``final`` holds ``(id, cluster_id, similarity, iterations, stop_reason)`` of
    the first round that meets an exit (or round ``rounds``); ``final_centroids``
    that round's output centroids.
    """
    parts = [init if init else seeds_cte(sets, k, seed, "c0_seed"), "c0 AS (SELECT cluster_id, items FROM c0_seed)"]
    checks = []
    for r in range(1, rounds + 1):
        parts.append(assign_cte(f"a{r}", sets, f"c{r - 1}"))
        parts.append(update_cte(f"c{r}", f"a{r}", k, threshold))
        empty = (
            f"(SELECT count(*) FROM c{r - 1} o JOIN c{r} n USING (cluster_id) WHERE len(o.items) = 0 AND len(n.items) = 0) > 0"
            if stop_on_empty
            else "false"
        )
        same = f"(SELECT count(*) FROM c{r - 1} o JOIN c{r} n USING (cluster_id) WHERE o.items = n.items) = {k}"
        checks.append(
            f"SELECT {r} AS r, CASE WHEN {empty} THEN 'empty_cluster' WHEN {same} THEN 'converged' "
            f"WHEN {r} >= {rounds} THEN 'max_iter' END AS reason"
        )
    parts.append("stops AS (" + " UNION ALL ".join(checks) + ")")
    parts.append("stop AS (SELECT min(r) AS r, arg_min(reason, r) AS reason FROM stops WHERE reason IS NOT NULL)")
    finals = " UNION ALL ".join(
        f"SELECT a.id, a.cluster_id, a.similarity, {r} AS r FROM a{r} a WHERE (SELECT r FROM stop) = {r}" for r in range(1, rounds + 1)
    )
    parts.append(
        f"final AS (SELECT f.id, f.cluster_id, f.similarity, f.r::INTEGER AS iterations, (SELECT reason FROM stop) AS stop_reason FROM ({finals}) f)"
    )
    cents = " UNION ALL ".join(
        f"SELECT cluster_id, items FROM c{r} WHERE (SELECT r FROM stop) = {r}" for r in range(1, rounds + 1)
    )
    parts.append(f"final_centroids AS ({cents})")
    return ", ".join(parts)


def sizes_sql(assigned: str, k: int) -> str:
    """``(cluster_id, size, pct)`` for every cluster of ``assigned`` (``cluster_id`` column),
    empty clusters included, percentages of all rows truncated."""
    return (
        "SELECT g.cluster_id::INTEGER AS cluster_id, coalesce(s.size, 0)::BIGINT AS size, "
        "trunc(coalesce(s.size, 0)::DOUBLE / (SELECT count(*) FROM {assigned}) * 100)::INTEGER AS pct "
        "FROM range({k}) g(cluster_id) LEFT JOIN (SELECT cluster_id, count(*) AS size FROM {assigned} "
        "WHERE cluster_id IS NOT NULL GROUP BY cluster_id) s ON g.cluster_id = s.cluster_id"
    ).format(assigned=assigned, k=k)
