"""Merger-tree jobs over ``tree_nodes``: main branches, peaks, mergers, subtrees
and tree validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoslab.operators import trees
from cosmoslab.operators.catalogs import central_subhalos
from cosmoslab.plans import sqltext as q
from cosmoslab.session import scratch_path
from cosmoslab.sources.tables import read_table, snapshot_header
from cosmoslab.sources.versions import saved

MAJOR_RATIO = 0.25


def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tree_nodes")


def main_branch_history(spark: SparkSession, root: str, subhalo_ids: Sequence[int] | None = None) -> DataFrame:
    """Mass by snapshot along the main progenitor branch of every root, or of the listed final subhalos."""
    return trees.main_branch_history(_nodes(spark, root), subhalo_ids=subhalo_ids)


def peak_past_mass(spark: SparkSession, root: str) -> DataFrame:
    """Each node's greatest past stellar mass along its main branch."""
    return trees.peak_past_mass(_nodes(spark, root))


def merger_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every merger pair on each root's main branch with its peak mass ratio."""
    return trees.merger_pairs(_nodes(spark, root)).select(
        "tree_id", "desc_node_id", "first_prog_id", "sibling_id", "snap", "ratio")


def count_mergers(spark: SparkSession, root: str, ratio: float = MAJOR_RATIO) -> DataFrame:
    """Major mergers per root, mass ratio within [1/4, 4] inclusive."""
    return trees.count_mergers(_nodes(spark, root), ratio, inclusive=True)


def count_mergers_strict(spark: SparkSession, root: str, ratio: float = MAJOR_RATIO) -> DataFrame:
    """Major mergers per root, mass ratio strictly between 1/4 and 4."""
    return trees.count_mergers(_nodes(spark, root), ratio, inclusive=False)


def central_mass_histories(spark: SparkSession, root: str, subhalo_ids: Sequence[int] | None = None) -> DataFrame:
    """Total mass along the main branches of the listed galaxies, by default all centrals, with dips marked."""
    if subhalo_ids is None:
        chosen = central_subhalos(read_table(spark, root, "halos"), read_table(spark, root, "subhalos"))
    else:
        chosen = spark.createDataFrame([(int(i),) for i in subhalo_ids], "subhalo_id long")
    return trees.mass_histories(_nodes(spark, root), chosen)


def galaxy_assembly_times(spark: SparkSession, root: str) -> DataFrame:
    """When each galaxy first held half its mass, and when its last major merger happened."""
    return trees.assembly_times(_nodes(spark, root), read_table(spark, root, "snap_headers"), MAJOR_RATIO)


def stellar_origin_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stars formed in each galaxy's main branch and in those it swallowed, saved in ``out_dir`` or the checkpoint folder."""
    header = snapshot_header(spark, root)
    found = trees.stellar_origins(_nodes(spark, root), read_table(spark, root, "snap_headers"), header.hubble_param,
                                  header.omega0, header.omega_lambda)
    return saved(found, out_dir or scratch_path(spark, "stellar-origins"), "stellar_origins")


def progenitor_tree(spark: SparkSession, root: str, start_ids: Sequence[int] | None = None) -> DataFrame:
    """Whole progenitor tree of the start nodes (default: every root)."""
    return trees.progenitor_tree(_nodes(spark, root), start_ids)


def ingest_merger_trees(spark: SparkSession, root: str) -> DataFrame:
    """Per tree: node count, root, and whether pointers and id ranges are consistent."""
    return trees.validate_trees(_nodes(spark, root))


# ---------------------------------------------------------------- reference SQL

ROOTS_SQL = ("SELECT tree_id, node_id AS root_id, main_leaf AS root_main_leaf, last_prog AS root_last_prog, "
             "subhalo_id AS root_subhalo_id FROM tree_nodes WHERE snap = 99 AND descendant = -1")

MAIN_BRANCH_HISTORY_SQL = (
    f"WITH r AS ({ROOTS_SQL}) SELECT n.tree_id, r.root_subhalo_id, n.node_id, n.snap, n.mass, "
    "n.mass_type[5] AS star_mass FROM tree_nodes n JOIN r ON n.tree_id = r.tree_id "
    "AND n.node_id BETWEEN r.root_id AND r.root_main_leaf")

# Peak by its definition: the max over the ids [n, main_leaf(n)] of the tree.
PEAK_PAST_MASS_SQL = (
    "SELECT a.node_id, max(b.mass_type[5]) AS peak_star_mass FROM tree_nodes a JOIN tree_nodes b "
    "ON b.tree_id = a.tree_id AND b.node_id BETWEEN a.node_id AND a.main_leaf GROUP BY a.node_id")

# Pairs by walking the next_prog chain from each first progenitor.
MERGER_PAIRS_SQL = (
    f"WITH RECURSIVE r AS ({ROOTS_SQL}), "
    "mb AS (SELECT n.tree_id, n.node_id AS d, n.first_prog AS f FROM tree_nodes n JOIN r "
    "ON n.tree_id = r.tree_id AND n.node_id BETWEEN r.root_id AND r.root_main_leaf WHERE n.first_prog <> -1), "
    "chain(tree_id, d, f, s) AS (SELECT mb.tree_id, mb.d, mb.f, n.next_prog FROM mb JOIN tree_nodes n "
    "ON n.node_id = mb.f WHERE n.next_prog <> -1 UNION ALL SELECT c.tree_id, c.d, c.f, n.next_prog "
    "FROM chain c JOIN tree_nodes n ON n.node_id = c.s WHERE n.next_prog <> -1), "
    f"pk AS ({PEAK_PAST_MASS_SQL}) "
    "SELECT c.tree_id, c.d AS desc_node_id, c.f AS first_prog_id, c.s AS sibling_id, nf.snap, "
    "CASE WHEN pf.peak_star_mass IS NOT NULL AND ps.peak_star_mass IS NOT NULL AND pf.peak_star_mass <> 0 "
    "THEN ps.peak_star_mass / pf.peak_star_mass END AS ratio "
    "FROM chain c JOIN tree_nodes nf ON nf.node_id = c.f JOIN pk pf ON pf.node_id = c.f "
    "JOIN pk ps ON ps.node_id = c.s")


def _count_mergers_sql(inclusive: bool) -> str:
    inside = ("p.ratio >= 0.25 AND p.ratio <= 4.0" if inclusive else "p.ratio > 0.25 AND p.ratio < 4.0")
    return (
        f"WITH r AS ({ROOTS_SQL}), p AS ({MERGER_PAIRS_SQL}), "
        "pk AS (SELECT a.node_id, max(b.mass_type[5]) AS peak FROM tree_nodes a JOIN tree_nodes b "
        "ON b.tree_id = a.tree_id AND b.node_id BETWEEN a.node_id AND a.main_leaf GROUP BY a.node_id), "
        "m AS (SELECT p.tree_id, count(*) FILTER (WHERE pf.peak > 0 AND ps.peak > 0 AND "
        f"{inside}) AS n FROM p JOIN pk pf ON pf.node_id = p.first_prog_id "
        "JOIN pk ps ON ps.node_id = p.sibling_id GROUP BY p.tree_id) "
        "SELECT r.tree_id, r.root_subhalo_id, coalesce(m.n, 0) AS n_mergers FROM r LEFT JOIN m USING (tree_id)")


COUNT_MERGERS_SQL = _count_mergers_sql(True)
COUNT_MERGERS_STRICT_SQL = _count_mergers_sql(False)

CENTRAL_MASS_HISTORIES_SQL = (
    f"WITH r AS ({ROOTS_SQL}), c AS (SELECT DISTINCT s.subhalo_id FROM halos h JOIN subhalos s ON h.first_sub = s.subhalo_id), "
    "b AS (SELECT r.root_subhalo_id, n.node_id, n.snap, n.subhalo_id, n.mass, "
    "lag(n.mass) OVER w AS p, lead(n.mass) OVER w AS f FROM tree_nodes n JOIN r ON n.tree_id = r.tree_id "
    "AND n.node_id BETWEEN r.root_id AND r.root_main_leaf WHERE r.root_subhalo_id IN (SELECT subhalo_id FROM c) "
    "WINDOW w AS (PARTITION BY r.root_id ORDER BY n.node_id)) SELECT root_subhalo_id, node_id, snap, subhalo_id, "
    f"mass::DOUBLE * 1e10 / 0.6774 AS mass_msun, coalesce(mass < p AND mass < f AND {q.notnan('mass')} AND {q.notnan('p')} "
    f"AND {q.notnan('f')}, false) AS is_dip FROM b")

GALAXY_ASSEMBLY_TIMES_SQL = (
    f"WITH r AS ({ROOTS_SQL}), p AS ({MERGER_PAIRS_SQL}), pk AS ({PEAK_PAST_MASS_SQL}), "
    "hm AS (SELECT r.tree_id, min(n.snap) AS s FROM r JOIN tree_nodes t ON t.node_id = r.root_id JOIN tree_nodes n "
    "ON n.tree_id = r.tree_id AND n.node_id BETWEEN r.root_id AND r.root_main_leaf "
    f"WHERE {q.notnan('n.mass')} AND {q.notnan('t.mass')} AND n.mass::DOUBLE >= t.mass::DOUBLE / 2 GROUP BY r.tree_id), "
    "lm AS (SELECT p.tree_id, max(p.snap) AS s FROM p JOIN pk a ON a.node_id = p.first_prog_id JOIN pk b ON b.node_id = p.sibling_id "
    "WHERE a.peak_star_mass > 0 AND b.peak_star_mass > 0 AND p.ratio BETWEEN 0.25 AND 4 GROUP BY p.tree_id) "
    "SELECT r.tree_id, r.root_subhalo_id, hm.s AS half_mass_snap, g.redshift AS half_mass_redshift, lm.s AS last_merger_snap, "
    "k.redshift AS last_merger_redshift FROM r LEFT JOIN hm USING (tree_id) LEFT JOIN lm USING (tree_id) "
    "LEFT JOIN snap_headers g ON g.snap = hm.s LEFT JOIN snap_headers k ON k.snap = lm.s")

STELLAR_ORIGIN_CATALOG_SQL = (
    f"WITH r AS ({ROOTS_SQL}), u AS (SELECT hubble_param AS h, omega0 AS m, omega_lambda AS l FROM snap_headers WHERE snap = 99), "
    "g AS (SELECT s.snap, 9.77792e9 / h * 2 / (3 * sqrt(l)) * asinh(sqrt(l / m) * pow(s.scale_factor, 1.5)) AS age FROM snap_headers s, u), "
    "f AS (SELECT r.tree_id, n.main_leaf = r.root_main_leaf AS own, "
    f"CASE WHEN {q.notnan('n.sfr')} THEN n.sfr::DOUBLE * (gd.age - gn.age) END AS v FROM r JOIN tree_nodes n ON n.tree_id = r.tree_id "
    "AND n.node_id > r.root_id AND n.node_id <= (SELECT last_prog FROM tree_nodes t WHERE t.node_id = r.root_id) "
    "LEFT JOIN tree_nodes d ON d.node_id = n.descendant LEFT JOIN g gn ON gn.snap = n.snap LEFT JOIN g gd ON gd.snap = d.snap), "
    "s AS (SELECT r.tree_id, r.root_subhalo_id, coalesce(sum(v) FILTER (own), 0) AS a, coalesce(sum(v) FILTER (NOT own), 0) AS b "
    "FROM r LEFT JOIN f USING (tree_id) GROUP BY ALL) SELECT tree_id, root_subhalo_id, a AS formed_in_situ, b AS formed_ex_situ, "
    "CASE WHEN a + b <> 0 THEN b / (a + b) END AS ex_situ_fraction FROM s")

# Subtrees by walking first_prog from every reached node and next_prog from
# every reached node except the start.
PROGENITOR_TREE_SQL = (
    f"WITH RECURSIVE r AS ({ROOTS_SQL}), walk(start_node_id, node_id) AS ("
    "SELECT root_id, root_id FROM r UNION ALL "
    "SELECT w.start_node_id, u.x FROM walk w JOIN tree_nodes n ON n.node_id = w.node_id, "
    "unnest([n.first_prog, CASE WHEN w.node_id <> w.start_node_id THEN n.next_prog ELSE -1 END]) AS u(x) "
    "WHERE u.x <> -1) "
    "SELECT w.start_node_id, w.node_id, n.snap, n.mass FROM walk w JOIN tree_nodes n USING (node_id)")

INGEST_MERGER_TREES_SQL = (
    "WITH own AS (SELECT node_id, tree_id FROM tree_nodes), "
    "ptr AS (SELECT n.tree_id, p.opt, p.target FROM tree_nodes n, "
    "unnest([{'opt': true, 'target': n.first_prog}, {'opt': true, 'target': n.next_prog}, "
    "{'opt': true, 'target': n.descendant}, {'opt': false, 'target': n.main_leaf}, "
    "{'opt': false, 'target': n.last_prog}]) AS u(p)), "
    "bad AS (SELECT ptr.tree_id, count(*) AS nb FROM ptr LEFT JOIN own ON own.node_id = ptr.target "
    "WHERE NOT (ptr.opt AND ptr.target = -1) AND (own.tree_id IS NULL OR own.tree_id <> ptr.tree_id) "
    "GROUP BY ptr.tree_id), "
    "t AS (SELECT tree_id, count(*) AS n_nodes, count(*) FILTER (WHERE NOT (node_id <= main_leaf AND "
    "main_leaf <= last_prog AND (first_prog = -1 OR first_prog = node_id + 1))) AS bl FROM tree_nodes "
    "GROUP BY tree_id), "
    "rt AS (SELECT tree_id, subhalo_id, snap, descendant FROM tree_nodes WHERE node_id = tree_id) "
    "SELECT t.tree_id, t.n_nodes, rt.subhalo_id AS root_subhalo_id, rt.snap AS root_snap, "
    "coalesce(rt.tree_id IS NOT NULL AND rt.descendant = -1 AND t.bl = 0 AND coalesce(bad.nb, 0) = 0, false) "
    "AS valid FROM t LEFT JOIN rt USING (tree_id) LEFT JOIN bad USING (tree_id)")
