"""Merger-tree operators over a flat node table.

Node ids are assigned depth-first within a tree: a node, then its first
progenitor's subtree, then the subtrees of its other progenitors. Two ranges
follow from that order and replace pointer walks with range joins:

* the main progenitor branch of node ``n`` is exactly ``[n, main_leaf(n)]``;
* the whole progenitor subtree of ``n`` is exactly ``[n, last_prog(n)]``.

The progenitors of one descendant are chained by ``next_prog``, starting at
its first progenitor, so the siblings of a first progenitor are the other
nodes sharing its descendant: an equi-join instead of a recursive walk.
Each per-branch window is bounded by the number of snapshots (one node per
snapshot along a branch), never by the size of a tree.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cosmoslab.functions.physics import STARS
from cosmoslab.functions.units import HUBBLE, array_entry, finite, solar_mass

ROOT_SNAP = 99
NONE = -1


def roots(nodes: DataFrame, snap: int = ROOT_SNAP) -> DataFrame:
    """Tree roots: nodes of the final snapshot without a descendant."""
    return (nodes.where((F.col("snap") == snap) & (F.col("descendant") == NONE))
            .select("tree_id", F.col("node_id").alias("root_id"),
                    F.col("main_leaf").alias("root_main_leaf"), F.col("last_prog").alias("root_last_prog"),
                    F.col("subhalo_id").alias("root_subhalo_id")))


def star_mass(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("star_mass", array_entry("mass_type", STARS))


def main_branch_history(nodes: DataFrame, snap: int = ROOT_SNAP,
                        subhalo_ids: Iterable[int] | None = None) -> DataFrame:
    """Mass by snapshot along each root's main progenitor branch.

    ``subhalo_ids`` limits the roots to those subhalos. Returns
    ``(tree_id, root_subhalo_id, node_id, snap, mass, star_mass)``.
    """
    r = roots(nodes, snap)
    if subhalo_ids is not None:
        # No more rows than listed ids, so the nodes are filtered where they are read.
        r = F.broadcast(r.where(F.col("root_subhalo_id").isin(sorted({int(i) for i in subhalo_ids}))))
    n = star_mass(nodes).select("tree_id", "node_id", "snap", "mass", "star_mass")
    on_branch = (F.col("node_id") >= F.col("root_id")) & (F.col("node_id") <= F.col("root_main_leaf"))
    return (n.join(r, "tree_id").where(on_branch)
            .select("tree_id", "root_subhalo_id", "node_id", "snap", "mass", "star_mass"))


def _peaks(nodes: DataFrame) -> DataFrame:
    w = (Window.partitionBy("tree_id", "main_leaf").orderBy(F.col("node_id").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (star_mass(nodes).select("tree_id", "main_leaf", "node_id", "snap", "descendant", "star_mass")
            .withColumn("peak_star_mass", F.max("star_mass").over(w)))


def peak_past_mass(nodes: DataFrame) -> DataFrame:
    """Each node's greatest stellar mass over its own main branch ``[n, main_leaf(n)]``.

    Nodes of one main branch share ``main_leaf``; a running max from the leaf
    up to each node (ids descending) gives the node's peak. NULL masses are
    ignored; a branch of only NULLs gives NULL.
    """
    return _peaks(nodes).select("node_id", "peak_star_mass")


def _progenitor_pairs(nodes: DataFrame) -> DataFrame:
    """Each other progenitor beside the first one of the same descendant, in all branches.

    A first progenitor is the node after its descendant, so every other node
    stands in one pair at most and the pairs never outnumber the nodes.
    """
    # Roots have no descendant (-1); dropping them keeps that key from
    # gathering every root into one task.
    progs = _peaks(nodes).where(F.col("descendant") != NONE)
    first = F.col("node_id") == F.col("descendant") + 1
    firsts = progs.where(first).select("tree_id", F.col("descendant").alias("desc_node_id"),
                                       F.col("node_id").alias("first_prog_id"), "main_leaf", "snap",
                                       F.col("peak_star_mass").alias("peak_first"))
    others = progs.where(~first).select("tree_id", F.col("descendant").alias("desc_node_id"),
                                        F.col("node_id").alias("sibling_id"),
                                        F.col("peak_star_mass").alias("peak_sibling"))
    ratio = F.when(F.col("peak_first") != 0, F.col("peak_sibling") / F.col("peak_first"))
    return firsts.join(others, ["tree_id", "desc_node_id"]).withColumn("ratio", ratio)


def merger_pairs(nodes: DataFrame, snap: int = ROOT_SNAP) -> DataFrame:
    """Every (first progenitor, other progenitor) pair on each root's main branch.

    A first progenitor is on that branch when it shares the root's main leaf.
    Returns ``(tree_id, desc_node_id, first_prog_id, sibling_id, snap, ratio,
    peak_first, peak_sibling, root_subhalo_id)`` with
    ``ratio = peak(sibling) / peak(first)``, NULL when a peak is NULL or the
    first progenitor's peak is 0; ``snap`` is the first progenitor's.
    """
    r = roots(nodes, snap).select("tree_id", F.col("root_main_leaf").alias("main_leaf"), "root_subhalo_id")
    return (_progenitor_pairs(nodes).join(r, ["tree_id", "main_leaf"])
            .select("tree_id", "desc_node_id", "first_prog_id", "sibling_id", "snap",
                    "ratio", "peak_first", "peak_sibling", "root_subhalo_id"))


def _major(nodes: DataFrame, ratio: float, inclusive: bool) -> DataFrame:
    """The progenitor pairs with both peaks > 0 and a mass ratio within ``[ratio, 1/ratio]``, or strictly inside."""
    lo, hi = float(ratio), 1.0 / float(ratio)
    q = F.col("ratio")
    inside = (q >= lo) & (q <= hi) if inclusive else (q > lo) & (q < hi)
    return _progenitor_pairs(nodes).where((F.col("peak_first") > 0) & (F.col("peak_sibling") > 0) & inside)


def count_mergers(nodes: DataFrame, ratio: float = 0.25, inclusive: bool = True,
                  snap: int = ROOT_SNAP) -> DataFrame:
    """Major mergers per root, by the rule of :func:`_major`: ``(tree_id, root_subhalo_id, n_mergers)``; 0 if none."""
    counted = _major(nodes, ratio, inclusive).groupBy("tree_id", "main_leaf").agg(F.count(F.lit(1)).alias("n_mergers"))
    r = roots(nodes, snap).select("tree_id", F.col("root_main_leaf").alias("main_leaf"), "root_subhalo_id")
    return (r.join(counted, ["tree_id", "main_leaf"], "left")
            .select("tree_id", "root_subhalo_id", F.coalesce("n_mergers", F.lit(0)).alias("n_mergers")))


def mass_histories(nodes: DataFrame, chosen: DataFrame, snap: int = ROOT_SNAP, h: float = HUBBLE) -> DataFrame:
    """Total mass along the main branch of each root whose ``subhalo_id`` is in ``chosen``.

    Returns ``(root_subhalo_id, node_id, snap, subhalo_id, mass_msun, is_dip)``. A dip is a node lighter than
    both its neighbours on the branch; ends, and nodes beside or with a NaN, are none. Repeated ids count once.
    """
    wanted = chosen.select(F.col("subhalo_id").alias("root_subhalo_id")).distinct()
    r = (roots(nodes, snap).join(wanted, "root_subhalo_id", "left_semi")
         .select("tree_id", F.col("root_main_leaf").alias("main_leaf"), "root_id", "root_subhalo_id"))
    branch = Window.partitionBy("root_id").orderBy("node_id")
    mass, before, after = F.col("mass"), F.lag("mass").over(branch), F.lead("mass").over(branch)
    dip = (mass < before) & (mass < after) & ~F.isnan(before) & ~F.isnan(after)
    return (nodes.select("tree_id", "main_leaf", "node_id", "snap", "subhalo_id", "mass").join(r, ["tree_id", "main_leaf"])
            .select("root_subhalo_id", "node_id", "snap", "subhalo_id", solar_mass("mass", h).alias("mass_msun"),
                    F.coalesce(dip, F.lit(False)).alias("is_dip")))


def assembly_times(nodes: DataFrame, headers: DataFrame, ratio: float = 0.25, snap: int = ROOT_SNAP) -> DataFrame:
    """When each root's main branch first held half its mass, and when its last major merger happened.

    Returns ``(tree_id, root_subhalo_id, half_mass_snap, half_mass_redshift, last_merger_snap,
    last_merger_redshift)``; both snaps with their redshifts are NULL where nothing qualifies, as for NaN masses.
    """
    keys = ["tree_id", "main_leaf"]
    final = nodes.select("tree_id", F.col("node_id").alias("root_id"), F.col("mass").cast("double").alias("final_mass"))
    r = roots(nodes, snap).join(final, ["tree_id", "root_id"]).select(
        "tree_id", F.col("root_main_leaf").alias("main_leaf"), "root_subhalo_id", "final_mass")
    mass = F.col("mass").cast("double")
    held = ~F.isnan(mass) & ~F.isnan("final_mass") & (mass >= F.col("final_mass") / 2)
    half = (nodes.select(*keys, "snap", "mass").join(r, keys).groupBy(*keys, "root_subhalo_id")
            .agg(F.min(F.when(held, F.col("snap"))).alias("half_mass_snap")))
    merged = _major(nodes, ratio, True).groupBy(*keys).agg(F.max("snap").alias("last_merger_snap"))
    found = half.join(merged, keys, "left")
    for event in ("half_mass", "last_merger"):
        found = found.join(headers.select(F.col("snap").alias(f"{event}_snap"), F.col("redshift").alias(f"{event}_redshift")),
                           f"{event}_snap", "left")
    return found.select("tree_id", "root_subhalo_id", "half_mass_snap", "half_mass_redshift", "last_merger_snap", "last_merger_redshift")


def stellar_origins(nodes: DataFrame, headers: DataFrame, h: float, omega_m: float, omega_l: float,
                    snap: int = ROOT_SNAP) -> DataFrame:
    """Stars that each root formed in its main branch and in the galaxies it swallowed.

    Returns ``(tree_id, root_subhalo_id, formed_in_situ, formed_ex_situ, ex_situ_fraction)`` in solar masses. A
    progenitor forms stars at its rate until its descendant's snapshot; later mass loss is ignored. Ages follow
    from ``scale_factor`` in a flat universe. A rate that is not finite, a missing descendant or header adds nothing.
    """
    grown = F.sqrt(F.lit(omega_l / omega_m)) * F.pow(F.col("scale_factor"), F.lit(1.5))
    age = F.lit(9.77792e9 / h * 2 / (3 * omega_l ** 0.5)) * F.asinh(grown)  # years; the first factor is 1 / (100 km/s/Mpc)
    ages = headers.select("snap", age.alias("age"))
    aged = nodes.select("tree_id", "node_id", "descendant", "main_leaf", "snap", "sfr").join(ages, "snap", "left")
    later = aged.select("tree_id", F.col("node_id").alias("descendant"), F.col("age").alias("later_age"))
    r = roots(nodes, snap)
    formed = F.when(finite("sfr"), F.col("sfr").cast("double") * (F.col("later_age") - F.col("age")))
    inside = (F.col("node_id") > F.col("root_id")) & (F.col("node_id") <= F.col("root_last_prog"))
    own = F.col("main_leaf") == F.col("root_main_leaf")
    sums = (aged.join(later, ["tree_id", "descendant"], "left").join(r, "tree_id").where(inside).groupBy("tree_id", "root_id")
            .agg(F.sum(F.when(own, formed)).alias("a"), F.sum(F.when(~own, formed)).alias("b")))
    found = r.join(sums, ["tree_id", "root_id"], "left").select(
        "tree_id", "root_subhalo_id", F.coalesce("a", F.lit(0.0)).alias("formed_in_situ"), F.coalesce("b", F.lit(0.0)).alias("formed_ex_situ"))
    total = F.col("formed_in_situ") + F.col("formed_ex_situ")
    return found.withColumn("ex_situ_fraction", F.when(total != 0, F.col("formed_ex_situ") / total))


def progenitor_tree(nodes: DataFrame, start_ids: Iterable[int] | None = None,
                    snap: int = ROOT_SNAP) -> DataFrame:
    """The node and everything that merged into it: ids ``[start, last_prog(start)]``.

    ``start_ids`` defaults to every root. Returns ``(start_node_id, node_id, snap, mass)``.
    """
    if start_ids is None:
        starts = roots(nodes, snap).select("tree_id", F.col("root_id").alias("start_node_id"),
                                           F.col("root_last_prog").alias("_last"))
    else:
        ids = sorted({int(i) for i in start_ids})
        starts = (nodes.where(F.col("node_id").isin(ids))
                  .select("tree_id", F.col("node_id").alias("start_node_id"), F.col("last_prog").alias("_last")))
    inside = (F.col("node_id") >= F.col("start_node_id")) & (F.col("node_id") <= F.col("_last"))
    return (nodes.select("tree_id", "node_id", "snap", "mass").join(starts, "tree_id").where(inside)
            .select("start_node_id", "node_id", "snap", "mass"))


def validate_trees(nodes: DataFrame, snap: int = ROOT_SNAP) -> DataFrame:
    """Check every tree's pointers and depth-first ranges.

    Returns ``(tree_id, n_nodes, root_subhalo_id, root_snap, valid)``. A tree is
    valid when its root (the node whose id equals the tree id) exists with no
    descendant, and for every node: ``first_prog``, ``next_prog`` and
    ``descendant`` are -1 or a node of the same tree; ``main_leaf`` and
    ``last_prog`` are nodes of the same tree; ``node_id <= main_leaf <=
    last_prog``; and ``first_prog`` is -1 or ``node_id + 1``.
    """
    local_ok = ((F.col("node_id") <= F.col("main_leaf")) & (F.col("main_leaf") <= F.col("last_prog"))
                & ((F.col("first_prog") == NONE) | (F.col("first_prog") == F.col("node_id") + 1)))
    pointers = nodes.select("tree_id", "node_id", F.explode(F.array(
        F.struct(F.lit(True).alias("opt"), F.col("first_prog").alias("target")),
        F.struct(F.lit(True).alias("opt"), F.col("next_prog").alias("target")),
        F.struct(F.lit(True).alias("opt"), F.col("descendant").alias("target")),
        F.struct(F.lit(False).alias("opt"), F.col("main_leaf").alias("target")),
        F.struct(F.lit(False).alias("opt"), F.col("last_prog").alias("target")))).alias("p"))
    pointers = pointers.select("tree_id", "p.opt", "p.target").where(~(F.col("opt") & (F.col("target") == NONE)))
    owners = nodes.select(F.col("node_id").alias("target"), F.col("tree_id").alias("_owner"))
    bad_ptr = (pointers.join(owners, "target", "left")
               .where(F.col("_owner").isNull() | (F.col("_owner") != F.col("tree_id")))
               .groupBy("tree_id").agg(F.count(F.lit(1)).alias("_bad_ptr")))
    per_tree = nodes.groupBy("tree_id").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(~F.coalesce(local_ok, F.lit(False))).alias("_bad_local"),
        F.max_by("subhalo_id", F.col("node_id") == F.col("tree_id")).alias("_sub"),
        F.max_by("snap", F.col("node_id") == F.col("tree_id")).alias("_snap"),
        F.max_by("descendant", F.col("node_id") == F.col("tree_id")).alias("_desc"),
        F.count_if(F.col("node_id") == F.col("tree_id")).alias("_has_root"))
    has_root = F.col("_has_root") > 0
    valid = (has_root & (F.col("_desc") == NONE) & (F.col("_bad_local") == 0)
             & (F.coalesce(F.col("_bad_ptr"), F.lit(0)) == 0))
    return (per_tree.join(bad_ptr, "tree_id", "left")
            .select("tree_id", "n_nodes", F.when(has_root, F.col("_sub")).alias("root_subhalo_id"),
                    F.when(has_root, F.col("_snap")).alias("root_snap"),
                    F.coalesce(valid, F.lit(False)).alias("valid")))
