"""Graph operators on the event log: page navigation PageRank and shared-address user groups.

Both are iterative DataFrame computations. Each round is a join and an
aggregate over node- or edge-sized tables; the state table is checkpointed
every round, so lineage stays one round deep and a lost executor only
recomputes the current round. Convergence is tested with a single scalar
aggregate, never by collecting nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.events import user_events
from tidemark.operators.sessions import GAP_MS, session_transitions
from tidemark.sources.tables import ensure_checkpoint_dir

DAMPING = 0.85


def navigation_edges(ev: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Weighted page-to-page edges: (src, dst, w).

    Per user, rows with a page are ordered by (ts_ms, page_url); consecutive
    rows at most ``gap_ms`` apart give an edge from the earlier page to the
    later. Self edges are dropped. The pairs come from the skew-safe session
    transitions, cut over the page rows only.
    """
    rows = user_events(ev).where(F.col("page_url").isNotNull()).select("user_id", "ts_ms", "page_url")
    moves = session_transitions(rows, gap_ms).where(F.col("from_page") != F.col("to_page"))
    return moves.groupBy(F.col("from_page").alias("src"), F.col("to_page").alias("dst")).agg(F.count(F.lit(1)).alias("w"))


def page_rank(
    edges: DataFrame, damping: float = DAMPING, tol: float = 1e-10, max_iter: int = 200
) -> DataFrame:
    """PageRank of the nodes of ``edges`` (src, dst, w): (page_url, rank), ranks summing to 1.

    Dangling nodes (no out edges) spread their rank evenly over all nodes.
    Iterates until the L1 change of the rank vector falls below ``tol``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    probs = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("w").cast("double") / F.col("_out").cast("double")).alias("p"))
        .checkpoint(eager=True)
    )
    nodes = (
        edges.select(F.col("src").alias("page_url"))
        .union(edges.select(F.col("dst").alias("page_url")))
        .distinct()
        .join(out_w.select(F.col("src").alias("page_url"), F.lit(False).alias("dangling")), "page_url", "left")
        .select("page_url", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("page_url", F.lit(None).cast("double").alias("rank"))
    ranks = nodes.select("page_url", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        contrib = (
            probs.join(ranks.select(F.col("page_url").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("page_url"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (
            ranks.select("page_url", "dangling", F.col("rank").alias("_old"))
            .join(contrib, "page_url", "left")
            .select("page_url", "dangling", "_old", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"))
        )
        new = new.checkpoint(eager=True)
        delta, dangling_mass = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))), F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))
        ).first()
        ranks = new.drop("_old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"page ranks still change by {delta} after {max_iter} rounds")
    return ranks.select("page_url", "rank")


def shared_address_pairs(ev: DataFrame) -> DataFrame:
    """Distinct (user_id, ip_address) of user rows with an address other than 'unknown'."""
    ip = F.col("ip_address")
    return user_events(ev).where(ip.isNotNull() & (ip != F.lit("unknown"))).select("user_id", "ip_address").distinct()


def connected_users(pairs: DataFrame, max_iter: int = 100) -> DataFrame:
    """Connected components of users linked by shared addresses: (user_id, group_id, group_size).

    Minimum-label propagation through the address nodes: every round each
    address takes the smallest label among its users and each user the
    smallest label among its addresses, then labels jump to their label's
    label. group_id ends as the smallest user_id of the component. The
    per-address minimum is a partial aggregate, so an address shared by a
    huge number of users is combined on the map side, and Spark's adaptive
    skew join splits its side of the join back to the users.
    """
    spark = pairs.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = pairs.select("user_id", "ip_address").checkpoint(eager=True)
    labels = pairs.select("user_id").distinct().select("user_id", F.col("user_id").alias("label")).checkpoint(eager=True)
    for _ in range(max_iter):
        ip_label = pairs.join(labels, "user_id").groupBy("ip_address").agg(F.min("label").alias("_l"))
        via_ip = pairs.join(ip_label, "ip_address").groupBy("user_id").agg(F.min("_l").alias("_l"))
        stepped = labels.join(via_ip, "user_id", "left").select(
            "user_id", F.least("label", F.coalesce("_l", F.col("label"))).alias("label"), F.col("label").alias("_old")
        )
        hop = stepped.select(F.col("user_id").alias("label"), F.col("label").alias("_hop"))
        new = (
            stepped.join(hop, "label", "left")
            .select("user_id", F.least("label", F.coalesce("_hop", F.col("label"))).alias("label"), "_old")
            .checkpoint(eager=True)
        )
        changed = new.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new.drop("_old")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"user groups still grow after {max_iter} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("user_id", F.col("label").alias("group_id"), "group_size")
