"""Graph measures over the who-talks-to-whom graph of clean records.

The algorithms are iterative DataFrame plans driven by a short loop on the
driver that only reads one or two numbers per round (whether to stop).
Each round's working relation is written to the shared checkpoint folder
and reread, so the plan never grows past one round and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import records as R
from tracestats.session import cut_lineage


def _host_pairs(recs: DataFrame) -> DataFrame:
    """Distinct host pairs (u <= v) of clean records, self pairs included, so
    that both the edges and the full node set come from one scan."""
    clean = R.clean_records(recs).select("left_host", "right_host")
    return clean.select(
        F.least("left_host", "right_host").alias("u"),
        F.greatest("left_host", "right_host").alias("v"),
    ).distinct()


def _nodes_of(pairs: DataFrame, a: str = "u", b: str = "v") -> DataFrame:
    return pairs.select(F.explode(F.array(a, b)).alias("host")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connects every larger neighbour of a node to the smallest node of its
    closed neighbourhood (Kiveris et al., 2014).

    The smallest nodes are written before the join: both of its inputs then
    come from a plain shuffle, and adaptive execution can split a hub's edges."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "components")
    return (
        both.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.least("v", "m").alias("u"), F.greatest("v", "m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connects a node and all its smaller neighbours to the smallest of them.

    Each stored pair has u < v: v is the larger end, u a smaller neighbour of v."""
    low = cut_lineage(edges.groupBy("v").agg(F.min("u").alias("m")), "components")
    linked = edges.join(low, "v").select(F.col("u").alias("a"), "m").where(F.col("a") != F.col("m"))
    return (
        linked.unionByName(low.select(F.col("v").alias("a"), "m"))
        .select(F.least("a", "m").alias("u"), F.greatest("a", "m").alias("v"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every stored pair (u < v) joins a leaf v to its only centre u
    and no centre is itself a leaf: each component is then a star around its
    smallest node, the fixed point of the star rounds."""
    roles = edges.select(F.inline(F.expr("array(struct(u AS node, 0 AS up), struct(v AS node, 1 AS up))")))
    ups = roles.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("low"))
    return ups.where("ups > 1 or (ups = 1 and low = 0)").limit(1).count() == 0


def smallest_connected(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """The smallest node that each node can reach, for every node that is not
    itself the smallest: columns ``node`` and ``root``.

    ``links`` has two columns ``u`` and ``v`` of one orderable type; order,
    repeats and self links do not matter.  Runs alternating large-star and
    small-star rounds (Kiveris et al., 2014) until every component is a star
    around its smallest node.  The rounds needed grow with the logarithm of
    the component size, not with its diameter.  Each round's edges are written
    once and reread, so the plan stays one round deep."""
    ordered = links.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
    edges = cut_lineage(ordered.where(F.col("u") != F.col("v")).distinct(), "components")
    rounds = 0
    while not _is_star_forest(edges):
        if rounds == max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        between = cut_lineage(_large_star(edges), "components")
        edges = cut_lineage(_small_star(between), "components")
        rounds += 1
    return edges.select(F.col("v").alias("node"), F.col("u").alias("root"))


def host_components(recs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Connected components of hosts linked by clean records, ignoring
    direction: one row per host with the smallest host text of its component
    and the component's size."""
    pairs = cut_lineage(_host_pairs(recs), "components")
    roots = smallest_connected(pairs, max_rounds)
    labelled = (
        _nodes_of(pairs)
        .join(roots, F.col("host") == F.col("node"), "left")
        .select("host", F.coalesce("root", "host").alias("component"))
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("host", "component", "component_size")


def _hosts_to_lower(state: DataFrame) -> DataFrame:
    """Hosts with fewer neighbours of at least their own value than that value."""
    return cut_lineage(state.where("support < core").select("host"), "cores")


def host_core_numbers(recs: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """How deep each host sits in the densely connected core: the largest k for which
    some set of hosts contains it and gives each member k neighbours within the set.

    Every host starts with its number of neighbours and takes the largest k such that k
    neighbours have at least k, until nothing changes (Lu et al., 2016).  Each host's
    ``support``, its neighbours of at least its own value, shows whether it must change.
    So a round reads the neighbours of the hosts that change, and tells only their
    neighbours.  Hosts are numbered, which keeps the links short."""
    pairs = cut_lineage(_host_pairs(recs), "cores")
    hosts = cut_lineage(_nodes_of(pairs).withColumn("id", F.monotonically_increasing_id()), "cores")
    numbered = (
        pairs.where("u != v")
        .join(hosts.select(F.col("host").alias("u"), F.col("id").alias("a")), "u")
        .join(hosts.select(F.col("host").alias("v"), F.col("id").alias("b")), "v")
    )
    links = F.expr("inline(array(struct(a AS host, b AS peer), struct(b AS host, a AS peer)))")
    edges = cut_lineage(numbered.select(links), "cores")
    degrees = edges.groupBy("host").agg(F.count(F.lit(1)).alias("core"))
    state = cut_lineage(degrees.withColumn("support", F.lit(0).cast("bigint")), "cores")
    at_least = Window.partitionBy("host").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    for _ in range(max_rounds):
        lowered = _hosts_to_lower(state)
        if lowered.isEmpty():
            break
        values = edges.join(lowered, "host").join(state.select(F.col("host").alias("peer"), F.col("core").alias("value")), "peer")
        counted = values.groupBy("host", "value").agg(F.count(F.lit(1)).alias("n"))
        reached = counted.withColumn("reached", F.sum("n").over(at_least))
        best = reached.withColumn("next", F.max(F.least("reached", "value")).over(Window.partitionBy("host")))
        found = best.groupBy("host", "next").agg(F.sum(F.when(F.col("value") >= F.col("next"), F.col("n"))).alias("found"))
        found = cut_lineage(found.join(state.select("host", "core"), "host"), "cores")
        # Values as they were before this round gave the support; now take off what fell below.
        now = cut_lineage(
            state.join(found.select("host", "next", "found"), "host", "left").select(
                "host", F.coalesce("next", "core").alias("core"), F.coalesce("found", "support").alias("support")
            ),
            "cores",
        )
        fallen = found.where("next < core").select(F.col("host").alias("peer"), F.col("core").alias("was"), "next")
        lost = (
            edges.join(fallen, "peer")
            .join(now.select("host", "core"), "host")
            .where("was >= core and next < core")
            .groupBy("host")
            .agg(F.count(F.lit(1)).alias("lost"))
        )
        state = cut_lineage(
            now.join(lost, "host", "left").select("host", "core", (F.col("support") - F.coalesce("lost", F.lit(0))).alias("support")),
            "cores",
        )
    else:
        raise RuntimeError(f"core numbers did not settle in {max_rounds} rounds")
    cores = state.select(F.col("host").alias("id"), "core")
    return hosts.join(cores, "id", "left").select("host", F.coalesce("core", F.lit(0)).alias("core_number"))


def hosts_reachable_in_time(recs: DataFrame, host: str, start_micros: int, max_rounds: int = 1000) -> DataFrame:
    """Hosts that something on ``host`` could have spread to from ``start_micros`` on.

    A host is reached at the earliest record it receives from a host reached before that
    time.  Returns ``host``, ``reached_at`` and ``via``, that record's sender (the smallest
    of several).  ``recs`` are parsed with their time.

    Each round follows the records of the hosts whose time the last round improved.
    Equal records are reduced to one; a hub's records are split by the join."""
    roles = R.with_roles(R.clean_records(recs)).where(T.is_plausible_time("record_micros"))
    later = roles.where((F.col("record_micros") > start_micros) & (F.col("sender") != F.col("receiver")))
    contacts = later.where(F.col("receiver") != host).select("sender", "receiver", F.col("record_micros").alias("at"))
    contacts = cut_lineage(contacts.distinct(), "reach")
    first = contacts.sparkSession.createDataFrame([(host, start_micros)], "host string, reached bigint")
    reached, improved = first, first
    for _ in range(max_rounds):
        spread = contacts.join(improved.withColumnRenamed("host", "sender"), "sender").where("at > reached")
        found = spread.groupBy(F.col("receiver").alias("host")).agg(F.min("at").alias("at"))
        both = found.join(reached, "host", "full")
        both = cut_lineage(
            both.select("host", F.least("at", "reached").alias("reached"), (F.coalesce("reached", F.col("at") + 1) > F.col("at")).alias("new")),
            "reach",
        )
        reached, improved = both.select("host", "reached"), both.where("new").select("host", "reached")
        if improved.limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"times did not settle in {max_rounds} rounds")
    ends = reached.select(F.col("host").alias("receiver"), F.col("reached").alias("at"))
    senders = reached.select(F.col("host").alias("sender"), F.col("reached").alias("had"))
    last = contacts.join(ends, ["receiver", "at"]).join(senders, "sender").where("had < at")
    return last.groupBy(F.col("receiver").alias("host")).agg(
        T.micros_to_timestamp(F.min("at")).alias("reached_at"), F.min("sender").alias("via")
    )


PAGERANK_DAMPING = 0.85


def host_pagerank(
    recs: DataFrame,
    damping: float = PAGERANK_DAMPING,
    tolerance: float = 1e-6,
    max_iterations: int = 500,
) -> DataFrame:
    """PageRank of hosts on the directed sender-to-receiver graph whose edge
    weights are clean record counts (repeats and self loops included).  Mass
    of hosts that never send is spread evenly.

    Power iteration with mixing (Anderson, 1965): the next round starts from the mix of
    the last two results whose change would be least.  Traffic runs mostly between
    clients and servers, so plain rounds swing from side to side for long; mixing stops
    that.  Mixing ends for good once it has failed three times to shrink the change as much
    as plain rounds do, so the ranks always settle.

    Edges are cached by sender; a round moves only the hosts' ranks and the sums that
    receivers get.  Each round's ranks are written and reread.  Stops when the largest
    change of any rank, times N, is below ``tolerance``."""
    clean = R.with_roles(R.clean_records(recs))
    weights = cut_lineage(
        clean.groupBy(F.col("sender").alias("u"), F.col("receiver").alias("v")).agg(F.count(F.lit(1)).alias("w")),
        "pagerank",
    )
    n_parts = int(weights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = weights.repartition(n_parts, "u").persist()
    per_sender = edges.groupBy("u").agg(F.sum("w").alias("out_w"))
    hosts = cut_lineage(
        _nodes_of(weights).join(per_sender, F.col("host") == F.col("u"), "left").select("host", "out_w"), "pagerank"
    )
    stats = hosts.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("out_w").isNull()).alias("dangling")).first()
    n = int(stats["n"])
    if n == 0:
        edges.unpersist()
        return hosts.select("host", F.lit(0.0).alias("rank"))
    start = F.lit(1.0 / n)
    state = hosts.select("host", "out_w", start.alias("rank"), start.alias("result"))
    dangling_mass, mix, last_total, failures = stats["dangling"] / n, 0.0, float("inf"), 0
    for _ in range(max_iterations):
        shares = state.where("out_w is not null").select(F.col("host").alias("u"), (F.col("rank") / F.col("out_w")).alias("share"))
        inflow = edges.join(shares, "u").groupBy(F.col("v").alias("host")).agg(F.sum(F.col("w") * F.col("share")).alias("inflow"))
        received = F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling_mass / n)
        ranked = cut_lineage(
            state.withColumnsRenamed({"result": "last", "change": "last_change"})
            .join(inflow, "host", "left")
            .withColumn("result", F.lit((1.0 - damping) / n) + F.lit(damping) * received)
            .withColumn("change", F.col("result") - F.col("rank"))
            .drop("inflow", "rank"),
            "pagerank",
        )
        last_change = F.col("last_change") if "last_change" in ranked.columns else F.lit(0.0)
        turn = F.col("change") - last_change
        dangling = F.col("out_w").isNull()
        row = ranked.agg(
            F.max(F.abs("change")).alias("largest"),
            F.sum(F.abs("change")).alias("total"),
            F.sum(F.col("change") * turn).alias("along"),
            F.sum(turn * turn).alias("length"),
            F.coalesce(F.sum(F.when(dangling, F.col("result"))), F.lit(0.0)).alias("dangling"),
            F.coalesce(F.sum(F.when(dangling, F.col("last"))), F.lit(0.0)).alias("last_dangling"),
        ).first()
        if row["largest"] * n < tolerance:
            break
        if mix and row["total"] > damping * last_total:
            failures += 1
        first_round = last_total == float("inf")
        mix = 0.0 if first_round or failures >= 3 or not row["length"] else row["along"] / row["length"]
        last_total = row["total"]
        dangling_mass = row["dangling"] - mix * (row["dangling"] - row["last_dangling"])
        mixed = F.col("result") - F.lit(mix) * (F.col("result") - F.col("last"))
        state = ranked.select("host", "out_w", mixed.alias("rank"), "result", "change")
    else:
        raise RuntimeError(f"ranks did not settle in {max_iterations} rounds")
    edges.unpersist()
    return ranked.select("host", F.col("result").alias("rank"))
