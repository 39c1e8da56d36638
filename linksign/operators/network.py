"""Figures that depend on the whole link network: page rank and signed triangles.

Both work on the distinct pairs of linked communities, not on the rows, and
keep what they need again in tables of the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksign.session import stored

OPEN_PAIRS_A_TASK = 4_000_000


def page_rank(links: DataFrame, damping: float = 0.85, error: float = 5e-4) -> DataFrame:
    """``node``, ``score`` and ``in_links`` for every end of ``links`` (columns ``src``, ``dst``).

    Scores solve ``score(v) = (1 - damping) / n + damping * (sum over links from u
    to v of score(u) / links from u + S / n)``, with S the summed score of nodes
    without outgoing links.  Repeated links count; links of a node to itself do not.

    Each step applies the right side T to the scores x.  With b = (1 - damping) / n
    and m = max |T(x) - x| / b, the scores x / (1 - m) do not fall under T's next
    result and x / (1 + m) do not exceed it, so the solution lies between
    T(x) / (1 + m) and T(x) / (1 - m).  Steps end when m is at most ``error``: every
    score is then within that share of the exact one.

    A step joins the links with one number per node, which Spark broadcasts only
    if the stored table is small, and adds up shares inside each task before the
    shuffle.  Scores go to the shared folder after every step.
    """
    edges = links.where("src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    edges = stored(edges, "page-rank")
    sent = edges.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("out_links"))
    received = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("links").alias("in_links"))
    nodes = stored(sent.join(received, "node", "full_outer"), "page-rank")
    n, ends = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("out_links").isNull())).first()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("score"), "in_links")
    shares = edges.join(nodes.withColumnRenamed("node", "src"), "src")
    shares = stored(shares.select("src", "dst", (F.col("links") / F.col("out_links")).alias("share")), "page-rank")

    now = nodes.select(
        "node", F.coalesce("in_links", F.lit(0)).alias("in_links"), F.col("out_links").isNull().alias("is_end"),
        F.lit(1.0 / n).alias("score"),
    )
    least, at_ends = (1.0 - damping) / n, ends / n
    while True:
        moved = shares.join(now.select(F.col("node").alias("src"), "score"), "src")
        moved = moved.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("score")).alias("moved"))
        score = F.coalesce("moved", F.lit(0.0)) * damping + (least + damping * at_ends / n)
        now = now.drop("before").withColumnRenamed("score", "before").join(moved, "node", "left")
        now = stored(now.select("node", "in_links", "is_end", "before", score.alias("score")), "page-rank")
        change, at_ends = now.agg(
            F.max(F.abs(F.col("score") - F.col("before"))), F.sum(F.when(F.col("is_end"), F.col("score")).otherwise(0.0))
        ).first()
        if change <= error * least:
            return now.select("node", "score", "in_links")


def ties(signed: DataFrame) -> DataFrame:
    """Unordered pairs ``a`` < ``b`` of linked communities; ``negative`` if any link between them is.

    ``signed`` has ``src``, ``dst`` and ``negative``; links of a community to itself are left out.
    """
    pairs = signed.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    return pairs.agg(F.bool_or("negative").alias("negative"))


def triangle_counts(pairs: DataFrame) -> DataFrame:
    """One row: ``ties``, ``negative_ties``, and the triangles with 0 to 3 negative ties as an array.

    ``pairs`` is what :func:`ties` returns.  Every tie points from its end with
    fewer ties to the one with more, so even the most linked community has at
    most the square root of twice the number of ties pointing away from it.
    Only two ties that point away from the same community are put together, and
    a third one must join their far ends: each triangle is found once.  Such open
    pairs outgrow the ties, so their number sets the number of tasks; they stream past
    the ties that may close them and are never sorted or held.
    """
    pairs = stored(pairs, "triangles")
    degree = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("ties"))
    # Ids that rise with the number of ties; stored, because they differ from run to run.
    rank = degree.orderBy("ties", "node").select("node", F.monotonically_increasing_id().alias("rank"))
    rank = stored(rank, "triangles")
    ranked = pairs.join(rank.select(F.col("node").alias("a"), F.col("rank").alias("ra")), "a")
    ranked = ranked.join(rank.select(F.col("node").alias("b"), F.col("rank").alias("rb")), "b")
    arrows = stored(ranked.select(
        F.least("ra", "rb").alias("low"), F.greatest("ra", "rb").alias("high"), F.col("negative").cast("int").alias("neg")
    ), "triangles")

    out = F.count(F.lit(1)).alias("out")
    met = arrows.groupBy("low").agg(out).agg(F.sum(F.expr("out * (out - 1) div 2"))).first()[0] or 0
    tasks = max(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-met // OPEN_PAIRS_A_TASK))
    first, second = arrows.alias("p"), arrows.alias("q")
    open_pairs = first.join(second, (F.col("p.low") == F.col("q.low")) & (F.col("p.high") < F.col("q.high"))).select(
        F.col("p.high").alias("low"), F.col("q.high").alias("high"), (F.col("p.neg") + F.col("q.neg")).alias("two")
    )
    third = arrows.repartition(tasks, "low", "high").hint("shuffle_hash")
    closed = open_pairs.repartition(tasks, "low", "high").join(third, ["low", "high"])
    found = closed.agg(F.array(*[F.count_if(F.col("two") + F.col("neg") == k) for k in range(4)]).alias("triangles"))
    total = pairs.agg(F.count(F.lit(1)).alias("ties"), F.count_if("negative").alias("negative_ties"))
    return total.crossJoin(found)
