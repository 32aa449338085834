"""A manifest that shows which documents changed, as a tree of hashes.

Every document is a leaf. Up to eight neighbouring nodes are hashed into one, level by level, to one
subroot per language and then to one root. The levels are stored as node rows linked to their
parents. To verify a document, a recursive query climbs from it to the root, appends the siblings on
its way and folds the hash of its present text with them: only an unchanged document ends at the root.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import checkpointed, with_group_facts
from daybook.session import run_dir
from daybook.sources.tables import read_table

WIDTH = 8
# A node's id is the number of its first leaf times this, plus its level.
_LEVELS = 64
# Runs whose climbs read the same copy of a node. Nodes near the root have many copies, so that no
# join key is frequent.
_RUNS_A_COPY = 4096
_CHILD = ("place", "node", "first", "last", "digest", "is_subroot")

# A run is up to eight neighbouring leaves: all nodes above are the same for them. Hashes are bytes
# here, which takes half the room, and text where they are hashed again.
CLIMB = """
WITH RECURSIVE climb (run, node, copy, folded, siblings, subroot, root) AS (
  SELECT first, node, copy, folded, X'', CAST(NULL AS BINARY), CAST(NULL AS BINARY) FROM {runs}
  UNION ALL
  SELECT
    c.run,
    n.parent,
    c.copy,
    CASE WHEN n.parent IS NULL THEN c.folded
      ELSE transform(c.folded, f -> unhex(sha2(lower(hex(concat(n.before, f, n.after))), 256))) END,
    concat(c.siblings, n.before, n.after),
    CASE WHEN n.is_subroot THEN n.digest ELSE c.subroot END,
    CASE WHEN n.parent IS NULL THEN n.digest END
  FROM climb c JOIN {nodes} n ON c.node = n.node AND c.copy = n.copy
)
SELECT run, folded, siblings, subroot, root FROM climb WHERE node IS NULL
"""


def digest(*fields: Column) -> Column:
    """The hash of a row: every field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with a ``number`` from 0 in the given order, counted by many tasks."""
    place = F.monotonically_increasing_id()
    parts = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = checkpointed(parts.select("*", F.shiftright(place, 33).alias("_part"), place.bitwiseAND((1 << 33) - 1).alias("_row")))
    before, start = 0, []
    for part, count in sorted(parts.groupBy("_part").count().collect()):  # one row per task
        start.append((part, before))
        before += count
    starts = rows.sparkSession.createDataFrame(start, "_part long, _start long")
    return parts.join(F.broadcast(starts), "_part").withColumn("number", F.col("_start") + F.col("_row")).drop("_part", "_row", "_start")


def _text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes["digest"], "")


def _grouped(nodes: DataFrame, level: int) -> DataFrame:
    """The parents of ``nodes``, with their children."""
    groups = nodes.groupBy("family", F.floor(F.col("place") / WIDTH).alias("place"))
    parents = groups.agg(F.sort_array(F.collect_list(F.struct(*_CHILD))).alias("children"), F.first("size").alias("size"))
    return parents.select(
        "family",
        "place",
        F.ceil(F.col("size") / WIDTH).alias("size"),
        "children",
        (F.col("children")[0]["first"] * _LEVELS + level).alias("node"),
        F.col("children")[0]["first"].alias("first"),
        F.element_at("children", -1)["last"].alias("last"),
        F.sha2(_joined(F.col("children")), 256).alias("digest"),
    )


def _links(parents: DataFrame) -> DataFrame:
    """One row per child: its parent, and the hashes of its siblings before and after it."""
    spread = parents.select("children", F.col("node").alias("parent"), F.posexplode("children").alias("at", "child"))
    before = F.slice("children", F.lit(1), F.col("at"))
    after = F.slice("children", F.col("at") + 2, F.lit(WIDTH))
    return spread.select("child.*", "parent", _joined(before).alias("before"), _joined(after).alias("after"))


def build_nodes(runs: DataFrame, folder: str) -> DataFrame:
    """All nodes above the leaves, stored level by level below ``folder``, linked to their parents."""
    spark = runs.sparkSession
    level = 1
    nodes = runs.drop("members", "folded").withColumn("is_subroot", F.col("size") == 1)
    subroots, links = [nodes.where("is_subroot")], []

    def climb_once(nodes: DataFrame) -> DataFrame:
        path = f"{folder}/level-{level}"
        _grouped(nodes, level).write.parquet(path)
        parents = spark.read.parquet(path)
        links.append(_links(parents))
        return parents.drop("children")

    most = runs.agg(F.max("size")).first()[0] or 0
    while most > 1:
        level += 1
        most = -(-most // WIDTH)
        nodes = climb_once(nodes.where("size > 1")).withColumn("is_subroot", F.col("size") == 1)
        subroots.append(nodes.where("is_subroot"))
    tops = numbered(reduce(DataFrame.unionByName, subroots), "first")
    most = tops.count()
    nodes = tops.withColumn("family", F.lit(0).cast("long")).withColumn("place", F.col("number")).withColumn("size", F.lit(most).cast("long"))
    while most > 1:
        level += 1
        most = -(-most // WIDTH)
        nodes = climb_once(nodes).withColumn("is_subroot", F.lit(False))
    top = {"parent": F.lit(None).cast("long"), "before": F.lit(""), "after": F.lit("")}
    root = nodes.select(*_CHILD).withColumns(top)
    return reduce(DataFrame.unionByName, links, root)


def _runs(leaves: DataFrame) -> DataFrame:
    """Neighbouring leaves of a language (columns lang, doc_id, leaf, now) with the node above them."""
    named = leaves.withColumn("_lang", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")))
    ordered = numbered(named, "lang", "doc_id", "leaf", "now")
    languages = checkpointed(ordered.groupBy("_lang").agg(F.count(F.lit(1)).alias("_rows"), F.min("number").alias("family")))
    sized = with_group_facts(ordered, languages.withColumn("size", F.col("_rows")), "_lang", "_rows")
    run = F.floor((F.col("number") - F.col("family")) / WIDTH).alias("place")
    members = F.sort_array(F.collect_list(F.struct("number", "doc_id", "leaf", "now"))).alias("members")
    runs = sized.groupBy("family", run).agg(members, F.first("size").alias("leaves"))
    alone = F.col("leaves") == 1
    first = F.col("members")[0]["number"]
    text = F.array_join(F.col("members")["leaf"], "")

    def folded(member: Column) -> Column:
        now = F.transform("members", lambda m: F.when(m["number"] == member["number"], member["now"]).otherwise(m["leaf"]))
        return F.unhex(F.when(alone, member["now"]).otherwise(F.sha2(F.array_join(now, ""), 256)))

    return runs.select(
        "family",
        "place",
        F.ceil(F.col("leaves") / WIDTH).alias("size"),
        (first * _LEVELS + 1).alias("node"),
        first.alias("first"),
        F.element_at("members", -1)["number"].alias("last"),
        F.when(alone, F.col("members")[0]["leaf"]).otherwise(F.sha2(text, 256)).alias("digest"),
        "members",
        F.transform("members", folded).alias("folded"),
    )


def verify_documents(documents: DataFrame, present: Column) -> DataFrame:
    """Whether the ``present`` texts of documents are those that the manifest of the table holds.

    Returns per row doc_id, its leaf, subroot and root, proof_sha256 (the hash of its siblings on
    the way up), folded_root and verified. Null fields have a hash of their own, documents without
    language form a group that comes first, and rows that share an id are leaves of their own. An
    empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "manifest")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = digest(*others, F.col("text"))
    now = F.when(present.eqNullSafe(F.col("text")), F.lit(None)).otherwise(digest(*others, present))
    leaves = checkpointed(documents.select("lang", "doc_id", leaf.alias("leaf"), now.alias("now")))
    _runs(leaves.withColumn("now", F.coalesce("now", "leaf"))).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")

    def copy(number: str) -> Column:
        return F.floor(F.col(number) / (WIDTH * _RUNS_A_COPY))

    nodes = build_nodes(runs, folder).withColumns({c: F.unhex(c) for c in ("digest", "before", "after")})
    nodes = nodes.withColumn("copy", F.explode(F.sequence(copy("first"), copy("last"))))
    # The climb has a row per run and level. Copies of nodes keep its join keys small already.
    settings = {"spark.sql.cteRecursionRowLimit": "-1", "spark.sql.adaptive.skewJoin.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        climbed = checkpointed(spark.sql(CLIMB, runs=runs.withColumn("copy", copy("first")), nodes=nodes))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    members = runs.select(F.col("first").alias("run"), "members")
    leaves = climbed.join(members, "run").select("*", F.posexplode("members").alias("at", "own"))
    siblings = F.concat(F.slice("members", F.lit(1), F.col("at")), F.slice("members", F.col("at") + 2, F.lit(WIDTH)))
    proof = F.concat(F.array_join(siblings["leaf"], ""), _text(F.col("siblings")))
    folded = F.get("folded", F.col("at"))
    return leaves.select(
        "own.doc_id",
        "own.leaf",
        _text(F.col("subroot")).alias("subroot"),
        _text(F.col("root")).alias("root"),
        F.sha2(proof, 256).alias("proof_sha256"),
        _text(folded).alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
    )


def lower_cased_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verifies the stored documents after a third of them had their capitals A-Z made small."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    present = F.when(changed, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    return verify_documents(read_table(spark, tables_dir, "documents"), present)
