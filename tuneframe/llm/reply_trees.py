"""Chat formatting for reply trees: select the best root-to-leaf paths and format each as one conversation.

`select_best_paths` only needs ids and scores. Its self-joins use pointer jumping, so a tree of depth d takes about
log2(d) joins to rank its branches and as many to expand the selected ones. `format_paths` then reads the texts and
shuffles them once. Only built-in Spark functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneframe.functions.numeric import finite_or_null
from tuneframe.llm import chat_template
from tuneframe.llm.frames import coalesce_to_empty
from tuneframe.operators.distribution import lookup_join
from tuneframe.operators.running import with_previous
from tuneframe.sources.scratch import stage

# Skew threshold: larger trees stay distributed across all tasks until messages off the selected paths are dropped.
LARGE_TREE_ROWS = 10_000

_MAX_TURN = 2**63 - 1
_SHRINK_FACTOR = 8
_PATH_KEY = ["conv_id", "branch", "leaf_id"]


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the top `branches` paths per tree from rows of `conv_id, message_id, parent_id, role, text, score`.

    See `select_best_paths` for the ranking, `format_paths` for the output schema, and both for edge cases.
    """
    return format_paths(select_best_paths(messages, branches), messages)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format linear conversations (`conv_id, turn, role, text`) as trees where each turn replies to the previous one.

    No rows are dropped: rows with the same turn, including duplicates, are ordered by role and text, and null turns
    sort last. A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    messages = turns.select("conv_id", turn_number.alias("message_id"), "role", "text")
    message_ids = messages.select(
        F.struct("conv_id").alias("tree"), "message_id"
    ).distinct()
    edges = with_previous(message_ids, "tree", "message_id").select(
        "tree.conv_id",
        "message_id",
        F.col("previous.message_id").alias("parent_id"),
        F.lit(None).alias("score"),
    )
    return format_paths(select_best_paths(edges), messages, keep_repeats=True)


def select_best_paths(edges: DataFrame, branches: int = 1) -> DataFrame:
    """Select the top `branches` root-to-leaf paths per tree from rows of `conv_id, message_id, parent_id, score`.

    Returns `conv_id, branch, leaf_id, score, depth, message_id` for each message on a selected path; `branch` and
    `depth` are 1-based. A path's score is the mean of its finite message scores, and paths with none rank last.
    Ties are broken by longer path, then by smaller leaf id.

    A message with a null or missing parent is a root. Messages with a null id, in a cycle or descended from one are
    excluded. Rows are deduplicated by id, taking the minimum parent and minimum score. A null `conv_id` is treated
    as a regular key, extra columns are ignored, and empty input returns no paths.
    """
    nodes = stage(
        edges.filter(F.isnotnull("message_id"))
        .groupBy(F.struct("conv_id").alias("tree"), F.col("message_id").alias("node"))
        .agg(
            F.min("parent_id").alias("up"),
            F.min(finite_or_null(F.col("score").cast("double"))).alias("score"),
        )
    )
    path_stats, jump_tables = _traverse_to_roots(nodes)
    path_nodes = _expand_paths(
        _select_best_leaves(nodes, path_stats, branches), jump_tables
    )
    return path_nodes.select(
        "tree.conv_id",
        "branch",
        "leaf_id",
        "score",
        "depth",
        F.col("node").alias("message_id"),
    )


def format_paths(
    paths: DataFrame,
    messages: DataFrame,
    keep_repeats: bool = False,
    large_tree_rows: int = LARGE_TREE_ROWS,
) -> DataFrame:
    """Format each path from `select_best_paths` as a conversation, with texts from `conv_id, message_id, role, text`.

    Returns `conv_id, branch, leaf_id, score, formatted, loss_mask`. The mask has one span per assistant text in
    `formatted`: `start` and exclusive `end` in code points, and `first_byte` and `n_bytes` in UTF-8 bytes.

    Messages are deduplicated by id, keeping the first by role and text; `keep_repeats` keeps them all in that order.
    A null role or text is treated as empty, and extra columns are ignored. A conversation is a single string, so each
    path must fit in one task, but no task holds a whole tree with more than `large_tree_rows` rows. This threshold
    does not affect the result.
    """
    content = F.struct(
        coalesce_to_empty("role").alias("role"), coalesce_to_empty("text").alias("text")
    ).alias("said")
    path_position = F.struct("branch", "leaf_id", "score", "depth").alias("place")
    combined = messages.select("conv_id", "message_id", content).unionByName(
        paths.select("conv_id", "message_id", path_position), allowMissingColumns=True
    )

    def format_conversations(df: DataFrame) -> DataFrame:
        return _concat_turns(_attach_turn_texts(df, keep_repeats))

    # After repartitioning by tree, matching messages to paths and aggregating each path need no further shuffle.
    tree_hash = F.xxhash64("conv_id").alias("tree")
    large_trees = stage(
        messages.groupBy(tree_hash).count().filter(F.col("count") > large_tree_rows)
    )
    if large_trees.isEmpty():
        return format_conversations(combined.repartition("conv_id"))
    with_counts = lookup_join(
        combined.select("*", tree_hash),
        large_trees,
        "tree",
        salt_by="message_id",
        how="left",
    )
    non_skewed = with_counts.filter(F.isnull("count"))
    skewed = with_counts.filter(F.isnotnull("count"))
    return format_conversations(non_skewed.repartition("conv_id")).union(
        format_conversations(skewed)
    )


def _traverse_to_roots(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return path statistics (`depth`, `total`, `n_scored`) for each node that reaches a root, and the jump tables.

    Jump table k maps each `node` to its ancestor `up`, 2**k levels above it.
    """
    sum_cols = ("depth", "total", "n_scored")
    current = nodes.select(
        "tree",
        "node",
        "up",
        F.lit(1).cast("long").alias("depth"),
        F.coalesce("score", F.lit(0.0)).alias("total"),
        F.isnotnull("score").cast("long").alias("n_scored"),
    )
    results, ancestors, jump_tables = [], [], []
    n_previous = n_at_last_prune = None
    while True:
        resolved = current.filter(F.isnull("up"))
        pending = current.filter(F.isnotnull("up"))
        results.append(resolved)
        n_pending = pending.count()
        # Each join resolves at least one node per tree, so an unchanged count can only be caused by cycles.
        if n_pending in (0, n_previous):
            return _union_all(results), jump_tables
        n_previous = n_pending
        n_at_last_prune = n_at_last_prune or n_pending
        jump_tables.append(pending.select("tree", "node", "up"))

        # Periodically prune fully resolved trees, so that a few deep trees do not force the rest through every join.
        ancestors.append(resolved)
        if n_pending * _SHRINK_FACTOR < n_at_last_prune:
            pending_trees = pending.select("tree").distinct()
            ancestors = [
                stage(
                    lookup_join(
                        _union_all(ancestors), pending_trees, "tree", salt_by="node"
                    )
                )
            ]
            n_at_last_prune = n_pending

        lookup = (
            _union_all([pending, *ancestors])
            .select("tree", "node", F.struct("up", *sum_cols))
            .toDF("tree", "up", "above")
        )
        joined = lookup_join(
            pending, lookup, ["tree", "up"], salt_by="node", how="left"
        )
        updated_sums = [
            (F.col(name) + F.coalesce(f"above.{name}", F.lit(0))).alias(name)
            for name in sum_cols
        ]
        current = stage(joined.select("tree", "node", "above.up", *updated_sums))


def _select_best_leaves(
    nodes: DataFrame, path_stats: DataFrame, branches: int
) -> DataFrame:
    parents = nodes.select("tree", F.col("up").alias("node")).distinct()
    leaves = path_stats.join(parents, ["tree", "node"], "left_anti").withColumn(
        "score", F.try_divide("total", "n_scored")
    )
    # Spark applies the top-k limit per task before this shuffle, so a tree with many leaves does not cause skew.
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc_nulls_last("score"), F.desc("depth"), "node"
    )
    ranked = leaves.withColumn("branch", F.row_number().over(rank_window)).filter(
        F.col("branch") <= branches
    )
    return ranked.select(
        "tree", "branch", F.col("node").alias("leaf_id"), "score", "node", "depth"
    )


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per node on its path, with the node's depth. Each join doubles the coverage."""
    path_nodes = stage(leaves)
    for k, jump_table in enumerate(jump_tables):
        ancestors = path_nodes.filter(F.col("depth") > 2**k).join(
            jump_table, ["tree", "node"]
        )
        ancestors = ancestors.withColumns(
            {"node": F.col("up"), "depth": F.col("depth") - 2**k}
        )
        path_nodes = path_nodes.union(stage(ancestors.select(path_nodes.columns)))
    return path_nodes


def _attach_turn_texts(df: DataFrame, keep_repeats: bool) -> DataFrame:
    """Match content rows (`said`) to path position rows (`place`), returning one row per position and text."""
    contents = (
        F.sort_array(F.collect_list("said")) if keep_repeats else F.array(F.min("said"))
    )
    grouped = df.groupBy("conv_id", "message_id").agg(
        contents.alias("said"), F.collect_list("place").alias("places")
    )
    exploded = grouped.select("conv_id", F.inline("places"), "said")
    return exploded.select(
        *_PATH_KEY, "score", "depth", F.posexplode("said").alias("repeat", "turn")
    )


def _concat_turns(turns: DataFrame) -> DataFrame:
    role = F.col("turn.role")
    parts = turns.select(
        *_PATH_KEY,
        "score",
        "depth",
        "repeat",
        (role == chat_template.ASSISTANT).alias("learned"),
        chat_template.opening(role).alias("opening"),
        chat_template.escape(F.col("turn.text")).alias("body"),
        chat_template.closing(role).alias("closing"),
    )
    running_window = (
        Window.partitionBy(*_PATH_KEY)
        .orderBy("depth", "repeat")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_body_end(length_fn):
        turn_end = F.sum(
            length_fn("opening") + length_fn("body") + length_fn("closing")
        ).over(running_window)
        return (len(chat_template.BOS_TOKEN) + turn_end - length_fn("closing")).cast(
            "int"
        )

    with_offsets = parts.withColumns(
        {
            "end": compute_body_end(F.length),
            "end_byte": compute_body_end(F.octet_length),
        }
    )
    span = F.struct(
        (F.col("end") - F.length("body")).alias("start"),
        "end",
        (F.col("end_byte") - F.octet_length("body")).alias("first_byte"),
        F.octet_length("body").alias("n_bytes"),
    )
    turn_texts = F.collect_list(
        F.struct(
            "depth", "repeat", F.concat("opening", "body", "closing").alias("text")
        )
    )
    return with_offsets.groupBy(*_PATH_KEY).agg(
        F.max("score").alias("score"),
        F.concat(
            F.lit(chat_template.BOS_TOKEN),
            F.array_join(F.sort_array(turn_texts)["text"], ""),
        ).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("learned"), span))).alias("loss_mask"),
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
