"""Detect copies stored outside their codec's allowed directories, the usual reason a recording appears missing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltrace.functions.paths import codec, fold_path, workflow
from reeltrace.operators.joins import lookup
from reeltrace.plans.copies import (
    COPY_KEY,
    copy_observations,
    current_copies,
    latest_observations,
)
from reeltrace.plans.matching import guid_matches
from reeltrace.sources.tables import FleetTables
from reeltrace.storage.scratch import materialize

# Broadcast up to this many rules. Larger rule sets use a shuffle join, with skewed codecs split as in any lookup.
MAX_BROADCAST_RULES = 10_000


def evaluate_routing_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Validate the ``location_path`` of batch or streaming ``rows`` against the routing ``rules``.

    Adds ``codec``, ``rules`` (the codec's rules by ascending id), ``judged`` (the codec has rules) and ``misrouted``
    (it has rules and the path contains none of their directories). The rules are maintained manually, so they are
    aggregated to one row per codec to prevent join fan-out from duplicate or overlapping rules.
    """
    rule_struct = F.struct(
        "rule_id", "allowed_dir", fold_path("allowed_dir").alias("folded")
    )
    rules_by_codec = rules.groupBy("codec").agg(
        F.sort_array(F.collect_list(rule_struct)).alias("rules")
    )
    if (
        len(rules.select("rule_id").take(MAX_BROADCAST_RULES + 1))
        <= MAX_BROADCAST_RULES
    ):
        rules_by_codec = F.broadcast(rules_by_codec)
    with_codec = rows.withColumns(
        {"codec": codec("location_path"), "folded_path": fold_path("location_path")}
    )
    return lookup(with_codec, rules_by_codec, "codec").selectExpr(
        "*",
        "rules IS NOT NULL AS judged",
        "coalesce(NOT exists(rules, rule -> contains(folded_path, rule.folded)), false) AS misrouted",
    )


def misrouted_observations(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the location rows of misrouted copies. The check depends only on the path, so it needs no shuffle."""
    return evaluate_routing_rules(copy_observations(locations), rules).where(
        "misrouted"
    )


def find_misrouted(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per misrouted copy, with the allowed directories for its codec."""
    expected_dirs = F.sort_array(F.array_distinct("rules.allowed_dir"))
    copies = latest_observations(
        misrouted_observations(locations, rules).withColumn(
            "expected_dirs", expected_dirs
        )
    )
    return copies.select(
        *COPY_KEY,
        "server_id",
        "codec",
        workflow("location_path").alias("workflow"),
        "expected_dirs",
    )


def plan_relocations(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each misrouted copy the allowed directory that its server uses most for that codec.

    ``already_placed`` is true if a correctly routed copy of the same file, codec and class exists, in which case the
    misrouted copy can be deleted instead of moved.
    """
    evaluated = evaluate_routing_rules(current_copies(locations), rules).where("judged")
    # Misrouted copies add their codec's first rule as a zero-vote fallback for servers with no correctly routed copy.
    candidates_sql = "if(misrouted, slice(rules, 1, 1), filter(rules, rule -> contains(folded_path, rule.folded))) AS offers"
    copies = materialize(
        evaluated.selectExpr(
            *COPY_KEY,
            "server_id",
            "codec",
            "location_class",
            "size_bytes",
            "misrouted",
            candidates_sql,
        )
    )
    target_dirs = (
        copies.select("server_id", "codec", "misrouted", F.inline("offers"))
        .groupBy("server_id", "codec", "rule_id", "allowed_dir")
        .agg(F.expr("count_if(NOT misrouted) AS votes"))
        .groupBy("server_id", "codec")
        .agg(F.expr("min_by(allowed_dir, struct(-votes, rule_id)) AS target_dir"))
    )
    join_keys = ["file_key", "codec", "location_class"]
    correctly_routed = (
        copies.where("NOT misrouted")
        .selectExpr(*join_keys, "true AS placed")
        .distinct()
    )
    plan = lookup(
        lookup(copies.where("misrouted"), target_dirs, ["server_id", "codec"]),
        correctly_routed,
        join_keys,
    )
    return plan.selectExpr(
        *COPY_KEY,
        "codec",
        "size_bytes",
        "target_dir",
        "placed IS NOT NULL AS already_placed",
    )


def find_misrouting_episodes(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each run of consecutive calendar days on which a server registered a misrouted copy."""
    copies = evaluate_routing_rules(current_copies(locations), rules).where(
        "judged AND registered_at IS NOT NULL"
    )
    # Correctly routed copies collapse to one row per server and day; misrouted ones keep their key for the file count.
    daily_counts = materialize(
        copies.selectExpr(
            "server_id",
            "date(registered_at) AS day",
            "if(misrouted, file_key, NULL) AS stray_file",
        )
        .groupBy("server_id", "day", "stray_file")
        .agg(F.count("*").alias("copies"))
    )
    # Gaps and islands: day minus rank is constant for consecutive days. The window has only one row per server and day.
    day_rank = F.row_number().over(Window.partitionBy("server_id").orderBy("day"))
    misrouted_days = (
        daily_counts.where("stray_file IS NOT NULL")
        .select("server_id", "day")
        .distinct()
    )
    episodes = misrouted_days.withColumn("episode", F.date_sub("day", day_rank))
    return (
        lookup(daily_counts, episodes, ["server_id", "day"], "inner")
        .groupBy("server_id", "episode")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.expr("sum(nvl2(stray_file, copies, 0)) AS misrouted_copies"),
            F.sum("copies").alias("judged_copies"),
            F.count_distinct("stray_file").alias("files"),
        )
        .drop("episode")
    )


def attribute_misrouting(
    files: DataFrame, locations: DataFrame, tasks: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute the share of misrouted copies per operator and encoder preset, and its ``lift`` over the overall share.

    Only recordings matched by GUID are counted; title matches are too unreliable for attribution.
    """
    group_cols = ["operator_code", "profile_name"]
    copies = evaluate_routing_rules(
        copy_observations(locations).select(*COPY_KEY).distinct(), rules
    ).where("judged")
    per_file = copies.groupBy("file_key").agg(
        F.count("*").alias("judged"), F.count_if("misrouted").alias("misrouted")
    )
    shares = materialize(
        guid_matches(files, tasks, *group_cols)
        .join(per_file, "file_key")
        .groupBy(*group_cols)
        .agg(
            F.sum("judged").alias("judged_copies"),
            F.sum("misrouted").alias("misrouted_copies"),
        )
        .selectExpr("*", "misrouted_copies / judged_copies AS misrouted_share")
    )
    overall_share = shares.selectExpr(
        "sum(misrouted_copies) / sum(judged_copies)"
    ).scalar()
    return shares.withColumn("lift", F.try_divide("misrouted_share", overall_share))


def relocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target directory for each misrouted copy. No files are moved."""
    fleet = FleetTables(spark, data_dir)
    return plan_relocations(fleet.locations, fleet.rules)


def misrouting_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which each server saved copies to disallowed directories."""
    fleet = FleetTables(spark, data_dir)
    return find_misrouting_episodes(fleet.locations, fleet.rules)


def misrouting_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down misrouted copies by operator and encoder preset."""
    fleet = FleetTables(spark, data_dir)
    return attribute_misrouting(fleet.files, fleet.locations, fleet.tasks, fleet.rules)
