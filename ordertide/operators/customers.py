"""The customer dimension: industry membership and company entity resolution."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.components import find_component_roots
from ordertide.operators.joins import lookup
from ordertide.sources.scratch import keeps_only_result, materialize


def parse_industries(separator: str = ";") -> Column:
    """The distinct, non-empty pieces of ``specialized_industries``, without padding spaces."""
    tokens = F.split("specialized_industries", rf"\Q{separator}\E")
    return F.array_distinct(
        F.array_remove(F.transform(tokens, lambda token: F.trim(token)), "")
    )


def build_industry_bridge(
    customers: DataFrame, group_cols: Sequence[str] = (), separator: str = ";"
) -> DataFrame:
    """Return the distinct ``customer_id`` and ``industry`` pairs per ``group_cols`` group."""
    valid_customers = customers.filter(F.col("customer_id").isNotNull())
    industry = F.explode(parse_industries(separator)).alias("industry")
    return valid_customers.select(*group_cols, "customer_id", industry).distinct()


def build_customer_profiles(
    customers: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per customer, with its max company name and all its industries, sorted.

    Orders join to this rather than to the bridge table, because it avoids fan-out and distinguishes
    a customer without industries from an unknown one.
    """
    return (
        customers.filter(F.col("customer_id").isNotNull())
        .withColumn("industry", F.explode_outer(parse_industries()))
        .groupBy(*group_cols, "customer_id")
        .agg(F.max("company_name").alias("company_name"), collect_sorted_industries())
    )


def collect_sorted_industries() -> Column:
    """Aggregate a group's distinct ``industry`` values into an ascending ``industries`` array."""
    return F.sort_array(F.collect_set("industry")).alias("industries")


def merge_profiles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert a full snapshot into the existing profiles, recording the ``action`` for each.

    Customers missing from the snapshot are marked ``retired`` and keep their last values.
    """
    values = F.struct("company_name", "industries")
    joined = existing.select("customer_id", values.alias("old")).join(
        incoming.select("customer_id", values.alias("new")), "customer_id", "full"
    )
    merged = joined.select(
        "customer_id",
        F.coalesce("new", "old").alias("values"),
        merge_action(when_absent="retired").alias("action"),
    )
    return merged.select("customer_id", "values.*", "action")


def merge_action(when_absent: str) -> Column:
    """Derive a row's merge action by comparing its ``old`` and ``new`` structs."""
    return (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), when_absent)
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )


@keeps_only_result
def check_labels(
    customers: DataFrame, vocabulary: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy match each industry label in use to a canonical name in ``vocabulary``.

    The ``suggestion`` is the nearest name by edit distance, ignoring ASCII case, or null if the
    distance exceeds ``max_edits``. Strings within that distance share a variant with at most
    ``max_edits`` deletions from each (symmetric delete), so an equi-join on those variants finds
    the matches in a vocabulary of any size.
    """
    counts = (
        build_industry_bridge(customers)
        .groupBy("industry")
        .agg(F.count("*").alias("customer_count"))
    )
    canonical = vocabulary.select("industry", F.lit(True).alias("known")).distinct()
    labels = counts.join(canonical, "industry", "left").fillna({"known": False})
    labels = materialize(labels.withColumnRenamed("industry", "label"))

    max_length = vocabulary.agg(F.max(F.length("industry"))).scalar()
    unmatched = labels.filter(
        ~F.col("known") & (F.length("label") <= max_length + max_edits)
    )
    candidate_pairs = lookup(
        _generate_deletion_variants(unmatched, "label", max_edits),
        _generate_deletion_variants(canonical, "industry", max_edits),
        "form",
    )
    edit_distance = F.levenshtein(_fold_case("label"), _fold_case("industry"))
    nearest = F.min(F.struct(edit_distance, "industry"))["industry"].alias("nearest")
    matches = candidate_pairs.drop("form").distinct().filter(edit_distance <= max_edits)
    with_nearest = labels.join(matches.groupBy("label").agg(nearest), "label", "left")
    suggestion = F.when(F.col("known"), F.col("label")).otherwise(F.col("nearest"))
    return with_nearest.withColumn("suggestion", suggestion).drop("nearest")


@keeps_only_result
def company_groups(customers: DataFrame) -> DataFrame:
    """Group customer ids into connected components linked by shared company names.

    Name matching ignores ASCII case, spaces, commas and periods. Each id is linked only to the
    smallest id with the same name, so the edge count is linear in the ids that share a name.
    """
    name_key = F.translate(_fold_case("company_name"), " ,.", "")
    names = materialize(
        customers.filter(F.col("customer_id").isNotNull())
        .select(F.col("customer_id").alias("node"), name_key.alias("name_key"))
        .distinct()
    )
    valid_names = names.filter(F.col("name_key") != "")
    min_ids = valid_names.groupBy("name_key").agg(F.min("node").alias("parent"))
    roots = find_component_roots(
        lookup(valid_names, min_ids, "name_key").filter("node != parent")
    )

    members = (
        names.select("node")
        .distinct()
        .join(roots, "node", "left")
        .select(
            F.col("node").alias("customer_id"),
            F.coalesce("parent", "node").alias("group_id"),
        )
    )
    child_counts = roots.groupBy(F.col("parent").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    group_size = F.coalesce("others", F.lit(0)) + 1
    return lookup(members, child_counts, "group_id", "left").select(
        "customer_id", "group_id", group_size.alias("group_size")
    )


def _generate_deletion_variants(
    df: DataFrame, text_col: str, max_deletions: int
) -> DataFrame:
    """Emit each variant (``form``) of the case-folded text with up to ``max_deletions`` deletions."""

    def delete_one_char(text: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(
            positions, lambda pos: F.overlay(text, F.lit(""), pos, F.lit(1))
        )

    variants = F.array(_fold_case(text_col))
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))
    return df.select(text_col, F.explode(variants).alias("form"))


def _fold_case(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
