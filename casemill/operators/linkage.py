"""Record linkage: group records of the same entity, transitively by shared identifiers or by identical content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    xxhash64,
)

from casemill.functions.values import ascii_upper, nullify_unknown
from casemill.operators.cases import all_cases, first_country, patient_facts
from casemill.operators.components import connected_components
from casemill.operators.skew import lookup_join
from casemill.schema import CASE_ID, SUBSTANCE
from casemill.scratch import materialize


def with_connected_components(nodes: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add `component` to `nodes` (one row per `node`), linking nodes that share a `token` in `tokens`.

    Each node gets an edge to the smallest node with the same token, which avoids generating all pairs.
    """
    tokens = materialize(tokens.dropna().distinct())
    token_stats = tokens.groupBy("token").agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )
    edges = lookup_join(tokens, token_stats.where(col("holders") > 1), "token")
    labelled = nodes.join(connected_components(edges), "node", "left")
    return materialize(labelled.withColumn("component", coalesce("component", "node")))


def group_duplicate_cases(patients: DataFrame) -> DataFrame:
    """Group the case ids that share a company number or cite it as a duplicate. Unknown numbers are ignored."""
    tokens = patients.selectExpr(
        f"{CASE_ID} AS node", "explode(array(companynumb, duplicatenumb)) AS token"
    )
    valid_tokens = tokens.where(nullify_unknown(col("token")) != "")
    cases = with_connected_components(
        all_cases(patients).withColumnRenamed(CASE_ID, "node"), valid_tokens
    )
    groups = cases.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        bool_or("died").alias("group_died"),
    )
    grouped = lookup_join(cases, groups, "component")
    return grouped.select(
        col("node").alias(CASE_ID), "group_id", "group_size", "group_died"
    )


def find_probable_duplicates(
    patients: DataFrame, drugs: DataFrame, reactions: DataFrame, min_details: int = 4
) -> DataFrame:
    """Find cases that match on age, sex, country, substances and reactions, and assign them a shared `group_id`.

    Matches are probably one event reported independently by several senders. All five attributes must be known, and
    a case needs at least `min_details` substances and reactions combined, since sparse reports can match by chance.
    Grouping by a 128-bit fingerprint of those sets avoids collecting them or comparing cases pairwise.
    """
    substances = drugs.select(
        CASE_ID, lit(True).alias("taken"), col(SUBSTANCE).alias("name")
    )
    reaction_terms = reactions.select(
        CASE_ID, lit(False), ascii_upper("reactionmeddrapt")
    )
    fingerprint = struct(
        *[bit_xor(xxhash64(lit(seed), "taken", "name")) for seed in range(2)]
    )
    case_fingerprints = (
        substances.union(reaction_terms)
        .dropna()
        .distinct()
        .groupBy(CASE_ID)
        .agg(
            count("*").alias("n_details"),
            count_if("taken").alias("n_taken"),
            fingerprint.alias("fingerprint"),
        )
        .where(
            (col("n_details") >= min_details)
            & col("n_taken").between(1, col("n_details") - 1)
        )
    )
    match_keys = ["age_years", "patientsex", "country", "fingerprint"]
    case_attributes = all_cases(patients, first_country(), *patient_facts()).join(
        case_fingerprints, CASE_ID
    )
    cases = materialize(
        case_attributes.select(CASE_ID, "n_details", *match_keys).dropna()
    )
    groups = cases.groupBy(*match_keys).agg(
        F.min(CASE_ID).alias("group_id"), count("*").alias("group_size")
    )
    grouped = lookup_join(cases, groups.where("group_size > 1"), *match_keys)
    return grouped.select(CASE_ID, "group_id", "group_size", "n_details")


def group_product_synonyms(drugs: DataFrame) -> DataFrame:
    """Group the reported product names that share a label set, naming each group after its most frequent name."""
    named_drugs = drugs.withColumnRenamed("medicinalproduct", "node").where(
        col("node").isNotNull()
    )
    label_sets = named_drugs.select("node", explode("spl_set_id").alias("token"))
    names = with_connected_components(
        named_drugs.groupBy("node").agg(count("*").alias("n_rows")), label_sets
    )
    canonical_name = F.min(struct(-col("n_rows"), "node"))["node"]
    groups = names.groupBy("component").agg(
        canonical_name.alias("group_name"), count("*").alias("group_size")
    )
    mentions = lookup_join(named_drugs.select("node", CASE_ID), names, "node")
    case_counts = mentions.groupBy("component").agg(
        count_distinct(CASE_ID).alias("group_cases")
    )
    grouped = lookup_join(names, groups.join(case_counts, "component"), "component")
    return grouped.select(
        col("node").alias("medicinalproduct"),
        "n_rows",
        "group_name",
        "group_size",
        "group_cases",
    )
