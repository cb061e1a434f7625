"""Probabilistic record linkage: identify registrations that belong to the same person.

Accounts that are identical in every field are deduplicated first. Candidate pairs are then compared on all
historical values of both accounts. A model fitted to those comparisons assigns each pair a match probability,
giving less weight to agreement on frequent values. Each connected component of probable matches becomes one
person, whose row takes the latest value of each column.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    when,
    xxhash64,
)

from starload.functions.frames import create_local_df, union_by_name
from starload.functions.text import extract_digits, folded
from starload.identity.candidates import candidate_pairs
from starload.identity.match_model import (
    CLOSE,
    DIFFERENT,
    EQUAL,
    FIELDS,
    PAIR_CLASSES,
    MISSING,
    STRANGERS,
    MatchModel,
    fit_match_model,
)
from starload.operators.graph import connected_components
from starload.operators.joins import salted_join
from starload.operators.similarity import MAX_EDITS
from starload.retail.tables import RetailTables
from starload.storage.scratch import materialize, materialize_with_metrics
from starload.storage.warehouse import Warehouse, publish, create_scratch_warehouse

MERGED_COLUMNS = (
    "consumer_name",
    "email",
    "phone",
    "postal_code",
    "country",
    "segment",
)

# Smoothing term added to the account count, so that values don't look frequent just because the dataset is small.
_UNSEEN_ACCOUNTS = 100
# Up to this many accounts sharing a value may be one family, so they don't increase its frequency.
_FAMILY_ACCOUNTS = 4


def account_records(registrations: DataFrame) -> DataFrame:
    """Return one row per consumer id, with the latest non-blank value of each column and its timestamp."""
    timestamped_values = {
        name: expr(
            f"IF(trim({name}) <> '', struct(updated_at, trim({name}) AS value), NULL)"
        )
        for name in MERGED_COLUMNS
    }
    return registrations.groupBy("consumer_id").agg(
        *(
            F.max(value).alias(f"latest_{name}")
            for name, value in timestamped_values.items()
        ),
        F.min("registered_on").alias("registered_on"),
    )


def standardize_edits(registrations: DataFrame) -> DataFrame:
    """Normalize the comparison ``FIELDS`` and return each consumer's distinct edits."""
    fields = {
        "name": folded("consumer_name"),
        "email": folded("email"),
        "phone": extract_digits("phone"),
        "postal_code": folded("postal_code"),
        "children": col("child_birth_year").cast("string"),
    }
    return registrations.select(
        "consumer_id", *(fields[name].alias(name) for name in FIELDS)
    ).distinct()


def match_probabilities(
    edits: DataFrame, num_consumers: int
) -> tuple[DataFrame, MatchModel]:
    """Return pairs ``a``, ``b`` with the ``probability`` that they are the same person, and the fitted model.

    An exact duplicate is paired only with its canonical account (``original``), the one with the smallest id.
    """
    canonical_ids = materialize(_canonical_accounts(edits))
    edits = materialize(
        salted_join(edits, canonical_ids, ["consumer_id"])
        .select("original", *FIELDS)
        .distinct()
    )
    edits = edits.toDF("consumer_id", *FIELDS)
    duplicates = canonical_ids.filter("consumer_id <> original")
    # Compare a canonical account with itself once and reuse the score for all its duplicates.
    candidates = candidate_pairs(edits).union(
        duplicates.select("original", "original").distinct()
    )
    pairs = union_by_name(
        [
            candidates.withColumn("is_candidate", lit(True)),
            _random_pairs(canonical_ids, num_consumers),
        ]
    )
    comparisons = materialize(_compare_pairs(materialize(pairs), edits))

    # Training on pairs that share only frequent values would make the model classify strangers as a household.
    shares_rare_value = (
        least(*(f"{name}_holders" for name in FIELDS)) <= _FAMILY_ACCOUNTS
    )
    is_informative = col("is_candidate") & (shares_rare_value | (col("name") >= CLOSE))
    pattern_counts = comparisons.groupBy(*FIELDS).agg(
        count_if(is_informative), count_if(isnull("is_candidate"))
    )
    counts = np.array(sorted(pattern_counts.collect()), dtype=np.int64).reshape(
        -1, len(FIELDS) + 2
    )
    patterns = counts[:, : len(FIELDS)]
    model = fit_match_model(patterns, counts[:, -2], counts[:, -1], num_consumers)
    scored_pairs = _score_pairs(
        comparisons.filter("is_candidate"), model, patterns, num_consumers
    )
    self_scores = scored_pairs.filter("a = b").select("a", "probability")
    duplicate_pairs = salted_join(
        duplicates.selectExpr("original AS a", "consumer_id AS b"), self_scores, ["a"]
    )
    return scored_pairs.filter("a <> b").unionByName(duplicate_pairs), model


def assign_persons(accounts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each consumer's ``person_id`` (the smallest id in its component) and highest match probability."""
    components = connected_components(matches.select("a", "b")).selectExpr(
        "node AS consumer_id", "component"
    )
    endpoints = matches.select(
        explode(array("a", "b")).alias("consumer_id"), "probability"
    )
    best_scores = endpoints.groupBy("consumer_id").agg(
        F.max("probability").alias("match_probability")
    )
    return (
        accounts.join(components, "consumer_id", "left")
        .join(best_scores, "consumer_id", "left")
        .selectExpr(
            "consumer_id",
            "coalesce(component, consumer_id) AS person_id",
            "match_probability",
        )
    )


def person_dimension(accounts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per person, with the latest non-blank value of each column across their accounts."""
    return (
        accounts.join(assignments, "consumer_id")
        .groupBy("person_id")
        .agg(
            count("*").alias("accounts"),
            *(F.max(f"latest_{name}")["value"].alias(name) for name in MERGED_COLUMNS),
            F.min("registered_on").alias("registered_on"),
            F.min("match_probability").alias("match_probability"),
        )
    )


def _distinct_field_values(edits: DataFrame) -> DataFrame:
    return (
        edits.unpivot(["consumer_id"], list(FIELDS), "field", "value")
        .dropna()
        .distinct()
    )


def _canonical_accounts(edits: DataFrame) -> DataFrame:
    """Map each consumer with any non-null value to the smallest id that has an identical set of values."""
    hashes = (bit_xor(xxhash64(lit(seed), "field", "value")) for seed in (1, 2))
    signatures = materialize(
        _distinct_field_values(edits)
        .groupBy("consumer_id")
        .agg(array(*hashes).alias("signature"))
    )
    canonical_ids = signatures.groupBy("signature").agg(
        F.min("consumer_id").alias("original")
    )
    return salted_join(signatures, canonical_ids, ["signature"]).drop("signature")


def _random_pairs(canonical_ids: DataFrame, num_consumers: int) -> DataFrame:
    """Sample about one pair per consumer by joining two independent hash bucket assignments."""

    def assign_buckets(side: str) -> DataFrame:
        bucket = f"pmod(xxhash64('{side}', consumer_id), {num_consumers + 1})"
        return canonical_ids.filter("consumer_id = original").selectExpr(
            f"original AS {side}", f"{bucket} AS slot"
        )

    return (
        assign_buckets("a")
        .join(assign_buckets("b"), "slot")
        .filter("a <> b")
        .drop("slot")
    )


def _compare_pairs(pairs: DataFrame, edits: DataFrame) -> DataFrame:
    """For each pair and field, compute the agreement level and the account count of the rarest shared value."""
    values = materialize(_distinct_field_values(edits))
    value_counts = values.groupBy("field", "value").agg(count("*").alias("holders"))
    values_a = materialize(
        salted_join(values, value_counts, ["field", "value"]).withColumnRenamed(
            "consumer_id", "a"
        )
    )
    pair_values = materialize(salted_join(pairs.select("a", "b"), values_a, ["a"]))
    values_b = values.withColumnRenamed("consumer_id", "b")
    names_b = values_b.filter("field = 'name'").selectExpr("b", "value AS other")
    fuzzy_matches = salted_join(
        pair_values.filter("field = 'name'"), names_b, ["b"]
    ).filter(levenshtein("value", "other", MAX_EDITS) > 0)
    exact_matches = salted_join(pair_values, values_b, values_b.columns)
    min_counts = (
        expr(f"min(holders) FILTER (WHERE field = '{name}') AS {name}_holders")
        for name in FIELDS
    )
    by_pair = union_by_name(
        [exact_matches, fuzzy_matches.selectExpr("a", "b", "true AS close")]
    ).groupBy("a", "b")
    populated_fields = values.groupBy("consumer_id").agg(collect_set("field"))
    for side in ("a", "b"):
        pairs = salted_join(
            pairs, populated_fields.toDF(side, f"fields_{side}"), [side]
        )
    comparisons = pairs.join(
        by_pair.agg(F.max("close").alias("close"), *min_counts), ["a", "b"], "left"
    )

    def get_level(name: str) -> Column:
        return (
            when(isnotnull(f"{name}_holders"), EQUAL)
            .when(col("close") & lit(name == "name"), CLOSE)
            .when(
                array_contains("fields_a", name) & array_contains("fields_b", name),
                DIFFERENT,
            )
            .otherwise(MISSING)
        )

    return comparisons.withColumns({name: get_level(name) for name in FIELDS}).drop(
        "close", "fields_a", "fields_b"
    )


def _score_pairs(
    comparisons: DataFrame, model: MatchModel, patterns: np.ndarray, num_consumers: int
) -> DataFrame:
    """Compute match probabilities, with a term frequency adjustment for chance agreement between strangers."""
    weights = create_local_df(
        comparisons.sparkSession,
        zip(*patterns.T.tolist(), *model.weights(patterns).tolist()),
        ", ".join(
            [
                *(f"{name} int" for name in FIELDS),
                *(f"{pair_class} double" for pair_class in PAIR_CLASSES),
            ]
        ),
    )

    def get_tf_adjustment(name: str) -> Column:
        unrelated_count = greatest(col(f"{name}_holders") - _FAMILY_ACCOUNTS, lit(1))
        frequency = unrelated_count / (num_consumers + _UNSEEN_ACCOUNTS)
        baseline_prob = float(model.chances[STRANGERS, FIELDS.index(name), EQUAL])
        return when(col(name) == EQUAL, frequency / baseline_prob).otherwise(1)

    person, household, strangers = map(col, PAIR_CLASSES)
    non_match = household * get_tf_adjustment("name") + strangers * math.prod(
        map(get_tf_adjustment, FIELDS)
    )
    # Safe to broadcast: there is one row per agreement pattern, so the table size is bounded.
    weighted_pairs = comparisons.join(broadcast(weights), list(FIELDS))
    return weighted_pairs.select(
        "a", "b", (person / (person + non_match)).alias("probability")
    )


def probabilistic_consumer_match(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Merge registrations that probably belong to the same person and return the person dimension.

    Also writes the model and the consumer-to-person mapping table.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    registrations = RetailTables(spark, data_dir).registrations()
    accounts, metrics = materialize_with_metrics(account_records(registrations))
    scored_pairs, model = match_probabilities(
        materialize(standardize_edits(registrations)), metrics["rows"]
    )
    warehouse.replace("PERSON_MATCH_MODEL", model.to_frame(spark))
    assignments = assign_persons(
        accounts, materialize(scored_pairs.filter(col("probability") >= threshold))
    )
    assignments = publish(assignments, "CONSUMER_PERSON", warehouse)
    return publish(person_dimension(accounts, assignments), "PERSON_DIM", warehouse)
