"""Identity resolution tests. All names, addresses and phone numbers are synthetic."""

import random
from itertools import combinations, product
from string import ascii_lowercase

import pytest

from starload.functions.frames import create_local_df
from starload.identity.candidates import MAX_REPRESENTATIVES, candidate_pairs
from starload.identity.matching import probabilistic_consumer_match
from starload.retail.typed_sql import normalize_text_sql
from tests.support import edit_distance, collect_rows, write_tables


@pytest.mark.parametrize("shared", ["email", "phone", "postal_code"])
def test_candidate_pairs_include_all_similar_names_in_large_block(
    spark, as_if_large, shared
):
    rng = random.Random(6)
    names = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(100)]
    names += ["orla venn", "orla ven", "orlo vennn"] + ["tam quist", "tam qvist"] * (
        MAX_REPRESENTATIVES + 2
    )
    accounts = [{"name": name, shared: "7"} for name in names] + [
        {"name": "orla venn", shared: "8"}
    ]
    fields = ("name", "email", "phone", "postal_code")
    accounts += [
        {"name": "orla venn", field: "7"} for field in fields[1:] if field != shared
    ]
    rows = [
        (consumer_id, *map(account.get, fields))
        for consumer_id, account in enumerate(accounts)
    ]
    schema = ", ".join(["consumer_id bigint", *(f"{field} string" for field in fields)])
    pairs = collect_rows(candidate_pairs(create_local_df(spark, rows, schema)))

    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(names)), 2)
        if edit_distance(names[a], names[b]) <= 2
    }
    missed_pairs = similar_pairs - pairs.keys()
    assert (
        not missed_pairs
    ), f"{len(missed_pairs)} of {len(similar_pairs)} pairs are not compared"
    assert all(
        a < MAX_REPRESENTATIVES and b < len(names)
        for a, b in pairs.keys() - similar_pairs
    )
    assert set(pairs.values()) == {1}


def test_merges_duplicate_accounts_but_not_household_members(
    spark, tmp_path, warehouse
):
    rng = random.Random(5)

    def make_random_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=7))

    def make_account() -> dict:
        return {
            "consumer_name": f"{make_random_word()} {make_random_word()}",
            "email": f"{make_random_word()}@mail.example",
            "phone": str(rng.randrange(10**9)),
            "postal_code": str(rng.randrange(60)),
            "child_birth_year": rng.choice([None, *map(str, range(2010, 2024))]),
            "updated_at": "2022-01-01 00:00:00",
        }

    accounts, fuzzy_pairs = [make_account() for _ in range(600)], set()
    for original_id in range(150):
        variant = accounts[original_id] | {
            "updated_at": "2023-01-01 00:00:00",
            "segment": "PREMIUM",
        }
        changed_field = rng.choice(["email", "phone", "postal_code"])
        variant[changed_field] = rng.choice([None, make_account()[changed_field]])
        if original_id < 100:
            variant["consumer_name"] = variant["consumer_name"][
                : rng.choice([13, 14, 15])
            ].upper()
            fuzzy_pairs.add((original_id, len(accounts)))
        else:
            variant["consumer_name"] = make_account()["consumer_name"]
        accounts.append(variant)
    placeholders = {"postal_code": "0", "email": "none@shop.example", "phone": "000"}
    unrelated_ids = range(len(accounts), len(accounts) + 81)
    accounts += (
        [make_account() | placeholders for _ in range(40)] + [placeholders] * 40 + [{}]
    )
    cluster_sizes = {len(accounts): 21, len(accounts) + 21: 1_000}
    for size in cluster_sizes.values():
        accounts += [make_account() | {"segment": "PREMIUM"}] * size
    # These two accounts share a name and postal code only in the second of their three versions.
    shared_version = make_account() | {"segment": "PREMIUM"}
    historical_pair = (len(accounts), len(accounts) + 1)
    accounts += [shared_version, shared_version]
    rows = [
        account | {"consumer_id": str(consumer_id)}
        for consumer_id, account in enumerate(accounts)
    ]
    for consumer_id, year in product(historical_pair, (2021, 2023)):
        overrides = {
            "consumer_name": make_random_word(),
            "postal_code": make_random_word(),
            "updated_at": f"{year}-01-01 00:00:00",
        }
        rows.append(rows[consumer_id] | overrides)

    persons_df = probabilistic_consumer_match(
        spark, write_tables(spark, tmp_path, cp_registrations=rows), warehouse
    )
    assignments = warehouse.read("CONSUMER_PERSON").collect()
    merged_pairs = {
        (row.person_id, row.consumer_id)
        for row in assignments
        if row.person_id != row.consumer_id
    }
    exact_pairs = {
        historical_pair,
        *(
            (first_id, first_id + offset)
            for first_id, size in cluster_sizes.items()
            for offset in range(1, size)
        ),
    }
    assert exact_pairs <= merged_pairs and not any(
        consumer_id in unrelated_ids for _, consumer_id in merged_pairs
    )
    assert len(merged_pairs & fuzzy_pairs) >= 0.97 * max(
        len(merged_pairs - exact_pairs), len(fuzzy_pairs)
    )
    assert (
        sum(row.accounts for row in persons_df.collect())
        == len(assignments)
        == len(accounts)
    )
    assert {row.segment for row in persons_df.filter("accounts > 1").collect()} == {
        "PREMIUM"
    }
