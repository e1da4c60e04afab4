"""Tests for matching clients to billing accounts. Names, emails and phone numbers are synthetic."""

import random
import re
import string
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mergeline.operators.components import connected_components
from mergeline.operators.joins import balanced_join
from mergeline.operators.linkage import find_fuzzy_matches
from mergeline.plans import extracts, identity
from mergeline.queries.identity import (
    CLIENT_BILLING_MATCH_SQL,
    customer_identity_clusters,
    customer_match_model,
)
from mergeline.schemas import BILLING_CUSTOMER, SOURCES
from mergeline.sources.parquet import ParquetFolder
from tests.awkward_tables import START, write_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_df,
    normalize_key_text,
    read_table_rows,
)

DEALER_PHONE = "+99 000 0000"


def flood_fill(adjacency: dict) -> list[set]:
    components, unvisited = [], set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        components.append(component)
        unvisited -= component
    return components


def test_connected_components_handles_long_chains_and_large_stars(spark):
    edges = [(node, node + 1) for node in range(400)] + [
        (1_000, 1_000 + leaf) for leaf in range(300)
    ]
    edges += [(2_001, 2_000), (2_000, 2_001), (3_000, 3_000), (4_000, None)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, edges, "a int, b int")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(401)),
        set(range(1_000, 1_300)),
        {2_000, 2_001},
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_identity_clusters_match_flood_fill_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    adjacency = defaultdict(set)
    for system, table in (("client", "erp_client"), ("billing", "billing_customer")):
        for customer_id, _, _, phone, email, *_ in read_table_rows(data_dir, table):
            if customer_id is None:
                continue
            member, digits = f"{system}:{normalize_key_text(customer_id)}", re.sub(
                "[^0-9]", "", phone or ""
            )
            contacts = [("phone", digits)] if len(digits) >= 7 else []
            contacts += (
                [("email", email.strip(" ").lower())] if "@" in (email or "") else []
            )
            adjacency[member].update(contacts)
            for contact in contacts:
                adjacency[contact].add(member)
    clusters = [
        [node for node in nodes if isinstance(node, str)]
        for nodes in flood_fill(adjacency)
    ]
    expected = [
        (member, min(cluster), len(cluster))
        for cluster in clusters
        for member in cluster
    ]
    assert to_multiset(customer_identity_clusters(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("crowd_size", [0, 2, 6])
def test_shared_contact_counts_match_pairwise_sql(spark, tmp_path, crowd_size):
    rng = random.Random(11)

    def generate_contact_details():
        phone, email = (int(rng.paretovariate(0.6)) for _ in range(2))
        return rng.choice([f"99000{phone:03d}"] * 4 + [None]), rng.choice(
            [f"{email}@x.example"] * 4 + ["n/a"]
        )

    tables = {
        "erp_client": [
            (f"K{rng.randrange(40)}", None, None, *generate_contact_details(), 1)
            for _ in range(80)
        ],
        "billing_customer": [
            (
                f"B{rng.randrange(60)}",
                None,
                None,
                *generate_contact_details(),
                None,
                1,
                START,
            )
            for _ in range(110)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    clients_df, snapshots_df = ParquetFolder(spark, data_dir).tables(*tables)
    counts_df = identity.count_shared_contacts(
        clients_df, extracts.extract_billing_customers(snapshots_df), crowd_size
    )
    assert_matches_sql(counts_df, data_dir, CLIENT_BILLING_MATCH_SQL)


def test_phone_shared_by_all_customers_is_counted_without_pair_explosion(spark):
    customers_df = spark.range(100_000).select(
        F.col("id").cast("string").alias("customer_id"),
        F.lit(DEALER_PHONE).alias("mobile"),
        F.concat("id", F.lit("@x.example")).alias("email"),
    )
    counts_df = identity.count_shared_contacts(customers_df, customers_df)
    grouped = counts_df.groupBy(
        "email_matches",
        "phone_matches",
        "any_matches",
        F.col("best_account") == F.col("client_id"),
    )
    assert grouped.count().collect() == [(1, 100_000, 100_000, True, 100_000)]


def test_offices_sharing_dealer_phone_are_not_cross_joined(spark, monkeypatch):
    join_row_counts = []

    def spy_balanced_join(*args):
        joined_df = balanced_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(identity, "balanced_join", spy_balanced_join)
    num_offices, staff_per_office = 500, 17
    customers_df = spark.range(num_offices * staff_per_office).select(
        F.col("id").cast("string").alias("customer_id"),
        F.lit(DEALER_PHONE).alias("mobile"),
        F.concat(F.col("id") % num_offices, F.lit("@x.example")).alias("email"),
    )
    counts_df = identity.count_shared_contacts(customers_df, customers_df).drop(
        "client_id", "best_account"
    )
    assert counts_df.distinct().collect() == [
        (
            staff_per_office,
            num_offices * staff_per_office,
            num_offices * staff_per_office,
        )
    ]
    assert sum(join_row_counts) == 2 * num_offices


def test_fuzzy_match_finds_single_typo_at_any_position_in_long_text(spark):
    rng = random.Random(2)
    original = "".join(rng.choices(string.ascii_lowercase, k=20_000))
    single_typo_texts, excluded_texts = [], [original, "X" + original[1:-1] + "X"]
    for pos in (0, 126, 127, 128, 129, 256, 19_998):
        prefix, char, next_char, suffix = (
            original[:pos],
            original[pos],
            original[pos + 1],
            original[pos + 2 :],
        )
        edits = (
            next_char,
            "X" + next_char,
            "X" + char + next_char,
            next_char + char,
            char,
        )
        single_typo_texts += [
            prefix + edit + suffix for edit in edits if edit != char + next_char
        ]
    texts_df = make_df(
        spark, [(text,) for text in single_typo_texts + excluded_texts], "name string"
    )
    matches_df = find_fuzzy_matches(
        texts_df, make_df(spark, [(original,)], "name string"), "name"
    )
    matched_texts_df = texts_df.join(matches_df, F.xxhash64("name") == F.col("value"))
    assert {row.name for row in matched_texts_df.collect()} == set(single_typo_texts)


def generate_clients_and_accounts(spark, seed: int, size: int = 600):
    """Return synthetic clients, accounts and a ground-truth mapping from account to client.

    A matching account shares most of its client's details, sometimes with a typo in the name.
    Some non-matching accounts also share a client's name, and many use the same dealer phone.
    """
    rng = random.Random(seed)

    def generate_details():
        word = "".join(rng.choices(string.ascii_lowercase, k=8))
        name = f"{word.title()} {rng.choice(['Foods', 'Steel', 'Media'])} Ltd"
        return name, f"+99 {rng.randrange(10**9):09d}", f"{word}@x.example"

    def add_typo(name):
        pos = rng.randrange(8)
        return name[:pos] + rng.choice(["", "q", "q" + name[pos]]) + name[pos + 1 :]

    client_details = [generate_details() for _ in range(size)]
    client_details[-1] = ("Dealer Ltd", DEALER_PHONE, None)
    clients = [
        (f"K{index}", name, None, phone, email, 1)
        for index, (name, phone, email) in enumerate(client_details)
    ]
    accounts, ground_truth = [], {}
    for index in range(size):
        name, phone, email = generate_details()
        if index < size // 3:
            ground_truth[f"b{index}"] = f"K{index}"
            client_name, client_phone, client_email = client_details[index]
            name = rng.choices(
                [client_name.upper(), add_typo(client_name), name], [6, 3, 1]
            )[0]
            phone = rng.choices(
                [client_phone.replace(" ", "-"), phone, None], [7, 2, 1]
            )[0]
            email = rng.choices([client_email, email, "n/a"], [7, 2, 1])[0]
        elif index % 4 == 0:
            phone = DEALER_PHONE
        elif index % 10 == 1:
            name = rng.choice(client_details)[0]
        accounts.append((f"B{index}", name, None, phone, email, None))
    return (
        make_df(spark, clients, SOURCES["erp_client"]),
        make_df(spark, accounts, BILLING_CUSTOMER),
        ground_truth,
    )


def test_pair_counts_cover_all_pairs_including_shared_dealer_phone(spark):
    linkage = identity.build_account_linkage(
        *generate_clients_and_accounts(spark, seed=3, size=300)[:2]
    )

    def is_exact_match(left, right) -> int:
        return int(left is not None and left == right)

    def get_deletion_variants(name):
        return {name[:pos] + name[pos + 1 :] for pos in range(len(name) + 1)}

    expected = np.zeros((3, 2, 2))
    accounts = linkage.incoming.collect()
    for client in linkage.known.collect():
        for account in accounts:
            is_fuzzy_match = bool(
                get_deletion_variants(client.name) & get_deletion_variants(account.name)
            )
            name_level = is_exact_match(client.name, account.name) or 2 * is_fuzzy_match
            expected[
                name_level,
                is_exact_match(client.email, account.email),
                is_exact_match(client.phone, account.phone),
            ] += 1
    pair_counts, party_counts = linkage.pair_counts()
    assert pair_counts.tolist() == expected.tolist()
    assert pair_counts[0, 0, 1] - party_counts[0, 0, 1] == 49


def test_match_model_has_high_precision_and_recall_on_held_out_data(spark):
    clients_df, accounts_df, _ = generate_clients_and_accounts(spark, seed=1)
    model = identity.build_account_linkage(clients_df, accounts_df).learn()
    assert model.same_party["name"] == pytest.approx([0.1, 0.6, 0.3], abs=0.1)

    clients_df, accounts_df, ground_truth = generate_clients_and_accounts(spark, seed=2)
    matches_df = identity.match_accounts_to_clients(
        clients_df, accounts_df, model
    ).filter("is_match")
    predicted_pairs = {
        tuple(row) for row in matches_df.select("account", "client").collect()
    }
    true_positives = predicted_pairs & set(ground_truth.items())
    assert len(true_positives) / len(predicted_pairs) >= 0.97
    assert len(true_positives) / len(ground_truth) >= 0.85


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_match_model_scores_each_current_account_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    snapshot_rows = read_table_rows(data_dir, "billing_customer")
    latest_snapshot_no = max((row[6] for row in snapshot_rows), default=None)
    accounts = {
        normalize_key_text(row[0])
        for row in snapshot_rows
        if row[6] == latest_snapshot_no
    } - {None}
    scored_rows = customer_match_model(spark, data_dir).collect()
    assert sorted(row.account for row in scored_rows) == sorted(accounts)
    assert all(
        0 <= row.probability <= 1 and (row.client or not row.is_match)
        for row in scored_rows
    )
