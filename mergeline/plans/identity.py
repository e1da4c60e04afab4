"""Entity resolution between ERP clients and billing accounts, which have no common key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.functions.keys import case_insensitive_key
from mergeline.functions.text import normalize_email, normalize_name, normalize_phone
from mergeline.functions.values import total
from mergeline.operators.components import connected_components
from mergeline.operators.grouping import count_by_key, union_all
from mergeline.operators.joins import balanced_join, lookup_join
from mergeline.operators.linkage import Linkage, LinkageModel
from mergeline.sources.scratch import materialize

MATCH_PROBABILITY = 0.5

# A contact is a hot key if its client count and account count both exceed this threshold.
CROWD_SIZE = 16
_MATCH_COUNTS = ("email_matches", "phone_matches", "any_matches")


def extract_contacts(rows: DataFrame, owner_id: Column) -> DataFrame:
    """Return distinct, non-null pairs of ``owner_id`` and normalized email or phone ``contact``."""
    contact = F.explode(F.array(normalize_email("email"), normalize_phone("mobile")))
    return rows.select(owner_id, contact.alias("contact")).dropna().distinct()


def count_shared_contacts(
    clients: DataFrame, accounts: DataFrame, hot_threshold: int = CROWD_SIZE
) -> DataFrame:
    """Count the accounts sharing each client's email, phone or either, and pick the best match.

    A hot contact, such as a dealer's phone number, can appear on too many clients and accounts
    to enumerate the pairs. These are counted by equivalence class, where a class groups records
    with the same set of hot contacts. Other contacts are joined directly, and each resulting
    pair adds only the matches not already counted for its classes.
    """
    client_contacts, _ = materialize(
        extract_contacts(clients, F.col("customer_id").alias("client_id")), "contacts"
    )
    account_contacts, _ = materialize(
        extract_contacts(
            accounts, case_insensitive_key("customer_id").alias("account")
        ),
        "contacts",
    )
    contact_counts = count_by_key(
        ["contact"], clients=client_contacts, accounts=account_contacts
    )
    hot_counts = contact_counts.filter(F.least("clients", "accounts") > hot_threshold)
    hot_contacts, _ = materialize(
        hot_counts.select("contact", F.col("accounts").alias("crowd")), "crowds"
    )
    client_classes, client_non_hot = _split_hot_contacts(
        client_contacts, hot_contacts, "client_id", "client_class"
    )
    account_classes, account_non_hot = _split_hot_contacts(
        account_contacts, hot_contacts, "account", "account_class"
    )

    pairs = _join_on_shared_contacts(client_non_hot, account_non_hot).withColumn(
        "accounts", F.lit(1)
    )
    class_counts = _count_class_matches(client_classes, account_classes)
    partial_counts = union_all(
        [
            clients.select(F.col("customer_id").alias("client_id")).dropna(),
            _count_additional_matches(pairs),
            lookup_join(client_classes, class_counts, ["client_class"]),
        ]
    )
    best_account = F.coalesce("first_both_ways", "first_any_way").alias("best_account")
    return _sum_match_counts(partial_counts, "client_id").select(
        "client_id", *_MATCH_COUNTS, best_account
    )


def _is_email(contact: Column) -> Column:
    return contact.contains("@")


def _split_hot_contacts(
    contacts: DataFrame, hot_contacts: DataFrame, owner_column: str, class_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return each owner's class (hot contacts, most frequent first) and its non-hot contacts."""
    with_frequency = lookup_join(contacts, hot_contacts, ["contact"])
    sorted_contacts = F.sort_array(
        F.collect_list(F.struct("crowd", "contact")), asc=False
    )
    classes = (
        with_frequency.dropna()
        .groupBy(owner_column)
        .agg(sorted_contacts["contact"].alias(class_column))
    )
    classes, _ = materialize(classes, "classes")
    non_hot_contacts = with_frequency.filter(F.isnull("crowd")).drop("crowd")
    return classes, lookup_join(
        non_hot_contacts, classes, [owner_column], skewed_like=contacts
    )


def _join_on_shared_contacts(
    client_contacts: DataFrame, account_contacts: DataFrame
) -> DataFrame:
    """Return client-account pairs that share a contact, flagged ``by_email`` and ``by_phone``."""
    joined = balanced_join(client_contacts, account_contacts, ["contact"])
    is_email = _is_email(F.col("contact"))
    return joined.groupBy(*joined.drop("contact").columns).agg(
        F.bool_or(is_email).alias("by_email"), F.bool_or(~is_email).alias("by_phone")
    )


def _count_class_matches(
    client_classes: DataFrame, account_classes: DataFrame
) -> DataFrame:
    """Count the accounts that each client class matches through hot contacts."""
    prefixes = _explode_class_prefixes(client_classes)
    prefix_counts = _sum_match_counts(
        _count_additional_matches(_find_class_overlaps(prefixes, account_classes)),
        "step",
    )
    return _sum_match_counts(
        lookup_join(prefixes, prefix_counts, ["step"], "inner"), "client_class"
    )


def _explode_class_prefixes(client_classes: DataFrame) -> DataFrame:
    """Explode each distinct class into one row per prefix of its contact array, as ``step``."""
    prefixes = F.transform(
        "client_class", lambda _, index: F.slice("client_class", 1, index + 1)
    )
    return (
        client_classes.select("client_class")
        .distinct()
        .withColumn("step", F.explode(prefixes))
    )


def _find_class_overlaps(prefixes: DataFrame, account_classes: DataFrame) -> DataFrame:
    """Join each distinct prefix to the account classes that contain its last contact.

    Prefixes shared by several classes are joined only once, so the accounts with a dealer's phone
    number are not reprocessed for every office that also lists that number.
    """
    prefix_contacts = prefixes.select(
        "step",
        F.element_at("step", -1).alias("contact"),
        F.slice("step", 1, F.size("step") - 1).alias("client_class"),
    )
    account_class_contacts = (
        account_classes.groupBy("account_class")
        .agg(F.min("account").alias("account"), F.count("*").alias("accounts"))
        .withColumn("contact", F.explode("account_class"))
    )
    is_email = _is_email(F.col("contact"))
    overlaps = balanced_join(
        prefix_contacts.distinct(), account_class_contacts, ["contact"]
    )
    return overlaps.withColumns({"by_email": is_email, "by_phone": ~is_email})


def _count_additional_matches(pairs: DataFrame) -> DataFrame:
    """Add each pair's match counts, excluding matches already counted via ``client_class``."""
    shared_contacts = F.array_intersect("client_class", "account_class")
    by_class_email = F.exists(shared_contacts, _is_email).eqNullSafe(True)
    by_class_phone = F.forall(shared_contacts, _is_email).eqNullSafe(False)
    by_email = F.col("by_email")
    by_phone = F.col("by_phone")
    account_count = F.col("accounts")
    by_email_and_phone = (by_email | by_class_email) & (by_phone | by_class_phone)
    return pairs.withColumns(
        {
            "email_matches": F.when(by_email & ~by_class_email, account_count),
            "phone_matches": F.when(by_phone & ~by_class_phone, account_count),
            "any_matches": F.when(~by_class_email & ~by_class_phone, account_count),
            "first_both_ways": F.when(by_email_and_phone, F.col("account")),
            "first_any_way": F.col("account"),
        }
    )


def _sum_match_counts(partial_counts: DataFrame, key: str) -> DataFrame:
    return partial_counts.groupBy(key).agg(
        *(total(name).alias(name) for name in _MATCH_COUNTS),
        *(F.min(name).alias(name) for name in ("first_both_ways", "first_any_way")),
    )


def resolve_parties(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cluster clients and accounts into parties: connected components over shared contacts.

    Returns each ``member_id`` with its ``party_id`` (the smallest member ID) and ``party_size``.
    """

    def to_nodes(rows: DataFrame, system: str) -> DataFrame:
        member_id = F.concat(F.lit(f"{system}:"), case_insensitive_key("customer_id"))
        return rows.select(member_id.alias("node"), "email", "mobile")

    nodes = union_all([to_nodes(clients, "client"), to_nodes(accounts, "billing")])
    node_contacts, _ = materialize(extract_contacts(nodes, F.col("node")), "contacts")
    # Connect each node to the contact's smallest node: one edge per node instead of all pairs.
    hubs = node_contacts.groupBy("contact").agg(
        F.min("node").alias("hub"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        node_contacts, hubs.filter(F.col("holders") > 1), ["contact"], "inner"
    )
    components, _ = materialize(
        connected_components(edges.select("node", "hub")), "components"
    )

    parties = components.groupBy("component").agg(
        F.min("node").alias("party_id"), F.count("*").alias("party_size")
    )
    memberships = lookup_join(components, parties, ["component"])
    return (
        nodes.select("node")
        .dropna()
        .distinct()
        .join(memberships, "node", "left")
        .select(
            F.col("node").alias("member_id"),
            F.coalesce("party_id", "node").alias("party_id"),
            F.coalesce("party_size", F.lit(1)).alias("party_size"),
        )
    )


def build_account_linkage(clients: DataFrame, accounts: DataFrame) -> Linkage:
    """Build a record linkage of billing accounts to ERP clients on name, email and phone."""

    def normalize_records(rows: DataFrame, name_column: str) -> DataFrame:
        return rows.filter(F.isnotnull("customer_id")).select(
            case_insensitive_key("customer_id").alias("id"),
            F.col("customer_id").alias("code"),
            normalize_name(name_column).alias("name"),
            normalize_email("email").alias("email"),
            normalize_phone("mobile").alias("phone"),
        )

    return Linkage(
        known=normalize_records(clients, "company_name"),
        incoming=normalize_records(accounts, "customer_name"),
        typo_field="name",
    )


def match_accounts_to_clients(
    clients: DataFrame, accounts: DataFrame, model: LinkageModel | None = None
) -> DataFrame:
    """Return each account's most likely client, with field agreements and an ``is_match`` flag.

    ``client`` is the unnormalized customer ID of the matching ERP record. If no pretrained
    ``model`` is given, one is fitted on these records.
    """
    linkage = build_account_linkage(clients, accounts)
    return linkage.best_matches(model or linkage.learn()).select(
        F.col("id").alias("account"),
        F.col("known_code").alias("client"),
        *(F.col(field).alias(f"{field}_agreement") for field in linkage.fields),
        "probability",
        (F.col("probability") > MATCH_PROBABILITY).alias("is_match"),
    )
