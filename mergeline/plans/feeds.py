"""Feed definitions that map each extract to its target table and merge rule."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mergeline import schemas
from mergeline.operators.skew import fits_broadcast
from mergeline.operators.upsert import Assignments, MergeRule, project_insert_values
from mergeline.plans import extracts
from mergeline.sources.parquet import TableReader
from mergeline.sources.scratch import materialize

# Maximum length, in characters, of the billing system's name and address columns.
TEXT_WIDTH = 500


@dataclass(frozen=True, eq=False)
class Feed:
    """A snapshot that is extracted, staged and merged into one target.

    Attributes:
        name: Name of the extract and its staging table.
        reads: Source tables passed to ``extract``, in order.
        columns: Schema of the staging table.
        optional: If the source is unavailable, merge the last staged snapshot instead of failing.
        sets_aside: Quarantine the duplicates dropped by the rule's ``first_by`` in a separate table.
    """

    name: str
    reads: tuple[str, ...]
    extract: Callable[..., DataFrame]
    columns: StructType
    target: str
    rule: MergeRule
    optional: bool = False
    sets_aside: bool = False

    def pull(self, reader: TableReader) -> DataFrame:
        return self.extract(*map(reader, self.reads))

    def pull_for_reuse(self, reader: TableReader) -> DataFrame:
        """Like ``pull``, but materialize an extract that shuffles, for reuse across passes."""
        tables = [reader(name) for name in self.reads]
        df = self.extract(*tables)
        return (
            df
            if all(map(fits_broadcast, tables[1:]))
            else materialize(df, self.name)[0]
        )

    def evaluated_at_source(self) -> "Feed":
        """Return a variant that reads a precomputed extract from a table named after the feed."""
        return replace(self, reads=(self.name,), extract=lambda df: df)

    def with_rule(self, **overrides) -> "Feed":
        """Return a copy of the feed with the given merge rule fields overridden."""
        return replace(self, rule=replace(self.rule, **overrides))

    def repeatable(self) -> "Feed":
        """Return an idempotent variant whose merge is never rejected.

        Rows are cleaned before matching, keys are null-safe, and the source is deduplicated by
        key. The duplicates, including those with null keys, are quarantined.
        """

        def extract_and_clean(*tables: DataFrame) -> DataFrame:
            cleaned = project_insert_values(
                self.extract(*tables), self.rule, self.columns
            )
            return cleaned.select(*self.columns.names)

        def to_passthrough(assignments: Assignments | None) -> Assignments | None:
            return assignments and {name: F.col(name) for name in assignments}

        idempotent_feed = self.with_rule(
            update=to_passthrough(self.rule.update),
            insert=to_passthrough(self.rule.insert),
            null_safe=True,
            first_by=self.rule.first_by or self.columns.names,
        )
        return replace(idempotent_feed, extract=extract_and_clean, sets_aside=True)


@dataclass(frozen=True, eq=False)
class FollowUp:
    """A downstream merge whose source is derived from the ``after`` table once that is merged.

    If the upstream merge is rejected, this still runs against the unchanged table.
    """

    after: str
    derive: Callable[[DataFrame], DataFrame]
    target: str
    rule: MergeRule


def select_user_candidates(employees: DataFrame) -> DataFrame:
    """Select the user columns for employees with a non-null ID."""
    return employees.filter(F.isnotnull("employee_id")).select(*schemas.USER.names)


COMPANY_CLEANING_EXPRS = {
    "company_id": "trim(company_id)",
    "company_name": f"left(trim(company_name), {TEXT_WIDTH})",
    "contact_person": "trim(contact_person)",
    "contact_phone": "trim(contact_phone)",
    "contact_email": "trim(contact_email)",
    "status": "status",
}
CIRCUIT_CLEANING_EXPRS = {
    "company_id": "trim(company_id)",
    "location_name": "trim(location_name)",
    "address": f"left(address, {TEXT_WIDTH})",
}

CUSTOMER_LINKS = Feed(
    name="customer_links",
    reads=("erp_link", "erp_customer", "erp_link_site"),
    extract=extracts.extract_customer_links,
    columns=schemas.CUSTOMER_LINK,
    target="tgt_customer_link",
    rule=MergeRule(["customer_id", "link_id"]),
)
EMPLOYEES = Feed(
    name="employees",
    reads=("erp_employee", "erp_location", "erp_designation"),
    extract=extracts.extract_employees,
    columns=schemas.EMPLOYEE,
    target="tgt_employee",
    rule=MergeRule(["employee_id"]),
)
BILLING_CUSTOMERS = Feed(
    name="billing_customers",
    reads=("billing_customer",),
    extract=extracts.extract_billing_customers,
    columns=schemas.BILLING_CUSTOMER,
    target="tgt_billing_customer",
    rule=MergeRule(["customer_id"]),
    optional=True,
)
# The extract has one row per equipment item and site, but the target is keyed by link only. A
# strict merge loads duplicate keys once and is rejected on later runs, so the service deduplicates.
SURVEY = Feed(
    name="survey",
    reads=("erp_equipment", "erp_link", "erp_link_site"),
    extract=extracts.extract_survey,
    columns=schemas.SURVEY,
    target="tgt_survey",
    rule=MergeRule(["link_record_id"]),
)
SURVEY_FIRST_PER_LINK = SURVEY.with_rule(
    first_by=["item_code", "location_type", "address", "quantity"]
)
# The corporate feeds match on the raw key but store it trimmed, so a key with a leading space
# never matches its target row and is inserted again on every run.
COMPANIES = Feed(
    name="companies",
    reads=("erp_client",),
    extract=extracts.extract_companies,
    columns=schemas.COMPANY,
    target="tgt_company",
    rule=MergeRule(
        ["company_id"], update=COMPANY_CLEANING_EXPRS, insert=COMPANY_CLEANING_EXPRS
    ),
)
CIRCUITS = Feed(
    name="circuits",
    reads=("erp_client_service", "erp_client"),
    extract=extracts.extract_circuits,
    columns=schemas.CIRCUIT,
    target="tgt_circuit",
    rule=MergeRule(
        ["circuit_id"],
        update=CIRCUIT_CLEANING_EXPRS,
        insert={"circuit_id": "trim(circuit_id)", **CIRCUIT_CLEANING_EXPRS},
    ),
)
MISSING_USERS = FollowUp(
    after="tgt_employee",
    derive=select_user_candidates,
    target="tgt_user",
    rule=MergeRule(
        ["employee_id"], update={}, first_by=["full_name", "official_email"]
    ),
)

ALL_FEEDS = (CUSTOMER_LINKS, EMPLOYEES, BILLING_CUSTOMERS, SURVEY, COMPANIES, CIRCUITS)
