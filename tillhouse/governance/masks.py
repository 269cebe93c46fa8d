"""Role-based column masking.

Masks apply on read, directly above the scan, so a filter, join or grouping can't leak the original
value. They aren't access control: anyone who can read the underlying files sees unmasked values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from tillhouse.entities import CAMPAIGN, EMPLOYEE, STORE, Entity
from tillhouse.schema import sql_text

# Role names used by the masking policies.
HR_ROLE = "HR_ROLE"
SALES_MARKETING_ROLE = "SALES_MARKETING_ROLE"
IT_ROLE = "IT_ROLE"
COMPANY_ADMIN = "COMPANY_ADMIN"
ACCOUNT_ADMIN = "ACCOUNTADMIN"


@dataclass(frozen=True)
class Mask:
    """A masking policy: the exempt roles and a SQL template that masks ``{value}`` for the rest."""

    clear_for: tuple[str, ...]
    hidden: str

    def sql(self, col_name: str, role: str) -> str:
        allowed_roles = ", ".join(map(sql_text, self.clear_for))
        return f"if({role} IN ({allowed_roles}), {col_name}, {self.hidden.format(value=col_name)})"


_ADMIN_ROLES = (COMPANY_ADMIN, ACCOUNT_ADMIN)

# Masking keeps an email's domain and a phone number's last four characters; budgets become null.
EMAIL_MASK = Mask((HR_ROLE, *_ADMIN_ROLES), "'XXX@' || split_part({value}, '@', 2)")
PHONE_MASK = Mask((HR_ROLE, *_ADMIN_ROLES), "'XXX-XXX-' || right({value}, 4)")
BUDGET_MASK = Mask((SALES_MARKETING_ROLE, *_ADMIN_ROLES), "NULL")

MASKED_COLUMNS = {
    EMPLOYEE: {"email": EMAIL_MASK, "phone": PHONE_MASK},
    CAMPAIGN: {"budget": BUDGET_MASK},
    STORE: {"contact_info": PHONE_MASK},
}


def build_masked_select_list(entity: Entity, role: str) -> list[str]:
    """Build a final table's masked select list, given a SQL expression for the user's role."""
    masks = MASKED_COLUMNS.get(entity, {})
    return [
        f"{masks[name].sql(name, role)} AS {name}" if name in masks else name
        for name in entity.final_columns
    ]


def mask_for_role(entity: Entity, final_df: DataFrame, role: str | None) -> DataFrame:
    """Apply column masks for a role. All masks apply if the role is unknown or None."""
    return final_df.selectExpr(
        build_masked_select_list(entity, "NULL" if role is None else sql_text(role))
    )


def mask_for_each_role(
    entity: Entity, final_df: DataFrame, roles: Sequence[str | None]
) -> DataFrame:
    """Return each row masked once per ``reader_role``, in a single scan, for access audits."""
    exploded_df = final_df.withColumn(
        "reader_role", explode(lit(list(roles)).cast("array<string>"))
    )
    return exploded_df.selectExpr(
        "reader_role", *build_masked_select_list(entity, "reader_role")
    )
