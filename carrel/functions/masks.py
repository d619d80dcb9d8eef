"""Role-based PII masking. Values are fully redacted for any role that a mask does not explicitly allow."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

# Warehouse roles. Names are matched exactly.
ENGINEER_ROLE = "ROLE_DATA_ENGINEER"
ANALYST_ROLE = "ROLE_DATA_ANALYST"
MANAGER_ROLE = "ROLE_BUSINESS_MANAGER"
INTERN_ROLE = "ROLE_PASANTE"
LOADER_ROLE = "LIBRARY_LOADER"

# Placeholders for masked values.
MASKED_EMAIL = "*** email protegido ***"
MASKED_PHONE = "***-***-****"
MASKED_PHONE_SUFFIX = "-****"
VISIBLE_PHONE_CHARACTERS = 6


def mask_phone(phone: Column, role: str) -> Column:
    """Show engineers the full number and analysts its prefix. Other roles get a placeholder, even for nulls."""
    phone_by_role = {
        ENGINEER_ROLE: phone,
        ANALYST_ROLE: concat(
            phone.substr(1, VISIBLE_PHONE_CHARACTERS), lit(MASKED_PHONE_SUFFIX)
        ),
    }
    return phone_by_role.get(role, lit(MASKED_PHONE))


def mask_email(email: Column, role: str) -> Column:
    """Redact the email address for every role except engineers."""
    return email if role == ENGINEER_ROLE else lit(MASKED_EMAIL)


MASKS: dict[str, Callable[[Column, str], Column]] = {
    "mask_phone": mask_phone,
    "mask_email": mask_email,
}
