"""Column expressions used across the jobs."""

from contactflow.functions.keys import email_domain, email_key, name_key, phone_digits
from contactflow.functions.text import (
    CONTROL_AND_SPACE,
    chosen_slot,
    concat_address,
    first_usable,
    is_blank,
    is_substantive,
    is_usable,
    stage,
    trim_control,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "chosen_slot",
    "concat_address",
    "email_domain",
    "email_key",
    "first_usable",
    "is_blank",
    "is_substantive",
    "is_usable",
    "name_key",
    "phone_digits",
    "stage",
    "trim_control",
]
