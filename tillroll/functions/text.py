"""Formatting and normalization of names, email addresses and phone numbers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    substring,
    translate,
    trim,
)

from tillroll.functions import ColumnOrName
from tillroll.schema import PHONE_LENGTH

NO_SIZE = "N/A"


def truncate_phone(phone: ColumnOrName) -> Column:
    """Truncate a phone number to ``PHONE_LENGTH``, which can drop a trailing extension."""
    return substring(phone, 1, PHONE_LENGTH)


def display_name(size: ColumnOrName, base_name: ColumnOrName) -> Column:
    """Build a menu item's display name from its size, if any, and its base name."""
    return concat_ws(" ", nullif(size, lit(NO_SIZE)), base_name)


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last name, separated by a space."""
    return concat(first_name, lit(" "), last_name)


def normalize_email(email: ColumnOrName) -> Column:
    """Trim an email address and lowercase its ASCII letters, leaving other letters unchanged."""
    return translate(trim(email), ascii_uppercase, ascii_lowercase)


def normalize_phone(phone: ColumnOrName) -> Column:
    """Remove all non-digit characters from a phone number."""
    return regexp_replace(phone, "[^0-9]", "")
